"""Allowing and blocking pages by their address, with all wildcard rules tried at once.

Every rule is a glob over host and path; ``*`` stands for any characters but a
slash and ``**`` for any at all.  The symbols of all globs are bits of one long
number for each address.  Reading a byte shifts the number and masks it with
what that byte allows (Shift-And), so the work does not depend on how the globs
are nested or overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages that hold no prose: downloads, pictures, and pages for signing in or buying.
BLOCKED_GLOBS = (
    "**.exe", "**.zip", "**.gz", "**.jpg", "**.jpeg", "**.png", "**.gif", "**.svg", "**.css", "**.js",
    "**/login", "**/login/**", "**/signup", "**/signup/**", "**/cart", "**/cart/**", "**/checkout/**",
    "ads.*/**", "*.doubleclick.*/**", "*/wp-admin/**",
)


class GlobAutomaton:
    """Matches byte strings against many globs in one pass."""

    def __init__(self, globs: Sequence[str]):
        advance, stay, starts, accepts = [], [], [], []
        for glob in globs:
            starts.append(len(advance))
            advance.append(())
            stay.append(())
            rest = glob.encode()
            while rest:
                if rest[:1] == b"*":
                    double = rest[:2] == b"**"
                    stay[-1] = range(256) if double or len(stay[-1]) == 256 else [b for b in range(256) if b != 47]
                    rest = rest[1 + double:]
                else:
                    advance.append((rest[0],))
                    stay.append(())
                    rest = rest[1:]
            accepts.append(len(advance) - 1)
        self.words = max(1, -(-len(advance) // 64))
        self.advance, self.stay = self._masks(advance), self._masks(stay)
        self.start = np.zeros(self.words, np.uint64)
        for bit in starts:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
        self.accepts = np.array(accepts, np.int64)

    def _masks(self, allowed: list) -> np.ndarray:
        masks = np.zeros((256, self.words), np.uint64)
        for bit, values in enumerate(allowed):
            masks[list(values), bit // 64] |= np.uint64(1 << bit % 64)
        return masks

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """A row for each text and a column for each glob: whether it fits the whole text."""
        raw = [t.encode("utf-8", "replace") for t in texts]
        sizes = np.array([len(r) for r in raw], np.int64)
        order = np.argsort(-sizes, kind="stable")
        data, starts = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(sizes) - sizes
        state = np.tile(self.start, (len(raw), 1))
        longer = len(raw)
        for i in range(int(sizes.max(initial=0))):
            while sizes[order[longer - 1]] <= i:
                longer -= 1
            read = data[starts[order[:longer]] + i]
            now = state[:longer]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:longer] = (shifted & self.advance[read]) | (now & self.stay[read])
        found = np.empty((len(raw), len(self.accepts)), bool)
        found[order] = state[:, self.accepts // 64] >> (self.accepts % 64).astype(np.uint64) & np.uint64(1) != 0
        return found


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), upper, lower), F.regexp_extract(url, pattern, 2)


def judge_pages(pages: DataFrame, allow: Sequence[str], block: Sequence[str],
                blocked_globs: Sequence[str] = BLOCKED_GLOBS) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decided and the ``verdict``.

    A rule like ``example.net/en/`` fits its host with all subdomains and the
    paths that begin with its own; the longest fitting rule wins.  Where none
    fits, rule is null and the page is blocked if it fits one of
    ``blocked_globs``.  Null addresses have empty parts; repeated pages are
    judged each; other columns are ignored.
    """
    rules = sorted([*[(r, "allow") for r in allow], *[(r, "block") for r in block]], key=lambda r: -len(r[0]))
    globs = [g for rule, _ in rules for g in (f"{rule}**", f"*.{rule}**")]
    automaton = GlobAutomaton([*globs, *blocked_globs])

    @F.pandas_udf("rule string, verdict string")
    def judge(addresses: pd.Series) -> pd.DataFrame:
        found = automaton.match(addresses.tolist())
        fits = found[:, :len(globs)].reshape(len(found), -1, 2).any(2)
        best = np.where(fits.any(1), fits.argmax(1) if rules else 0, len(rules))
        other = np.where(found[:, len(globs):].any(1), "block", "allow")
        names, verdicts = np.array([r for r, _ in rules] + [None], object), np.array([v for _, v in rules] + [""], object)
        return pd.DataFrame({"rule": names[best], "verdict": np.where(best < len(rules), verdicts[best], other)})

    host, path = address_parts(F.col("url"))
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("judged", judge(F.concat("host", "path")))
            .select("page_id", "host", "path", "judged.rule", "judged.verdict"))
