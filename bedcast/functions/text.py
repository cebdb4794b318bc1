"""Text expressions and column-name cleaning."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: blanks, tabs, newlines and the
# Unicode space separators (no-break space included), which plain trim keeps.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip white space of every kind from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def id_label(id_col: str, name_col: str) -> Column:
    """``<id> :  <name>``: id, space, colon, two spaces, name; null prints NA."""
    return F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("NA")), F.lit(" :  "),
                    F.coalesce(F.col(name_col), F.lit("NA")))


def full_address(*cols: str) -> Column:
    """Trimmed address parts joined by ', ', skipping missing parts."""
    parts = [F.nullif(trim_text(c), F.lit("")) for c in cols]
    return F.concat_ws(", ", *parts)


def normalized_address(c: Column | str) -> Column:
    """Address text compared ignoring case and surrounding white space."""
    return F.lower(trim_text(c))


def capacity_kind(c: Column | str) -> Column:
    """'Bed' when the capacity type contains 'Bed' (case-sensitive), else 'Room'."""
    return F.when(_col(c).contains("Bed"), F.lit("Bed")).otherwise(F.lit("Room"))


def format_percent(c: Column | str, accuracy: float = 0.02) -> Column:
    """Ratio to percent text rounded half to even to a multiple of ``accuracy``.

    0.87654 gives '87.66%'; null stays null.
    """
    steps = F.bround(_col(c) * 100 / accuracy, 0)
    return F.when(_col(c).isNotNull(),
                  F.format_string("%.2f%%", steps * accuracy))


def clean_name(name: str) -> str:
    """snake_case form of one column name (without de-duplication)."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s.lower()).strip("_")
    if s and s[0].isdigit():
        s = "x" + s
    return s


def clean_names(names: list[str]) -> list[str]:
    """snake_case names; a name equal to an earlier one gets _2, _3, ..."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for name in names:
        base = clean_name(name)
        if base in seen:
            seen[base] += 1
            candidate = f"{base}_{seen[base]}"
            while candidate in seen:
                seen[base] += 1
                candidate = f"{base}_{seen[base]}"
            seen[candidate] = 1
            out.append(candidate)
        else:
            seen[base] = 1
            out.append(base)
    return out
