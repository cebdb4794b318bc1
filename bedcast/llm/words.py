"""Words and their hashes for all texts of a block at once.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z.  Words are told apart by 64-bit hashes: two different words of
a corpus with a billion distinct ones share a hash with a probability of 3 %.
"""

from __future__ import annotations

import numpy as np

from bedcast.llm.blocks import Block

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
#: Powers of MULTIPLIER are put together from two tables; texts of any length need no more.
_LOW_BITS = 18


def _table(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_TABLES = {base: (_table(base, 1 << _LOW_BITS), _table(pow(int(base), 1 << _LOW_BITS, 1 << 64), 1 << 14))
           for base in (MULTIPLIER, _INVERSE)}


def powers(base: np.uint64, at: np.ndarray) -> np.ndarray:
    """``base`` (MULTIPLIER or its inverse) to the power of each number below 2 ** 32, modulo 2 ** 64."""
    low, high = _TABLES[base]
    return low[at & ((1 << _LOW_BITS) - 1)] * high[at >> _LOW_BITS]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_sums(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span of ``data``."""
    sums, (low, high) = np.zeros(len(data) + 1, np.uint64), _TABLES[MULTIPLIER]
    for number, first in enumerate(range(0, len(data), len(low))):
        part = table[data[first:first + len(low)]]
        part *= low[:len(part)]
        part *= high[number]
        sums[first + 1:first + 1 + len(part)] = np.cumsum(part) + sums[first]
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to each end."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, starts))


def word_spans(block: Block, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and the index of each text's first word (one more at the end)."""
    inside = ~separators[block.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = block.starts < block.ends
    first[block.starts[full]] = inside[block.starts[full]]
    last[block.ends[full] - 1] = inside[block.ends[full] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, np.append(block.starts, len(block.data)))


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more at the end)."""
    starts, ends, bounds = word_spans(block)
    return span_hashes(rolling_sums(block.data, FOLDED_VALUES), starts, ends), bounds


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` words in a row for each text, sorted, and where each text's begin.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words, bounds = word_hashes(block)
    n = max(0, len(words) - size + 1)
    runs = np.full(n, size, np.uint64)
    for i in range(size):
        runs = (runs + words[i:i + n]) * MULTIPLIER
    runs = mix(runs)
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - begin >= size:
            sets.append(np.unique(runs[begin:end - size + 1]))
        elif end > begin:
            run = np.full(1, end - begin, np.uint64)
            for i in range(begin, end):
                run = (run + words[i]) * MULTIPLIER
            sets.append(mix(run))
        else:
            sets.append(words[:0])
    starts = np.cumsum([0] + [len(s) for s in sets])
    return np.concatenate([words[:0], *sets]), starts
