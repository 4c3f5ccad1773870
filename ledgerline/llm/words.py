"""Words of a text as the operators of this package see them.

Words are the runs between ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return); other white space belongs to words.  They
are kept as UTF-8 bytes, whose ``lower`` and ``split`` treat ASCII only.
"""

from __future__ import annotations

import numpy as np
import xxhash

_GOLDEN = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def stable_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes that agree between processes and runs."""
    known = {w: xxhash.xxh3_64_intdigest(w) for w in set(words)}
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def local_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes for comparisons within this process only."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each window of ``size`` words, in order; none when there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total += mix(hashes[k : k + n] + np.uint64((k + 1) * _GOLDEN & _MASK))
    return mix(total)
