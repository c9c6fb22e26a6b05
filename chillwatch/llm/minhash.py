"""MinHash values of many sets at once."""

from __future__ import annotations

import numpy as np

from chillwatch.llm.text import mix

# Set members handled in one step, so that the arrays stay in the processor's cache.
_STEP = 1 << 14


def minhashes(members: np.ndarray, bounds: np.ndarray, functions: int, seed: int = 1) -> np.ndarray:
    """For each set (``members[bounds[i]:bounds[i + 1]]``, 64-bit hashes) its least value under each hash function.

    Repeated members don't matter. An empty set has the largest value
    everywhere. The share of equal values estimates two sets' Jaccard similarity.
    """
    numbers = mix(np.arange(seed * 1000, seed * 1000 + 2 * functions, dtype=np.uint64))
    factor, shift = (numbers[:functions] | np.uint64(1)).astype(np.uint32), numbers[functions:].astype(np.uint32)
    out = np.full((len(bounds) - 1, functions), 0xFFFFFFFF, np.uint32)
    small = (members >> np.uint64(32)).astype(np.uint32)
    cuts = np.unique(np.concatenate([bounds, np.arange(0, len(members), _STEP)]))
    cuts = cuts[cuts < len(members)]  # pieces of sets, each within one step
    if not len(cuts):
        return out
    owner = np.searchsorted(bounds, cuts, "right") - 1
    least = np.empty((len(cuts), functions), np.uint32)
    starts = np.searchsorted(cuts, np.arange(0, len(members), _STEP))
    for step, a in enumerate(starts):
        b = starts[step + 1] if step + 1 < len(starts) else len(cuts)
        part = small[step * _STEP : (step + 1) * _STEP]
        at = cuts[a:b] - step * _STEP
        for k in range(functions):
            least[a:b, k] = np.minimum.reduceat(part * factor[k] + shift[k], at)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    out[owner[first]] = np.minimum.reduceat(least, first, axis=0)
    return out


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each group of ``rows`` MinHash values; sets that agree on a whole group share its key."""
    bands = values.shape[1] // rows
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(values), bands)).copy()
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k : bands * rows : rows])
    return keys
