"""One-permutation MinHash with optimal densification.

Each shingle hash falls in one bin and the bin keeps its smallest value, so a
set is hashed once for all bins.  A bin that stays empty copies the first
filled bin in its own fixed random order, which keeps the share of equal bins
an unbiased estimate of the sets' Jaccard similarity even for small sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from emporia.llm.shingles import mix


@lru_cache(maxsize=4)
def _donor_order(bins: int) -> np.ndarray:
    """Row i ranks all bins in the order in which empty bin i asks them."""
    pair = np.arange(bins * bins, dtype=np.uint64).reshape(bins, bins)
    return mix(pair + np.uint64(0x5851F42D4C957F2D)).argsort(axis=1).argsort(axis=1).astype(np.int32)


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The ``bins`` minimum values of a non-empty set of 64-bit hashes in ascending order."""
    where = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)  # ascending, as the hashes are
    filled, first = np.unique(where.astype(np.int64), return_index=True)
    values = np.zeros(bins, np.uint64)
    values[filled] = shingles[first]
    if len(filled) < bins:
        empty = np.setdiff1d(np.arange(bins), filled, assume_unique=True)
        donor = filled[_donor_order(bins)[np.ix_(empty, filled)].argmin(axis=1)]
        values[empty] = values[donor]
    return mix(values)


def low_bits(values: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` (1, 2, 4 or 8) of each value, packed."""
    each = (values & np.uint64((1 << bits) - 1)).astype(np.uint8)
    lanes = each.reshape(-1, 8 // bits)
    return (lanes << (np.arange(8 // bits, dtype=np.uint8) * np.uint8(bits))).sum(axis=1, dtype=np.uint8).tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    octets = np.frombuffer(packed, np.uint8)[:, None]
    return ((octets >> (np.arange(8 // bits, dtype=np.uint8) * np.uint8(bits))) & np.uint8((1 << bits) - 1)).ravel()


def estimate(a: bytes, b: bytes, bits: int) -> float:
    """Jaccard similarity from two packed signatures.

    Unrelated values agree in their low bits with chance 2**-bits; the
    estimate takes that share out.  Two empty signatures are alike (1.0), an
    empty one is like nothing else (0.0).
    """
    if not a or not b:
        return float(a == b)
    equal = float((unpack(a, bits) == unpack(b, bits)).mean())
    chance = 2.0 ** -bits
    return max(0.0, (equal - chance) / (1.0 - chance))
