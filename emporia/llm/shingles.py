"""Hashes of words and word shingles, computed for many texts at once.

A word is a run of characters other than ASCII white space; A-Z count as a-z
and every other character as itself.  Equal words have equal 64-bit hashes in
every process.  The work is done on the texts' UTF-8 bytes in slices, so its
memory does not grow with the length of a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_NEXT_BLANK = re.compile(rb"[ \t-\r]")
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def _slice_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in one slice."""
    octets = np.frombuffer(data, np.uint8)
    edge = np.empty(len(octets) + 2, bool)
    edge[0] = edge[-1] = True
    np.take(_BLANK, octets, out=edge[1:-1])
    bounds = np.flatnonzero(edge[1:] != edge[:-1])
    starts, ends = bounds[::2], bounds[1::2]
    total = np.zeros(len(octets) + 1, np.uint64)
    np.cumsum(octets * _power_table(_BASE, len(octets)), out=total[1:])
    value = (total[ends] - total[starts]) * _power_table(_INVERSE, len(octets) + 1)[starts]
    return starts, mix(value)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more than texts)."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(encoded).lower()
    text_starts = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = at + SLICE_BYTES
        if end < len(data):
            blank = _NEXT_BLANK.search(data, end)
            end = blank.start() if blank else len(data)
        s, h = _slice_hashes(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def shingle_hashes(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles of ``size`` words, repeats included.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.  Returns the hashes and where each text's begin.
    """
    words, begins = word_hashes(texts)
    n_words = np.diff(begins)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(offsets[-1]) + np.repeat(begins[:-1] - offsets[:-1], counts)
    last = np.repeat(begins[1:], counts)
    value = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for j in range(size):
        value = value * _STEP + np.where(first + j < last, padded[first + j], np.uint64(0))
    return mix(value), offsets


def chunks(texts: list[str], limit: int = 4 * SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts a list of texts into runs of about ``limit`` characters, so that working arrays stay small."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= limit:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    hashes, offsets = shingle_hashes(texts, size)
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def similarity(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two ascending sets."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared, len(a) + len(b) - shared
