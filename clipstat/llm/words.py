"""Hashes of a batch's words and word shingles, computed for all its texts at once.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_letters = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_letters[65:91] = _letters[97:123]
_blank = np.zeros(256, bool)
_blank[[9, 10, 11, 12, 13, 32]] = True


def _inverse(odd: int) -> int:
    return pow(odd, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and where each text's words start (one more entry than texts)."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    blank = _blank[data]
    word = ~blank
    start = np.flatnonzero(word & np.concatenate(([True], blank[:-1])))
    end = np.flatnonzero(blank & np.concatenate(([False], word[:-1])))
    terms = _letters[data]
    terms *= _powers(int(_ODD), len(data))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
    hashes = mix((total[end] - total[start]) * _powers(_inverse(int(_ODD)), len(data))[start])
    offsets = np.cumsum([0] + [len(r) + 1 for r in raw])
    return hashes, np.searchsorted(start, offsets)


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterable[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    words, first = word_hashes(texts)
    n = len(words)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs[: max(0, n - k)] = mix(runs[: max(0, n - k)] * _ODD + words[k:])
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for w in words[a:b]:
                short = mix(short * _ODD + w)
            yield short
        else:
            yield np.empty(0, np.uint64)


def slices(texts: Sequence[str | None], limit: int = 1_500_000) -> Iterable[slice]:
    """Cuts a batch into runs of texts of about ``limit`` characters, so that long texts don't add up."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
