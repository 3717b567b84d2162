"""Hashed word shingles of whole texts, a batch at a time."""

from __future__ import annotations

import numpy as np

from sitelens.llm.fingerprints import powers

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
#: A-Z to a-z, other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_ODD = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and where each text's begin.

    ``data`` holds UTF-8 bytes and ``at`` the offsets of the texts in it.  Words
    are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = at[(at > 0) & (at < len(data))]
    starts[borders] = inside[borders + 1]
    ends[borders - 1] = inside[borders]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    value = ((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64)) * _ODD
    return value ^ (value >> np.uint64(29)), np.searchsorted(starts, at)


def shingle_sets(data: np.ndarray, at: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of the runs of ``words`` words in each text.

    A text with fewer words has one shingle of all its words; one without words
    has none.
    """
    hashed, begin = word_hashes(data, at)
    runs = np.zeros(max(0, len(hashed) - words + 1), np.uint64)
    for k in range(words):
        runs = (runs ^ (runs >> np.uint64(31))) * _ODD + hashed[k : len(hashed) - words + 1 + k]
    runs ^= runs >> np.uint64(32)
    sets = []
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(runs[a : b - words + 1]))
        elif b > a:
            value = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for h in hashed[a:b]:
                    value = (value ^ (value >> np.uint64(31))) * _ODD + h
            sets.append(np.array([value], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
