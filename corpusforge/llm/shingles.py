"""Hashes of words and word shingles, computed on Arrow buffers without Python strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds the arrays in use.
SLICE_BYTES = 1 << 20

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _factors(n: int, seed: int) -> np.ndarray:
    return mixed((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash every word, A to Z folded to lower case; a null text has no words.

    Yields ``first, hashes, bounds`` for consecutive slices of ``texts``: text
    ``first + i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        limits = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        inside = _IN_WORD[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = limits[:-1][limits[:-1] < len(part)]
        begins[heads] |= inside[heads]
        at = np.flatnonzero(begins)
        letters = _FOLDED[part[inside]].astype(np.uint64) + np.uint64(1)
        starts = np.cumsum(inside)[at] - 1 if len(at) else at
        lengths = np.diff(np.append(starts, len(letters)))
        if len(at):
            place = np.arange(len(letters)) - np.repeat(starts, lengths)
            factors = _factors(int(lengths.max()), 1)
            hashes = mixed(np.add.reduceat(letters * factors[place], starts) + lengths.astype(np.uint64))
        else:
            hashes = np.empty(0, np.uint64)
        yield first, hashes, np.searchsorted(at, limits)
        first = last


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, by its first one, from the hashes of the words."""
    n = max(0, len(hashes) - width + 1)
    joined = np.zeros(n, np.uint64)
    for i, factor in enumerate(_factors(width, 2)):
        joined += hashes[i : i + n] * factor
    return mixed(joined)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    factors = _factors(width, 2)
    for _, hashes, bounds in word_hashes(texts):
        n = len(hashes) - width + 1
        joined = np.zeros(max(n, 0), np.uint64)
        for i in range(width if n > 0 else 0):
            joined += hashes[i : i + n] * factors[i]
        joined = mixed(joined)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - begin >= width:
                yield np.unique(joined[begin : end - width + 1])
            elif end > begin:
                short = (hashes[begin:end] * factors[: end - begin]).sum(dtype=np.uint64)
                yield mixed(np.array([short + np.uint64(end - begin)]))
            else:
                yield np.empty(0, np.uint64)
