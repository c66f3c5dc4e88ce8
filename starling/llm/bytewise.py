"""Whole texts as byte arrays: chunked Arrow access, word hashes and shingles.

The functions work on the UTF-8 bytes of many texts at once.  Memory stays
near ``CHUNK_BYTES`` times a small factor, or that of one text if it is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A-Z to a-z, everything else unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: ASCII white space, and everything in ASCII but letters and digits.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
NON_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with the bytes of ``column`` and the texts' bounds in them; null is empty."""
    if not batch.num_rows:
        return
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        yield batch.slice(first, last - first), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, text, start)`` of every word of lower-case ``data``; ``breaks`` marks the bytes between words."""
    gap = breaks[data]
    starts = ~gap
    starts[1:] &= gap[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    starts[edges] = ~gap[edges]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64), starts
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE, np.uint64))
    codes = BYTE_CODES[data] * powers[place]
    codes[gap] = 0
    return mix(np.add.reduceat(codes, starts)), np.searchsorted(bounds, starts, "right") - 1, starts


def shingles(words: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hash, text)`` of every run of ``n`` words; a text of fewer words is one run."""
    if not len(words):
        return words, text
    sums = np.zeros(len(words), np.uint64)
    whole = np.ones(len(words), bool)
    places = np.arange(1, n + 1, dtype=np.uint64) * _BASE
    for k in range(n):
        same = np.zeros(len(words), bool)
        same[: len(words) - k] = text[k:] == text[: len(words) - k]
        shifted = np.zeros(len(words), np.uint64)
        shifted[: len(words) - k] = words[k:]
        sums += np.where(same, mix(shifted + places[k : k + 1]), np.uint64(0))
        whole &= same
    first = np.r_[True, text[1:] != text[:-1]]
    keep = whole | first
    return mix(sums[keep]), text[keep]


def distinct_by_text(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(value, text)`` pairs, ordered by text and value."""
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], text[new]
