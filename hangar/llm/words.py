"""Words of Arrow text columns as 64-bit hashes, computed for whole batches at once.

A word is a run of bytes other than the six ASCII white-space characters
(space and 0x09 to 0x0D). Working on the UTF-8 buffer avoids a Python object
per word: a polynomial prefix hash over the bytes gives each word's hash as a
difference of two prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U = np.uint64
SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: spreads every input bit over the 64 output bits."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U) * U(0x9E3779B97F4A7C15))
BASE = 0xD6E8FEB86659FD93
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, U), np.ones(1, U)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, min(2 * n, SLICE_BYTES))
        for i, base in enumerate((BASE, BASE_INVERSE)):
            table = np.full(size, base, U)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


@dataclass
class Words:
    """Words of consecutive texts: text i has the words bounds[i]:bounds[i+1]; starts and ends are places in data."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's bounds; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array | pa.ChunkedArray, fold_case: bool) -> Iterator[tuple[int, Words]]:
    """Slices of about a megabyte of whole texts: (index of the first text, its words)."""
    for first, data, bounds in text_slices(texts):
        yield first, _words(data, bounds, fold_case)


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of about a megabyte of whole texts: (index of the first text, their bytes, each text's bounds)."""
    data, bounds = text_bytes(texts)
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def _words(data: np.ndarray, text_bounds: np.ndarray, fold_case: bool) -> Words:
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, U), np.zeros(len(text_bounds), np.int64), none, none, data, text_bounds)
    ink = ~SPACE[data]
    begins, stops = ink.copy(), ink.copy()
    begins[1:] &= ~ink[:-1]
    stops[:-1] &= ~ink[1:]
    cuts = text_bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = ink[cuts]
    stops[cuts - 1] = ink[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = hash_parts(FOLD[data] if fold_case else data, starts, ends)
    return Words(hashes, np.searchsorted(starts, text_bounds), starts, ends, data, text_bounds)


def hash_parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each non-empty part data[start:end]."""
    power, inverse = _power_tables(len(data))
    prefix = np.zeros(len(data) + 1, U)
    np.cumsum(BYTE_VALUES[data] * power[:len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(U))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` words; a shorter, non-empty text is one run."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    out = hashes[:len(hashes) - width + 1].copy()
    for k in range(1, width):
        out = out * U(0x9E3779B97F4A7C15) + hashes[k:len(hashes) - width + 1 + k]
    return mix(out + U(width))
