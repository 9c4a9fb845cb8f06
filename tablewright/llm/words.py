"""Words of whole Arrow batches of text, found and hashed with NumPy.

A word is a run of bytes that are not ASCII white space (space and 0x09 to
0x0D), so words never depend on locale or Unicode tables. Texts are handled in
chunks of a few megabytes; a single longer text forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_EMPTY, _NEWLINE = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
_BASE = 0x9E3779B97F4A7C15
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Word spans in ``data``; document ``i`` holds words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def chunks(batch: pa.RecordBatch, fold_case: bool = False, size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into ``(rows, bytes, offsets)`` of about ``size`` bytes; a null text is empty.

    A newline is appended to every text, so the last word of one document never
    touches the first word of the next. With ``fold_case`` the bytes are those of
    the text in lower case, accented letters included.
    """
    if not batch.num_rows:
        return
    text = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
    text = pc.utf8_lower(text) if fold_case else text
    sizes = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(text):
        done = sizes[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(sizes, done + size, "right")))
        part = pc.binary_join_element_wise(text.slice(row, stop - row), _EMPTY, _NEWLINE)
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        yield batch.slice(row, stop - row), data, offsets - offsets[0]
        row = stop


def lower(data: np.ndarray) -> np.ndarray:
    """ASCII letters A-Z in lower case, all other bytes unchanged."""
    return _LOWER[data]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    gap = np.ones(len(data) + 1, bool)
    gap[1:] = _SPACE[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every word's bytes, eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(words.data) + 1, np.uint64, buffer=padded, strides=(1,))
    left = words.ends - words.starts
    h = mix(left.astype(np.uint64) + np.uint64(seed * _BASE % 2**64))
    h = mix(h ^ (lanes[words.starts] & _MASKS[np.minimum(left, 8)]))
    more, at = np.flatnonzero(left > 8), 8
    while len(more):
        lane = lanes[words.starts[more] + at] & _MASKS[np.minimum(left[more] - at, 8)]
        h[more] = mix(h[more] * np.uint64(3) ^ lane)
        at += 8
        more = more[left[more] > at]
    return h


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each word among the distinct ones, their hashes, and where each is first seen."""
    codes, hashes = pd.factorize(hash_words(words))
    seen = np.zeros(len(hashes), np.int64)
    seen[codes[::-1]] = np.arange(len(codes))[::-1]
    return codes, hashes, seen


def word_texts(words: Words, chosen: np.ndarray) -> pa.Array:
    """The chosen words as strings."""
    size = words.ends[chosen] - words.starts[chosen]
    offsets = np.append(0, np.cumsum(size))
    data = words.data[np.arange(offsets[-1]) + np.repeat(words.starts[chosen] - offsets[:-1], size)]
    return pa.Array.from_buffers(pa.large_string(), len(chosen), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def power_table(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size - 1``, modulo 2**64."""
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def window_hashes(hashes: np.ndarray, first: np.ndarray, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` items within a document, and where each starts.

    ``first`` bounds the documents. Every window costs the same few operations,
    whatever its length, because the sums are differences of running sums.
    """
    base = (_BASE + 2 * seed) | 1
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power_table(base, len(hashes)), out=sums[1:])
    valid = np.zeros(len(hashes) + 1, np.int32)
    long = np.diff(first) >= length
    np.add.at(valid, first[:-1][long], 1)
    np.add.at(valid, first[1:][long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(valid[:-1]))
    inverse = power_table(pow(base, -1, 2**64), len(hashes))
    return mix((sums[starts + length] - sums[starts]) * inverse[starts]), starts
