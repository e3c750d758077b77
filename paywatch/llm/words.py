"""Words of Arrow text columns as 64-bit hashes, computed for many documents at once.

The functions work on the UTF-8 buffer of a text column, so no Python string is made per word.
Text is taken in pieces of bounded size: memory depends on the longest document, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
PADDING = 8

BLANKS = (0x20, *range(0x09, 0x0E))


def byte_set(*members: int) -> np.ndarray:
    """A table of 256 flags that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_BLANK = ~byte_set(*BLANKS)
"""Bytes of words that white space separates."""

ALPHANUMERIC = byte_set(*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100))
"""Bytes of words made of digits, lower-case letters and all characters beyond ASCII."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, offsets) for runs of rows that hold about `limit` bytes.

    A document longer than the limit makes a run of its own. Null texts are empty. The bytes end
    in eight zeros that belong to no document.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        own = np.zeros(offsets[last] - offsets[first] + PADDING, np.uint8)
        own[:-PADDING] = data[offsets[first]:offsets[last]]
        yield first, own, offsets[first:last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over all bits; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start and end byte of each word, and the index of the first word of each document.

    A word is a longest run of bytes to which `member` gives the same mark, other than 0; it never
    crosses a document's end. The third array has one entry more than there are documents.
    """
    marks = member[data]
    marks[len(data) - PADDING:] = 0
    starts = marks != 0
    ends = starts.copy()
    change = marks[1:] != marks[:-1]
    starts[1:] &= change
    ends[:-1] &= change
    edges = offsets[(offsets > 0) & (offsets < len(data) - PADDING)]
    starts[edges] = marks[edges] != 0
    ends[edges - 1] = marks[edges - 1] != 0
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes."""
    lanes = np.ndarray(len(data) - PADDING + 1, "<u8", data, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    at, rows = starts, slice(None)
    while len(left):
        unused = np.uint64(8) * (np.uint64(8) - np.minimum(left, 8).astype(np.uint64))
        out[rows] = mix(out[rows] ^ ((lanes[at] << unused) >> unused))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of `length` consecutive words; shorter input gives none."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = mix(out + words[i:i + n])
    return out
