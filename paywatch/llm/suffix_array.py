"""Removal of repeated byte strings, found by suffix arrays with two-stage sorting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paywatch.llm.repeats import Passages, remove_repeats
from paywatch.llm.words import PADDING, mix, text_chunks

LENGTH = 100
SHORT = 32
CHUNK = 1 << 18

VALUES = mix(np.arange(1, 257, dtype=np.uint64))

SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def _lanes(text: np.ndarray, beyond: int) -> np.ndarray:
    """Eight bytes from each position on as one number that sorts like them."""
    padded = np.zeros(len(text) + beyond + 8, np.uint8)
    padded[:len(text)] = text
    return np.ndarray(len(text) + beyond, ">u8", padded, strides=(1,))


def _sort_directly(lanes: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sorts suffixes by their first `depth` bytes, some bytes at a time, going on with ties only."""
    out = suffixes.copy()
    slots, group, at = np.arange(len(out)), np.zeros(len(out), np.uint64), 0
    while at < depth and len(slots):
        taken = 8 - (int(group[-1]).bit_length() + 7) // 8
        part = out[slots]
        key = lanes[part + at].astype(np.uint64)
        if taken < 8:
            key = (key >> np.uint64(64 - 8 * taken)) | (group << np.uint64(8 * taken))
        order = np.argsort(key)
        out[slots] = part[order]
        key = key[order]
        new = np.append(True, key[1:] != key[:-1])
        tied = ~(new & np.append(new[1:], True))
        group = (np.cumsum(new[tied]) - 1).astype(np.uint64)
        slots, at = slots[tied], at + taken
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of a byte text, sorted by at least their first `depth` bytes.

    Only suffixes smaller than the one that starts a byte later are sorted directly. The others
    follow from a scan over the buckets of first bytes: whenever a suffix is met, the one before it
    comes next in its own bucket if it is larger than the one met.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    step = np.append(text[1:].astype(np.int16) - text[:-1], -1)
    decided = np.where(step != 0, np.arange(n), n - 1)
    smaller = step[np.minimum.accumulate(decided[::-1])[::-1]] > 0
    direct = _sort_directly(_lanes(text, depth), np.flatnonzero(smaller), depth)
    ends = np.append(0, np.cumsum(np.bincount(text[direct], minlength=256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        met = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        bucket = []
        while len(met):
            bucket.append(met)
            before = met[met > 0] - 1
            met = before[(text[before] == byte) & ~smaller[before]]
        bucket.append(direct[ends[byte]:ends[byte + 1]])
        bucket = np.concatenate(bucket)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & ~smaller[before]]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        for part in np.split(before, np.flatnonzero(np.diff(text[before].astype(np.int16))) + 1):
            if len(part):
                induced[text[part[0]]].append(part)
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the next one, up to `depth`."""
    lanes = _lanes(text, depth)
    out = np.zeros(max(len(suffixes) - 1, 0), np.int64)
    rows = np.arange(len(out))
    for at in range(0, depth, 8):
        differ = lanes[suffixes[rows] + at].astype(np.uint64) ^ lanes[suffixes[rows + 1] + at].astype(np.uint64)
        bits = np.where(differ > 0, np.frexp(differ.astype(np.float64))[1], 0)
        out[rows] += np.minimum((64 - np.minimum(bits, 64)) // 8, depth - at)
        rows = rows[differ == 0]
    return np.minimum(out, depth)


def equal_strings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Numbers the given places so that those with the same next `length` bytes share a number."""
    place = np.full(len(text), -1)
    place[starts] = np.arange(len(starts))
    ordered = suffix_array(text, length)
    ordered = ordered[place[ordered] >= 0]
    number = np.empty(len(starts), np.int64)
    number[place[ordered]] = np.append(0, np.cumsum(common_prefixes(text, ordered, length) < length))[:len(ordered)]
    return number


def _read(column: pa.Array) -> Iterator[tuple]:
    for first, data, offsets in text_chunks(column, CHUNK):
        data = data[:len(data) - PADDING]
        yield first, data, VALUES[data], offsets, None


def _finish(ids: pa.Array, data: np.ndarray, offsets: np.ndarray, removed: np.ndarray, rest: None) -> pa.Table:
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = removed[edges]
    total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    return pa.table({"doc_id": ids, "n_bytes": np.diff(offsets), "n_removed": total(removed), "n_spans": total(begins),
                     "kept": pa.array([data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])],
                                      pa.binary())})


BYTES = Passages(LENGTH, SHORT, _read, equal_strings, same_document=True)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Removes every byte inside 100 bytes that also start earlier in the corpus.

    Earlier is in a document with a smaller id, or nearer to the start of the same one; the strings may
    overlap. One row per input row: doc_id, n_bytes, n_removed, n_spans (removed runs) and `kept`, the
    remaining bytes. These may cut a character in two. Repeats are judged on the input. Null and empty
    texts have no bytes; texts shorter than 100 bytes stay whole.
    """
    return remove_repeats(docs, BYTES, np.uint8, _finish, SCHEMA)


def deduplicated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated byte strings removed from every document, with a digest of what is left."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeated_strings(docs).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
