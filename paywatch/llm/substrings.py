"""Removal of repeated word sequences, found by prefix-partitioned suffix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paywatch.llm.repeats import Passages, remove_repeats
from paywatch.llm.words import NOT_BLANK, span_hashes, text_chunks, word_spans

WINDOW = 13
SHORT = 5
SUBTREE = 1 << 18

SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, kept string"


def _branches(words: np.ndarray, suffixes: np.ndarray, node: np.ndarray, depth: int) -> np.ndarray:
    """The nodes that the suffixes reach from theirs by one more word."""
    order = np.lexsort((words[suffixes + depth], node))
    word, above = words[suffixes[order] + depth], node[order]
    new = np.append(False, (word[1:] != word[:-1]) | (above[1:] != above[:-1]))[:len(order)]
    below = np.empty(len(order), np.int64)
    below[order] = np.cumsum(new)
    return below


def subtrees(words: np.ndarray, suffixes: np.ndarray, limit: int, longest: int) -> Iterator[tuple[np.ndarray, int]]:
    """Splits suffixes by prefixes just long enough for `limit`; yields places and prefix length."""
    waiting = [(np.arange(len(suffixes)), 0)]
    while waiting:
        places, depth = waiting.pop()
        if len(places) <= limit or depth == longest:
            yield places, depth
            continue
        node = _branches(words, suffixes[places], np.zeros(len(places), np.int64), depth)
        order = np.argsort(node, kind="stable")
        waiting += [(places[part], depth + 1) for part in np.split(order, np.cumsum(np.bincount(node))[:-1])]


def equal_sequences(words: np.ndarray, suffixes: np.ndarray, length: int, limit: int = SUBTREE) -> np.ndarray:
    """Numbers the suffixes so that those with the same first `length` words share a number.

    Each subtree grows from its prefix by a word at a time. A node with one suffix is a leaf and grows
    no further; inner nodes that reach `length` words are repeats.
    """
    number = -1 - np.arange(len(suffixes))
    total = 0
    for places, depth in subtrees(words, suffixes, limit, length):
        node = np.zeros(len(places), np.int64)
        while depth < length and len(places):
            node = _branches(words, suffixes[places], node, depth)
            inner = np.bincount(node)[node] > 1
            places, node, depth = places[inner], node[inner], depth + 1
        number[places] = node + total
        total += int(node.max(initial=-1)) + 1
    return number


def _read(column: pa.Array) -> Iterator[tuple]:
    for first, data, offsets in text_chunks(column):
        starts, ends, firsts = word_spans(data, offsets, NOT_BLANK)
        words = span_hashes(data, starts, ends)
        yield first, words, words, firsts, (data, offsets, starts, ends)


def _finish(ids: pa.Array, words: np.ndarray, firsts: np.ndarray, removed: np.ndarray, rest: tuple) -> pa.Table:
    data, offsets, starts, ends = rest
    cover = np.zeros(len(data) + 2, np.int8)
    cover[starts[~removed]] += 1
    np.add.at(cover, np.minimum(ends[~removed] + 1, offsets[np.searchsorted(offsets, ends[~removed])]), -1)
    kept = np.cumsum(cover[:-2], dtype=np.int8) > 0
    clean = np.where(NOT_BLANK[data], data, 0x20).astype(np.uint8)
    texts = [clean[a:b][kept[a:b]].tobytes().rstrip(b" ") for a, b in zip(offsets, offsets[1:])]
    gone = np.append(0, np.cumsum(removed))[firsts]
    return pa.table({"doc_id": ids, "n_words": np.diff(firsts), "n_removed": np.diff(gone),
                     "kept": pa.array(texts, pa.binary()).cast(pa.string())})


WORDS = Passages(WINDOW, SHORT, _read, equal_sequences, same_document=False)


def remove_repeated_sequences(docs: DataFrame) -> DataFrame:
    """Removes every word inside 13 words that a document with a smaller id holds too.

    One row per input row: doc_id, n_words, n_removed and `kept`, the remaining words joined by single
    spaces. Repeats are judged on the input, so a text removed here still counts for later documents.
    Null and empty texts have no words; texts shorter than 13 words stay whole. Rows with equal ids
    are one document and do not remove each other's words.
    """
    return remove_repeats(docs, WORDS, np.uint64, _finish, SCHEMA)


def deduplicated_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated word sequences removed from every document, with a digest of what is left."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeated_sequences(docs).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256")
