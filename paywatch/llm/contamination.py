"""Search for benchmark passages in documents through a positional inverted index.

The index is distributed: each of its rows, a segment, lists the postings of a few hundred documents.
Every segment is searched for all passages. Word positions are intersected from the rarest word of a
passage on, after taking off each word's place in it, so a segment without one of the words costs
next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paywatch.llm.words import ALPHANUMERIC, LOWER, span_hashes, text_chunks, word_spans
from paywatch.session import checkpoint_root, ship_package

WINDOW = 10
REACH = 10
BLOCK_WORDS = 1 << 20

SEGMENT = ("doc_ids array<bigint>, firsts binary, terms binary, ends binary, positions binary, "
           "hit binary, found binary, near binary")
PER_DOCUMENT = ("doc_id bigint, n_words bigint, n_hit bigint, item_ids array<bigint>, "
                "near_item_ids array<bigint>")


def _hashed(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC)
        yield first, span_hashes(data, starts, ends), firsts


def index_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positional index of all words; one row per segment of about a megabyte of text.

    Words are runs of ASCII letters (in lower case), digits and any characters beyond ASCII.
    `terms` are the segment's distinct words, hashed and sorted, and `ends` say where each one's
    `positions` end. `firsts` are the first word positions of the documents. `hit`, `found` and
    `near` take the results of searches.
    """
    for batch in batches:
        for first, words, firsts in _hashed(batch["text"]):
            order = np.argsort(words, kind="stable")
            ordered = words[order]
            last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)[:len(ordered)])
            ids = batch["doc_id"].slice(first, len(firsts) - 1)
            parts = {"firsts": firsts.astype(np.int64), "terms": ordered[last], "ends": (last + 1).astype(np.int64),
                     "positions": order.astype(np.int32), "hit": np.zeros(len(words), bool),
                     "found": order[:0], "near": order[:0]}
            yield pa.record_batch(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 *(pa.array([x.tobytes()], pa.binary()) for x in parts.values())], names=["doc_ids", *parts])


class Passages:
    """A block of benchmark items as distinct windows of consecutive words."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], window: int):
        rows, owners = [], []
        for item, words in items:
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if length else 0):
                row = np.zeros(window + 1, np.uint64)
                row[0], row[1:length + 1] = length, words[start:start + length]
                rows.append(row)
                owners.append(-1 if item is None else item)
        table = np.array(rows, np.uint64).reshape(len(rows), window + 1)
        table, which = np.unique(table, axis=0, return_inverse=True)
        self.lengths = table[:, 0].astype(np.int64)
        used = np.arange(window) < self.lengths[:, None]
        self.terms, places = np.unique(table[:, 1:][used], return_inverse=True)
        self.words = np.full(used.shape, -1)
        self.words[used] = places
        order = np.argsort(which.ravel(), kind="stable")
        self.items = np.array(owners, np.int64)[order]
        self.item_ends = np.cumsum(np.bincount(which.ravel(), minlength=len(table)))


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and places of `counts` consecutive places from each of `starts`."""
    rows = np.repeat(np.arange(len(starts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[rows]


def search_segment(passages: Passages, firsts: np.ndarray, terms: np.ndarray, ends: np.ndarray,
                   positions: np.ndarray, reach: int) -> tuple[np.ndarray, ...]:
    """Exact matches as (window, first position), and windows near each other's words the same way."""
    n = len(positions) + 1
    slots = np.minimum(np.searchsorted(terms, passages.terms), max(len(terms) - 1, 0))
    none = (np.zeros(0, np.int64),) * 4
    if not len(terms) or not len(passages.words):
        return none
    begins = np.append(0, ends[:-1])
    held = terms[slots] == passages.terms
    counts = np.where(held, ends[slots] - begins[slots], 0)
    frequency = np.where(passages.words >= 0, counts[passages.words], n)
    windows = np.flatnonzero(frequency.min(axis=1) > 0)
    rare = np.argsort(frequency[windows], axis=1, kind="stable")
    keys = np.repeat(np.arange(len(terms)), ends - begins) * n + positions
    anchor = slots[passages.words[windows, rare[:, 0]]]
    row, at = _spread(begins[anchor], ends[anchor] - begins[anchor])
    at = positions[at].astype(np.int64)
    document = np.searchsorted(firsts, at, "right")
    low, high = firsts[document - 1], firsts[document]

    start = at - rare[row, 0]
    fits = (start >= low) & (start + passages.lengths[windows[row]] <= high)
    exact = (row[fits], start[fits])
    wide = passages.lengths[windows[row]] == passages.words.shape[1]
    close = (row[wide], at[wide], np.maximum(low, at - reach)[wide], np.minimum(high, at + reach + 1)[wide])
    for k in range(1, passages.words.shape[1]):
        r, s = exact
        place = rare[r, k]
        word = passages.words[windows[r], place]
        wanted = slots[word] * n + s + place
        found = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
        exact = tuple(x[found | (word < 0)] for x in exact)
        r, _, low, high = close
        base = slots[passages.words[windows[r], rare[r, k]]] * n
        close = tuple(x[np.searchsorted(keys, base + low) < np.searchsorted(keys, base + high)] for x in close)
    return windows[exact[0]], exact[1], windows[close[0]], close[1]


def search_index(passages: Passages, reach: int = REACH):
    """A step that marks in the index what occurs of a block of benchmark items."""
    def items(windows: np.ndarray, at: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        begins = np.append(0, passages.item_ends[:-1])
        row, item = _spread(begins[windows], (passages.item_ends - begins)[windows])
        document = np.searchsorted(firsts, at, "right") - 1
        return np.unique(np.stack([document[row], passages.items[item]], axis=1), axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"firsts": np.int64, "terms": np.uint64, "ends": np.int64, "positions": np.int32}
        for batch in batches:
            hits, found, near = [], [], []
            for i in range(len(batch)):
                segment = {k: np.frombuffer(batch[k][i].as_py(), v) for k, v in kinds.items()}
                exact, at, close, there = search_segment(passages, **segment, reach=reach)
                firsts = segment["firsts"]
                cover = np.zeros(len(segment["positions"]) + 1, np.int64)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + passages.lengths[exact], -1)
                hit = np.frombuffer(batch["hit"][i].as_py(), bool) | (np.cumsum(cover[:-1]) > 0)
                hits.append(hit.tobytes())
                found.append(batch["found"][i].as_py() + items(exact, at, firsts).tobytes())
                near.append(batch["near"][i].as_py() + items(close, there, firsts).tobytes())
            for name, column in (("hit", hits), ("found", found), ("near", near)):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(column, pa.binary()))
            yield batch

    return run


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def lists(pairs: bytes, n: int) -> pa.Array:
        pairs = np.unique(np.frombuffer(pairs, np.int64).reshape(-1, 2), axis=0)
        pairs = pairs[pairs[:, 1] >= 0]
        offsets = np.searchsorted(pairs[:, 0], np.arange(n + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(pairs[:, 1])))

    for batch in batches:
        for i in range(len(batch)):
            firsts = np.frombuffer(batch["firsts"][i].as_py(), np.int64)
            hits = np.append(0, np.cumsum(np.frombuffer(batch["hit"][i].as_py(), bool)))[firsts]
            n = len(firsts) - 1
            yield pa.record_batch(
                [batch["doc_ids"][i].values, pa.array(np.diff(firsts)), pa.array(np.diff(hits)),
                 lists(batch["found"][i].as_py(), n), lists(batch["near"][i].as_py(), n)],
                names=["doc_id", "n_words", "n_hit", "item_ids", "near_item_ids"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, firsts in _hashed(batch["text"]):
            yield pa.record_batch(
                [batch["item_id"].slice(first, len(firsts) - 1),
                 pa.array([words[a:b].tobytes() for a, b in zip(firsts, firsts[1:])], pa.binary())],
                names=["item_id", "words"])


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Passages]:
    """The benchmark, which may have any size, in blocks of a million words."""
    words = benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        _item_words, "item_id bigint, words binary")
    block, size = [], 0
    for row in words.toLocalIterator():
        if size and size + len(row.words) // 8 > BLOCK_WORDS:
            yield Passages(block, window)
            block, size = [], 0
        block.append((row.item_id, np.frombuffer(row.words, np.uint64)))
        size += len(row.words) // 8
    yield Passages(block, window)


def _in_turn(*steps):
    """Several steps as one, since Spark starts a Python worker for each step of a task and keeps it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(batches)
        return batches

    return run


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                       window: int = WINDOW, reach: int = REACH) -> DataFrame:
    """Finds benchmark passages in documents; one row per input row.

    Returns doc_id, n_words, n_hit (words inside a run of `window` words that an item holds too),
    item_ids (the items of these runs) and near_item_ids: items of which all words of a run stand
    within `reach` words of its rarest one, in any order. An item shorter than the window must occur
    whole. Null and empty texts have no words. Items without an item_id mark words but are not
    listed; equal ids count as one item. The index is searched for one block of the benchmark after
    the other, and stored in between.
    """
    checkpoint_root(spark)
    ship_package(spark)
    rows, steps = docs.select(F.col("doc_id").cast("long"), "text"), [index_documents]
    for number, passages in enumerate(_blocks(benchmark, window)):
        if number:
            rows, steps = rows.mapInArrow(_in_turn(*steps), SEGMENT).checkpoint(), []
        steps.append(search_index(passages, reach))
    return rows.mapInArrow(_in_turn(*steps, _summarise), PER_DOCUMENT)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark."""
    found = find_contamination(spark, spark.read.parquet(f"{source_dir}/documents.parquet"),
                               spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    items = F.concat_ws(",", F.sort_array(F.transform("item_ids", lambda x: x.cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_item_ids").cast("long").alias("n_near_items"))
