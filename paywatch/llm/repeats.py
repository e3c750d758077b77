"""Distributed search for passages that occur earlier in the corpus.

A passage is a run of `length` symbols (words or bytes) of one document. Comparing all passages would
move many times the corpus, so they meet in two steps:

1. Every passage is filed under its rarest-looking short run, the one with the least hash. Passages
   that follow each other mostly share it, and together they form a stretch. Equal passages choose
   equal runs, so only stretches whose run occurs elsewhere can hold repeats.
2. Stretches with the same run meet in one group. Each distinct stretch is sent once, whatever the
   number of its copies, and a suffix structure over the group's text finds the equal passages.

Documents stay in blocks of bounded size. A block names each distinct stretch once, so text that
fills a third of the corpus reaches a group once for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paywatch.llm.words import mix
from paywatch.session import ship_package

BLOCK_BYTES = 8 << 20
BASE = 0xD6E8FEB86659FD93
LAST_ID = np.iinfo(np.int64).max

NAMED = "bucket bigint, block bigint, runs binary, stretches binary, several binary"
WANTED = "block bigint, stretches binary, sender binary"
SENT = ("bucket bigint, block bigint, stretches binary, docs binary, starts binary, several binary, "
        "senders binary, sizes binary, text binary")
EARLIER = "block bigint, stretches binary, offsets binary, counts binary, docs binary, starts binary"

KINDS = {"runs": np.uint32, "stretches": np.uint64, "several": bool, "sender": bool, "docs": np.int64,
         "starts": np.int64, "senders": np.int64, "sizes": np.int64, "offsets": np.int64, "counts": np.int64}


@dataclass(frozen=True)
class Passages:
    """What counts as a passage, and how equal ones are found.

    `read` yields, for runs of documents of a text column, the first row, the symbols, the symbols'
    hashes, the first symbol of each document and whatever `finish` needs. `classes` numbers passages
    so that equal ones get equal numbers: it takes symbols, first positions and the length.
    """

    length: int
    short: int
    read: Callable[[pa.Array], Iterator[tuple]]
    classes: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    same_document: bool


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _range_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes ranges of the values in constant time each."""
    bits = max(len(values).bit_length(), 16)
    up, down = _powers(BASE, bits), _powers(pow(BASE, -1, 1 << 64), bits)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * down[start])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers, each as often as its count, and numbers from 0 on within each row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def stretches(values: np.ndarray, firsts: np.ndarray, length: int, short: int) -> dict[str, np.ndarray]:
    """Groups all passages by their least short run; `start` and `count` are those of the passages."""
    documents = np.flatnonzero(np.diff(firsts) >= length)
    none = np.zeros(0, np.int64)
    if not len(documents):
        return {"start": none, "count": none, "document": none, "run": none.astype(np.uint64),
                "name": none.astype(np.uint64)}
    hashed = _range_hashes(values)
    at = np.arange(len(values) - short + 1)
    low = np.uint64((1 << len(values).bit_length()) - 1)
    least = (hashed(at, at + short) & ~low) | at.astype(np.uint64)
    width, want = 1, length - short + 1
    while 2 * width <= want:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < want:
        least = np.minimum(least[:width - want], least[want - width:])
    begins, ends = firsts[documents], firsts[documents + 1] - length + 1
    start = np.unique(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, begins, ends]))
    count = np.diff(np.append(start, len(least)))
    document = np.searchsorted(begins, start, "right") - 1
    inside = (document >= 0) & (start < ends[document])
    start, count, document = start[inside], count[inside], document[inside]
    anchor = (least[start] & low).astype(np.int64)
    run = hashed(anchor, anchor + short)
    name = mix(hashed(start, start + count + length - 1) ^ mix(count.astype(np.uint64)) + run)
    return {"start": start, "count": count, "document": documents[document], "run": run, "name": name}


def _pack(rows: list[dict]) -> pa.Table:
    return pa.table({k: pa.array([r[k].tobytes() if isinstance(r[k], np.ndarray) else r[k] for r in rows],
                                 pa.int64() if k in ("block", "bucket") else pa.binary()) for k in rows[0]})


def _column(table: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in table[name]), KINDS[name])


def _split(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the places where it stands."""
    order = np.argsort(keys, kind="stable")
    ends = np.flatnonzero(np.append(np.diff(keys[order]) != 0, True)[:len(keys)]) + 1
    return ((int(keys[part[0]]), part) for part in np.split(order, ends[:-1]) if len(part))


def _located(table: pa.Table, passages: Passages) -> Iterator[tuple]:
    """The stretches of a block in the order of `_ordered`, with ids and places in the documents."""
    ids = table["doc_id"].fill_null(LAST_ID).to_numpy()
    text = pa.concat_arrays(table["text"].cast(pa.large_string()).chunks)
    for first, symbols, values, firsts, rest in passages.read(text):
        found = stretches(values, firsts, passages.length, passages.short)
        found["id"] = ids[first + found["document"]]
        found["place"] = found["start"] - firsts[found["document"]]
        yield first, symbols, firsts, found, rest


def _ordered(table: pa.Table) -> pa.Table:
    return table.take(pa.array(np.argsort(table["doc_id"].fill_null(LAST_ID).to_numpy(), kind="stable")))


def _earliest(name: np.ndarray, ids: np.ndarray, same_document: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct name its first row, and whether it has others; rows are in corpus order."""
    if not len(name):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    order = np.argsort(name)
    begin = np.flatnonzero(np.append(True, name[order][1:] != name[order][:-1]))
    first, last = np.minimum.reduceat(order, begin), np.maximum.reduceat(order, begin)
    return first, last > first if same_document else ids[last] != ids[first]


def _names(passages: Passages, buckets: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        parts = [f for _, _, _, f, _ in _located(_ordered(table), passages)]
        found = {k: np.concatenate([p[k] for p in parts]) for k in ("run", "name", "id")} if parts else None
        if not parts or not len(found["run"]):
            return pa.table({f: pa.array([], pa.int64() if f in ("bucket", "block") else pa.binary())
                             for f in ("bucket", "block", "runs", "stretches", "several")})
        first, several = _earliest(found["name"], found["id"], passages.same_document)
        run, name = found["run"][first], found["name"][first]
        bucket = (run >> np.uint64(32)) % np.uint64(buckets)
        return _pack([{"bucket": b, "block": key[0].as_py(), "runs": run[at].astype(np.uint32),
                       "stretches": name[at], "several": several[at]} for b, at in _split(bucket.astype(np.int64))])

    return run


def _wanted(key: tuple, table: pa.Table) -> pa.Table:
    runs, names, several = (_column(table, c) for c in ("runs", "stretches", "several"))
    block = np.repeat(table["block"].to_numpy(), [len(x.as_py()) // 8 for x in table["stretches"]])
    order = np.lexsort((names, runs))
    runs, names, several, block = runs[order], names[order], several[order], block[order]
    new = np.append(True, runs[1:] != runs[:-1])
    group = np.cumsum(new) - 1
    again = (np.bincount(group) > 1) | (np.bincount(group, several) > 0)
    sender = new | np.append(True, names[1:] != names[:-1])
    keep = again[group]
    names, sender, block = names[keep], sender[keep], block[keep]
    rows = [{"block": b, "stretches": names[at], "sender": sender[at]} for b, at in _split(block)]
    return _pack(rows) if rows else pa.table({"block": pa.array([], pa.int64()), "stretches": pa.array([], pa.binary()),
                                              "sender": pa.array([], pa.binary())})


def _send(passages: Passages, buckets: int):
    def run(key: tuple, table: pa.Table, wanted: pa.Table) -> pa.Table:
        names, sender = _column(wanted, "stretches"), _column(wanted, "sender")
        order = np.argsort(names)
        names, sender = names[order], sender[order]
        parts, texts = [], []
        for _, symbols, _, found, _ in _located(_ordered(table), passages) if len(names) else ():
            at = np.minimum(np.searchsorted(names, found["name"]), len(names) - 1)
            keep = np.flatnonzero(names[at] == found["name"])
            found = {k: v[keep] for k, v in found.items()} | {"sender": sender[at[keep]]}
            found["text"] = np.full(len(keep), -1)
            _, one = np.unique(found["name"], return_index=True)
            for i in one[found["sender"][one]]:
                found["text"][i] = len(texts)
                texts.append(symbols[found["start"][i]:found["start"][i] + found["count"][i] + passages.length - 1])
            parts.append(found)
        if not parts:
            return pa.table({f: pa.array([], pa.int64() if f in ("bucket", "block") else pa.binary())
                             for f in ("bucket", "block", "stretches", "docs", "starts", "several", "senders",
                                       "sizes", "text")})
        found = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
        first, several = _earliest(found["name"], found["id"], passages.same_document)
        held = found["text"] >= 0
        text_of = dict(zip(found["name"][held].tolist(), found["text"][held].tolist()))
        bucket = ((found["run"][first] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        rows = []
        for b, at in _split(bucket):
            mine = first[at]
            senders = np.flatnonzero(found["sender"][mine])
            own = [texts[text_of[n]] for n in found["name"][mine[senders]].tolist()]
            rows.append({"bucket": b, "block": key[0].as_py(), "stretches": found["name"][mine],
                         "docs": found["id"][mine], "starts": found["place"][mine], "several": several[at],
                         "senders": senders, "sizes": np.array([len(x) for x in own], np.int64),
                         "text": np.concatenate(own) if own else b""})
        return _pack(rows)

    return run


def _compare(passages: Passages, kind: type):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        names, docs, starts, several = (_column(table, c) for c in ("stretches", "docs", "starts", "several"))
        lengths = np.array([len(x.as_py()) // 8 for x in table["stretches"]])
        block = np.repeat(table["block"].to_numpy(), lengths)
        sizes, text = _column(table, "sizes"), np.frombuffer(b"".join(x.as_py() for x in table["text"]), kind)
        begins = np.cumsum(lengths) - lengths
        senders = np.concatenate([np.frombuffer(x.as_py(), np.int64) + b for x, b in zip(table["senders"], begins)])

        order = np.lexsort((starts, docs))
        first = order[_earliest(names[order], docs[order], True)[0]]
        distinct = names[first]
        sent = np.argsort(names[senders])
        owner, offset = spread(sizes[sent] - passages.length + 1)
        same = passages.classes(text, (np.cumsum(sizes) - sizes)[sent][owner] + offset, passages.length)
        doc, start = docs[first][owner], starts[first][owner] + offset
        order = np.lexsort((start, doc, same))
        head = np.maximum.accumulate(np.where(np.append(True, np.diff(same[order]) != 0), np.arange(len(order)), 0))
        earliest = np.empty(len(order), np.int64)
        earliest[order] = order[head]
        doc, start = doc[earliest], start[earliest]

        new = np.append(True, (np.diff(owner) != 0) | (np.diff(doc) != 0) | (np.diff(start - offset) != 0))
        begin = np.flatnonzero(new)
        count = np.diff(np.append(begin, len(owner)))
        owner, offset, doc, start = owner[begin], offset[begin], doc[begin], start[begin]
        low = np.searchsorted(owner, np.arange(len(distinct) + 1))
        which = np.searchsorted(distinct, names)
        row, place = spread(np.diff(low)[which])
        at = low[which[row]] + place
        elsewhere = (doc[at] != docs[row]) | (start[at] != starts[row] + offset[at])
        row, at = (x[elsewhere | several[row]] for x in (row, at))
        out = [{"block": b, "stretches": names[row[i]], "offsets": offset[at[i]], "counts": count[at[i]],
                "docs": doc[at[i]], "starts": start[at[i]]} for b, i in _split(block[row])]
        return _pack(out) if out else pa.table({f: pa.array([], pa.int64() if f == "block" else pa.binary())
                                                for f in ("block", "stretches", "offsets", "counts", "docs", "starts")})

    return run


def _finish(passages: Passages, finish: Callable):
    def run(key: tuple, table: pa.Table, earlier: pa.Table) -> pa.Table:
        names, offsets, counts, docs, starts = (
            _column(earlier, c) for c in ("stretches", "offsets", "counts", "docs", "starts"))
        order = np.argsort(names, kind="stable")
        names = names[order]
        out = []
        for first, symbols, firsts, found, rest in _located(table, passages):
            low = np.searchsorted(names, found["name"])
            row, place = spread(np.searchsorted(names, found["name"], "right") - low)
            at = order[low[row] + place]
            own = found["id"][row]
            gone = docs[at] < own
            if passages.same_document:
                gone |= (docs[at] == own) & (starts[at] < found["place"][row] + offsets[at])
            begin = (found["start"][row] + offsets[at])[gone]
            cover = np.zeros(firsts[-1] + 1, np.int64)
            np.add.at(cover, begin, 1)
            np.add.at(cover, begin + counts[at][gone] + passages.length - 1, -1)
            ids = table["doc_id"].slice(first, len(firsts) - 1).combine_chunks()
            out.append(finish(ids, symbols, firsts, np.cumsum(cover[:-1]) > 0, rest))
        return pa.concat_tables(out)

    return run


def remove_repeats(docs: DataFrame, passages: Passages, kind: type, finish: Callable, schema: str,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Applies `finish` to all documents and the symbols that an earlier equal passage covers.

    `finish` takes the documents' ids, the symbols, the first symbol of each document, a flag for each
    symbol and what `read` gave last; it returns a table of `schema` with a row for each document.
    Earlier means in a document with a smaller id or, if `same_document` is set, nearer to the start of
    the same one. Rows with equal ids count as one document, those without an id come last.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    by_block = lambda rows: rows.groupBy("block")
    named = by_block(texts).applyInArrow(_names(passages, blocks), NAMED)
    wanted = named.groupBy("bucket").applyInArrow(_wanted, WANTED)
    sent = by_block(texts).cogroup(by_block(wanted)).applyInArrow(_send(passages, blocks), SENT)
    earlier = sent.groupBy("bucket").applyInArrow(_compare(passages, kind), EARLIER)
    return by_block(texts).cogroup(by_block(earlier)).applyInArrow(_finish(passages, finish), schema)
