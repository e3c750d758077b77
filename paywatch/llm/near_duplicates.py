"""Classes of near-duplicate documents by ProbMinHash over weighted word shingles.

Similarity is the probability Jaccard index: the chance that two documents, each drawing shingles in
proportion to their counts, agree on the one that a common random order puts first. ProbMinHash
signatures find candidates, whose similarity is then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paywatch.llm.words import NOT_BLANK, mix, span_hashes, text_chunks, window_hashes, word_spans
from paywatch.session import checkpoint_root, ship_package

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 36
ROWS = 7
PART = 500
SLICE = 1 << 15
DRAWS = 1 << 19

STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct shingles of runs of texts, how often each occurs, and where each text's begin.

    A text of fewer than five words, but not none, is one shingle.
    """
    for _, data, offsets in text_chunks(column):
        starts, ends, firsts = word_spans(data, offsets, NOT_BLANK)
        words = span_hashes(data, starts, ends)
        sizes = np.diff(firsts)
        document = np.repeat(np.arange(len(sizes)), sizes)
        hashes = np.append(window_hashes(words, SHINGLE), np.zeros(min(SHINGLE - 1, len(words)), np.uint64))
        last = np.arange(len(words)) + SHINGLE <= firsts[1:][document]
        for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
            hashes[firsts[i]] = window_hashes(words[firsts[i]:firsts[i + 1]], int(sizes[i]))[0]
            last[firsts[i]] = True
        hashes, document = hashes[last], document[last]
        order = np.lexsort((hashes, document))
        hashes, document = hashes[order], document[order]
        begin = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1]))
                               [:len(hashes)])
        yield (hashes[begin], np.diff(np.append(begin, len(hashes))),
               np.searchsorted(document[begin], np.arange(len(sizes) + 1)))


def _signed(shingles: np.ndarray, weights: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """Signatures of documents whose shingles fit in memory many times."""
    n = len(firsts) - 1
    document = np.repeat(np.arange(n), np.diff(firsts))
    earliest, chosen = np.full(n * size, np.inf), np.zeros(n * size, np.uint64)
    active, time, met = np.arange(len(shingles)), np.zeros(len(shingles)), 0
    while len(active):
        more = min(max(met, 1), 256, max(DRAWS // len(active), 1))
        draw = mix(shingles[active, None] + STEP * np.arange(met + 1, met + more + 1, dtype=np.uint64))
        gap = -np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0 ** 52) / weights[active, None]
        times = time[active, None] + np.cumsum(gap, axis=1)
        place = document[active, None] * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, place.ravel(), times.ravel())
        first = times == earliest[place]
        chosen[place[first]] = np.broadcast_to(shingles[active, None], place.shape)[first]
        time[active] = times[:, -1]
        latest = earliest.reshape(n, size).max(axis=1)
        active = active[time[active] < latest[document[active]]]
        met += more
    return chosen.reshape(n, size)


def signatures(shingles: np.ndarray, weights: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """ProbMinHash signatures; one row per document.

    Every shingle arrives at random times, at a rate of its weight, each time at a random place of the
    signature; the earliest arrival there stays. A shingle is done when it comes later than all that a
    full signature holds. The times depend on the shingle alone, so equal ones agree everywhere.
    """
    parts, low = [np.zeros((0, size), np.uint64)], 0
    while low < len(firsts) - 1:
        high = max(low + 1, int(np.searchsorted(firsts, firsts[low] + SLICE, "right")) - 1)
        own = slice(firsts[low], firsts[high])
        parts.append(_signed(shingles[own], weights[own], firsts[low:high + 1] - firsts[low], size))
        low = high
    return np.concatenate(parts)


def similarities(one: tuple[np.ndarray, np.ndarray], others: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Probability Jaccard index of a weighted set with each of the others; all must be sorted."""
    (known, weights), n = one, len(others)
    if not len(known) or not n:
        return np.zeros(n)
    row = np.repeat(np.arange(n), [len(x) for x, _ in others])
    members, y = np.concatenate([x for x, _ in others]), np.concatenate([w for _, w in others])
    total = np.bincount(row, y, n)
    at = np.minimum(np.searchsorted(known, members), len(known) - 1)
    both = known[at] == members
    row, x, y = row[both], weights[at[both]], y[both]
    order = np.lexsort((x / y, row))
    x, y = x[order], y[order]
    firsts = np.searchsorted(row, np.arange(n + 1))
    x_before, y_before = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(y))
    above = weights.sum() - (x_before[:-1] - x_before[firsts[row]])
    below = total[row] - (y_before[firsts[row + 1]] - y_before[:-1])
    return np.bincount(row, 1 / (above / x + below / y), n)


def _bands(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for shingles, weights, firsts in weighted_shingles(batch["text"]):
                found = signatures(shingles, weights, firsts, bands * rows).reshape(-1, bands, rows)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), found.shape[:2])
                for i in range(rows):
                    key = mix(key + found[:, :, i])
                keys += [k.view(np.int64) if full else None for k, full in zip(key, np.diff(firsts) > 0)]
            yield pa.record_batch([batch["doc_id"], batch["a"], batch["b"], pa.array(keys, pa.list_(pa.int64()))],
                                  names=["doc_id", "a", "b", "bands"])

    return run


def _sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for shingles, weights, firsts in weighted_shingles(column):
        yield from ((shingles[a:b], weights[a:b]) for a, b in zip(firsts, firsts[1:]))


def _similar(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similarities(x, [y])[0] >= least for x, y in zip(_sets(batch["hub_text"]), _sets(batch["text"]))]
            yield batch.select(["hub", "node"]).filter(pa.array(keep, pa.bool_()))

    return run


def _link_classes(least: float, size: int):
    """Finds links between the classes of a group, as few as connect all that belong together."""
    slack = 5 * np.sqrt(least * (1 - least) / size)

    def run(table: pa.Table) -> pa.Table:
        nodes, labels = table["node"].to_numpy(), table["label"].to_numpy().copy()
        sets = list(_sets(pa.concat_arrays(table["text"].cast(pa.large_string()).chunks)))
        firsts = np.append(0, np.cumsum([len(x) for x, _ in sets]))
        signed = signatures(*(np.concatenate(x) for x in zip(*sets)), firsts, size)
        links = []
        for i in range(len(nodes) - 1):
            apart = np.flatnonzero(labels[i + 1:] != labels[i]) + i + 1
            near = apart[(signed[apart] == signed[i]).mean(axis=1) >= least - slack]
            for j in near[similarities(sets[i], [sets[j] for j in near]) >= least]:
                if labels[i] != labels[j]:
                    labels[labels == labels[j]] = labels[i]
                    links.append((nodes[i], nodes[j]))
        return pa.table(dict(zip(("hub", "node"), np.array(links, np.int64).reshape(-1, 2).T)))

    return run


def linked_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Connected components: each node with the least node of its component, as node and label.

    Takes `node`, and `hub` and `node` of links. Labels spread along the links and then skip to the
    label's own label, so chains shrink by half or more in each round.
    """
    both = links.unionByName(links.select(F.col("node").alias("hub"), F.col("hub").alias("node"))).distinct().checkpoint()
    linked = both.groupBy("node").agg(F.min("hub").alias("label")).select(
        "node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        near = (both.join(linked.select(F.col("node").alias("hub"), "label"), "hub")
                .groupBy("node").agg(F.min("label").alias("near")))
        spread = linked.join(near, "node").select("node", F.col("label").alias("old"),
                                                  F.least("label", "near").alias("label")).checkpoint()
        roots = spread.select(F.col("node").alias("label"), F.col("label").alias("root")).where("label != root")
        after = spread.join(roots, "label", "left").select(
            "node", "old", F.coalesce("root", "label").alias("label")).checkpoint()
        linked = after.select("node", "label")
        if after.where("label != old").isEmpty():
            return nodes.select("node").join(linked, "node", "left").select(
                "node", F.coalesce("label", "node").alias("label"))


def find_near_duplicates(spark: SparkSession, docs: DataFrame, least: float = SIMILARITY,
                         bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Puts documents into classes of near duplicates; one row per input row.

    Returns doc_id, class_id (the smallest doc_id of the class), `kept`, true for one row of each
    class, and text_key, a hash of the text that tells rows with equal ids apart. Texts are linked if
    the probability Jaccard index of their five-word shingles reaches `least`; classes are what links
    connect. With the default bands, 1 of 5,000 pairs at 0.8 is missed, and far fewer above. Equal
    texts share a class from the start, empty and null ones too.

    Within a band, texts are first compared with the one that has most candidates, usually the original
    of the others. What that leaves in different classes is compared within parts of the band of
    bounded size, and only links that join two classes leave a part.
    """
    checkpoint_root(spark)
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    signed = (docs.mapInArrow(_bands(bands, rows), "doc_id bigint, a bigint, b bigint, bands array<bigint>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    texts = (signed.groupBy("a", "b").agg(first.alias("first"), F.any_value("bands").alias("bands"))
             .select("a", "b", "first.doc_id", "first.row", "bands")
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    filed = texts.select("node", F.explode("bands").alias("band"))
    members = [F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(f"members{seed}") for seed in (1, 2)]
    shared = (filed.groupBy("band").agg(F.count("*").alias("n"), *members).where("n > 1")
              .groupBy("n", "members1", "members2").agg(F.min("band").alias("band")).select("band", "n").checkpoint())
    filed = filed.join(shared, "band").checkpoint()
    busy = filed.groupBy("node").agg(F.sum("n").alias("busy")).checkpoint()
    named_id = F.coalesce("doc_id", F.lit(-1)).alias("id")
    own = (docs.select(named_id, "a", "text")
           .join(texts.join(busy, "node").select("node", named_id, "a"), ["id", "a"])
           .dropDuplicates(["node"]).select("node", "text").checkpoint())
    hubs = (filed.join(busy, "node").groupBy("band")
            .agg(F.max(F.struct("busy", (-F.col("node")).alias("node"))).alias("hub"))
            .select("band", (-F.col("hub.node")).alias("hub")).checkpoint())
    links = (filed.join(hubs, "band").where("hub != node").select("hub", "node").distinct().join(own, "node")
             .join(own.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub")
             .select("hub", "node", "hub_text", "text")
             .mapInArrow(_similar(least), "hub bigint, node bigint").checkpoint())
    classes = linked_classes(texts, links).checkpoint()

    placed = filed.where("n > 2").join(classes, "node")
    apart = placed.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where(
        "least < most").select("band").checkpoint()
    parts = F.ceil(F.col("n") / PART)
    part = F.pmod(F.xxhash64("node"), parts)
    blocks = (placed.join(apart, "band").withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
              .withColumn("block", F.struct(F.least("part", "other"), F.greatest("part", "other")))
              .join(own, "node").select("band", "block", "node", "label", "text"))
    more = blocks.groupBy("band", "block").applyInArrow(
        _link_classes(least, bands * rows), "hub bigint, node bigint").checkpoint()
    if not more.isEmpty():
        classes = linked_classes(texts, links.unionByName(more)).checkpoint()

    named = texts.select("node", "a", "b", "doc_id", "row").join(classes, "node")
    heads = named.groupBy("label").agg(first.alias("first")).select(
        "label", F.col("first.doc_id").alias("class_id"), F.col("first.row").alias("head")).checkpoint()
    members = named.select("a", "b", "label").join(heads, "label").drop("label").checkpoint()
    return signed.select("doc_id", "a", "b", "row").join(members, ["a", "b"]).select(
        "doc_id", "class_id", (F.col("row") == F.col("head")).alias("kept"), F.col("a").alias("text_key"))


def classified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class of every document, with one document of each marked to stay."""
    return find_near_duplicates(spark, spark.read.parquet(f"{source_dir}/documents.parquet"))
