"""Quality classifier: logistic regression over hashed word n-grams, trained by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paywatch.llm.words import BLANKS, LOWER, mix, span_hashes, text_chunks, word_spans
from paywatch.session import ship_package

BITS = 20
SAMPLE = 20_000
PASSES = 3

KINDS = np.full(256, 2, np.uint8)
KINDS[list(BLANKS)] = 0
KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def features(column: pa.Array, bits: int = BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of runs of texts, and where each text's features begin.

    Words are runs of letters and digits, and runs of punctuation. Every word gives three features:
    itself in lower case, itself with the word before it, and whether it has capitals only.
    """
    mask = np.uint64((1 << bits) - 1)
    for _, data, offsets in text_chunks(column):
        starts, ends, firsts = word_spans(data, offsets, KINDS)
        lower = span_hashes(LOWER[data], starts, ends)
        before = np.append(np.uint64(0), lower[:-1])[:len(lower)]
        before[firsts[:-1][firsts[:-1] < len(lower)]] = 0
        upper = np.append(0, np.cumsum((data >= 0x41) & (data < 0x5B)))
        shape = (upper[ends] - upper[starts] == ends - starts) * 4 + KINDS[data[starts]] + (ends - starts > 1) * 8
        all_features = np.stack([lower, mix(before) + lower, mix(shape.astype(np.uint64) + np.uint64(1))], axis=1)
        yield (mix(all_features) & mask).astype(np.int32).ravel(), firsts * 3


def _featurise(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x[a:b].tobytes() for x, f in features(batch["text"], bits) for a, b in zip(f, f[1:])]
            yield pa.record_batch([batch["place"], batch["label"], pa.array(rows, pa.binary())],
                                  names=["place", "label", "features"])

    return run


class FollowTheLeader:
    """Weights by follow-the-regularised-leader updates, with a learning rate for each feature."""

    def __init__(self, size: int, rate: float = 0.3, l1: float = 0.02, l2: float = 0.1):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        """Weights at the given features; those with little evidence are exactly 0."""
        z = self.z[at]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((1 + np.sqrt(self.n[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """Updates the model by one example."""
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        n = self.n[at]
        grown = n + gradient ** 2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.rate * w
        self.n[at] = grown


def _train(bits: int, passes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["place"], r["label"], r["features"]) for b in batches for r in b.to_pylist())
        model = FollowTheLeader((1 << bits) + 1)
        for _ in range(passes):
            for _, label, found in rows:
                found = np.frombuffer(found, np.int32)
                at, counts = np.unique(found, return_counts=True)
                model.learn(np.append(at, 1 << bits), np.append(counts / np.sqrt(max(len(found), 1)), 1.0), label)
        yield pa.record_batch([pa.array([model.weights().astype(np.float32).tobytes()], pa.binary())],
                              names=["weights"])

    return run


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, bits: int = BITS,
          passes: int = PASSES) -> np.ndarray:
    """Learns the weights from labelled documents; the last one is the bias.

    `labels` has doc_id and label (0 or 1, rows with null are left out). At most `sample` labelled
    documents are used, chosen by a hash of their id. The updates depend on each other, so a single
    task runs them; it gets the features of these documents and no text.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("label").cast("int").alias("label")).withColumn("place", F.xxhash64("doc_id"))
              .orderBy("place").limit(sample))
    # At most `sample` rows of three numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", "label", "text")
    found = rows.mapInArrow(_featurise(bits), "place bigint, label int, features binary")
    return np.frombuffer(found.repartition(1).mapInArrow(_train(bits, passes), "weights binary").first().weights,
                         np.float32)


def score(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """Adds the probability of label 1 to every row that has a `text`; one row per input row.

    Null and empty texts have no features and get the score of the bias.
    """
    ship_package(docs.sparkSession)
    bits = int(len(weights) - 1).bit_length() - 1
    kept = docs.drop("text", name)
    columns = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for found, firsts in features(batch["text"], bits):
                total = np.append(0.0, np.cumsum(weights[found], dtype=np.float64))[firsts]
                sums.append(np.diff(total) / np.sqrt(np.maximum(np.diff(firsts), 1)))
            logits = np.concatenate(sums or [np.zeros(0)]) + weights[-1]
            rest = batch.select(columns)
            yield pa.record_batch([*rest.columns, pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))],
                                  names=[*columns, name])

    schema = StructType([*kept.schema.fields, StructField(name, DoubleType())])
    return docs.select(*columns, "text").mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, by a model of the quality labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out()).select(
        "doc_id", F.col("quality").alias("label"))
    return score(docs.select("doc_id", "text"), train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
