"""Streaming jobs over the topic dumps, run to completion with ``availableNow``.

Each job streams the dumps of a folder through the same runners a live
deployment uses (swap the file sources for Kafka sources and the trigger for a
processing-time one), then returns what its sinks hold. Checkpoints and
outputs live in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.plans.cards import accepted_rules
from paywatch.plans.reports import clean_card_transactions
from paywatch.session import new_work_dir, apply_job_settings
from paywatch.sources.feeds import read_feed_stream
from paywatch.sources.sinks import ROUTED, read_batches, stream_path
from paywatch.streaming import cards as sc
from paywatch.streaming import listings
from paywatch.streaming import monitors as mon
from paywatch.streaming import screening as ss


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_settings(spark: SparkSession):
    """Keep the state of queries started inside in RocksDB, outside the heap, and size
    their shuffle (and hence state-store) partitions to the cluster: twice its default
    parallelism. A stateful query keeps both for the life of its checkpoint; the
    session settings are restored afterwards."""
    key = "spark.sql.shuffle.partitions"
    before, store = spark.conf.get(key), spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        cores = None
    if cores:
        spark.conf.set(key, str(2 * cores))
    try:
        yield
    finally:
        spark.conf.set(key, before)
        spark.conf.set(STATE_STORE, store)


def _stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_feed_stream(spark, stream_path(source_dir, table))


def _materialize(spark: SparkSession, source_dir: str, work: str) -> str:
    """Drain the blacklist backlog into the durable changelog table; returns its path."""
    table = f"{work}/blacklist"
    ss.materialize_blacklist(_stream(spark, source_dir, "blacklist_feed"), table,
                             f"{work}/checkpoints/blacklist").awaitTermination()
    return table


def blacklist_materialize_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The durable blacklist changelog after streaming the whole feed into it."""
    apply_job_settings(spark)
    work = new_work_dir(spark, "blacklist-stream")
    return ss.read_blacklist_table(spark, _materialize(spark, source_dir, work))


def transfer_screening_stream(spark: SparkSession, source_dir: str,
                              console: bool = True) -> DataFrame:
    """Continuous screening: blacklist backlog first, then transfers batch by batch.

    Each batch is computed once and written to the topic sink and, unless
    ``console`` is off, shown on the console.
    """
    apply_job_settings(spark)
    work = new_work_dir(spark, "transfer-stream")
    out = f"{work}/routed"
    sinks = [ss.topic_sink(out)] + ([ss.console_sink] if console else [])
    with state_settings(spark):
        _, screening = ss.run_screening(_stream(spark, source_dir, "blacklist_feed"),
                                        _stream(spark, source_dir, "transfer_feed"), work, sinks)
        screening.awaitTermination()
    return read_batches(spark, out, ROUTED).select("key", "value", "topic")


def transfers_awaiting_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers whose creditor was not listed at their delivery, and how its first status decided them."""
    apply_job_settings(spark)
    work = new_work_dir(spark, "awaiting-listing")
    with state_settings(spark):
        listings.hold_transfers_stream(_stream(spark, source_dir, "blacklist_feed"), _stream(spark, source_dir, "transfer_feed"),
                                       f"{work}/waiting", f"{work}/topics", f"{work}/checkpoint").awaitTermination()
    return listings.read_waiting(spark, f"{work}/waiting")


def card_decisioning_stream(spark: SparkSession, source_dir: str,
                            console: bool = True) -> DataFrame:
    """Continuous decisioning: card transactions and clients joined as two streams.

    The decision table is loaded and validated once, before the query starts;
    rejected pairs go to a rejects table beside the routed output.
    """
    apply_job_settings(spark)
    work = new_work_dir(spark, "card-stream")
    rules, _ = accepted_rules(spark, source_dir)
    out = f"{work}/routed"
    sinks = [sc.routed_sink(out)] + ([ss.console_sink] if console else [])
    with state_settings(spark):
        sc.decide_cards_stream(_stream(spark, source_dir, "card_tx_feed"),
                               _stream(spark, source_dir, "client_feed"), rules,
                               f"{work}/checkpoints/cards", sinks,
                               rejects_path=f"{work}/rejects").awaitTermination()
    return read_batches(spark, out, ROUTED).select("topic", "key", "value")


def card_burst_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards used three or more times in one ten-minute window, as streamed alerts."""
    apply_job_settings(spark)
    work = new_work_dir(spark, "card-bursts")
    alerts = f"{work}/alerts"
    with state_settings(spark):
        mon.card_bursts_stream(_stream(spark, source_dir, "card_tx_feed"), alerts,
                               f"{work}/checkpoints/bursts").awaitTermination()
    return mon.read_bursts(spark, alerts)


def screened_transfers_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Screened transfers per hour of delivery and route, as a streamed monitor."""
    apply_job_settings(spark)
    work = new_work_dir(spark, "screened-hourly")
    table = _materialize(spark, source_dir, work)
    out = f"{work}/hourly"
    mon.screened_hourly_stream(_stream(spark, source_dir, "transfer_feed"), table, out,
                               f"{work}/checkpoints/hourly").awaitTermination()
    return mon.read_hourly(spark, out).select("window_start", "window_end", "route", "rows")


def card_bursts_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same burst windows computed in one batch pass over the dump."""
    tx = clean_card_transactions(spark, source_dir, "card_number", "transaction_date").where(
        F.col("card_number").isNotNull())
    counts = (tx.groupBy("card_number", F.window("transaction_date", mon.BURST_WINDOW).alias("w"))
              .agg(F.count(F.lit(1)).alias("transactions")))
    return (counts.where(F.col("transactions") >= mon.BURST_MIN)
            .select("card_number", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "transactions"))
