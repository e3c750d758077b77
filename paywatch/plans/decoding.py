"""Decoding and quarantine jobs, one per topic dump.

Decoding keeps one row per delivered message, retries and duplicated landings
included; quarantine lists the rows a check rejects, with the first reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.plans.common import decoded
from paywatch.session import apply_job_settings, new_work_dir
from paywatch.sources.decode import malformed
from paywatch.sources.feeds import read_feed
from paywatch.sources.layouts import ACCOUNT, BLACKLIST, CARD, CARD_TX, CLIENT, TRANSFER, Layout
from paywatch.sources.sinks import write_table


def decode_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed transfers with a ``malformed`` flag."""
    return decoded(spark, source_dir, TRANSFER)


def decode_card_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed card transactions; an empty error code stays empty text."""
    return decoded(spark, source_dir, CARD_TX)


def decode_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed client records, flagged when age or limit cannot be read."""
    return decoded(spark, source_dir, CLIENT)


def decode_blacklist_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One status update per message; the flag text is kept as sent."""
    return decoded(spark, source_dir, BLACKLIST)


def decode_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed account records; unknown types and owners are kept as sent."""
    return decoded(spark, source_dir, ACCOUNT)


def decode_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card records linked to their account; numbers, CVVs and expiry stay text."""
    return decoded(spark, source_dir, CARD)


def _quarantine(spark: SparkSession, source_dir: str, layout: Layout) -> DataFrame:
    apply_job_settings(spark)
    return malformed(read_feed(spark, source_dir, layout.table), layout)


def _quarantined(spark: SparkSession, source_dir: str, layout: Layout,
                 out_dir: str | None) -> DataFrame:
    """Write the quarantine rows of one feed to a rejects table; return it as written."""
    out = out_dir or f"{new_work_dir(spark, 'rejects')}/{layout.table}"
    return write_table(_quarantine(spark, source_dir, layout), out)


def malformed_transfers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transfers that fail decoding, written to a rejects table: raw text, position and first reason."""
    return _quarantined(spark, source_dir, TRANSFER, out_dir)


def malformed_card_transactions(spark: SparkSession, source_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Card transactions that fail decoding, written to a rejects table with the first reason."""
    return _quarantined(spark, source_dir, CARD_TX, out_dir)


def malformed_clients(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Client records whose age or limit cannot be read, written to a rejects table."""
    return _quarantined(spark, source_dir, CLIENT, out_dir)


def rejects_by_reason_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined records per feed, first reason and UTC day of delivery."""
    parts = []
    for layout in (CLIENT, TRANSFER, CARD_TX):
        bad = _quarantine(spark, source_dir, layout)
        parts.append(bad.select(F.lit(layout.table).alias("feed"), "reason",
                                F.to_date("broker_time").alias("day")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("feed", "reason", "day").agg(F.count(F.lit(1)).alias("rows"))
