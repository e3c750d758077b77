"""Monitoring reports over the decoded feeds.

All reports are grouped aggregations with partial (map-side) aggregation, so a
hot key such as the large payee account or the busiest merchant is reduced to
one row per task before it is shuffled. Sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles) keep memory per group bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paywatch.operators import reference as ref
from paywatch.operators.cards import TX_FIELDS
from paywatch.operators.latest import first_per_key
from paywatch.operators.screening import TRANSFER_FIELDS
from paywatch.plans.common import decoded
from paywatch.sources.layouts import CARD_TX, CLIENT, TRANSFER

# Relative standard deviation of the distinct-card sketch (about 13 KB per merchant).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def first_deliveries(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """First delivery per tx_id (lowest offset, ties lower partition) that decodes cleanly.

    Only ``fields`` are shuffled.
    """
    firsts = first_per_key(df, ["tx_id"], [f for f in fields if f != "tx_id"] + ["malformed"])
    return firsts.where(~F.col("malformed"))


def clean_card_transactions(spark: SparkSession, source_dir: str, *fields: str) -> DataFrame:
    """First deliveries of card transactions that decode cleanly, with the given fields or all."""
    return first_deliveries(decoded(spark, source_dir, CARD_TX), fields or TX_FIELDS)


def clean_transfers(spark: SparkSession, source_dir: str, *fields: str) -> DataFrame:
    """First deliveries of transfers that decode cleanly, with the given fields or all."""
    return first_deliveries(decoded(spark, source_dir, TRANSFER), fields or TRANSFER_FIELDS)


def creditor_daily_inflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers and amounts received per creditor account and UTC day."""
    t = clean_transfers(spark, source_dir, "creditor_iban", "transaction_date", "amount").where(
        F.col("creditor_iban").isNotNull())
    return (t.groupBy("creditor_iban", F.to_date("transaction_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("amount_total")))


def posting_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers per direction and whole hours between transaction and posting."""
    t = clean_transfers(spark, source_dir, "tx_type", "transaction_date", "posting_date")
    seconds = F.unix_seconds("posting_date") - F.unix_seconds("transaction_date")
    hours = (seconds / F.lit(3600)).cast("int")  # truncates toward zero
    return (t.groupBy("tx_type", hours.alias("delay_hours"))
            .agg(F.count(F.lit(1)).alias("transfers")))


def late_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and delivery day: rows delivered over an hour late and the worst delay."""
    def late(df: DataFrame, feed: str) -> DataFrame:
        delay = F.unix_micros("broker_time") - F.unix_micros("transaction_date")
        rows = df.where(F.col("transaction_date").isNotNull()).select(
            F.lit(feed).alias("feed"), F.to_date("broker_time").alias("day"),
            delay.alias("delay"))
        return rows.where(F.col("delay") > F.lit(3600 * 1_000_000))

    both = late(decoded(spark, source_dir, TRANSFER), "transfer_feed").unionByName(
        late(decoded(spark, source_dir, CARD_TX), "card_tx_feed"))
    return (both.groupBy("feed", "day")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.floor(F.max("delay") / F.lit(60 * 1_000_000)).cast("bigint")
                 .alias("max_delay_minutes")))


def card_error_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card transactions per operation, direction and error code, with their share."""
    tx = clean_card_transactions(spark, source_dir, "operation_code", "tx_type", "error_code")
    groups = (tx.groupBy("operation_code", "tx_type", "error_code")
              .agg(F.count(F.lit(1)).alias("transactions")))
    # The window spans the grouped result: one row per distinct code combination.
    total = F.sum("transactions").over(Window.partitionBy())
    return groups.select("operation_code", "tx_type", "error_code", "transactions",
                         (F.col("transactions") / total).alias("share"))


def client_over_limit_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client days whose debit card spending exceeds the client's current limit."""
    tx = clean_card_transactions(spark, source_dir, "client_id", "transaction_date", "tx_type", "amount")
    debits = tx.where((F.col("tx_type") == "D") & _finite(F.col("amount")))
    # Aggregate first: the join then sees one row per client and day.
    per_day = (debits.groupBy("client_id", F.to_date("transaction_date").alias("day"))
               .agg(F.sum("amount").alias("debit_total")))
    clients = (ref.current_clients(decoded(spark, source_dir, CLIENT))
               .where(F.col("client_limit").isNotNull())
               .select("client_id", "client_limit"))
    return (per_day.join(clients, "client_id", "inner")
            .where(F.col("debit_total") > F.col("client_limit"))
            .select("client_id", "day", "debit_total", "client_limit"))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile card amount per operation code, sketched."""
    tx = clean_card_transactions(spark, source_dir, "operation_code", "amount").where(
        _finite(F.col("amount")))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (tx.groupBy("operation_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("operation_code", "n", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")))


def approx_distinct_cards_per_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and an estimate of distinct paying cards per merchant code."""
    tx = clean_card_transactions(spark, source_dir, "merchant_code", "card_number")
    return (tx.groupBy("merchant_code")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.approx_count_distinct("card_number", DISTINCT_RSD).alias("distinct_cards")))
