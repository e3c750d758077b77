"""Transfer screening jobs and the reports built on the blacklist register."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paywatch.operators import screening as scr
from paywatch.operators.latest import first_per_key
from paywatch.operators.skew import lookup_join
from paywatch.operators.upsert import merge_latest_into
from paywatch.plans.common import decoded
from paywatch.session import checkpoint_root, new_work_dir
from paywatch.sources.layouts import (BLACKLIST, TRANSFER, TRANSFER_INVALID_TOPIC,
                                      TRANSFER_VALID_TOPIC)
from paywatch.sources.sinks import read_routed, write_routed

UNMATCHED_ROUTE = "unmatched"


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return decoded(spark, source_dir, TRANSFER), decoded(spark, source_dir, BLACKLIST)


def blacklist_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current flag per IBAN by message position, with where it came from and how many updates."""
    return scr.current_flags(decoded(spark, source_dir, BLACKLIST))


def screened_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transfer with a listed creditor as a routed record ``key, value, topic``."""
    transfers, updates = _inputs(spark, source_dir)
    return scr.screen_transfers(transfers, updates, party="creditor_iban")


def transfer_screening(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screen every transfer against its creditor's current flag and write each routed
    record to the folder of the topic it names; returns the records as written."""
    out = out_dir or f"{new_work_dir(spark, 'transfer-screening')}/topics"
    write_routed(screened_transfers(spark, source_dir), out)
    return read_routed(spark, out).select("key", "value", "topic")


def transfer_screening_debtor(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same screening with the debtor as the screened party."""
    transfers, updates = _inputs(spark, source_dir)
    return scr.screen_transfers(transfers, updates, party="debtor_iban")


def transfer_screening_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay screening with the flag in force when each transfer was delivered."""
    transfers, updates = _inputs(spark, source_dir)
    return scr.screen_transfers_as_of(transfers, updates, party="creditor_iban")


def blacklist_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers that passed when delivered but whose creditor has been blacklisted since.

    Only accounts that were flagged ``N`` and no longer are can have any, so the other
    intervals and flags leave before the join.
    """
    updates = decoded(spark, source_dir, BLACKLIST)
    changed = (scr.current_flags(updates, with_counts=False).where("NOT blacklisted <=> 'N'")
               .select("iban", F.col("blacklisted").alias("current_flag")))
    passed = (scr.flag_intervals(updates).where("blacklisted = 'N'").drop("blacklisted")
              .join(changed, "iban").withColumnRenamed("iban", "__iban"))
    within = lambda t, i: ((t["delivered"] >= i["valid_from"])
                           & (i["valid_to"].isNull() | (t["delivered"] < i["valid_to"])))
    fields = ["transaction_date", "amount", "creditor_iban", "debtor_iban"]
    transfers = first_per_key(decoded(spark, source_dir, TRANSFER), ["tx_id"], ["broker_time", *fields]).select(
        "tx_id", F.col("broker_time").alias("delivered"), *fields)
    return lookup_join(transfers, passed, "creditor_iban", "__iban", extra=within, derived=True).select(
        "tx_id", "delivered", *fields, "current_flag")


def transfer_blacklist_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed transfers with their creditor's current flag, listed creditors only."""
    transfers, updates = _inputs(spark, source_dir)
    flags = scr.current_flags(updates, with_counts=False)
    return scr.attach_flag(transfers.select(*scr.TRANSFER_FIELDS), flags).select(
        *scr.TRANSFER_FIELDS, "blacklisted")


def transfer_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers screening drops because their creditor was never listed."""
    transfers, updates = _inputs(spark, source_dir)
    return scr.unmatched_transfers(transfers, updates).select(
        "tx_id", "creditor_iban", "amount", "partition", "offset", "broker_time")


def _routed(transfers: DataFrame, updates: DataFrame) -> DataFrame:
    """Every transfer row with its outcome: valid topic, invalid topic or unmatched."""
    flags = (scr.current_flags(updates, with_counts=False)
             .select(F.col("iban").alias("__iban"), "blacklisted", F.lit(True).alias("__listed")))
    joined = lookup_join(transfers, flags, "creditor_iban", "__iban", "left", derived=True)
    route = (F.when(F.col("__listed").isNull(), F.lit(UNMATCHED_ROUTE))
             .otherwise(scr.route_column(F.col("blacklisted"))))
    return joined.withColumn("route", route)


def _clean_amount(c):
    return F.when(c.isNotNull() & ~F.isnan(c), c)


def transfer_route_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct transactions and amounts per outcome; all three outcomes present."""
    transfers, updates = _inputs(spark, source_dir)
    routed = _routed(transfers.select("tx_id", "creditor_iban", "amount"), updates)
    # Two-level aggregation: per (route, tx_id) first, so the distinct count
    # needs no second shuffle of raw rows and hot transactions pre-aggregate.
    per_tx = (routed.groupBy("route", "tx_id")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.sum(_clean_amount(F.col("amount"))).alias("amount")))
    summary = (per_tx.groupBy("route")
               .agg(F.sum("rows").alias("rows"), F.count("tx_id").alias("distinct_tx"),
                    F.sum("amount").alias("amount_total")))
    routes = spark.createDataFrame(
        [(TRANSFER_VALID_TOPIC,), (TRANSFER_INVALID_TOPIC,), (UNMATCHED_ROUTE,)], "route string")
    return (routes.join(F.broadcast(summary), "route", "left")
            .select("route",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("distinct_tx", F.lit(0)).cast("bigint").alias("distinct_tx"),
                    F.coalesce("amount_total", F.lit(0.0)).alias("amount_total")))


def debtor_blacklisted_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers routed valid on their creditor while the debtor is currently blacklisted."""
    transfers, updates = _inputs(spark, source_dir)
    flags = scr.current_flags(updates, with_counts=False)
    clean = flags.where(F.col("blacklisted") == "N").select(F.col("iban").alias("__c"))
    listed = flags.where(F.col("blacklisted") == "Y").select(F.col("iban").alias("__d"))
    t = transfers.select("tx_id", "creditor_iban", "debtor_iban", "amount", "transaction_date")
    passed = lookup_join(t, clean, "creditor_iban", "__c", "left_semi", derived=True)
    return lookup_join(passed, listed, "debtor_iban", "__d", "left_semi", derived=True)


def top_invalid_creditors(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The creditors receiving the most transfers routed to the invalid topic."""
    transfers, updates = _inputs(spark, source_dir)
    flags = scr.current_flags(updates, with_counts=False)
    flagged = scr.attach_flag(transfers.select("creditor_iban", "amount"), flags)
    invalid = flagged.where(scr.route_column(F.col("blacklisted")) == TRANSFER_INVALID_TOPIC)
    per_creditor = (invalid.groupBy("creditor_iban")
                    .agg(F.count(F.lit(1)).alias("invalid_rows"),
                         F.sum(_clean_amount(F.col("amount"))).alias("amount_total")))
    order = [F.col("invalid_rows").desc(), F.col("creditor_iban").asc()]
    best = per_creditor.orderBy(*order).limit(top)
    # The ranking window runs over at most ``top`` rows.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "creditor_iban", "invalid_rows", "amount_total")


def blacklist_flag_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per IBAN: updates sent, real changes of the flag, first and current flag."""
    updates = decoded(spark, source_dir, BLACKLIST)
    w = Window.partitionBy("iban").orderBy("offset", "partition")
    marked = updates.select(
        "iban", "blacklisted", "offset", "partition", "broker_time",
        F.when(F.row_number().over(w) == 1, F.lit(0))
        .when(F.lag("blacklisted").over(w).eqNullSafe(F.col("blacklisted")), F.lit(0))
        .otherwise(F.lit(1)).alias("__changed"))
    order = F.struct("offset", "partition")
    snap = F.struct("blacklisted", "broker_time")
    agg = marked.groupBy("iban").agg(
        F.count(F.lit(1)).alias("updates"),
        F.sum("__changed").cast("bigint").alias("changes"),
        F.min_by(snap, order).alias("__first"),
        F.max_by(snap, order).alias("__last"))
    return agg.select("iban", "updates", "changes",
                      F.col("__first.blacklisted").alias("first_flag"),
                      F.col("__last.blacklisted").alias("current_flag"),
                      F.col("__first.broker_time").alias("first_time"),
                      F.col("__last.broker_time").alias("last_time"))


def transfer_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """First delivery of each transaction id, with the number of deliveries."""
    transfers = decoded(spark, source_dir, TRANSFER)
    return first_per_key(
        transfers, ["tx_id"], scr.TRANSFER_FIELDS[1:] + ["partition", "offset", "broker_time"],
        count_as="deliveries")


def blacklist_exposure_hops(spark: SparkSession, source_dir: str, k: int = 2) -> DataFrame:
    """Accounts within ``k`` undirected transfer links of a currently blacklisted account.

    Breadth-first search as repeated equi-joins of the frontier with the
    distinct link table. The link table and each round's result are
    checkpointed to the shared checkpoint folder, so every round starts from
    stored data rather than re-deriving the whole lineage; the hot payee's many
    links join the frontier through the hot-key path. ``seeds_adjacent``
    counts the distinct seeds linked directly.
    """
    checkpoint_root(spark)
    transfers, updates = _inputs(spark, source_dir)
    flags = scr.current_flags(updates, with_counts=False)
    seeds = (flags.where(F.col("blacklisted") == "Y").select(F.col("iban").alias("node"))
             .checkpoint())
    pairs = (transfers.where(F.col("creditor_iban").isNotNull() & F.col("debtor_iban").isNotNull())
             .select("creditor_iban", "debtor_iban"))
    links = (pairs.select(F.col("creditor_iban").alias("src"), F.col("debtor_iban").alias("dst"))
             .unionByName(pairs.select(F.col("debtor_iban").alias("src"),
                                       F.col("creditor_iban").alias("dst")))
             .distinct().checkpoint())
    reached = seeds
    frontier = seeds
    levels = []
    for hop in range(1, k + 1):
        step = lookup_join(links, frontier.select(F.col("node").alias("__src")), "src", "__src",
                           derived=True)
        if hop == 1:
            nxt = step.groupBy(F.col("dst").alias("node")).agg(
                F.count(F.lit(1)).alias("seeds_adjacent"))
        else:
            nxt = (step.select(F.col("dst").alias("node")).distinct()
                   .withColumn("seeds_adjacent", F.lit(0).cast("bigint")))
        nxt = nxt.join(reached, "node", "left_anti").checkpoint()
        levels.append(nxt.select(F.col("node").alias("iban"), F.lit(hop).alias("hops"),
                                 "seeds_adjacent"))
        frontier = nxt.select("node")
        reached = reached.unionByName(frontier)
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


# Batch boundary of the upsert demonstration: updates delivered before it form
# the stored table, the rest arrive as one new batch.
UPSERT_CUT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def blacklist_current_upsert(spark: SparkSession, source_dir: str,
                             cut: dt.datetime = UPSERT_CUT) -> DataFrame:
    """Maintain a stored current-flag table by merging a batch of updates into it.

    The stored table starts from the updates delivered before ``cut``; the
    batch (the rest) is merged by IBAN, higher position winning, and then
    merged a second time to show that re-applying a batch changes nothing.
    """
    updates = decoded(spark, source_dir, BLACKLIST).select(
        "iban", "blacklisted", "partition", "offset", "broker_time")
    table = f"{new_work_dir(spark, 'blacklist-current')}/table"
    before = updates.where(F.col("broker_time") < F.lit(cut))
    batch = updates.where(F.col("broker_time") >= F.lit(cut))
    merge_latest_into(spark, table, before, ["iban"], ["blacklisted"])
    merge_latest_into(spark, table, batch, ["iban"], ["blacklisted"])
    merge_latest_into(spark, table, batch, ["iban"], ["blacklisted"])
    stored = spark.read.parquet(table)
    return stored.select("iban", "blacklisted", F.col("partition").alias("last_partition"),
                         F.col("offset").alias("last_offset"))


BOTH_FAILED = "both"


def transfer_screening_both_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Screen creditor and debtor together, naming the party that failed.

    Transfers are routed as in creditor screening (the creditor must be
    listed), but the valid topic additionally requires the debtor to be
    unlisted or flagged exactly ``N``. ``failed_party`` is ``creditor``,
    ``debtor``, ``both`` or NULL for valid transfers. This closes the blind
    spot of creditor-only screening without changing which transfers route.
    """
    transfers, updates = _inputs(spark, source_dir)
    flags = scr.current_flags(updates, with_counts=False)
    cred = scr.attach_flag(transfers, flags, "creditor_iban")
    deb = flags.select(F.col("iban").alias("__d"), F.col("blacklisted").alias("debtor_flag"))
    both = lookup_join(cred, deb, "debtor_iban", "__d", "left", derived=True)
    creditor_bad = ~F.col("blacklisted").eqNullSafe(F.lit("N"))
    debtor_bad = F.col("__d").isNotNull() & ~F.col("debtor_flag").eqNullSafe(F.lit("N"))
    failed = (F.when(creditor_bad & debtor_bad, F.lit(BOTH_FAILED))
              .when(creditor_bad, F.lit("creditor")).when(debtor_bad, F.lit("debtor")))
    return both.select(F.col("tx_id").alias("key"),
                       F.when(failed.isNull(), F.lit(TRANSFER_VALID_TOPIC))
                       .otherwise(F.lit(TRANSFER_INVALID_TOPIC)).alias("topic"),
                       failed.alias("failed_party"))


def blacklist_flapping_accounts(spark: SparkSession, source_dir: str,
                                min_changes: int = 2) -> DataFrame:
    """IBANs whose flag changed at least ``min_changes`` times within one UTC day of delivery.

    A change is an update whose flag text differs (NULL-aware) from the IBAN's
    previous update in position order; the change counts on the day it was
    delivered. Frequent flips point at a misbehaving upstream system.
    """
    updates = decoded(spark, source_dir, BLACKLIST)
    w = Window.partitionBy("iban").orderBy("offset", "partition")
    changes = updates.select(
        "iban", F.to_date("broker_time").alias("day"),
        (F.row_number().over(w) > 1).alias("__later"),
        F.lag("blacklisted").over(w).eqNullSafe(F.col("blacklisted")).alias("__same"))
    flips = changes.where(F.col("__later") & ~F.col("__same"))
    return (flips.groupBy("iban", "day").agg(F.count(F.lit(1)).alias("changes"))
            .where(F.col("changes") >= min_changes))
