"""Transfers that are unusually large for an account, judged by all its earlier days.

Each day leaves one small summary for every account and side: the number of amounts and a mergeable
quantile sketch of them. A new day is judged by the merged summaries of the days before it, so no old
transfer is read again. Late transfers add further summaries for their own day.

A sketch is exact up to about ``SKETCH_SIZE`` amounts. Beyond that the rank of its answer is off by
some 0.2% of all amounts, and by 1% hardly ever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paywatch.operators.skew import lookup_join
from paywatch.operators.statements import is_finite

SKETCH_SIZE = 2000
USUAL_SHARE = 0.99
LEAST_HISTORY = 10


def by_side(transfers: DataFrame) -> DataFrame:
    """Each transfer once for the account that pays and once for the one that receives."""
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_iban").alias("iban"))
                      for side in ("debtor", "creditor")])
    return (transfers.where(is_finite(F.col("amount")))
            .select("tx_id", "amount", F.to_date("transaction_date").alias("day"), F.inline(sides)).where("iban != ''"))


def summarise_amounts(transfers: DataFrame) -> DataFrame:
    """One summary per side, account and day: ``side, iban, day, n, amounts``."""
    return by_side(transfers).groupBy("side", "iban", "day").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("amounts"))


def usual_amounts(summaries: DataFrame, asked: DataFrame) -> DataFrame:
    """The usual maximum of each asked ``side, iban, day``, by the summaries of earlier days.

    An account has one row per day here, however many transfers it has.
    """
    accounts = asked.select("side", "iban").distinct()
    known = summaries.join(accounts, ["side", "iban"], "left_semi").withColumn("asked", F.lit(False))
    rows = known.unionByName(asked.select("side", "iban", "day").distinct().withColumn("asked", F.lit(True)),
                             allowMissingColumns=True)
    earlier = (Window.partitionBy("side", "iban").orderBy(F.unix_date("day"))
               .rangeBetween(Window.unboundedPreceding, -1))
    history = rows.select("side", "iban", "day", "asked", F.sum("n").over(earlier).alias("earlier"),
                          F.kll_merge_agg_double("amounts", SKETCH_SIZE).over(earlier).alias("amounts"))
    return (history.where(F.col("asked") & (F.col("earlier") >= LEAST_HISTORY))
            .select("side", "iban", "day", "earlier",
                    F.kll_sketch_get_quantile_double("amounts", F.lit(USUAL_SHARE)).alias("usual_max")))


def unusual_amounts(transfers: DataFrame, summaries: DataFrame) -> DataFrame:
    """The given transfers that exceed the usual maximum of their payer or payee."""
    judged = by_side(transfers)
    usual = usual_amounts(summaries, judged).select(
        F.col("iban").alias("__iban"), F.col("side").alias("__side"), F.col("day").alias("__day"), "earlier", "usual_max")
    same = lambda t, u: (t["side"] == u["__side"]) & (t["day"] == u["__day"])
    return (lookup_join(judged, usual, "iban", "__iban", extra=same, derived=True).where("amount > usual_max")
            .select("tx_id", "side", "iban", "amount", "earlier", "usual_max"))
