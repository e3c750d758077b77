"""Risk that flows with the money of blacklisted accounts.

Every account passes part of its risk on to those it paid, in proportion to the amounts. The risks are
summed hop by hop, several hops in one job, until no account's risk changes any more. Only accounts
that risk has reached take part in a hop, and payments are first added up for each pair of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.session import checkpoint_root

PASSED_ON = 0.85
HOPS = 5
TOLERANCE = 2e-4


def flow_risk(payments: DataFrame, listed: DataFrame, passed_on: float = PASSED_ON, hops: int = HOPS,
              tolerance: float = TOLERANCE) -> DataFrame:
    """Risk of every account that pays, receives or is listed: ``iban, blacklisted, risk``.

    ``payments`` has debtor_iban, creditor_iban and a positive amount, ``listed`` the iban of each
    blacklisted account once. A listed account has a risk of 1 of its own. To that comes what others
    pass on: ``passed_on`` times their risk, split by the amounts they paid. The sums end when no
    risk grows by more than ``tolerance`` of itself over ``hops`` hops.
    """
    checkpoint_root(payments.sparkSession)
    pairs = payments.groupBy("debtor_iban", "creditor_iban").agg(F.sum("amount").alias("amount")).checkpoint()
    totals = pairs.groupBy("debtor_iban").agg(F.sum("amount").alias("total"))
    shares = pairs.join(totals, "debtor_iban").select(
        "debtor_iban", "creditor_iban", (F.col("amount") / F.col("total") * passed_on).alias("share")).checkpoint()
    own = listed.select("iban", F.lit(1.0).alias("risk")).checkpoint()

    risks, settled = own, False
    while not settled:
        later = risks
        for _ in range(hops):
            received = shares.join(later.withColumnRenamed("iban", "debtor_iban"), "debtor_iban").select(
                F.col("creditor_iban").alias("iban"), (F.col("share") * F.col("risk")).alias("risk"))
            later = own.unionAll(received).groupBy("iban").agg(F.sum("risk").alias("risk"))
        later = later.checkpoint()
        before = risks.select("iban", F.col("risk").alias("before"))
        settled = later.join(before, "iban", "left").where(
            F.col("risk") - F.coalesce("before", F.lit(0.0)) > tolerance * F.col("risk")).isEmpty()
        risks = later

    accounts = pairs.select(F.explode(F.array("debtor_iban", "creditor_iban")).alias("iban")).union(
        own.select("iban")).distinct()
    marked = own.select("iban", F.lit(True).alias("listed"))
    return (accounts.join(marked, "iban", "left").join(risks, "iban", "left")
            .select("iban", F.coalesce("listed", F.lit(False)).alias("blacklisted"),
                    F.coalesce("risk", F.lit(0.0)).alias("risk")))
