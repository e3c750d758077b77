"""Rings of transfers: money that returns to the account it left within a few days.

A ring is closed from two halves that meet at its busiest account. The first half leaves that account
and passes through another one; the second half leads back to it, directly or through one more. An
account in the middle of a half is therefore never the busiest, so a payee that a third of all
transfers go to does not multiply its payers by its payees. Halves and transfers are matched by
account and period, which splits a busy account's history too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.operators.skew import lookup_join
from paywatch.session import checkpoint_root

SPAN_HOURS = 168


def _payments(transfers: DataFrame) -> DataFrame:
    """Transfers between accounts that both pay and receive, with both parties' rank by traffic."""
    sides = transfers.select(F.col("debtor_iban").alias("iban"), F.lit(1).alias("paid"), F.lit(0).alias("received")).unionAll(
        transfers.select("creditor_iban", F.lit(0), F.lit(1)))
    traffic = (sides.groupBy("iban").agg(F.sum("paid").alias("paid"), F.sum("received").alias("received"))
               .where("paid > 0 AND received > 0")
               .select("iban", F.struct((F.col("paid") + F.col("received")).alias("n"), "iban").alias("rank")))
    checkpoint_root(transfers.sparkSession)
    traffic = traffic.checkpoint()
    payer = traffic.select(F.col("iban").alias("payer_iban"), F.col("rank").alias("payer"))
    payee = traffic.select(F.col("iban").alias("payee_iban"), F.col("rank").alias("payee"))
    both = lookup_join(lookup_join(transfers.where("debtor_iban != creditor_iban"), payer, "debtor_iban", "payer_iban"),
                       payee, "creditor_iban", "payee_iban")
    step = F.struct(F.unix_seconds("transaction_date").alias("at"), "tx_id", "debtor_iban", "amount")
    return both.select("payer", "payee", step.at.alias("since"), step.at.alias("until"), F.array(step).alias("steps"))


def _meet(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]], seconds: int, names: Column) -> DataFrame:
    """Pairs of equal keys that lie within `seconds` together; ``names`` picks what is kept of them."""
    period = lambda c: F.floor(F.col(c) / seconds)
    left = left.withColumn("period", period("since")).alias("l")
    right = right.withColumn("period", F.explode(F.array(*[period("since") + i for i in (-1, 0, 1)]))).alias("r")
    condition = F.col("l.period") == F.col("r.period")
    for a, b in keys:
        condition &= F.col(f"l.{a}") == F.col(f"r.{b}")
    since, until = F.least("l.since", "r.since"), F.greatest("l.until", "r.until")
    return left.join(right, condition & (until - since <= seconds)).select(
        *names, since.alias("since"), until.alias("until"), F.concat("l.steps", "r.steps").alias("steps"))


def _in_order(steps: str) -> Column:
    """The steps of a ring from the earliest on."""
    first = f"array_position(transform({steps}, s -> s.at), array_min(transform({steps}, s -> s.at)))"
    return F.expr(f"transform(array({first}), i -> concat(slice({steps}, i, size({steps})), slice({steps}, 1, i - 1)))[0]")


def find_rings(transfers: DataFrame, span_hours: int = SPAN_HOURS) -> DataFrame:
    """Every chain of three or four transfers that returns to where it began, one row each.

    ``transfers`` has tx_id, transaction_date, debtor_iban, creditor_iban and amount. Each transfer is
    paid later than the one before, from the account that received it; the paying accounts differ, and
    the last transfer follows the first within ``span_hours``. Returns ``transfers`` (their number),
    ``tx_ids`` and ``accounts`` in order, ``started``, ``ended`` and ``amount_min``.
    """
    seconds = span_hours * 3600
    paid = _payments(transfers)
    ends = (F.col("l.payer").alias("payer"), F.col("r.payee").alias("payee"))
    away = _meet(paid.where("payer > payee"), paid, [("payee", "payer")], seconds, ends).where("payer > payee")
    back = _meet(paid, paid.where("payee > payer"), [("payee", "payer")], seconds, ends).where("payee > payer")
    rings = _meet(away, paid.where("payee > payer").unionByName(back), [("payer", "payee"), ("payee", "payer")], seconds, ())
    ordered = (rings.where("size(array_distinct(transform(steps, s -> s.debtor_iban))) = size(steps)")
               .select(_in_order("steps").alias("steps"))
               .where("forall(sequence(1, size(steps) - 1), i -> steps[i - 1].at < steps[i].at)"))
    return ordered.select(
        F.size("steps").alias("transfers"), F.col("steps.tx_id").alias("tx_ids"), F.col("steps.debtor_iban").alias("accounts"),
        F.timestamp_seconds(F.col("steps")[0]["at"]).alias("started"),
        F.timestamp_seconds(F.element_at("steps", -1)["at"]).alias("ended"), F.array_min("steps.amount").alias("amount_min"))
