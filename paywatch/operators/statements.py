"""Account statements: every booking with the balance after it.

A running balance needs all bookings of an account in order, and one payee can hold a large share of
them. So the bookings are first added up by account and posting time. The balance before each posting
time comes from those totals, and only bookings of the same account and time are ordered among themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paywatch.operators.skew import lookup_join


def is_finite(amount: Column) -> Column:
    """True for a number that is neither missing, NaN nor infinite."""
    return amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) < float("inf"))


def transfer_bookings(transfers: DataFrame) -> DataFrame:
    """Each transfer as a booking of the account it pays and one of the account it comes from."""
    sides = F.array(F.struct(F.col("creditor_iban").alias("iban"), F.lit("transfer_in").alias("entry"), "amount"),
                    F.struct(F.col("debtor_iban").alias("iban"), F.lit("transfer_out").alias("entry"),
                             (-F.col("amount")).alias("amount")))
    return (transfers.where(is_finite(F.col("amount"))).select("posting_date", "tx_id", F.inline(sides))
            .select("iban", F.col("posting_date").alias("posted"), "tx_id", "entry", "amount"))


def card_bookings(card_tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Card transactions that move money, on the account of their card.

    Failed ones and authorisations, which only reserve money, book nothing.
    """
    signed = F.when(F.col("tx_type") == "K", F.col("amount")).when(F.col("tx_type") == "D", -F.col("amount"))
    moved = card_tx.where((F.col("error_code") == "") & (F.col("operation_code") != "A") & is_finite(F.col("amount")))
    owners = cards.select(F.col("card_number").alias("__card"), "iban")
    return (lookup_join(moved.withColumn("amount", signed).where("amount IS NOT NULL"), owners, "card_number", "__card",
                        derived=True)
            .select("iban", F.col("posting_date").alias("posted"), "tx_id", F.lit("card").alias("entry"), "amount"))


def statements(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bookings of known accounts with the balance after each, in order of time, id and entry.

    The balance is NULL where the account's own balance is no finite number.
    """
    opening = accounts.select(F.col("iban").alias("__iban"),
                              F.when(is_finite(F.col("balance")), F.col("balance")).alias("opening"))
    totals = bookings.groupBy("iban", "posted").agg(F.sum("amount").alias("total"))
    earlier = Window.partitionBy("iban").orderBy("posted").rowsBetween(Window.unboundedPreceding, -1)
    before = (totals.join(opening, F.col("iban") == F.col("__iban"))
              .select("iban", "posted", (F.col("opening") + F.coalesce(F.sum("total").over(earlier), F.lit(0.0)))
                      .alias("before")))
    so_far = Window.partitionBy("iban", "posted").orderBy("tx_id", "entry").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (bookings.withColumn("moved", F.sum("amount").over(so_far)).join(before, ["iban", "posted"])
            .select("iban", "posted", "tx_id", "entry", "amount", (F.col("before") + F.col("moved")).alias("balance")))
