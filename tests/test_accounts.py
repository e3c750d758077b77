"""Statements, unusual amounts, duplicate clients and transfers that wait for a listing."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F
from paywatch.operators.statements import statements
from paywatch.operators.unusual_amounts import by_side, summarise_amounts, unusual_amounts
from paywatch.plans import accounts, screening_sql
from paywatch.plans.reports import clean_transfers
from paywatch.plans.streams import state_settings
from paywatch.sources.feeds import read_feed, read_feed_stream
from paywatch.streaming.listings import HISTORY, changed_decisions, hold_transfers_stream, read_waiting
from tests.frames import assert_same, duck

MONDAY = dt.datetime(2026, 3, 2)


def test_statements_equal_sql(spark, odd_dir):
    assert assert_same(accounts.account_statements(spark, odd_dir), duck(odd_dir), accounts.ACCOUNT_STATEMENTS_SQL, rel=1e-6)


def test_balance_follows_time_then_id_then_entry(spark):
    later = MONDAY + dt.timedelta(minutes=1)
    bookings = [("a", later, "t1", "card", -5.0), ("a", MONDAY, "t2", "transfer_out", -1.0), ("a", MONDAY, "t2", "transfer_in", 1.0),
                ("a", MONDAY, "t1", "card", 10.0), ("b", MONDAY, "t3", "card", 1.0), ("unknown", MONDAY, "t4", "card", 1.0)]
    found = statements(spark.createDataFrame(bookings, "iban string, posted timestamp, tx_id string, entry string, amount double"),
                       spark.createDataFrame([("a", 100.0), ("b", math.inf)], "iban string, balance double")).collect()
    assert {(r.iban, r.posted, r.tx_id, r.entry): r.balance for r in found} == {
        ("a", MONDAY, "t1", "card"): 110.0, ("a", MONDAY, "t2", "transfer_in"): 111.0,
        ("a", MONDAY, "t2", "transfer_out"): 110.0, ("a", later, "t1", "card"): 105.0, ("b", MONDAY, "t3", "card"): None}


def made_up_payments(n=9000):
    """Random transfers, half of them to one payee, so that its history exceeds what a sketch keeps exactly."""
    draw = random.Random(6)
    return [(f"t{i}", "hub" if draw.random() < 0.5 else f"a{draw.randrange(20)}", draw.choice(["", "b1", "b2", "b3"]),
             MONDAY + dt.timedelta(hours=draw.randrange(24 * 6)), draw.choice([draw.lognormvariate(3, 1), 50.0])) for i in range(n)]


def test_unusual_amounts_keep_the_rank_bound_and_judge_a_day_alone(spark, scratch_dir):
    transfers = spark.createDataFrame(
        made_up_payments(), "tx_id string, creditor_iban string, debtor_iban string, transaction_date timestamp, amount double").cache()
    found = {(r.tx_id, r.side): r for r in unusual_amounts(transfers, summarise_amounts(transfers)).collect()}
    amounts = {}
    for r in by_side(transfers).collect():
        amounts.setdefault((r.side, r.iban), {}).setdefault(r.day, []).append(r)
    for (side, iban), days in amounts.items():
        for day, rows in days.items():
            history = sorted(e.amount for earlier in days if earlier < day for e in days[earlier])
            n = len(history)
            for r in rows:
                hit = found.get((r.tx_id, side))
                if hit is None:
                    assert n < 10 or r.amount <= history[-1]
                    continue
                assert hit.earlier == n >= 10 and hit.amount > hit.usual_max
                first, last = bisect_left(history, hit.usual_max) + 1, bisect_right(history, hit.usual_max)
                assert first <= last and first - 0.01 * n <= math.ceil(0.99 * n) <= last + 0.01 * n
    # The last day by stored summaries and its own transfers alone; small histories are judged exactly.
    last = F.to_date("transaction_date") == F.lit(MONDAY.date() + dt.timedelta(days=5))
    table = f"{scratch_dir}/daily-amounts"
    summarise_amounts(transfers.where(~last)).write.parquet(table)
    alone = {(r.tx_id, r.side) for r in unusual_amounts(transfers.where(last), spark.read.parquet(table)).collect() if r.earlier < 2000}
    days = {r.tx_id for r in transfers.where(last).select("tx_id").collect()}
    assert alone == {k for k, r in found.items() if k[0] in days and r.earlier < 2000} != set()


def test_unusual_amounts_of_the_feed(spark, odd_dir):
    transfers = {r.tx_id: r.amount for r in clean_transfers(spark, odd_dir, "amount").collect()}
    found = accounts.unusual_transfer_amounts(spark, odd_dir).collect()
    assert found and all(r.amount == transfers[r.tx_id] > r.usual_max and r.earlier >= 10 for r in found)


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def misspelt_names():
    """Random names of every length class with up to two edits more than are allowed."""
    draw, names = random.Random(1), set()
    for length in (3, 9, 10, 11, 18, 19, 20, 21, 29, 30, 31, 45, 103, 210):
        for _ in range(2):
            name = "".join(draw.choice("abcde é") for _ in range(length))
            names.add(name)
            for _ in range(10):
                typed = list(name)
                for _ in range(draw.randrange(1, length // 10 + 3)):
                    i = draw.randrange(len(typed))
                    typed[i:i + draw.choice([0, 1, 1])] = draw.choice(["", "a", "é"])
                    typed = typed or ["x"]
                names.add("".join(typed))
    return sorted(names)


def test_waiting_transfers_whatever_is_read_first(spark, sf_tiny):
    """Transfers are read first, then late updates, then early ones, which correct decisions; each after a restart."""
    work = tempfile.mkdtemp(prefix="paywatch-waiting-")
    updates = read_feed(spark, sf_tiny, "blacklist_feed", spread=False)
    middle = updates.approxQuantile("offset", [0.3], 0.0)[0]
    transfers = read_feed(spark, sf_tiny, "transfer_feed", spread=False)
    in_transfers, in_updates = f"{work}/transfers", f"{work}/updates"
    transfers.coalesce(1).write.parquet(in_transfers)
    for step in (updates.limit(0), updates.where(F.col("offset") > middle), updates.where(F.col("offset") <= middle)):
        step.coalesce(1).write.mode("append").parquet(in_updates)
        with state_settings(spark):
            hold_transfers_stream(read_feed_stream(spark, in_updates), read_feed_stream(spark, in_transfers), f"{work}/table",
                                  f"{work}/topics", f"{work}/checkpoint", parts=2).awaitTermination()
    found = read_waiting(spark, f"{work}/table")
    con = duck(sf_tiny)
    assert assert_same(found, con, screening_sql.TRANSFERS_AWAITING_LISTING_SQL)
    # The last message of each key in a topic counts; one without a value takes the record back.
    sent = spark.read.parquet(f"{work}/topics").groupBy("topic", "key").agg(
        F.max_by(F.struct("value"), "batch_id").alias("last"), F.count(F.lit(1)).alias("n"))
    released = {(r.topic, r.tx_id): r.blacklisted for r in found.where("released IS NOT NULL").collect()}
    kept = {(r.topic, r.key): r.last.value for r in sent.collect() if r.last.value is not None}
    assert kept and set(kept) <= set(released)
    assert all(value.endswith(f",{released[key]}") for key, value in kept.items())
    assert sent.where("n > 1").count()


def test_first_delivery_of_a_waiting_transfer_counts_though_read_later(spark):
    """Made-up messages: the second batch brings an earlier delivery of the transfer."""
    hour = lambda n: MONDAY + dt.timedelta(hours=n)
    history = spark.createDataFrame([("a", None, 0, 5, hour(5), "N", None, 0, "status"),
                                     ("a", "t", 0, 3, hour(3), None, "raw", 0, "transfer"),
                                     ("a", "t", 0, 2, hour(2), None, "raw", 1, "transfer")], HISTORY)
    found = changed_decisions(history, 1).select("tx_id", "delivered", "waits", "released", "was_released").collect()
    assert [tuple(r) for r in found] == [("t", hour(2), True, hour(5), True)]
