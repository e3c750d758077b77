"""Small feeds with the records that screening and card decisioning must give, written out."""

from __future__ import annotations

import datetime as dt

from paywatch.operators.screening import screen_transfers, screen_transfers_as_of
from paywatch.plans import cards
from paywatch.sources.decode import decode
from paywatch.sources.feeds import ENVELOPE
from paywatch.sources.layouts import BLACKLIST, TRANSFER

VALID, INVALID = "transaction-transfer-topic-valid", "transaction-transfer-topic-invalid"


def feed(spark, *records: tuple[str, str]):
    """Messages with rising offsets; each is its text and the time of day of its delivery."""
    rows = [(None, text.encode(), "t", 0, i, dt.datetime.fromisoformat(f"2026-03-02 {time}"))
            for i, (text, time) in enumerate(records)]
    return spark.createDataFrame(rows, ENVELOPE)


def transfer(tx_id: str, amount: str, creditor: str) -> str:
    return f"{tx_id},2026-03-02 10:15,2026-03-03 08:05,{amount},EUR,D,001,002,0308,{creditor},SK9"


def screened(tx_id: str, amount: str, creditor: str, flag: str) -> str:
    return f"{tx_id},2026-03-02 10:15:00,2026-03-03 08:05:00,{amount},D,001,002,0308,{creditor},SK9,{flag}"


def test_screened_records(spark):
    flags = ["good,N", "bad,N", "bad,Y", "lower,n", "empty,", "missing"]
    updates = decode(feed(spark, *[(f, "09:00") for f in flags]), BLACKLIST)
    sent = [("t1", "NaN", "good"), ("t2", "10000000", "bad"), ("t3", "5", "lower"), ("t4", "-0.0", "empty"),
            ("t5", "5", "missing"), ("t6", "abc", "good"), ("t7", "5", "unlisted")]
    transfers = decode(feed(spark, *[(transfer(*t), "10:00") for t in sent]), TRANSFER)
    assert {r.key: (r.value, r.topic) for r in screen_transfers(transfers, updates).collect()} == {
        "t1": (screened("t1", "NaN", "good", "N"), VALID),
        "t2": (screened("t2", "1.0E7", "bad", "Y"), INVALID),
        "t3": (screened("t3", "5.0", "lower", "n"), INVALID),
        "t4": (screened("t4", "-0.0", "empty", ""), INVALID),
        "t5": (None, INVALID),
        "t6": (None, VALID),
    }


def test_screening_by_the_flag_in_force(spark):
    updates = decode(feed(spark, ("a,Y", "12:00"), ("a,N", "11:00"), ("a,N", "13:00"), ("a,Y", "13:00")), BLACKLIST)
    times = {"before": "10:59", "first": "11:00", "late": "12:30", "equal": "13:00", "after": "18:00"}
    transfers = decode(feed(spark, *[(transfer(k, "5", "a"), t) for k, t in times.items()]), TRANSFER)
    assert {r.key: r.topic for r in screen_transfers_as_of(transfers, updates).collect()} == {
        "first": VALID, "late": VALID, "equal": INVALID, "after": INVALID}


def test_decided_card_records(spark, tmp_path):
    # Invented clients and card transactions.
    card = lambda tx_id, amount, error, client: (
        f"{tx_id},2026-03-02 10:00,2026-03-02 10:00,{amount},EUR,D,001,002,0308,4001,Z,{error},0042,{client}", "10:00")
    decided = lambda tx_id, amount, error, client, message: (
        f"{tx_id},2026-03-02T10:00,2026-03-02T10:00,{amount},EUR,D,001,002,0308,4001,Z,{error},0042,{client},{message}")
    feed(spark, card("c1", "50", "", "k1"), card("c2", "5", "WRONG_PIN", "k1"), card("c3", "x", "", "k1"),
         card("c4", "5", "", "k2"), card("c5", "5", "", "k3")).write.parquet(f"{tmp_path}/card_tx_feed.parquet")
    feed(spark, ("k1,Eva,Vzor,30,F,N,500.0", "09:00"), ("k1,Eva,Vzor,30,F,N,10.0", "09:00"),
         ("k2,Jan,Vzor,old,M,Y,500.0", "09:00")).write.parquet(f"{tmp_path}/client_feed.parquet")
    spark.createDataFrame([(1, "limit", "amount > client_limit", "review", "over limit")],
                          "position int, name string, condition string, topic string, rule_message string"
                          ).write.parquet(f"{tmp_path}/decision_rules.parquet")
    accepted = ("transaction-card-topic-valid", "c1", decided("c1", "50.0", "", "k1", ""))
    refused = ("transaction-card-topic-invalid", "c2", decided("c2", "5.0", "WRONG_PIN", "k1", ""))
    review = ("review", "c1", decided("c1", "50.0", "", "k1", "over limit"))

    every = cards.card_decisioning(spark, str(tmp_path), f"{tmp_path}/every")
    assert sorted(map(tuple, every.collect())) == sorted([accepted, review, refused, refused])
    current = cards.card_decisioning_current_client(spark, str(tmp_path), f"{tmp_path}/current")
    assert sorted(map(tuple, current.collect())) == sorted([review, refused])
    rejects = spark.read.parquet(f"{tmp_path}/every/rejects").select("tx_id", "reason").collect()
    assert sorted(map(tuple, rejects)) == [
        ("c3", "malformed_transaction"), ("c3", "malformed_transaction"), ("c4", "bad_age")]
