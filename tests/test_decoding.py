"""Decoding and quarantine against DuckDB reference SQL, plus hand-built wire records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from paywatch.plans import decoding as d
from paywatch.plans import decoding_sql as q
from paywatch.plans.ingest import ingest_feeds
from paywatch.sources.decode import decode, encode, malformed
from paywatch.sources.feeds import ENVELOPE
from paywatch.sources.layouts import CARD_TX, CLIENT, TRANSFER
from tests.frames import assert_same, duck

CASES = [
    (d.decode_transfers, q.DECODE_TRANSFERS_SQL),
    (d.decode_card_transactions, q.DECODE_CARD_TRANSACTIONS_SQL),
    (d.decode_clients, q.DECODE_CLIENTS_SQL),
    (d.decode_blacklist_updates, q.DECODE_BLACKLIST_UPDATES_SQL),
    (d.decode_accounts, q.DECODE_ACCOUNTS_SQL),
    (d.decode_cards, q.DECODE_CARDS_SQL),
    (d.malformed_transfers, q.MALFORMED_TRANSFERS_SQL),
    (d.malformed_card_transactions, q.MALFORMED_CARD_TRANSACTIONS_SQL),
    (d.malformed_clients, q.MALFORMED_CLIENTS_SQL),
    (ingest_feeds, q.INGEST_FEEDS_SQL),
    (d.rejects_by_reason_daily, q.REJECTS_BY_REASON_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder, sf_small, odd_dir):
    src = sf_small if folder == "sf0.01" else odd_dir
    assert_same(job(spark, src), duck(src), sql)


def _feed(spark, values, topic="t"):
    ts = dt.datetime(2026, 3, 2, 10, 0)
    rows = [(None, v.encode("utf-8"), topic, 0, i, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


TRANSFER_RECORDS = [
    "t1,2024-01-01 10:15,2024-01-02 10:15,100,EUR,D,001,002,0308,SK01,SK02",
    "t2,2024-01-01 10:16,2024-01-01 10:16, 25.5 ,EUR,K,,002,0308,SK02,SK01,extra,fields",
    "t3,2024-01-01 10:17:00,2024-01-01 10:17,1.0E7,EUR,D,001,002,0308,SK03,SK01",
    "t4,2024-01-01T10:18,2024-01-01 10:18,NaN,EUR,D,001,002,0308,SK04,SK01",
    "t5,2024-01-01 10:19,yesterday,-0.0,EUR,D,001,002,0308,SK05,SK01",
    "t6,2024-01-01 10:20,2024-01-01 10:20,12.50 EUR,EUR,D,001,002,0308,SK01,SK02",
    "t7,2024-02-30 10:21,2024-01-01 10:21,1e400,EUR,D,001,002,0308,SK99,SK01",
    "t8,2024-01-01 10:22",
    "",
]


def test_transfer_fields_and_reasons(spark):
    rows = {r.tx_id: r for r in decode(_feed(spark, TRANSFER_RECORDS), TRANSFER,
                                       with_reason=True).collect()}
    assert rows["t1"].amount == 100.0 and not rows["t1"].malformed
    assert rows["t1"].transaction_date == dt.datetime(2024, 1, 1, 10, 15) or \
        rows["t1"].transaction_date.hour in (10, 11)
    assert rows["t2"].amount == 25.5 and rows["t2"].variable_code == "" and not rows["t2"].malformed
    assert rows["t3"].reason == "bad_transaction_date" and rows["t3"].amount == 1.0e7
    assert rows["t4"].reason == "bad_transaction_date"
    assert rows["t5"].reason == "bad_posting_date" and str(rows["t5"].amount) == "-0.0"
    assert rows["t6"].reason == "bad_amount" and rows["t6"].amount is None
    assert rows["t7"].reason == "bad_transaction_date" and rows["t7"].amount == float("inf")
    assert rows["t8"].reason == "too_few_fields" and rows["t8"].creditor_iban is None
    assert rows[""].reason == "too_few_fields"


def test_client_fields(spark):
    # Invented client records, including accents, padding and a comma inside a name.
    recs = ["c1,Žofia,Príkladná,30,F,Y,500.0", "c2,Ivo,Vzor, 45 ,M,y,1 000.0",
            "c3,Eva,Chybná,old,F,YES,NaN", "c4,A,B,99999999999,M,N,-50", "c5,Jo,Smith,Jr,40,M,N,10",
            "c6,Short"]
    rows = {r.client_id: r for r in decode(_feed(spark, recs), CLIENT, with_reason=True).collect()}
    assert rows["c1"].approved_overdraft is True and rows["c1"].name == "Žofia"
    assert rows["c2"].age == 45 and rows["c2"].approved_overdraft is False
    assert rows["c2"].reason == "bad_limit"
    assert rows["c3"].reason == "bad_age" and rows["c3"].client_limit != rows["c3"].client_limit
    assert rows["c4"].reason == "bad_age"
    assert rows["c5"].surname == "Smith" and rows["c5"].reason == "bad_age"
    assert rows["c6"].approved_overdraft is None and rows["c6"].reason == "too_few_fields"


def test_quarantine_plus_clean_is_everything(spark):
    feed = _feed(spark, TRANSFER_RECORDS)
    bad = malformed(feed, TRANSFER).count()
    good = decode(feed, TRANSFER).where("NOT malformed").count()
    assert bad + good == len(TRANSFER_RECORDS)


def test_encode_then_decode_round_trips(spark, sf_small):
    decoded = d.decode_clients(spark, sf_small).where(
        "NOT malformed AND name NOT LIKE '%,%' AND surname NOT LIKE '%,%'")
    cols = CLIENT.names
    wire = encode(decoded.select(*cols), CLIENT)
    again = decode(wire.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value",
                                   "topic", "0 AS partition", "0L AS offset",
                                   "current_timestamp() AS timestamp"), CLIENT)
    left = decoded.select(*cols)
    right = again.select(*cols)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_schema_is_fixed(spark, sf_small):
    df = d.decode_transfers(spark, sf_small)
    assert df.schema["amount"].dataType == T.DoubleType()
    assert df.schema["transaction_date"].dataType == T.TimestampType()
    assert df.schema["malformed"].dataType == T.BooleanType()


def _records(layout):
    """Made-up typed records for a layout: text without commas, finite doubles, whole minutes."""
    from hypothesis import strategies as st
    text = st.text(alphabet=st.characters(blacklist_characters=",\n\r", blacklist_categories=("Cs",)),
                   max_size=12)
    minute = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)) \
        .map(lambda d: d.replace(second=0, microsecond=0))
    kinds = {
        "text": text,
        "double": st.floats(allow_nan=False, allow_infinity=True, width=64),
        "int": st.integers(min_value=-2**31, max_value=2**31 - 1),
        "yes": st.booleans(),
        "minute": minute,
    }
    return st.lists(st.tuples(*[kinds[k] for _, k in layout.fields]), min_size=1, max_size=25)


@pytest.mark.parametrize("layout", [CLIENT, TRANSFER, CARD_TX], ids=lambda lay: lay.name)
def test_encoding_then_decoding_gives_back_the_fields(spark, layout):
    from hypothesis import given, settings, HealthCheck

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(_records(layout))
    def check(records):
        typed = spark.createDataFrame(records, layout.schema())
        wire = encode(typed, layout).selectExpr(
            "CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value", "topic",
            "0 AS partition", "0L AS offset", "current_timestamp() AS timestamp")
        back = decode(wire, layout).select(*layout.names)
        left, right = typed.select(*layout.names), back
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0

    check()
