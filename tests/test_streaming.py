"""Streaming scenarios over several micro-batches, each fed as its own file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from paywatch.plans import streams as st
from paywatch.sources.feeds import ENVELOPE, read_feed_stream
from paywatch.sources.sinks import ROUTED, read_batches
from paywatch.streaming import cards as sc


class Feed:
    """A folder that receives one Parquet file per step, watched as a stream."""

    def __init__(self, spark, root: str, name: str):
        self.spark, self.path, self.n = spark, os.path.join(root, name), 0
        os.makedirs(self.path)

    def send(self, *values: str, keyed: bool = True):
        ts = dt.datetime(2026, 3, 2, 10, 0) + dt.timedelta(minutes=self.n)
        rows = [((v.split(",")[0].encode() if keyed else None), v.encode(), "t", 0,
                 self.n * 100 + i, ts) for i, v in enumerate(values)]
        self.spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(
            os.path.join(self.path, f"step{self.n:03d}"))
        self.n += 1

    def stream(self):
        return read_feed_stream(self.spark, f"{self.path}/*")


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="paywatch-stream-")


def tx(tid: str, creditor: str, debtor: str = "SK00") -> str:
    return f"{tid},2026-03-02 10:15,2026-03-02 10:15,100,EUR,D,001,002,0308,{creditor},{debtor}"


def routed(spark, path):
    return {(r.key, r.topic) for r in read_batches(spark, path, ROUTED).collect()}


def card(tid: str, client: str, error: str = "") -> str:
    return f"{tid},2026-03-02 10:00,2026-03-02 10:00,50,EUR,D,001,002,0308,4001,Z,{error},0042,{client}"


def client(cid: str, limit: str = "500.0") -> str:
    # Invented client record for the test.
    return f"{cid},Eva,Vzor,30,F,N,{limit}"


def decide_step(spark, root, cards: Feed, clients: Feed, rules, out):
    sc.decide_cards_stream(cards.stream(), clients.stream(), rules, f"{root}/ck/cards",
                           [sc.routed_sink(out)], rejects_path=f"{root}/rejects").awaitTermination()


def test_late_client_releases_waiting_transaction(spark, root):
    cards, clients = Feed(spark, root, "cards"), Feed(spark, root, "clients")
    out = f"{root}/out"
    cards.send(card("k1", "c9"), keyed=False)
    clients.send(client("c1"))
    decide_step(spark, root, cards, clients, [], out)
    assert read_batches(spark, out, ROUTED).count() == 0
    clients.send(client("c9"))
    decide_step(spark, root, cards, clients, [], out)
    rows = read_batches(spark, out, ROUTED).collect()
    assert [(r.key, r.topic) for r in rows] == [("k1", "transaction-card-topic-valid")]
    assert rows[0].value.endswith(",0042,c9,")


def test_second_client_record_re_emits(spark, root):
    cards, clients = Feed(spark, root, "cards"), Feed(spark, root, "clients")
    out = f"{root}/out"
    clients.send(client("c1"))
    cards.send(card("k1", "c1", "WRONG_PIN"), keyed=False)
    decide_step(spark, root, cards, clients, [], out)
    clients.send(client("c1", "900.0"))
    decide_step(spark, root, cards, clients, [], out)
    rows = read_batches(spark, out, ROUTED).collect()
    assert sorted((r.key, r.topic) for r in rows) == [
        ("k1", "transaction-card-topic-invalid"), ("k1", "transaction-card-topic-invalid")]


def test_stream_jobs_equal_batch_jobs(spark, sf_tiny):
    from paywatch.plans import cards, screening
    pairs = [(st.transfer_screening_stream, screening.transfer_screening),
             (st.card_decisioning_stream, cards.card_decisioning),
             (st.card_burst_events, st.card_bursts_batch)]
    for stream_job, batch_job in pairs:
        a, b = stream_job(spark, sf_tiny), batch_job(spark, sf_tiny)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    mat = st.blacklist_materialize_stream(spark, sf_tiny)
    from paywatch.plans.decoding import decode_blacklist_updates
    dec = decode_blacklist_updates(spark, sf_tiny)
    assert mat.exceptAll(dec).count() == 0 and dec.exceptAll(mat).count() == 0


def test_hourly_monitor_matches_batch_screening(spark, sf_tiny):
    from paywatch.plans import screening
    from paywatch.plans.common import decoded
    from paywatch.sources.layouts import BLACKLIST, TRANSFER
    from paywatch.operators.screening import attach_flag, current_flags, route_column
    t = decoded(spark, sf_tiny, TRANSFER)
    flagged = attach_flag(t, current_flags(decoded(spark, sf_tiny, BLACKLIST)))
    want = (flagged.groupBy(F.window("broker_time", "1 hour").alias("w"),
                            route_column(F.col("blacklisted")).alias("route"))
            .count().select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "route", F.col("count").alias("rows")))
    got = st.screened_transfers_hourly(spark, sf_tiny)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert sum(r.rows for r in got.collect()) == screening.transfer_screening(spark, sf_tiny).count()


def test_stream_deduplication_keeps_one_row_per_id(spark, root):
    from paywatch.streaming.dedupe import deduplicate_stream
    tr = Feed(spark, root, "tr")
    tr.send(tx("t1", "SKA"), tx("t2", "SKB"), tx("t1", "SKA"))
    deduplicate_stream(tr.stream(), f"{root}/dedup", f"{root}/ck").awaitTermination()
    tr.send(tx("t2", "SKB"), tx("t3", "SKC"))
    deduplicate_stream(tr.stream(), f"{root}/dedup", f"{root}/ck").awaitTermination()
    ids = sorted(r.tx_id for r in spark.read.parquet(f"{root}/dedup").collect())
    assert ids == ["t1", "t2", "t3"]
