"""Rings, risk flow, client alerts, failure risk, stand-ins and host drift."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from paywatch.operators.risk_flow import flow_risk
from paywatch.operators.rings import find_rings
from paywatch.plans import cards, hosts, networks, networks_sql, screening, screening_sql, sharing
from tests.frames import assert_same, duck, spark_rows

MONDAY = dt.datetime(2026, 3, 2)


def made_up_transfers(n=260, accounts=9):
    """Random transfers between few accounts, one of which takes part in a third of them."""
    draw = random.Random(4)
    party = lambda: "hub" if draw.random() < 0.2 else f"a{draw.randrange(accounts)}"
    return [(f"t{i}", party(), party(), MONDAY + dt.timedelta(hours=draw.randrange(24 * 40)), float(draw.randrange(1, 99)))
            for i in range(n)]


def plain_rings(transfers, hours=168):
    out, week = [], dt.timedelta(hours=hours)

    def follow(chain):
        if len(chain) in (3, 4) and chain[-1][2] == chain[0][1]:
            out.append((len(chain), tuple(t[0] for t in chain), tuple(t[1] for t in chain), min(t[4] for t in chain)))
        if len(chain) < 4:
            for t in transfers:
                if (t[1] == chain[-1][2] and t[1] not in [c[1] for c in chain] and t[3] > chain[-1][3]
                        and t[3] - chain[0][3] <= week):
                    follow([*chain, t])

    for first in transfers:
        follow([first])
    return sorted(out)


def test_rings_equal_a_plain_search(spark):
    rows = made_up_transfers()
    found = find_rings(spark.createDataFrame(
        rows, "tx_id string, debtor_iban string, creditor_iban string, transaction_date timestamp, amount double")).collect()
    assert sorted((r.transfers, tuple(r.tx_ids), tuple(r.accounts), r.amount_min) for r in found) == plain_rings(rows)


def test_risk_equals_a_dense_solution(spark):
    rows = [(a, b, amount) for _, a, b, _, amount in made_up_transfers(80)] + [("x", "y", 1.0), ("y", "y", 3.0)]
    listed = ["a1", "x", "unseen"]
    found = {r.iban: r for r in flow_risk(spark.createDataFrame(rows, "debtor_iban string, creditor_iban string, amount double"),
                                          spark.createDataFrame([(i,) for i in listed], "iban string")).collect()}
    names = sorted({x for row in rows for x in row[:2]} | set(listed))
    paid = np.zeros((len(names),) * 2)
    for a, b, amount in rows:
        paid[names.index(a), names.index(b)] += amount
    shares = paid / np.maximum(paid.sum(axis=1, keepdims=True), 1e-9)
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * shares.T, [float(n in listed) for n in names])
    assert sorted(found) == names
    assert all(found[n].blacklisted == (n in listed) for n in names)
    assert [found[n].risk for n in names] == pytest.approx(exact, rel=1e-3)


@pytest.mark.parametrize("job, sql", [
    (networks.circular_transfers, networks_sql.CIRCULAR_TRANSFERS_SQL),
    (screening.blacklist_recall, screening_sql.BLACKLIST_RECALL_SQL),
    (hosts.host_quality_drift, hosts.HOST_QUALITY_DRIFT_SQL),
])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_jobs_equal_their_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), duck(source), sql)


def card_message(tx_id, client, at, operation="P", error=""):
    when = at.strftime("%Y-%m-%d %H:%M")
    return f"{tx_id},{when},{when},10,EUR,D,1,2,3,4000,{operation},{error},77,{client}"


def test_failure_risk_beats_the_usual_share(spark, sf_small):
    found = cards.card_failure_risk(spark, sf_small).toPandas()
    tx = cards.clean_card_transactions(spark, sf_small, "tx_id", "transaction_date", "operation_code", "tx_type", "error_code").toPandas()
    tx["failed"] = tx.error_code != ""
    past = tx.transaction_date < dt.datetime(2026, 3, 23)
    shares = tx[past].groupby(["operation_code", "tx_type"]).failed.mean().rename("share").reset_index()
    later = tx[~past].merge(shares, how="left").fillna({"share": tx[past].failed.mean()})
    assert sorted(found.tx_id) == sorted(later.tx_id)
    assert found.risk.between(0, 1).all()
    assert ((found.risk - found.failed) ** 2).mean() <= 1.05 * ((later.share - later.failed) ** 2).mean()


def test_stored_failure_model_is_used_again(spark, sf_tiny, monkeypatch):
    kept = []
    train = cards.train_failure_model
    monkeypatch.setattr(cards, "train_failure_model", lambda *a: (kept.append(a[-1]), train(*a)))
    first = {r.tx_id: r.risk for r in cards.card_failure_risk(spark, sf_tiny).collect()}
    again = {r.tx_id: r.risk for r in cards.card_failure_risk(spark, sf_tiny, model_dir=kept[0]).collect()}
    assert len(kept) == 1 and again == pytest.approx(first)


def test_user_model_decides(spark, sf_tiny):
    same = cards.card_decisioning_user_model(spark, sf_tiny, lambda age, gender: None, valid="good", invalid="bad")
    plain = cards.card_decisioning(spark, sf_tiny, valid="good", invalid="bad", scorer=lambda df: df.withColumn("score", F.lit(None).cast("double")))
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, plain.collect()))


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_stand_ins_keep_every_join(spark, request, folder):
    source = request.getfixturevalue(folder)
    out = tempfile.mkdtemp(prefix="paywatch-share-")
    copied = sharing.pseudonymised_topics(spark, source, b"made-up secret", f"{out}/a")
    values = [bytes(r.value).decode() for r in copied.collect()]
    known = {bytes(r.key).decode() for r in spark.read.parquet(f"{source}/account_feed.parquet").select("key").collect()} - {""}
    assert not any(part in known for value in values for part in value.split(","))
    order = lambda df: sorted(map(str, spark_rows(df)[1]))
    kept = spark.read.parquet(f"{source}/transfer_feed.parquet")
    bad = screening.decoded(spark, source, screening.TRANSFER).where("malformed").select("partition", "offset")
    os.makedirs(f"{out}/b")
    kept.join(bad, ["partition", "offset"], "left_anti").write.parquet(f"{out}/b/transfer_feed.parquet")
    spark.read.parquet(f"{source}/blacklist_feed.parquet").write.parquet(f"{out}/b/blacklist_feed.parquet")
    before, after = (screening.transfer_route_summary(spark, f"{out}/{x}").selectExpr("route", "rows", "distinct_tx", "round(amount_total, 4)") for x in "ba")
    assert order(before) == order(after)
    again = sharing.pseudonymised_topics(spark, source, b"made-up secret", f"{out}/c").select("value").collect()
    other = sharing.pseudonymised_topics(spark, source, b"another secret", f"{out}/d").select("value").collect()
    assert sorted(bytes(r.value).decode() for r in again) == sorted(values)
    assert not {bytes(r.value) for r in other} & {v.encode() for v in values if v.strip(",YN")}
