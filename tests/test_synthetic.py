"""Generated tables: sizes, frequencies within four standard errors, keys and determinism."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from paywatch.operators import synthetic as syn
from paywatch.plans import synthetic as jobs
from paywatch.sources.feeds import read_name_lists

POP = syn.Population(4000, seed=7)
PERIOD = syn.TimeWindow(dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 30))
UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def within(count: int, n: int, p: float) -> bool:
    se = math.sqrt(n * p * (1 - p))
    return abs(count - n * p) <= 4 * se + 1e-9


@pytest.fixture(scope="module")
def clients(spark, sf_tiny):
    return syn.generate_clients(spark, read_name_lists(spark, sf_tiny), POP).cache()


@pytest.fixture(scope="module")
def accounts(spark):
    return syn.generate_accounts(spark, POP).cache()


@pytest.fixture(scope="module")
def cards(spark):
    return syn.generate_cards(spark, POP).cache()


def test_clients(clients, spark, sf_tiny):
    rows = clients.collect()
    assert len(rows) == POP.n_clients
    assert len({r.client_id for r in rows}) == POP.n_clients
    assert all(UUID.match(r.client_id) for r in rows)
    assert within(sum(r.gender == "M" for r in rows), len(rows), 0.5)
    assert within(sum(r.approved_overdraft for r in rows), len(rows), 21 / 101)
    assert all(18 <= r.age <= 80 and 100 <= r.client_limit <= 1500 for r in rows)
    assert within(sum(r.age == 18 for r in rows), len(rows), 1 / 63)
    words = syn.word_lists(read_name_lists(spark, sf_tiny)).collect()
    allowed = {(w.gender, w.list_name, w.entry) for w in words}
    assert all((r.gender, "name", r.name) in allowed and (r.gender, "surname", r.surname) in allowed
               for r in rows)
    assert all(w.entry == w.entry.strip() and w.entry for w in words)


def test_accounts_and_cards(clients, accounts, cards):
    ids = {r.client_id for r in clients.select("client_id").collect()}
    acc = accounts.collect()
    assert len({a.iban for a in acc}) == len(acc)
    assert all(re.fullmatch(r"SK[0-9]{21}", a.iban) and a.client_id in ids for a in acc)
    per_client = {}
    for a in acc:
        per_client[a.client_id] = per_client.get(a.client_id, 0) + 1
    assert set(per_client) == ids
    for k in (1, 2, 3):
        assert within(sum(v == k for v in per_client.values()), len(ids), 1 / 3)
    assert within(sum(a.account_type == "K" for a in acc), len(acc), 0.5)
    assert within(sum(a.account_type == "D" for a in acc), len(acc), 0.25)
    ibans = {a.iban for a in acc}
    crd = cards.collect()
    assert len({c.card_number for c in crd}) == len(crd)
    assert all(c.iban in ibans for c in crd)
    assert all(re.fullmatch(r"[45][0-9]{15}", c.card_number) for c in crd)
    assert all((c.issuer == "V") == c.card_number.startswith("4") for c in crd)
    assert all(re.fullmatch(r"(0[1-9]|1[0-2])/2[1-4]", c.expiration) for c in crd)
    assert all(re.fullmatch(r"[0-9]{3}", c.cvv) for c in crd)
    assert within(sum(c.issuer == "V" for c in crd), len(crd), 0.5)


def test_transfers(spark, accounts):
    n = 20000
    t = syn.generate_transfers(spark, POP, n, PERIOD).collect()
    assert len(t) == n and len({r.tx_id for r in t}) == n
    ibans = {a.iban for a in accounts.collect()}
    assert all(r.creditor_iban in ibans and r.debtor_iban in ibans for r in t)
    assert all(r.creditor_iban != r.debtor_iban for r in t)
    start, end = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 30)
    assert all(start <= r.transaction_date < end and r.transaction_date.second == 0 for r in t)
    same = sum(r.posting_date == r.transaction_date for r in t)
    assert within(same, n, 0.5 + 0.5 / 49)
    assert all(0 <= (r.posting_date - r.transaction_date).total_seconds() / 3600 <= 48 for r in t)
    assert all(10 <= r.amount <= 2000 and r.currency == "EUR" for r in t)
    assert within(sum(r.tx_type == "D" for r in t), n, 0.5)
    assert all(len(r.variable_code) == 10 and len(r.constant_code) == 4 for r in t)


def test_card_transactions(spark, clients, cards):
    n = 20000
    rows = syn.generate_card_transactions(spark, POP, n, PERIOD).collect()
    assert len(rows) == n and len({r.tx_id for r in rows}) == n
    numbers = {c.card_number for c in cards.collect()}
    assert all(r.card_number in numbers for r in rows)
    for op in "AZVWP":
        assert within(sum(r.operation_code == op for r in rows), n, 0.2)
    p = 41 / 101
    a = [r for r in rows if r.operation_code == "A"]
    assert within(sum(r.error_code == "WRONG_PIN" for r in a), len(a), p)
    wd = [r for r in rows if r.operation_code == "W" and r.tx_type == "D"]
    assert within(sum(r.error_code == "INSUFFICIENT_RESOURCES" for r in wd), len(wd), p)
    pd_ = [r for r in rows if r.operation_code == "P" and r.tx_type == "D"]
    assert within(sum(r.error_code == "LIMIT_OVERDRAFT" for r in pd_), len(pd_), p / 2)
    assert all(r.error_code == "" for r in rows
               if r.operation_code in "ZV" or (r.operation_code in "WP" and r.tx_type == "K"))
    assert all(re.fullmatch(r"[0-9]{4}", r.merchant_code) for r in rows)


def test_same_rows_whatever_the_partitioning(spark):
    a = syn.generate_card_transactions(spark, POP, 5000, PERIOD, num_partitions=1)
    b = syn.generate_card_transactions(spark, POP, 5000, PERIOD, num_partitions=13)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = syn.generate_cards(spark, POP, num_partitions=3)
    d = syn.generate_cards(spark, POP, num_partitions=11)
    assert c.exceptAll(d).count() == 0


def test_card_owner_is_client_of_the_card(spark, clients, accounts, cards):
    tx = syn.generate_card_transactions(spark, POP, 3000, PERIOD)
    owner = cards.join(accounts, "iban").select("card_number", F.col("client_id").alias("owner"))
    mismatched = tx.join(owner, "card_number").where(F.col("owner") != F.col("client_id")).count()
    assert mismatched == 0


@pytest.mark.parametrize("job", [jobs.generate_accounts, jobs.generate_transfers, jobs.generate_card_transactions])
def test_given_parameters_decide_the_rows_whatever_the_feeds(spark, job, sf_tiny, odd_dir):
    rows = lambda folder, **kw: sorted(map(str, job(spark, folder, n=60, **kw).collect()))
    assert rows(sf_tiny, seed=7) == rows(odd_dir, seed=7) != rows(sf_tiny, seed=8)


def test_transfers_lie_in_the_given_window(spark, sf_tiny):
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    made = jobs.generate_transfers(spark, sf_tiny, n=50, start=start, end=end)
    assert made.count() == made.where("to_date(transaction_date) = '2025-01-01'").count() == 50
