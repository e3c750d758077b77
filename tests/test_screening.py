"""Screening jobs against their DuckDB reference SQL and hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paywatch.plans import screening as s
from paywatch.plans import screening_sql as q
from tests.frames import assert_same, duck

CASES = [
    (s.blacklist_current, q.BLACKLIST_CURRENT_SQL),
    (s.blacklist_current_upsert, q.BLACKLIST_CURRENT_UPSERT_SQL),
    (s.transfer_screening, q.TRANSFER_SCREENING_SQL),
    (s.transfer_screening_debtor, q.TRANSFER_SCREENING_DEBTOR_SQL),
    (s.transfer_blacklist_join, q.TRANSFER_BLACKLIST_JOIN_SQL),
    (s.transfer_unmatched, q.TRANSFER_UNMATCHED_SQL),
    (s.transfer_route_summary, q.TRANSFER_ROUTE_SUMMARY_SQL),
    (s.debtor_blacklisted_transfers, q.DEBTOR_BLACKLISTED_TRANSFERS_SQL),
    (s.top_invalid_creditors, q.TOP_INVALID_CREDITORS_SQL),
    (s.blacklist_flag_history, q.BLACKLIST_FLAG_HISTORY_SQL),
    (s.transfer_deduplicated, q.TRANSFER_DEDUPLICATED_SQL),
    (s.transfer_screening_asof, q.TRANSFER_SCREENING_ASOF_SQL),
    (s.blacklist_exposure_hops, q.BLACKLIST_EXPOSURE_HOPS_SQL),
    (s.transfer_screening_both_parties, q.TRANSFER_SCREENING_BOTH_PARTIES_SQL),
    (s.blacklist_flapping_accounts, q.BLACKLIST_FLAPPING_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder, sf_small, odd_dir):
    src = sf_small if folder == "sf0.01" else odd_dir
    assert_same(job(spark, src), duck(src), sql) >= 0


def test_screened_plus_unmatched_is_every_transfer(spark, sf_small):
    total = spark.read.parquet(f"{sf_small}/transfer_feed.parquet").count()
    joined = s.transfer_blacklist_join(spark, sf_small).count()
    unmatched = s.transfer_unmatched(spark, sf_small).count()
    assert joined + unmatched == total


def test_route_summary_adds_up(spark, sf_small):
    rows = s.transfer_route_summary(spark, sf_small).collect()
    assert {r.route for r in rows} == {"transaction-transfer-topic-valid",
                                       "transaction-transfer-topic-invalid", "unmatched"}
    assert sum(r.rows for r in rows) == spark.read.parquet(f"{sf_small}/transfer_feed.parquet").count()


def test_as_of_equals_current_when_updates_precede_transfers(spark, sf_small):
    from paywatch.operators.screening import screen_transfers, screen_transfers_as_of
    from paywatch.plans.common import decoded
    from paywatch.sources.layouts import BLACKLIST, TRANSFER
    transfers = decoded(spark, sf_small, TRANSFER)
    updates = decoded(spark, sf_small, BLACKLIST).withColumn(
        "broker_time", F.lit("2000-01-01 00:00:00").cast("timestamp"))
    a = screen_transfers(transfers, updates).exceptAll(screen_transfers_as_of(transfers, updates))
    b = screen_transfers_as_of(transfers, updates).exceptAll(screen_transfers(transfers, updates))
    assert a.count() == 0 and b.count() == 0


def test_deduplicated_is_idempotent(spark, sf_small):
    from paywatch.operators.latest import first_per_key
    from paywatch.operators.screening import TRANSFER_FIELDS
    once = s.transfer_deduplicated(spark, sf_small)
    cols = TRANSFER_FIELDS[1:] + ["partition", "offset", "broker_time"]
    twice = first_per_key(once.drop("deliveries"), ["tx_id"], cols, count_as="deliveries")
    assert twice.where("deliveries <> 1").count() == 0
    assert once.drop("deliveries").exceptAll(twice.drop("deliveries")).count() == 0


def test_both_parties_routes_the_same_transfers(spark, sf_small):
    both = s.transfer_screening_both_parties(spark, sf_small)
    assert both.count() == s.transfer_screening(spark, sf_small).count()
    assert both.where("failed_party IS NULL AND topic <> 'transaction-transfer-topic-valid'").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    a = s.transfer_screening(spark, sf_small).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = s.transfer_screening(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_scans_read_only_the_value_column(spark, sf_small):
    plan = s.screened_transfers(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("timestamp" not in line and "key:" not in line for line in schemas)
