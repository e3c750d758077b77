"""Reference-data jobs and reports against DuckDB reference SQL, plus sketch error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from paywatch.plans import reports as p
from paywatch.plans import reports_sql as pq
from tests.frames import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_cards_within_error_bound(spark, folder, sf_small, odd_dir):
    src = sf_small if folder == "sf0.01" else odd_dir
    exact = {row[0]: (row[1], row[2]) for row in
             duck(src).execute(pq.EXACT_DISTINCT_CARDS_SQL).fetchall()}
    got = {row.merchant_code: (row.transactions, row.distinct_cards)
           for row in p.approx_distinct_cards_per_merchant(spark, src).collect()}
    assert set(got) == set(exact)
    for m, (n, est) in got.items():
        n_exact, d_exact = exact[m]
        assert n == n_exact
        bound = 0.05 * d_exact if n >= 1000 else max(0.10 * d_exact, 3)
        assert abs(est - d_exact) <= bound, (m, est, d_exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder, sf_small, odd_dir):
    src = sf_small if folder == "sf0.01" else odd_dir
    counts = dict(duck(src).execute(pq.EXACT_AMOUNT_COUNTS_SQL).fetchall())
    clean = p.clean_card_transactions(spark, src).where(
        F.col("amount").isNotNull() & ~F.isnan("amount"))
    values: dict[str, list[float]] = {}
    for row in clean.select("operation_code", "amount").collect():
        values.setdefault(row.operation_code, []).append(row.amount)
    for row in p.approx_amount_quantiles(spark, src).collect():
        vals = sorted(values[row.operation_code])
        n = len(vals)
        assert row.n == n == counts[row.operation_code]
        assert row.p50 <= row.p90 <= row.p99
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
