"""Lookup joins: hot and missing keys are split by Spark, and facts are read once."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from paywatch.operators.skew import lookup_join
from paywatch.plans import screening

LOW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@contextmanager
def low_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in LOW}
    for k, v in LOW.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def executed_plan(df) -> str:
    """The plan as it ran, after adaptive changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """A third of the facts on one key, a third without a key, and an aggregated lookup."""
    key = F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 3 == 1, F.col("id"))
    facts = spark.range(0, 60_000, numPartitions=6).select(key.alias("k"), F.col("id").alias("v"))
    lookup = (spark.range(0, 30_000, numPartitions=4).groupBy((F.col("id") % 10_000).alias("lk"))
              .agg(F.count("*").alias("n")))
    return facts, lookup


@pytest.mark.parametrize("how,rows", [("inner", 23_333), ("left", 60_000), ("left_anti", 36_667)])
def test_hot_and_missing_keys_are_split(spark, skewed, how, rows):
    facts, lookup = skewed
    with low_thresholds(spark):
        joined = lookup_join(facts, lookup, "k", "lk", how, derived=True)
        assert len(joined.collect()) == rows
        assert "skew=true" in executed_plan(joined)


def test_transfers_are_scanned_once(spark, sf_small):
    with low_thresholds(spark):
        plan = executed_plan(screening.transfer_blacklist_join(spark, sf_small))
    final = plan.split("Initial Plan")[0]
    assert final.count("transfer_feed.parquet") == 1
