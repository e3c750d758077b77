"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paywatch.session import apply_job_settings
from paywatch.sources.decode import decode
from paywatch.sources.feeds import read_feed
from paywatch.sources.layouts import Layout


def decoded(spark: SparkSession, source_dir: str, layout: Layout, **kw) -> DataFrame:
    """Read one topic dump with the fixed envelope schema and decode it."""
    apply_job_settings(spark)
    return decode(read_feed(spark, source_dir, layout.table), layout, **kw)
