"""Ingestion of all six topic dumps into typed tables and a rejects table.

Each feed is decoded and written twice, without storing it in between: well-formed
rows to its typed table and malformed rows, with raw text and first reason,
to the rejects table. Writes overwrite, so a rerun over the same input
replaces its output. Row counts are read back from the written Parquet files
(footer statistics), so counting decodes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.session import new_work_dir, apply_job_settings
from paywatch.sources.decode import decode
from paywatch.sources.feeds import read_feed
from paywatch.sources.layouts import LAYOUTS


def ingest(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Write ``out_dir/typed/<feed>`` and ``out_dir/rejects/<feed>``; return counts per feed."""
    apply_job_settings(spark)
    counts = []
    for table, layout in LAYOUTS.items():
        rows = decode(read_feed(spark, source_dir, table), layout, keep_raw=True,
                      with_reason=bool(layout.checks))
        typed_path = f"{out_dir}/typed/{table}"
        rejects_path = f"{out_dir}/rejects/{table}"
        if layout.checks:
            rows.where(~F.col("malformed")).drop("malformed", "reason", "raw") \
                .write.mode("overwrite").parquet(typed_path)
            (rows.where(F.col("malformed"))
             .select("partition", "offset", "broker_time", "raw", "reason")
             .write.mode("overwrite").parquet(rejects_path))
            rejected = spark.read.parquet(rejects_path).select(
                F.lit(0).alias("ok"), F.lit(1).alias("rejected"))
        else:
            rows.drop("raw").write.mode("overwrite").parquet(typed_path)
            rejected = None
        tally = spark.read.parquet(typed_path).select(F.lit(1).alias("ok"),
                                                      F.lit(0).alias("rejected"))
        if rejected is not None:
            tally = tally.unionByName(rejected)
        # The literal zero row makes an empty feed report zeros rather than NULLs.
        seed = spark.range(1).select(F.lit(0).alias("ok"), F.lit(0).alias("rejected"))
        counts.append(seed.unionByName(tally).agg(
            F.sum("ok").cast("bigint").alias("rows_ok"),
            F.sum("rejected").cast("bigint").alias("rows_rejected")).select(
            F.lit(table).alias("feed"),
            (F.col("rows_ok") + F.col("rows_rejected")).alias("rows_in"),
            "rows_ok", "rows_rejected"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ingest_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest every feed into a fresh folder under the checkpoint root; counts per feed."""
    return ingest(spark, source_dir, new_work_dir(spark, "ingest"))
