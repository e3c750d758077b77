"""Copies of the topics for people who must not see real identities."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from paywatch.operators.pseudonyms import pseudonymised
from paywatch.session import apply_job_settings, new_work_dir
from paywatch.sources.decode import decode
from paywatch.sources.feeds import ENVELOPE, read_feed, table_path
from paywatch.sources.layouts import LAYOUTS


def pseudonymised_topics(spark: SparkSession, source_dir: str, secret: bytes | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Copy all well-formed messages of the six topics with stand-ins for every identity.

    Each topic's copy is a dump in ``out_dir`` that all jobs can read; returns the copies together.
    Without a ``secret`` a new one is drawn and forgotten, so nobody can trace the stand-ins.
    """
    apply_job_settings(spark)
    secret, out = secret or secrets.token_bytes(32), out_dir or new_work_dir(spark, "pseudonymised")
    copies = []
    for table, layout in LAYOUTS.items():
        feed = read_feed(spark, source_dir, table)
        if layout.checks:
            feed = decode(feed, layout, carry=["key", "value", "topic", "timestamp"]).where("NOT malformed")
        pseudonymised(feed, layout, secret).write.mode("overwrite").parquet(table_path(out, table))
        copies.append(spark.read.schema(ENVELOPE).parquet(table_path(out, table)))
    return reduce(DataFrame.unionByName, copies)
