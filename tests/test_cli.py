"""The command-line runner writes a job's result."""

from __future__ import annotations

import os
import tempfile

from paywatch.cli import JOBS, main


def test_cli_writes_the_result(spark, sf_tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="paywatch-cli-"), "result")
    main(["blacklist_current", sf_tiny, "--out", out])
    assert spark.read.parquet(out).count() == JOBS["blacklist_current"](spark, sf_tiny).count()


def test_every_job_takes_a_session_and_a_folder():
    import inspect
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "source_dir"], name
