"""Upserted tables: merging batches, repeating one, and changing the buckets."""

from __future__ import annotations

import pytest
from paywatch.sources.sinks import read_if_exists

SCHEMA = "id string, v string, partition int, offset bigint"


def test_only_a_missing_path_is_an_empty_table(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none")) is None
    with pytest.raises(Exception):
        read_if_exists(spark, "nosuchfilesystem://bucket/table")
