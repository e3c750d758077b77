"""Latest (or first) record per key, as a partial-then-final aggregation.

A changelog is reduced with ``max_by``/``min_by`` over an ``(offset,
partition)`` struct instead of a ranking window. Each map task collapses its
own rows per key before the shuffle, so a key that holds a third of all rows
is reduced to one row per task and never lands whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERY_ORDER = ("offset", "partition")


def pick_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], *,
                 order: Sequence[str] = DELIVERY_ORDER, latest: bool = True,
                 count_as: str | None = None) -> DataFrame:
    """One row per key: ``values`` of the row with the greatest (``latest``) or
    least ``order`` tuple. ``count_as`` adds the number of rows per key.

    Rows equal in the whole order tuple are copies, so the pick is deterministic.
    """
    pick = F.max_by if latest else F.min_by
    aggs = [pick(F.struct(*values), F.struct(*order)).alias("__row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    tail = [count_as] if count_as else []
    return out.select(*keys, *[F.col("__row")[v].alias(v) for v in values], *tail)


def latest_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], **kw) -> DataFrame:
    """Row with the highest offset per key (ties: higher partition)."""
    return pick_per_key(df, keys, values, latest=True, **kw)


def first_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], **kw) -> DataFrame:
    """Row with the lowest offset per key (ties: lower partition)."""
    return pick_per_key(df, keys, values, latest=False, **kw)
