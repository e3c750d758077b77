"""Joins of fact tables with lookups, with hot keys in mind.

One payee or client can own a large share of all facts, and so can a missing key.
Adaptive execution splits such a partition on its own, but only where both sides
reach the join through a plain shuffle. A lookup that comes straight from an
aggregation, ``distinct`` or window does not, so it is stored first. The facts
are then read once, whatever their keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from paywatch.session import checkpoint_root

Extra = Callable[[DataFrame, DataFrame], Column]


def lookup_join(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                how: str = "inner", extra: Extra | None = None, derived: bool = False) -> DataFrame:
    """``facts.join(lookup, facts[fact_key] == lookup[lookup_key] [and extra], how)``.

    ``derived`` marks a lookup that an aggregation or window computes; it is
    stored in the checkpoint folder before the join. ``extra`` adds a further
    condition built from the two frames.
    """
    if derived and not lookup.isStreaming:
        checkpoint_root(lookup.sparkSession)
        lookup = lookup.checkpoint()
    condition = facts[fact_key] == lookup[lookup_key]
    return facts.join(lookup, condition if extra is None else condition & extra(facts, lookup), how)
