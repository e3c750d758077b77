"""Layout-driven decoding and encoding of wire records.

``decode`` turns a topic dump into typed columns in two projections: the first
casts and splits the value once, the second picks fields by position. Both are
plain expressions, so Catalyst prunes the fields a query does not use and
pushes the remaining filters into the Parquet scan of the dump.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.functions import formatting as fmt
from paywatch.functions import parsing as p
from paywatch.sources.layouts import Layout

POSITION_COLUMNS = ["partition", "offset", "broker_time"]

_PARSERS = {
    "text": lambda c: c,
    "double": p.parse_double,
    "int": p.parse_int,
    "yes": p.parse_yes,
    "minute": p.parse_minute_timestamp,
}


def _typed(layout: Layout, fields: Column) -> list[Column]:
    return [_PARSERS[kind](p.field(fields, i)).alias(name)
            for i, (name, kind) in enumerate(layout.fields)]


def reject_reason(layout: Layout, fields: Column | None = None) -> Column:
    """First failing check of a decoded record, NULL when it is well formed.

    Expects the typed columns and ``__fields`` (the split value) in scope.
    """
    fields = fields if fields is not None else F.col("__fields")
    if not layout.checks:
        return F.lit(None).cast("string")
    chain = F.when(F.size(fields) < layout.width, F.lit("too_few_fields"))
    for name, reason in layout.checks:
        chain = chain.when(F.col(name).isNull(), F.lit(reason))
    return chain


def decoded_fields(text: Column, layout: Layout) -> dict[str, Column]:
    """The typed fields of a record's text by name."""
    return dict(zip(layout.names, _typed(layout, p.split_fields(text.cast("string")))))


def decode(feed: DataFrame, layout: Layout, *, keep_raw: bool = False,
           with_reason: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Decode a topic dump into one typed row per message.

    Output: the layout's fields, ``partition``, ``offset``, ``broker_time`` and,
    for layouts with checks, ``malformed``. ``keep_raw`` adds the value text as
    ``raw``; ``with_reason`` adds the first failing check as ``reason``.
    Columns of the feed named in ``carry`` stay as they are.
    """
    split = feed.select(
        F.col("value").cast("string").alias("__raw"),
        p.split_fields(F.col("value").cast("string")).alias("__fields"),
        F.col("partition"), F.col("offset"), F.col("timestamp").alias("broker_time"), *carry,
    )
    typed = split.select(*_typed(layout, F.col("__fields")), *POSITION_COLUMNS,
                         "__raw", "__fields", *carry)
    cols = [*layout.names, *POSITION_COLUMNS, *carry]
    extra: list[Column] = []
    if layout.checks:
        reason = reject_reason(layout)
        extra.append(reason.isNotNull().alias("malformed"))
        if with_reason:
            extra.append(reason.alias("reason"))
    if keep_raw:
        extra.append(F.col("__raw").alias("raw"))
    return typed.select(*cols, *extra)


def malformed(feed: DataFrame, layout: Layout) -> DataFrame:
    """Quarantine view: the rows that fail a check, with raw text and first reason."""
    decoded = decode(feed, layout, keep_raw=True, with_reason=True)
    return (decoded.where(F.col("malformed"))
            .select("partition", "offset", "broker_time", "raw", "reason"))


_ENCODERS = {
    "text": lambda c: c,
    "double": fmt.double_text,
    "int": fmt.int_text,
    "yes": fmt.yes_no,
    "minute": lambda c: fmt.timestamp_text(c, fmt.WIRE_MINUTE),
}


def encode_value(layout: Layout) -> Column:
    """The wire text of a typed record; NULL when a field is NULL."""
    return fmt.join_fields(*[_ENCODERS[k](F.col(n)) for n, k in layout.fields])


def encode(df: DataFrame, layout: Layout, topic: str | None = None) -> DataFrame:
    """Typed records to keyed wire messages ``topic, key, value``."""
    key = F.col(layout.key) if layout.key else F.lit(None).cast("string")
    return df.select(F.lit(topic or layout.topic).alias("topic"), key.alias("key"),
                     encode_value(layout).alias("value"))
