"""DuckDB SQL building blocks for the reference SQL that tests compare jobs with.

The fragments restate the wire rules in DuckDB terms, independently of the
Spark expressions: ``string_split`` keeps empty fields, list indexing past the
end gives NULL, and strict patterns guard every cast. Topic dumps are expected
as views named after their tables.
"""

from __future__ import annotations

from paywatch.sources.layouts import LAYOUTS, Layout

DOUBLE_RE = r"\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*"
INT_RE = r"\s*[+-]?[0-9]+\s*"
MINUTE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"


def _parse(kind: str, x: str) -> str:
    if kind == "double":
        return f"CASE WHEN regexp_full_match({x}, '{DOUBLE_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) END"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({x}, '{INT_RE}') THEN TRY_CAST(trim({x}) AS INTEGER) END"
    if kind == "yes":
        return f"CASE WHEN {x} IS NULL THEN NULL ELSE {x} = 'Y' END"
    if kind == "minute":
        return (f"CASE WHEN regexp_full_match({x}, '{MINUTE_RE}') "
                f"THEN timezone('UTC', try_strptime({x}, '%Y-%m-%d %H:%M')) END")
    return x


def decoded(table: str, reason: bool = False) -> str:
    """A subquery decoding one topic dump: typed fields, position, ``raw`` and,
    for layouts with checks, ``malformed`` (and ``reason``)."""
    layout: Layout = LAYOUTS[table]
    typed = ", ".join(f"{_parse(k, f'f[{i + 1}]')} AS {n}" for i, (n, k) in enumerate(layout.fields))
    inner = (f"SELECT {typed}, \"partition\", \"offset\", \"timestamp\" AS broker_time, raw, "
             f"len(f) AS n_fields FROM (SELECT string_split(decode(value), ',') AS f, "
             f"decode(value) AS raw, \"partition\", \"offset\", \"timestamp\" FROM {table}) s")
    names = ", ".join(layout.names)
    extra = ""
    if layout.checks:
        chain = " ".join(f"WHEN {n} IS NULL THEN '{r}'" for n, r in layout.checks)
        why = f"CASE WHEN n_fields < {layout.width} THEN 'too_few_fields' {chain} END"
        extra = f", ({why}) IS NOT NULL AS malformed"
        if reason:
            extra += f", {why} AS reason"
    return (f"(SELECT {names}, \"partition\", \"offset\", broker_time, raw{extra} "
            f"FROM ({inner}) d)")


def java_double(x: str) -> str:
    """JVM ``Double.toString`` text of a DuckDB double: shortest digits, ``.0`` for
    whole numbers, exponent form from 1.0E7 up and below 0.001."""
    s = f"CAST(abs({x}) AS VARCHAR)"
    digits = (f"rtrim(ltrim(replace(regexp_replace({s}, 'e.*$', ''), '.', ''), '0'), '0')")
    exponent = (f"CASE WHEN {s} LIKE '%e%' THEN CAST(regexp_extract({s}, 'e([+-]?[0-9]+)$', 1) AS INTEGER)"
                f" + length(regexp_extract({s}, '^([0-9]*)', 1)) - 1"
                f" WHEN abs({x}) >= 1 THEN length(split_part({s}, '.', 1)) - 1"
                f" ELSE -(length(regexp_extract(split_part({s}, '.', 2), '^(0*)', 1)) + 1) END")
    sci = (f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || substr({digits}, 1, 1) || '.' || "
           f"(CASE WHEN length({digits}) > 1 THEN substr({digits}, 2) ELSE '0' END) || 'E' || "
           f"CAST({exponent} AS VARCHAR)")
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
            f"WHEN isinf({x}) THEN CASE WHEN {x} > 0 THEN 'Infinity' ELSE '-Infinity' END "
            f"WHEN {x} = 0 THEN CAST({x} AS VARCHAR) "
            f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN CAST({x} AS VARCHAR) "
            f"ELSE {sci} END)")


def fmt_ts(x: str, pattern: str) -> str:
    """A timestamp as text, formatted in UTC."""
    return f"strftime(timezone('UTC', {x}), '{pattern}')"


def utc_day(x: str) -> str:
    """The UTC calendar date of a timestamp."""
    return f"CAST(timezone('UTC', {x}) AS DATE)"


def latest(table_sql: str, key: str, desc: bool = True) -> str:
    """Rank rows per key by position: rn = 1 is the latest (or, ascending, the first)."""
    d = "DESC" if desc else "ASC"
    return (f"(SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY \"offset\" {d}, "
            f"\"partition\" {d}) AS rn, count(*) OVER (PARTITION BY {key}) AS n_rows "
            f"FROM {table_sql} x)")


def current_flags() -> str:
    """Current flag per IBAN, as the screening jobs define it."""
    return (f"(SELECT iban, blacklisted, \"partition\" AS last_partition, \"offset\" AS last_offset, "
            f"n_rows AS updates FROM {latest(decoded('blacklist_feed'), 'iban')} l WHERE rn = 1)")
