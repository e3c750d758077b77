"""DuckDB reference SQL for the card jobs that do not depend on rule content.

Jobs that evaluate the decision table are checked against a brute-force
evaluation in the tests instead, since their SQL depends on the rule rows.
"""

from __future__ import annotations

from paywatch.plans.duckdb_fragments import decoded, fmt_ts, java_double
from paywatch.sources.layouts import CARD_TX, CARD_TX_INVALID_TOPIC, CARD_TX_VALID_TOPIC

_X = decoded("card_tx_feed")
_C = decoded("client_feed")
_TX = ", ".join(f"x.{n}" for n in CARD_TX.names)
_CL = "c.name, c.surname, c.age, c.gender, c.approved_overdraft, c.client_limit"

_PAIRS = (f"(SELECT {_TX}, x.malformed, x.raw, {_CL}, c.\"offset\" AS client_offset, "
          f"CASE WHEN x.malformed THEN 'malformed_transaction' WHEN c.age IS NULL THEN 'bad_age' "
          f"WHEN c.client_limit IS NULL THEN 'bad_limit' END AS reason "
          f"FROM {_X} x JOIN {_C} c ON x.client_id = c.client_id)")

_CANDIDATES = f"(SELECT * FROM {_PAIRS} p WHERE reason IS NULL)"


def demo_score_sql(seed: int = 42) -> str:
    """The demo score as a DuckDB expression over ``tx_id``, ``age`` and ``gender``."""
    h = f"('0x' || substr(md5('{seed}|score|' || tx_id), 1, 8))::BIGINT"
    top = "(60 + age::BIGINT + CASE WHEN gender = 'M' THEN 5 ELSE 10 END)"
    m = f"(({top} - 35) * 100 + 1)"
    return f"CASE WHEN {m} >= 1 THEN CAST(3500 + {h} % {m} AS DOUBLE) / 100 END"


def _decided_value(message: str) -> str:
    parts = []
    for n, k in CARD_TX.fields:
        if k == "minute":
            parts.append(fmt_ts(n, "%Y-%m-%dT%H:%M"))
        elif k == "double":
            parts.append(java_double(n))
        else:
            parts.append(n)
    parts.append(message)
    return " || ',' || ".join(parts)


CARD_CLIENT_JOIN_SQL = (f"SELECT {_TX}, {_CL} FROM {_X} x JOIN {_C} c ON x.client_id = c.client_id")

CARD_UNMATCHED_SQL = (
    f"SELECT tx_id, client_id, card_number, \"partition\", \"offset\", broker_time FROM {_X} x "
    f"WHERE x.client_id IS NULL OR x.client_id NOT IN (SELECT client_id FROM {_C} c)")

CARD_DECISION_REJECTS_SQL = (
    f"SELECT tx_id, client_id, client_offset, reason, raw FROM {_PAIRS} p WHERE reason IS NOT NULL")

CLIENT_DEMO_SCORE_SQL = (
    f"SELECT tx_id, client_id, age, gender, {demo_score_sql()} AS score FROM {_CANDIDATES} p")

CARD_ROUTING_DEFAULT_SQL = (
    f"SELECT CASE WHEN error_code = '' THEN '{CARD_TX_VALID_TOPIC}' ELSE '{CARD_TX_INVALID_TOPIC}' END"
    f" AS topic, tx_id AS key, {_decided_value(chr(39) * 2)} AS value FROM {_CANDIDATES} p")
