"""DuckDB reference SQL for the decoding and quarantine jobs."""

from __future__ import annotations

from paywatch.plans.duckdb_fragments import decoded
from paywatch.sources.layouts import LAYOUTS


def _decode(table: str) -> str:
    layout = LAYOUTS[table]
    tail = ", malformed" if layout.checks else ""
    return (f"SELECT {', '.join(layout.names)}, \"partition\", \"offset\", broker_time{tail} "
            f"FROM {decoded(table)} d")


def _quarantine(table: str) -> str:
    return (f"SELECT \"partition\", \"offset\", broker_time, raw, reason "
            f"FROM {decoded(table, reason=True)} d WHERE malformed")


DECODE_TRANSFERS_SQL = _decode("transfer_feed")
DECODE_CARD_TRANSACTIONS_SQL = _decode("card_tx_feed")
DECODE_CLIENTS_SQL = _decode("client_feed")
DECODE_BLACKLIST_UPDATES_SQL = _decode("blacklist_feed")
DECODE_ACCOUNTS_SQL = _decode("account_feed")
DECODE_CARDS_SQL = _decode("card_feed")
MALFORMED_TRANSFERS_SQL = _quarantine("transfer_feed")
MALFORMED_CARD_TRANSACTIONS_SQL = _quarantine("card_tx_feed")
MALFORMED_CLIENTS_SQL = _quarantine("client_feed")

INGEST_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, count(*)::BIGINT AS rows_in, "
    + (f"count(*) FILTER (WHERE NOT malformed)::BIGINT AS rows_ok, "
       f"count(*) FILTER (WHERE malformed)::BIGINT AS rows_rejected FROM {decoded(t)} d"
       if LAYOUTS[t].checks else
       f"count(*)::BIGINT AS rows_ok, 0::BIGINT AS rows_rejected FROM {t}")
    for t in LAYOUTS)

REJECTS_BY_REASON_DAILY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, reason, CAST(timezone('UTC', broker_time) AS DATE) AS day, "
    f"count(*)::BIGINT AS rows FROM {decoded(t, reason=True)} d WHERE malformed GROUP BY ALL"
    for t in ("client_feed", "transfer_feed", "card_tx_feed"))
