"""DuckDB reference SQL for the screening jobs (tables registered as views)."""

from __future__ import annotations

from paywatch.plans.duckdb_fragments import current_flags, decoded, fmt_ts, java_double, latest
from paywatch.sources.layouts import TRANSFER_INVALID_TOPIC as INVALID
from paywatch.sources.layouts import TRANSFER_VALID_TOPIC as VALID

_T = decoded("transfer_feed")
_B = decoded("blacklist_feed")
_CUR = current_flags()
_FIELDS = ("tx_id, transaction_date, posting_date, amount, currency, tx_type, variable_code, "
           "specific_code, constant_code, creditor_iban, debtor_iban")


def _screened_value(t: str, flag: str) -> str:
    sec = "%Y-%m-%d %H:%M:%S"
    parts = [f"{t}.tx_id", fmt_ts(f"{t}.transaction_date", sec), fmt_ts(f"{t}.posting_date", sec),
             java_double(f"{t}.amount"), f"{t}.tx_type", f"{t}.variable_code",
             f"{t}.specific_code", f"{t}.constant_code", f"{t}.creditor_iban",
             f"{t}.debtor_iban", flag]
    return " || ',' || ".join(parts)


def _screening(party: str) -> str:
    return (f"SELECT t.tx_id AS key, {_screened_value('t', 'c.blacklisted')} AS value, "
            f"CASE WHEN c.blacklisted = 'N' THEN '{VALID}' ELSE '{INVALID}' END AS topic "
            f"FROM {_T} t JOIN {_CUR} c ON t.{party} = c.iban")


BLACKLIST_CURRENT_SQL = f"SELECT * FROM {_CUR} c"

BLACKLIST_CURRENT_UPSERT_SQL = (
    f"SELECT iban, blacklisted, last_partition, last_offset FROM {_CUR} c")

TRANSFER_SCREENING_SQL = _screening("creditor_iban")

TRANSFER_SCREENING_DEBTOR_SQL = _screening("debtor_iban")

TRANSFER_BLACKLIST_JOIN_SQL = (
    f"SELECT {', '.join('t.' + f.strip() for f in _FIELDS.split(','))}, c.blacklisted "
    f"FROM {_T} t JOIN {_CUR} c ON t.creditor_iban = c.iban")

TRANSFER_UNMATCHED_SQL = (
    f"SELECT tx_id, creditor_iban, amount, \"partition\", \"offset\", broker_time FROM {_T} t "
    f"WHERE t.creditor_iban IS NULL OR t.creditor_iban NOT IN (SELECT iban FROM {_B} b)")

TRANSFER_ROUTE_SUMMARY_SQL = f"""
WITH routed AS (
  SELECT t.tx_id, t.amount,
         CASE WHEN c.iban IS NULL THEN 'unmatched'
              WHEN c.blacklisted = 'N' THEN '{VALID}' ELSE '{INVALID}' END AS route
  FROM {_T} t LEFT JOIN {_CUR} c ON t.creditor_iban = c.iban),
routes(route) AS (VALUES ('{VALID}'), ('{INVALID}'), ('unmatched'))
SELECT r.route, count(x.route)::BIGINT AS rows, count(DISTINCT x.tx_id)::BIGINT AS distinct_tx,
       coalesce(sum(CASE WHEN NOT isnan(x.amount) THEN x.amount END), 0.0) AS amount_total
FROM routes r LEFT JOIN routed x ON r.route = x.route GROUP BY r.route
"""

DEBTOR_BLACKLISTED_TRANSFERS_SQL = (
    f"SELECT t.tx_id, t.creditor_iban, t.debtor_iban, t.amount, t.transaction_date "
    f"FROM {_T} t JOIN {_CUR} c ON t.creditor_iban = c.iban AND c.blacklisted = 'N' "
    f"JOIN {_CUR} d ON t.debtor_iban = d.iban AND d.blacklisted = 'Y'")

TOP_INVALID_CREDITORS_SQL = f"""
SELECT row_number() OVER (ORDER BY invalid_rows DESC, creditor_iban ASC)::INTEGER AS rank,
       creditor_iban, invalid_rows, amount_total
FROM (SELECT t.creditor_iban, count(*)::BIGINT AS invalid_rows,
             sum(CASE WHEN NOT isnan(t.amount) THEN t.amount END) AS amount_total
      FROM {_T} t JOIN {_CUR} c ON t.creditor_iban = c.iban
      WHERE c.blacklisted IS DISTINCT FROM 'N' GROUP BY t.creditor_iban) g
ORDER BY invalid_rows DESC, creditor_iban ASC LIMIT 10
"""

BLACKLIST_FLAG_HISTORY_SQL = f"""
WITH o AS (
  SELECT iban, blacklisted, broker_time,
         row_number() OVER (PARTITION BY iban ORDER BY "offset", "partition") AS i,
         count(*) OVER (PARTITION BY iban) AS n,
         lag(blacklisted) OVER (PARTITION BY iban ORDER BY "offset", "partition") AS prev
  FROM {_B} b)
SELECT iban, max(n)::BIGINT AS updates,
       sum(CASE WHEN i > 1 AND prev IS DISTINCT FROM blacklisted THEN 1 ELSE 0 END)::BIGINT AS changes,
       max(CASE WHEN i = 1 THEN blacklisted END) AS first_flag,
       max(CASE WHEN i = n THEN blacklisted END) AS current_flag,
       max(CASE WHEN i = 1 THEN broker_time END) AS first_time,
       max(CASE WHEN i = n THEN broker_time END) AS last_time
FROM o GROUP BY iban
"""

TRANSFER_DEDUPLICATED_SQL = (
    f"SELECT {_FIELDS}, \"partition\", \"offset\", broker_time, n_rows::BIGINT AS deliveries "
    f"FROM {latest(_T, 'tx_id', desc=False)} l WHERE rn = 1")

TRANSFER_SCREENING_ASOF_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS rid FROM {_T} x),
m AS (SELECT t.*, b.blacklisted AS flag,
             row_number() OVER (PARTITION BY t.rid ORDER BY b."offset" DESC, b."partition" DESC) AS k
      FROM t JOIN {_B} b ON t.creditor_iban = b.iban AND b.broker_time <= t.broker_time)
SELECT m.tx_id AS key, {_screened_value('m', 'm.flag')} AS value,
       CASE WHEN m.flag = 'N' THEN '{VALID}' ELSE '{INVALID}' END AS topic
FROM m WHERE k = 1
"""

BLACKLIST_RECALL_SQL = f"""
WITH t AS (SELECT * FROM {latest(_T, 'tx_id', desc=False)} l WHERE rn = 1),
m AS (SELECT t.*, b.blacklisted AS flag,
             row_number() OVER (PARTITION BY t.tx_id ORDER BY b."offset" DESC, b."partition" DESC) AS k
      FROM t JOIN {_B} b ON t.creditor_iban = b.iban AND b.broker_time <= t.broker_time)
SELECT m.tx_id, m.broker_time AS delivered, m.transaction_date, m.amount, m.creditor_iban, m.debtor_iban,
       c.blacklisted AS current_flag
FROM m JOIN {_CUR} c ON m.creditor_iban = c.iban
WHERE k = 1 AND m.flag = 'N' AND c.blacklisted IS DISTINCT FROM 'N'
"""

BLACKLIST_EXPOSURE_HOPS_SQL =f"""
WITH seeds AS (SELECT iban FROM {_CUR} c WHERE blacklisted = 'Y'),
p AS (SELECT creditor_iban AS a, debtor_iban AS b FROM {_T} t
      WHERE creditor_iban IS NOT NULL AND debtor_iban IS NOT NULL),
links AS (SELECT DISTINCT a AS src, b AS dst FROM p UNION SELECT DISTINCT b, a FROM p),
hop1 AS (SELECT l.dst AS iban, count(DISTINCT l.src)::BIGINT AS seeds_adjacent
         FROM links l JOIN seeds s ON l.src = s.iban
         WHERE l.dst NOT IN (SELECT iban FROM seeds) GROUP BY l.dst),
hop2 AS (SELECT DISTINCT l.dst AS iban FROM links l JOIN hop1 h ON l.src = h.iban
         WHERE l.dst NOT IN (SELECT iban FROM seeds) AND l.dst NOT IN (SELECT iban FROM hop1))
SELECT iban, 1 AS hops, seeds_adjacent FROM hop1
UNION ALL SELECT iban, 2, 0::BIGINT FROM hop2
"""

TRANSFER_SCREENING_BOTH_PARTIES_SQL = f"""
WITH j AS (
  SELECT t.tx_id, c.blacklisted AS cf, d.iban AS d_iban, d.blacklisted AS df
  FROM {_T} t JOIN {_CUR} c ON t.creditor_iban = c.iban
  LEFT JOIN {_CUR} d ON t.debtor_iban = d.iban),
f AS (
  SELECT tx_id, cf IS DISTINCT FROM 'N' AS cb,
         d_iban IS NOT NULL AND df IS DISTINCT FROM 'N' AS db FROM j)
SELECT tx_id AS key,
       CASE WHEN cb OR db THEN '{INVALID}' ELSE '{VALID}' END AS topic,
       CASE WHEN cb AND db THEN 'both' WHEN cb THEN 'creditor' WHEN db THEN 'debtor' END
         AS failed_party
FROM f
"""

BLACKLIST_FLAPPING_ACCOUNTS_SQL = f"""
WITH o AS (
  SELECT iban, CAST(timezone('UTC', broker_time) AS DATE) AS day, blacklisted,
         row_number() OVER (PARTITION BY iban ORDER BY "offset", "partition") AS i,
         lag(blacklisted) OVER (PARTITION BY iban ORDER BY "offset", "partition") AS prev
  FROM {_B} b)
SELECT iban, day, count(*)::BIGINT AS changes FROM o
WHERE i > 1 AND prev IS DISTINCT FROM blacklisted
GROUP BY iban, day HAVING count(*) >= 2
"""

TRANSFERS_AWAITING_LISTING_SQL = f"""
WITH t AS (SELECT tx_id, creditor_iban, broker_time AS delivered
           FROM {latest(decoded('transfer_feed'), 'tx_id', desc=False)} x WHERE rn = 1),
u AS (SELECT iban, broker_time AS released, blacklisted,
             row_number() OVER (PARTITION BY iban ORDER BY broker_time, "offset" DESC, "partition" DESC) AS nth
      FROM {decoded('blacklist_feed')} b)
SELECT tx_id, creditor_iban, delivered, released, blacklisted,
       CASE WHEN released IS NULL THEN NULL WHEN blacklisted = 'N' THEN '{VALID}'
            ELSE '{INVALID}' END AS topic
FROM t LEFT JOIN u ON u.iban = t.creditor_iban AND nth = 1
WHERE released IS NULL OR released > delivered"""
