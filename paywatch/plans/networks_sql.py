"""Reference SQL (DuckDB) for the jobs that follow money from account to account."""

from __future__ import annotations

from paywatch.plans.duckdb_fragments import decoded, latest

_PAID = f"""
WITH t AS (
  SELECT tx_id, transaction_date AS at, debtor_iban AS payer, creditor_iban AS payee, amount
  FROM {latest(decoded('transfer_feed'), 'tx_id', desc=False)} f
  WHERE rn = 1 AND NOT malformed AND debtor_iban <> '' AND creditor_iban <> ''
)"""

CIRCULAR_TRANSFERS_SQL = _PAID + """, three AS (
  SELECT a.tx_id AS t1, b.tx_id AS t2, c.tx_id AS t3, a.payer AS p1, b.payer AS p2, c.payer AS p3,
         a.at AS started, c.at AS ended, c.payee AS reached, list_sort([a.amount, b.amount, c.amount])[1] AS least
  FROM t a JOIN t b ON b.payer = a.payee AND b.at > a.at AND b.at <= a.at + INTERVAL 168 HOUR AND b.payer <> a.payer
  JOIN t c ON c.payer = b.payee AND c.at > b.at AND c.at <= a.at + INTERVAL 168 HOUR
       AND c.payer NOT IN (a.payer, b.payer)
)
SELECT CAST(3 AS INTEGER) AS transfers, [t1, t2, t3] AS tx_ids, [p1, p2, p3] AS accounts, started, ended,
       least AS amount_min
FROM three WHERE reached = p1
UNION ALL
SELECT 4, [t1, t2, t3, d.tx_id], [p1, p2, p3, d.payer], started, d.at, list_sort([least, d.amount])[1]
FROM three JOIN t d ON d.payer = reached AND d.payee = p1 AND d.at > ended AND d.at <= started + INTERVAL 168 HOUR
WHERE d.payer NOT IN (p1, p2, p3)"""
