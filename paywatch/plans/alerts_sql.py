"""Reference SQL (DuckDB) for the alerts about clients."""

from __future__ import annotations

from paywatch.plans.duckdb_fragments import decoded, latest

_TX = f"""
WITH t AS (
  SELECT tx_id, client_id, transaction_date AS at, operation_code, error_code
  FROM {latest(decoded('card_tx_feed'), 'tx_id', desc=False)} f
  WHERE rn = 1 AND NOT malformed AND client_id IS NOT NULL AND client_id NOT IN ('', 'UNKNOWN')
)"""

CLIENT_VELOCITY_ALERTS_SQL = _TX + """, w AS (
  SELECT client_id, time_bucket(INTERVAL 15 MINUTE, t.at) - i * INTERVAL 15 MINUTE AS start, count(*) AS n
  FROM t, range(4) r(i) GROUP BY ALL
), b AS (
  SELECT w.client_id, w.start, w.n, avg(e.n) AS baseline
  FROM w JOIN w e ON e.client_id = w.client_id AND e.start + INTERVAL 1 HOUR <= w.start GROUP BY ALL
)
SELECT client_id, start AS window_start, start + INTERVAL 1 HOUR AS window_end, n AS transactions, baseline
FROM b WHERE n > baseline"""

CARD_SEQUENCE_ALERTS_SQL = _TX + """, e AS (
  SELECT e.tx_id, e.client_id, e.at, max(r.at) AS reset
  FROM t e LEFT JOIN t r ON r.client_id = e.client_id AND r.at < e.at AND r.operation_code = 'A' AND r.error_code = ''
  WHERE e.operation_code = 'W' AND e.error_code = '' GROUP BY ALL
)
SELECT e.tx_id, e.client_id, min(c.at) AS started, e.at AS ended, count(*) AS counted
FROM e JOIN t c ON c.client_id = e.client_id AND c.error_code = 'WRONG_PIN' AND c.at < e.at
     AND c.at >= e.at - INTERVAL 168 HOUR AND (e.reset IS NULL OR c.at > e.reset)
GROUP BY e.tx_id, e.client_id, e.at HAVING count(*) >= 3"""
