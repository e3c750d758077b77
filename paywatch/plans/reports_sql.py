"""DuckDB reference SQL for the exact monitoring reports (the sketched ones have none)."""

from __future__ import annotations

from paywatch.plans.duckdb_fragments import decoded, latest, utc_day

_T = decoded("transfer_feed")
_X = decoded("card_tx_feed")
_C = decoded("client_feed")
_CLEAN_T = f"(SELECT * FROM {latest(_T, 'tx_id', desc=False)} l WHERE rn = 1 AND NOT malformed)"
_CLEAN_X = f"(SELECT * FROM {latest(_X, 'tx_id', desc=False)} l WHERE rn = 1 AND NOT malformed)"
_CUR_C = f"(SELECT * FROM {latest(_C, 'client_id')} l WHERE rn = 1)"

CREDITOR_DAILY_INFLOW_SQL = (
    f"SELECT creditor_iban, {utc_day('transaction_date')} AS day, count(*)::BIGINT AS transfers, "
    f"sum(amount) AS amount_total FROM {_CLEAN_T} t WHERE creditor_iban IS NOT NULL "
    f"GROUP BY ALL")

POSTING_DELAY_PROFILE_SQL = (
    f"SELECT tx_type, CAST(trunc((epoch(posting_date) - epoch(transaction_date)) / 3600) AS INTEGER)"
    f" AS delay_hours, count(*)::BIGINT AS transfers FROM {_CLEAN_T} t GROUP BY ALL")

LATE_DELIVERY_REPORT_SQL = f"""
WITH d AS (
  SELECT 'transfer_feed' AS feed, broker_time, epoch_us(broker_time) - epoch_us(transaction_date) AS delay
  FROM {_T} t WHERE transaction_date IS NOT NULL
  UNION ALL
  SELECT 'card_tx_feed', broker_time, epoch_us(broker_time) - epoch_us(transaction_date)
  FROM {_X} x WHERE transaction_date IS NOT NULL)
SELECT feed, {utc_day('broker_time')} AS day, count(*)::BIGINT AS late_rows,
       floor(max(delay) / 60000000)::BIGINT AS max_delay_minutes
FROM d WHERE delay > 3600000000 GROUP BY ALL
"""

CARD_ERROR_SUMMARY_SQL = f"""
SELECT operation_code, tx_type, error_code, count(*)::BIGINT AS transactions,
       count(*) / sum(count(*)) OVER () AS share
FROM {_CLEAN_X} x GROUP BY ALL
"""

CLIENT_OVER_LIMIT_DAYS_SQL = f"""
WITH d AS (SELECT client_id, {utc_day('transaction_date')} AS day, sum(amount) AS debit_total
           FROM {_CLEAN_X} x WHERE tx_type = 'D' AND amount IS NOT NULL AND NOT isnan(amount)
           GROUP BY ALL)
SELECT d.client_id, d.day, d.debit_total, c.client_limit
FROM d JOIN {_CUR_C} c ON d.client_id = c.client_id
WHERE c.client_limit IS NOT NULL AND d.debit_total > c.client_limit
"""

EXACT_AMOUNT_COUNTS_SQL = f"""
SELECT operation_code, count(*)::BIGINT AS n FROM {_CLEAN_X} x
WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY ALL
"""

EXACT_DISTINCT_CARDS_SQL = f"""
SELECT merchant_code, count(*)::BIGINT AS transactions,
       count(DISTINCT card_number)::BIGINT AS distinct_cards
FROM {_CLEAN_X} x GROUP BY ALL
"""
