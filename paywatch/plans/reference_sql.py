"""DuckDB reference SQL for the reference-data jobs."""

from __future__ import annotations

from paywatch.plans.duckdb_fragments import current_flags, decoded, java_double, latest

_C = decoded("client_feed")
_A = decoded("account_feed")
_K = decoded("card_feed")
_T = decoded("transfer_feed")
_X = decoded("card_tx_feed")
_CUR_C = f"(SELECT * FROM {latest(_C, 'client_id')} l WHERE rn = 1)"
_CUR_A = f"(SELECT * FROM {latest(_A, 'iban')} l WHERE rn = 1)"
_CUR_K = f"(SELECT * FROM {latest(_K, 'card_number')} l WHERE rn = 1)"

CLIENT_CURRENT_SQL = (
    f"SELECT client_id, name, surname, age, gender, approved_overdraft, client_limit, "
    f"n_rows::BIGINT AS records FROM {_CUR_C} c")

FLATTEN_CLIENT_TREE_SQL = f"""
WITH c AS (SELECT client_id FROM {_CUR_C} x),
a AS (SELECT a.iban, a.client_id FROM {_CUR_A} a JOIN c ON a.client_id = c.client_id),
k AS (SELECT k.card_number, k.iban FROM {_CUR_K} k JOIN a ON k.iban = a.iban)
SELECT 'client' AS record_type, client_id AS record_key, NULL::VARCHAR AS parent_key FROM c
UNION ALL SELECT 'account', iban, client_id FROM a
UNION ALL SELECT 'card', card_number, iban FROM k
"""

ENCODE_REFERENCE_RECORDS_SQL = f"""
SELECT 'client-topic' AS topic, client_id AS key,
       client_id || ',' || name || ',' || surname || ',' || CAST(age AS VARCHAR) || ',' || gender
       || ',' || CASE WHEN approved_overdraft THEN 'Y' WHEN NOT approved_overdraft THEN 'N' END
       || ',' || {java_double('client_limit')} AS value
FROM {_CUR_C} c WHERE age IS NOT NULL AND client_limit IS NOT NULL
UNION ALL
SELECT 'account-topic', iban, iban || ',' || account_type || ',' || {java_double('balance')}
       || ',' || client_id
FROM {_CUR_A} a WHERE balance IS NOT NULL
UNION ALL
SELECT 'card-topic', card_number, card_number || ',' || expiration || ',' || cvv || ',' || issuer
       || ',' || card_type || ',' || iban
FROM {_CUR_K} k
"""

REFERENCE_DATA_COMPACTION_SQL = f"""
WITH m AS (
  SELECT topic, decode(key) AS key, decode(value) AS value, "partition", "offset", "timestamp"
  FROM (SELECT * FROM client_feed UNION ALL SELECT * FROM account_feed
        UNION ALL SELECT * FROM card_feed UNION ALL SELECT * FROM blacklist_feed) u),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, key
                                   ORDER BY "offset" DESC, "partition" DESC) AS rn FROM m)
SELECT topic, key, value, "partition", "offset", "timestamp" AS broker_time FROM r WHERE rn = 1
"""

SEED_BLACKLIST_SQL = f"""
WITH a AS (SELECT iban, client_id FROM {_CUR_A} x),
f AS (SELECT client_id FROM (SELECT DISTINCT client_id FROM a
                             WHERE client_id IS NOT NULL AND client_id <> '') o
      ORDER BY client_id LIMIT 4)
SELECT a.iban, a.client_id,
       CASE WHEN a.client_id IN (SELECT client_id FROM f) THEN 'Y' ELSE 'N' END AS blacklisted
FROM a
"""

BLACKLISTED_CLIENTS_SQL = f"""
SELECT a.client_id, count(*)::BIGINT AS accounts,
       count(*) FILTER (WHERE f.blacklisted = 'Y')::BIGINT AS blacklisted_accounts
FROM {_CUR_A} a LEFT JOIN {current_flags()} f ON a.iban = f.iban
GROUP BY a.client_id HAVING count(*) FILTER (WHERE f.blacklisted = 'Y') > 0
"""

CARD_OWNER_MISMATCH_SQL = f"""
WITH o AS (SELECT k.card_number, a.client_id AS owner_client_id
           FROM {_CUR_K} k LEFT JOIN {_CUR_A} a ON k.iban = a.iban)
SELECT x.tx_id, x.card_number, x.client_id, o.owner_client_id
FROM {_X} x LEFT JOIN o ON x.card_number = o.card_number
WHERE x.card_number IS NOT NULL AND (o.owner_client_id IS NULL
      OR o.owner_client_id IS DISTINCT FROM x.client_id)
"""

REFERENCE_INTEGRITY_ORPHANS_SQL = f"""
SELECT 'account_without_client' AS "check", count(*)::BIGINT AS orphans FROM {_CUR_A} a
  WHERE a.client_id IS NULL OR a.client_id NOT IN (SELECT client_id FROM {_C} c)
UNION ALL SELECT 'card_without_account', count(*) FROM {_CUR_K} k
  WHERE k.iban IS NULL OR k.iban NOT IN (SELECT iban FROM {_A} a)
UNION ALL SELECT 'card_tx_without_card', count(*) FROM {_X} x
  WHERE x.card_number IS NULL OR x.card_number NOT IN (SELECT card_number FROM {_K} k)
UNION ALL SELECT 'card_tx_without_client', count(*) FROM {_X} x
  WHERE x.client_id IS NULL OR x.client_id NOT IN (SELECT client_id FROM {_C} c)
UNION ALL SELECT 'transfer_creditor_unknown', count(*) FROM {_T} t
  WHERE t.creditor_iban IS NULL OR t.creditor_iban NOT IN (SELECT iban FROM {_A} a)
UNION ALL SELECT 'transfer_debtor_unknown', count(*) FROM {_T} t
  WHERE t.debtor_iban IS NULL OR t.debtor_iban NOT IN (SELECT iban FROM {_A} a)
"""
