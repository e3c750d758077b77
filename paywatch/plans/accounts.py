"""Jobs about the money of single accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paywatch.operators import reference as ref
from paywatch.operators.statements import card_bookings, statements, transfer_bookings
from paywatch.operators.unusual_amounts import summarise_amounts, unusual_amounts
from paywatch.plans.common import decoded
from paywatch.plans.duckdb_fragments import decoded as decoded_sql, latest
from paywatch.plans.reports import clean_card_transactions, clean_transfers
from paywatch.session import new_work_dir
from paywatch.sources.layouts import ACCOUNT, CARD
from paywatch.sources.sinks import write_table


def account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every booked transfer and card payment of each account, with the balance after it."""
    transfers = clean_transfers(spark, source_dir, "posting_date", "amount", "creditor_iban", "debtor_iban")
    card_tx = clean_card_transactions(spark, source_dir, "posting_date", "amount", "tx_type", "card_number",
                                      "operation_code", "error_code")
    bookings = transfer_bookings(transfers).unionByName(
        card_bookings(card_tx, ref.current_cards(decoded(spark, source_dir, CARD))))
    return statements(bookings, ref.current_accounts(decoded(spark, source_dir, ACCOUNT)))


def unusual_transfer_amounts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transfers that are unusually large for their payer or payee.

    The summaries of each day are stored first, in ``out_dir`` if given, and all days judged by them. To
    judge a new day alone, give its transfers and the stored table to ``unusual_amounts``, then add its summaries.
    """
    transfers = clean_transfers(spark, source_dir, "tx_id", "transaction_date", "amount", "creditor_iban", "debtor_iban")
    table = out_dir or f"{new_work_dir(spark, 'daily-amounts')}/table"
    return unusual_amounts(transfers, write_table(summarise_amounts(transfers), table, partition_by="day"))


ACCOUNT_STATEMENTS_SQL = f"""
WITH t AS (SELECT * FROM {latest(decoded_sql('transfer_feed'), 'tx_id', desc=False)} x
           WHERE rn = 1 AND NOT malformed AND isfinite(amount)),
c AS (SELECT * FROM {latest(decoded_sql('card_tx_feed'), 'tx_id', desc=False)} x
      WHERE rn = 1 AND NOT malformed AND isfinite(amount)),
k AS (SELECT card_number, iban FROM {latest(decoded_sql('card_feed'), 'card_number')} x WHERE rn = 1),
a AS (SELECT iban, CASE WHEN isfinite(balance) THEN balance END AS opening
      FROM {latest(decoded_sql('account_feed'), 'iban')} x WHERE rn = 1),
b AS (
  SELECT creditor_iban AS iban, posting_date AS posted, tx_id, 'transfer_in' AS entry, amount FROM t
  UNION ALL SELECT debtor_iban, posting_date, tx_id, 'transfer_out', -amount FROM t
  UNION ALL SELECT k.iban, posting_date, tx_id, 'card', CASE tx_type WHEN 'K' THEN amount ELSE -amount END
  FROM c JOIN k USING (card_number) WHERE error_code = '' AND operation_code <> 'A' AND tx_type IN ('K', 'D')
)
SELECT b.iban, posted, tx_id, entry, amount,
       opening + sum(amount) OVER (PARTITION BY b.iban ORDER BY posted, tx_id, entry ROWS UNBOUNDED PRECEDING) AS balance
FROM b JOIN a ON a.iban = b.iban"""
