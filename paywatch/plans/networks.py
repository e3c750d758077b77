"""Jobs that follow money from account to account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.operators.rings import find_rings
from paywatch.operators.risk_flow import flow_risk
from paywatch.operators.screening import current_flags
from paywatch.plans.common import decoded
from paywatch.plans.reports import clean_transfers
from paywatch.sources.layouts import BLACKLIST


def _between_accounts(spark: SparkSession, source_dir: str, *fields: str) -> DataFrame:
    return clean_transfers(spark, source_dir, "debtor_iban", "creditor_iban", "amount", *fields).where(
        "debtor_iban != '' AND creditor_iban != ''")


def circular_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money that returns to its account through two or three others within a week."""
    return find_rings(_between_accounts(spark, source_dir, "transaction_date"))


def blacklist_risk_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much money of blacklisted accounts reaches each account, over any number of transfers."""
    listed = current_flags(decoded(spark, source_dir, BLACKLIST), with_counts=False).where("blacklisted = 'Y'")
    paid = _between_accounts(spark, source_dir).where("amount > 0 AND amount < double('Infinity')")
    return flow_risk(paid, listed.where(F.col("iban").isNotNull()).select("iban"))
