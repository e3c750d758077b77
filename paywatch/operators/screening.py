"""Transfer screening against the account blacklist.

The blacklist topic is a status register: each message sets one IBAN's flag,
and the message with the highest position decides the current flag. Screening
joins each transfer to the current flag of the screened party (the creditor by
default) and routes it to the valid topic only when that flag is exactly ``N``.
Transfers whose party is not listed at all produce no routed row; they are
available separately so nothing disappears silently.

Join strategy: the current-flag table has one row per IBAN and grows with the
number of accounts, so it is never broadcast whole by fiat. Adaptive execution
broadcasts it when its measured size is under the broadcast threshold and
otherwise runs a sort-merge join, which splits the transfers of a hot payee
(``skew.lookup_join``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paywatch.functions import formatting as fmt
from paywatch.operators.latest import latest_per_key
from paywatch.operators.skew import lookup_join
from paywatch.sources.layouts import TRANSFER_INVALID_TOPIC, TRANSFER_VALID_TOPIC

TRANSFER_FIELDS = [
    "tx_id", "transaction_date", "posting_date", "amount", "currency", "tx_type",
    "variable_code", "specific_code", "constant_code", "creditor_iban", "debtor_iban",
]


def current_flags(updates: DataFrame, with_counts: bool = True) -> DataFrame:
    """One row per IBAN: its flag at the highest offset (ties: higher partition).

    Columns: ``iban, blacklisted, last_partition, last_offset[, updates]``.
    A NULL or odd flag can be current; flags are never interpreted here.
    """
    picked = latest_per_key(
        updates, ["iban"], ["blacklisted", "partition", "offset"],
        count_as="updates" if with_counts else None)
    cols = [F.col("iban"), F.col("blacklisted"),
            F.col("partition").alias("last_partition"), F.col("offset").alias("last_offset")]
    if with_counts:
        cols.append(F.col("updates"))
    return picked.select(*cols)


def attach_flag(transfers: DataFrame, flags: DataFrame, party: str = "creditor_iban",
                how: str = "inner", derived: bool = True) -> DataFrame:
    """Join of transfers to the current flag of ``party``; adds ``blacklisted``.

    The transfers of hot parties (the large payee) are split; see ``skew``. For that the
    flags are stored first, unless ``derived`` is false.
    """
    lookup = flags.select(F.col("iban").alias("__iban"), "blacklisted")
    return lookup_join(transfers, lookup, party, "__iban", how, derived=derived).drop("__iban")


def route_column(flag: Column, valid: str = TRANSFER_VALID_TOPIC,
                 invalid: str = TRANSFER_INVALID_TOPIC) -> Column:
    """Valid only for exactly ``N``; ``n``, empty, padded, ``Y`` and NULL are invalid."""
    return F.when(flag == F.lit("N"), F.lit(valid)).otherwise(F.lit(invalid))


def screened_value() -> Column:
    """The screened transfer record: the transfer without currency, then the flag."""
    return fmt.join_fields(
        F.col("tx_id"),
        fmt.timestamp_text(F.col("transaction_date"), fmt.SCREENED_SECOND),
        fmt.timestamp_text(F.col("posting_date"), fmt.SCREENED_SECOND),
        fmt.double_text(F.col("amount")),
        F.col("tx_type"), F.col("variable_code"), F.col("specific_code"),
        F.col("constant_code"), F.col("creditor_iban"), F.col("debtor_iban"),
        F.col("blacklisted"),
    )


def encode_screened(flagged: DataFrame, valid: str = TRANSFER_VALID_TOPIC,
                    invalid: str = TRANSFER_INVALID_TOPIC) -> DataFrame:
    """Flagged transfers to routed records ``key, value, topic``."""
    return flagged.select(F.col("tx_id").alias("key"), screened_value().alias("value"),
                          route_column(F.col("blacklisted"), valid, invalid).alias("topic"))


def screen_transfers(transfers: DataFrame, updates: DataFrame, party: str = "creditor_iban",
                     valid: str = TRANSFER_VALID_TOPIC,
                     invalid: str = TRANSFER_INVALID_TOPIC) -> DataFrame:
    """Route every transfer whose ``party`` is listed, by that party's current flag."""
    flags = current_flags(updates, with_counts=False)
    return encode_screened(attach_flag(transfers, flags, party), valid, invalid)


def unmatched_transfers(transfers: DataFrame, updates: DataFrame,
                        party: str = "creditor_iban") -> DataFrame:
    """Transfers whose ``party`` is NULL or never listed with any flag."""
    listed = updates.select(F.col("iban").alias("__iban")).distinct()
    return lookup_join(transfers, listed, party, "__iban", "left_anti", derived=True)


def flag_intervals(updates: DataFrame) -> DataFrame:
    """The flag in force per IBAN between consecutive delivery times.

    For every distinct broker time of an IBAN's updates, the flag of the
    highest-offset update delivered at or before that time holds until the next
    distinct time. Output: ``iban, valid_from, valid_to (NULL = open), blacklisted``.
    The window runs over one IBAN's updates only, a handful of rows per key.
    """
    per_time = (updates.groupBy("iban", "broker_time")
                .agg(F.max(F.struct("offset", "partition", "blacklisted")).alias("__best")))
    w = Window.partitionBy("iban").orderBy("broker_time")
    running = per_time.select(
        "iban", F.col("broker_time").alias("valid_from"),
        F.lead("broker_time").over(w).alias("valid_to"),
        F.max("__best").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("__in_force"))
    return running.select("iban", "valid_from", "valid_to",
                          F.col("__in_force.blacklisted").alias("blacklisted"))


def screen_transfers_as_of(transfers: DataFrame, updates: DataFrame,
                           party: str = "creditor_iban",
                           valid: str = TRANSFER_VALID_TOPIC,
                           invalid: str = TRANSFER_INVALID_TOPIC) -> DataFrame:
    """Screen each transfer with the flag in force at its own delivery time.

    An equi-join on the IBAN plus a range condition on the interval table: each
    transfer meets the few intervals of its IBAN and keeps the one covering its
    broker time. No window runs over transfers, and a hot payee's transfers are
    split between tasks.
    """
    intervals = flag_intervals(updates).withColumnRenamed("iban", "__iban")

    def covers(t: DataFrame, i: DataFrame):
        return ((t["broker_time"] >= i["valid_from"])
                & (i["valid_to"].isNull() | (t["broker_time"] < i["valid_to"])))

    flagged = lookup_join(transfers, intervals, party, "__iban", "inner", extra=covers, derived=True)
    return encode_screened(flagged, valid, invalid)
