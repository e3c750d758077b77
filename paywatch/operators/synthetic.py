"""Seeded synthetic banking tables of any size.

Every random choice is a pure function of the seed, a purpose label and row
indexes: ``xxhash64`` of the three, mapped to a uniform double. Results
therefore do not depend on the cluster size or the partitioning, and no step
needs a shuffle: a client's number of accounts, an account's number of cards
and every identifier are computed from indexes, so transfers and card
transactions pick their parties arithmetically instead of joining. The only
join is with the word lists (a few hundred rows, size-checked, broadcast).

Identifiers are unique by construction: the row index is scrambled by an odd
multiplier (a bijection modulo a power of two) into part of the id.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paywatch.session import ship_package

TWO_53 = float(2 ** 53)


@dataclass(frozen=True)
class Population:
    """How many clients to generate and with which seed."""

    n_clients: int
    seed: int = 42


def uniform(seed: int, label: str, *keys: Column) -> Column:
    """A uniform double in [0, 1) from the seed, a label and index columns."""
    h = F.xxhash64(F.lit(seed), F.lit(label), *keys)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(TWO_53)


def choose(u: Column, n: int | Column) -> Column:
    """An integer in [0, n) from a uniform draw."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.least(F.floor(u * n_col), n_col - 1).cast("bigint")


def digits(u: Column, width: int) -> Column:
    """``width`` uniform decimal digits as text, leading zeros kept."""
    return F.lpad(F.floor(u * F.lit(float(10 ** width))).cast("bigint").cast("string"), width, "0")


def _hex(u: Column, width: int) -> Column:
    return F.lpad(F.lower(F.hex(F.floor(u * F.lit(float(16 ** width))).cast("bigint"))), width, "0")


def uuid_like(seed: int, label: str, index: Column) -> Column:
    """UUID-shaped lower-case text, unique per index (the last group encodes it)."""
    scrambled = F.pmod(index * F.lit(24043) + F.lit(seed), F.lit(2 ** 48))
    tail = F.lpad(F.lower(F.hex(scrambled)), 12, "0")
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]),
                           (choose(uniform(seed, label + ":v", index), 4) + 1).cast("int"))
    return F.concat_ws("-", _hex(uniform(seed, label + ":a", index), 8),
                       _hex(uniform(seed, label + ":b", index), 4),
                       F.concat(F.lit("4"), _hex(uniform(seed, label + ":c", index), 3)),
                       F.concat(variant, _hex(uniform(seed, label + ":d", index), 3)),
                       tail)


def client_id(seed: int, client: Column) -> Column:
    """UUID-shaped id of a generated client."""
    return uuid_like(seed, "client", client)


def accounts_of(seed: int, client: Column) -> Column:
    """Number of accounts of a client: 1, 2 or 3 with probability 1/3 each."""
    return choose(uniform(seed, "accounts", client), 3) + 1


def cards_of(seed: int, account_no: Column) -> Column:
    """Number of cards of an account: 1, 2 or 3 with probability 1/3 each."""
    return choose(uniform(seed, "cards", account_no), 3) + 1


def account_no(client: Column, j: Column) -> Column:
    """Global account index: three slots per client."""
    return client * 3 + j


def card_no(account: Column, m: Column) -> Column:
    """Global card index: three slots per account."""
    return account * 3 + m


def iban(seed: int, account: Column) -> Column:
    """``SK`` and 21 digits: two drawn digits, then the account index zero-padded."""
    return F.concat(F.lit("SK"), digits(uniform(seed, "iban", account), 2),
                    F.lpad(account.cast("string"), 19, "0"))


def issuer(seed: int, card: Column) -> Column:
    """``V`` or ``M`` with probability 1/2 each."""
    return F.when(uniform(seed, "issuer", card) < 0.5, F.lit("V")).otherwise(F.lit("M"))


def card_number(seed: int, card: Column) -> Column:
    """16 digits led by 4 (V) or 5 (M); the other 15 encode the card index."""
    lead = F.when(issuer(seed, card) == "V", F.lit("4")).otherwise(F.lit("5"))
    return F.concat(lead, F.lpad(card.cast("string"), 15, "0"))


def _nfc(entries: pd.Series) -> pd.Series:
    return entries.map(lambda s: unicodedata.normalize("NFC", s.strip()) if s is not None else None)


def word_lists(names: DataFrame) -> DataFrame:
    """Trimmed, composed, non-empty distinct entries numbered per gender and list."""
    ship_package(names.sparkSession)
    clean = (names.select(F.pandas_udf(_nfc, "string")(F.col("entry")).alias("entry"),
                          "gender", "list_name")
             .where(F.col("entry") != "").distinct())
    w = Window.partitionBy("gender", "list_name").orderBy("entry")
    numbered = clean.select("entry", "gender", "list_name",
                            (F.row_number().over(w) - 1).alias("idx"),
                            F.count(F.lit(1)).over(Window.partitionBy("gender", "list_name"))
                            .alias("size"))
    return numbered


def generate_clients(spark: SparkSession, names: DataFrame, pop: Population,
                     num_partitions: int | None = None) -> DataFrame:
    """``pop.n_clients`` clients with names drawn from the word lists by gender."""
    seed = pop.seed
    words = word_lists(names)
    base = spark.range(0, pop.n_clients, numPartitions=num_partitions).select(
        F.col("id").alias("client"))
    c = F.col("client")
    drawn = base.select(
        "client", client_id(seed, c).alias("client_id"),
        F.when(uniform(seed, "gender", c) < 0.5, F.lit("M")).otherwise(F.lit("F")).alias("gender"),
        (F.lit(18) + choose(uniform(seed, "age", c), 63)).cast("int").alias("age"),
        (uniform(seed, "overdraft", c) < F.lit(21 / 101)).alias("approved_overdraft"),
        (F.lit(100.0) + uniform(seed, "limit", c) * F.lit(1400.0)).alias("client_limit"),
        uniform(seed, "name", c).alias("u_name"), uniform(seed, "surname", c).alias("u_surname"))
    sizes = words.select("gender", "list_name", "size").distinct()

    def pick(df: DataFrame, list_name: str, u: str, out: str) -> DataFrame:
        s = sizes.where(F.col("list_name") == list_name).select(
            "gender", F.col("size").alias(f"__n_{out}"))
        w = words.where(F.col("list_name") == list_name).select(
            "gender", F.col("idx").alias(f"__i_{out}"), F.col("entry").alias(out))
        df = df.join(F.broadcast(s), "gender", "left")
        df = df.withColumn(f"__i_{out}", choose(F.col(u), F.col(f"__n_{out}")))
        return df.join(w, ["gender", f"__i_{out}"], "left")

    named = pick(pick(drawn, "name", "u_name", "name"), "surname", "u_surname", "surname")
    return named.select("client_id", "name", "surname", "age", "gender", "approved_overdraft",
                        "client_limit")


def _accounts_frame(spark: SparkSession, pop: Population, num_partitions: int | None) -> DataFrame:
    seed = pop.seed
    base = spark.range(0, pop.n_clients, numPartitions=num_partitions).select(
        F.col("id").alias("client"))
    return base.select(
        "client", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                       accounts_of(seed, F.col("client")) - 1)).alias("j")
    ).select("client", account_no(F.col("client"), F.col("j")).alias("account"))


def generate_accounts(spark: SparkSession, pop: Population,
                      num_partitions: int | None = None) -> DataFrame:
    """One to three accounts per generated client."""
    seed = pop.seed
    a = _accounts_frame(spark, pop, num_partitions)
    acc = F.col("account")
    u = uniform(seed, "account_type", acc)
    kind = (F.when(u < 0.5, F.lit("K")).when(u < 0.75, F.lit("D")).otherwise(F.lit("T")))
    return a.select(iban(seed, acc).alias("iban"), kind.alias("account_type"),
                    (F.lit(50.0) + uniform(seed, "balance", acc) * F.lit(3950.0)).alias("balance"),
                    client_id(seed, F.col("client")).alias("client_id"))


def generate_cards(spark: SparkSession, pop: Population,
                   num_partitions: int | None = None) -> DataFrame:
    """One to three cards per generated account."""
    seed = pop.seed
    a = _accounts_frame(spark, pop, num_partitions)
    cards = a.select("account", F.explode(F.sequence(
        F.lit(0).cast("bigint"), cards_of(seed, F.col("account")) - 1)).alias("m")).select(
        "account", card_no(F.col("account"), F.col("m")).alias("card"))
    k = F.col("card")
    month = F.lpad((choose(uniform(seed, "exp_month", k), 12) + 1).cast("string"), 2, "0")
    year = (choose(uniform(seed, "exp_year", k), 4) + 21).cast("string")
    return cards.select(
        card_number(seed, k).alias("card_number"),
        F.concat(month, F.lit("/"), year).alias("expiration"),
        digits(uniform(seed, "cvv", k), 3).alias("cvv"),
        issuer(seed, k).alias("issuer"),
        F.when(uniform(seed, "card_type", k) < 0.5, F.lit("D")).otherwise(F.lit("K")).alias("card_type"),
        iban(seed, F.col("account")).alias("iban"))


@dataclass(frozen=True)
class TimeWindow:
    """Half-open time window of generated transactions."""

    start: dt.datetime
    end: dt.datetime

    @property
    def minutes(self) -> int:
        return int((self.end - self.start).total_seconds() // 60)


def _party(seed: int, label: str, row: Column, n_clients: int) -> tuple[Column, Column]:
    """A client drawn uniformly, then one of its accounts uniformly: (client, account)."""
    client = choose(uniform(seed, label + ":client", row), n_clients)
    j = choose(uniform(seed, label + ":account", row), accounts_of(seed, client))
    return client, account_no(client, j)


def _common(seed: int, label: str, row: Column, window: TimeWindow) -> list[Column]:
    start = F.lit(window.start.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    minute = choose(uniform(seed, label + ":minute", row), window.minutes)
    tx_date = F.timestamp_add("MINUTE", minute, start)
    delay = choose(uniform(seed, label + ":delay", row), 49)
    posted = F.when(uniform(seed, label + ":posted", row) < 0.5, tx_date).otherwise(
        F.timestamp_add("HOUR", delay, tx_date))
    return [
        uuid_like(seed, label + ":id", row).alias("tx_id"),
        tx_date.alias("transaction_date"), posted.alias("posting_date"),
        (F.lit(10.0) + uniform(seed, label + ":amount", row) * F.lit(1990.0)).alias("amount"),
        F.lit("EUR").alias("currency"),
        F.when(uniform(seed, label + ":type", row) < 0.5, F.lit("D")).otherwise(F.lit("K"))
        .alias("tx_type"),
        digits(uniform(seed, label + ":vc", row), 10).alias("variable_code"),
        digits(uniform(seed, label + ":sc", row), 10).alias("specific_code"),
        digits(uniform(seed, label + ":cc", row), 4).alias("constant_code"),
    ]


# Redraws of the debtor before the deterministic fallback (next client's first account).
DEBTOR_ATTEMPTS = 4


def generate_transfers(spark: SparkSession, pop: Population, n: int, window: TimeWindow,
                       num_partitions: int | None = None) -> DataFrame:
    """``n`` transfers between generated accounts; creditor and debtor always differ."""
    if pop.n_clients < 2:
        raise ValueError("transfers need at least two clients")
    seed = pop.seed
    row = F.col("id")
    base = spark.range(0, n, numPartitions=num_partitions)
    _, cred = _party(seed, "transfer:creditor", row, pop.n_clients)
    debtor = None
    for attempt in range(DEBTOR_ATTEMPTS):
        _, acc = _party(seed, f"transfer:debtor{attempt}", row, pop.n_clients)
        debtor = acc if debtor is None else F.when(debtor == cred, acc).otherwise(debtor)
    cred_client = F.floor(cred / 3)
    fallback = account_no(F.pmod(cred_client + 1, F.lit(pop.n_clients)), F.lit(0))
    debtor = F.when(debtor == cred, fallback).otherwise(debtor)
    framed = base.select(row.alias("row"), cred.alias("__cred"), debtor.alias("__deb"))
    r = F.col("row")
    return framed.select(*_common(seed, "transfer", r, window),
                         iban(seed, F.col("__cred")).alias("creditor_iban"),
                         iban(seed, F.col("__deb")).alias("debtor_iban"))


def generate_card_transactions(spark: SparkSession, pop: Population, n: int, window: TimeWindow,
                               num_partitions: int | None = None) -> DataFrame:
    """``n`` card transactions: client, account and card drawn uniformly in turn."""
    seed = pop.seed
    row = F.col("id")
    base = spark.range(0, n, numPartitions=num_partitions)
    client, acc = _party(seed, "card_tx", row, pop.n_clients)
    m = choose(uniform(seed, "card_tx:card", row), cards_of(seed, acc))
    framed = base.select(row.alias("row"), client.alias("__client"),
                         card_no(acc, m).alias("__card"))
    r = F.col("row")
    op = F.element_at(F.array(*[F.lit(x) for x in "AZVWP"]),
                      (choose(uniform(seed, "card_tx:op", r), 5) + 1).cast("int"))
    with_common = framed.select("*", *_common(seed, "card_tx", r, window), op.alias("operation_code"))
    eligible = uniform(seed, "card_tx:error", r) < F.lit(41 / 101)
    debit = F.col("tx_type") == "D"
    code = F.col("operation_code")
    error = (F.when(eligible & (code == "A"), F.lit("WRONG_PIN"))
             .when(eligible & debit & (code == "W"), F.lit("INSUFFICIENT_RESOURCES"))
             .when(eligible & debit & (code == "P"),
                   F.when(uniform(seed, "card_tx:which", r) < 0.5, F.lit("LIMIT_OVERDRAFT"))
                   .otherwise(F.lit("INSUFFICIENT_RESOURCES")))
             .otherwise(F.lit("")))
    return with_common.select(
        "tx_id", "transaction_date", "posting_date", "amount", "currency", "tx_type",
        "variable_code", "specific_code", "constant_code",
        card_number(seed, F.col("__card")).alias("card_number"), "operation_code",
        error.alias("error_code"),
        digits(uniform(seed, "card_tx:merchant", r), 4).alias("merchant_code"),
        client_id(seed, F.col("__client")).alias("client_id"))
