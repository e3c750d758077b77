"""Card decisioning: pair card transactions with client records, reject what
cannot be decided, score, apply the decision table and encode the routed record.

Pairing is an inner equi-join on the exact client id text. Every client record
counts, so a client sent twice doubles its transactions; callers who want one
record per client reduce the clients first (``latest_per_key``). The client
side grows with the client base and is joined by sort-merge unless adaptive
execution measures it small; the hot client's transactions are then split
between tasks (``skew.lookup_join``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paywatch.functions import formatting as fmt
from paywatch.operators import rules as rl
from paywatch.operators.scoring import demo_score
from paywatch.operators.skew import lookup_join
from paywatch.sources.layouts import CARD_TX, CARD_TX_INVALID_TOPIC, CARD_TX_VALID_TOPIC, CLIENT

TX_FIELDS = CARD_TX.names
CLIENT_ATTRIBUTES = ["name", "surname", "age", "gender", "approved_overdraft", "client_limit"]
PAIR_COLUMNS = TX_FIELDS + CLIENT_ATTRIBUTES
# Columns a decision rule may read.
RULE_SCHEMA_FIELDS = PAIR_COLUMNS + ["score"]


def rule_schema() -> T.StructType:
    """Typed columns a rule condition can read."""
    types = {**dict((n, CARD_TX.schema()[n].dataType) for n in TX_FIELDS),
             **dict((n, CLIENT.schema()[n].dataType) for n in CLIENT_ATTRIBUTES),
             "score": T.DoubleType()}
    return T.StructType([T.StructField(n, types[n]) for n in RULE_SCHEMA_FIELDS])


def pair_with_clients(card_tx: DataFrame, clients: DataFrame) -> DataFrame:
    """Every card row with every client row of exactly the same client id.

    Keeps the transaction's decoded fields, position and ``malformed`` flag, the
    client's attributes and the client row's offset as ``client_offset``.
    """
    c = clients.select(F.col("client_id").alias("__cid"), *CLIENT_ATTRIBUTES,
                       F.col("offset").alias("client_offset"))
    return lookup_join(card_tx, c, "client_id", "__cid", "inner").drop("__cid")


def reject_reason() -> Column:
    """Why a pair cannot be decided: first of malformed transaction, bad age, bad limit."""
    return (F.when(F.col("malformed"), F.lit("malformed_transaction"))
            .when(F.col("age").isNull(), F.lit("bad_age"))
            .when(F.col("client_limit").isNull(), F.lit("bad_limit")))


def split_candidates(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(candidates, rejects) of the pairs; ``rejects`` carries a ``reason``."""
    marked = pairs.withColumn("reason", reject_reason())
    return (marked.where(F.col("reason").isNull()).drop("reason"),
            marked.where(F.col("reason").isNotNull()))


def default_topic(valid: str = CARD_TX_VALID_TOPIC, invalid: str = CARD_TX_INVALID_TOPIC) -> Column:
    """Valid only for an error code that is exactly empty text."""
    return F.when(F.col("error_code") == F.lit(""), F.lit(valid)).otherwise(F.lit(invalid))


def decided_value() -> Column:
    """The decided card record: 14 transaction fields, then the rule message."""
    parts = []
    for name, kind in CARD_TX.fields:
        c = F.col(name)
        if kind == "minute":
            c = fmt.timestamp_text(c, fmt.DECIDED_MINUTE)
        elif kind == "double":
            c = fmt.double_text(c)
        parts.append(c)
    parts.append(F.coalesce(F.col("rule_message"), F.lit("")))
    return fmt.join_fields(*parts)


Scorer = Callable[[DataFrame], DataFrame]


def decide(candidates: DataFrame, rules: list[rl.Rule], seed: int = 42,
           valid: str = CARD_TX_VALID_TOPIC, invalid: str = CARD_TX_INVALID_TOPIC,
           scorer: Scorer | None = None) -> DataFrame:
    """Score, apply accepted rules and keep ``default_topic``, ``topic``,
    ``rule_message`` and ``matched`` next to the candidate columns.

    ``scorer`` adds the ``score`` that rules see, such as a user's model through
    ``scoring.score_with``; the default is the demo score of ``seed``."""
    scored = (scorer or (lambda df: demo_score(df, seed)))(candidates.select(*PAIR_COLUMNS)).select(
        *PAIR_COLUMNS, "score", default_topic(valid, invalid).alias("default_topic"))
    return rl.apply_rules(scored.withColumn("topic", F.col("default_topic")), rules)


def encode_decided(decided: DataFrame) -> DataFrame:
    """Decided candidates to routed records ``topic, key, value``."""
    return decided.select(F.col("topic"), F.col("tx_id").alias("key"),
                          decided_value().alias("value"))


def fail_on_rejects(pairs: DataFrame) -> DataFrame:
    """Strict mode: the query fails on the first pair that cannot be decided."""
    check = F.when(reject_reason().isNotNull(), F.raise_error(F.concat(
        F.lit("undecidable card transaction "), F.coalesce(F.col("tx_id"), F.lit("?")),
        F.lit(": "), reject_reason())))
    return pairs.where(check.isNull())


def decide_cards(card_tx: DataFrame, clients: DataFrame, rules: list[rl.Rule],
                 seed: int = 42, strict: bool = False, valid: str = CARD_TX_VALID_TOPIC,
                 invalid: str = CARD_TX_INVALID_TOPIC,
                 scorer: Scorer | None = None) -> tuple[DataFrame, DataFrame]:
    """(routed ``topic, key, value`` rows, rejected pairs) for decoded inputs.

    By default undecidable pairs are diverted to the rejects; with ``strict``
    the query fails instead, as a job that must not skip records would. Topics
    and ``scorer`` are those of ``decide``.
    """
    pairs = pair_with_clients(card_tx, clients)
    if strict:
        pairs = fail_on_rejects(pairs)
    candidates, rejects = split_candidates(pairs)
    return encode_decided(decide(candidates, rules, seed, valid, invalid, scorer)), rejects


def reject_rows(rejects: DataFrame) -> DataFrame:
    """Rejected pairs in report form: ids, client row offset, reason and raw record."""
    return rejects.select("tx_id", "client_id", "client_offset", "reason", "raw")
