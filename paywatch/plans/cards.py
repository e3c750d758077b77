"""Card decisioning jobs: pairing, rejects, scores, the decision table and routing."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.operators import cards as cd
from paywatch.operators import rules as rl
from paywatch.operators.failure_risk import train_failure_model, with_failure_risk
from paywatch.operators.reference import current_clients
from paywatch.operators.scoring import (PersonModel, by_person, ceiling_model, demo_score_column, midpoint_model,
                                        score_with)
from paywatch.operators.skew import lookup_join
from paywatch.operators.upsert import merge_latest_into
from paywatch.plans.common import decoded
from paywatch.plans.reports import clean_card_transactions
from paywatch.session import new_work_dir
from paywatch.sources.feeds import read_decision_rules
from paywatch.sources.layouts import CARD_TX, CLIENT
from paywatch.sources.sinks import read_routed, write_routed, write_table

SEED = 42

log = logging.getLogger(__name__)


def _card_tx(spark: SparkSession, source_dir: str) -> DataFrame:
    return decoded(spark, source_dir, CARD_TX, keep_raw=True)


def _clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return decoded(spark, source_dir, CLIENT)


def _pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return cd.pair_with_clients(_card_tx(spark, source_dir), _clients(spark, source_dir))


def _candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cd.split_candidates(_pairs(spark, source_dir))[0]


def accepted_rules(spark: SparkSession, source_dir: str) -> tuple[list[rl.Rule], DataFrame]:
    """Load and validate the decision table once; (accepted rules, verdict table).

    Every rejected rule is reported in the log with its reason.
    """
    verdicts = rl.validate_rules(spark, rl.load_rules(read_decision_rules(spark, source_dir)),
                                 cd.rule_schema())
    for rule, reason in verdicts:
        if reason is not None:
            log.warning("decision rule %s (%s) rejected: %s", rule.position, rule.name, reason)
    return rl.accepted(verdicts), rl.validated_frame(spark, verdicts)


def card_client_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each card transaction paired with every record of its client, typed."""
    return _pairs(spark, source_dir).select(*cd.PAIR_COLUMNS)


def card_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card transactions that never meet a client record and are never decided."""
    tx = _card_tx(spark, source_dir)
    ids = _clients(spark, source_dir).select(F.col("client_id").alias("__cid")).distinct()
    return (lookup_join(tx, ids, "client_id", "__cid", "left_anti", derived=True)
            .select("tx_id", "client_id", "card_number", "partition", "offset", "broker_time"))


def card_decision_rejects(spark: SparkSession, source_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Pairs that decisioning rejects instead of stopping, with the first reason,
    written to a rejects table; returns the table as written."""
    out = out_dir or f"{new_work_dir(spark, 'card-rejects')}/rejects"
    return write_table(cd.reject_rows(cd.split_candidates(_pairs(spark, source_dir))[1]), out)


def client_demo_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repeatable demo score of every decidable pair."""
    return _candidates(spark, source_dir).select(
        "tx_id", "client_id", "age", "gender", demo_score_column(SEED).alias("score"))


def client_score_user_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every decidable pair scored by a user-supplied Python model of age and gender.

    The bundled example model is ``midpoint_model``; any vectorised function of
    two pandas Series can take its place.
    """
    candidates = _candidates(spark, source_dir).select("tx_id", "client_id", "age", "gender")
    return score_with(candidates, midpoint_model, ["age", "gender"], "score")


def decision_rules_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The decision table with a verdict per rule; rejected rules are also logged."""
    return accepted_rules(spark, source_dir)[1]


def apply_decision_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default and final route, message and matching rules of every candidate."""
    rules, _ = accepted_rules(spark, source_dir)
    decided = cd.decide(_candidates(spark, source_dir), rules, SEED)
    return decided.select("tx_id", "client_id", "default_topic", "topic", "rule_message",
                          "matched")


def rule_hit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many candidates each accepted rule matches, overridden or not."""
    rules, _ = accepted_rules(spark, source_dir)
    scored = _candidates(spark, source_dir).withColumn("score", demo_score_column(SEED))
    return rl.hit_counts(spark, scored, rules)


def decision_rule_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of accepted rules that match the same candidates but assign different topics.

    Candidates are first counted by the set of rules they match, so pairs are made
    for each such set and not for each candidate.
    """
    rules, _ = accepted_rules(spark, source_dir)
    topics = spark.createDataFrame([(r.position, r.name, r.topic) for r in rules if r.topic],
                                   "position int, name string, topic string")
    sets = (cd.decide(_candidates(spark, source_dir), rules, SEED).where("size(matched) > 1")
            .groupBy("matched").agg(F.count(F.lit(1)).alias("n")))
    side = lambda which: topics.select(*[F.col(c).alias(f"{which}_{c}") for c in topics.columns])
    return (sets.select("matched", "n", F.explode("matched").alias("first_position"))
            .select("n", "first_position", F.explode("matched").alias("second_position"))
            .where("first_position < second_position")
            .groupBy("first_position", "second_position").agg(F.sum("n").alias("candidates"))
            .join(side("first"), "first_position").join(side("second"), "second_position")
            .where("first_topic != second_topic")
            .select("first_position", "second_position", "first_name", "second_name", "first_topic",
                    "second_topic", "candidates"))


def decided_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routed card records ``topic, key, value``: paired, scored, decided, encoded."""
    rules, _ = accepted_rules(spark, source_dir)
    routed, _ = cd.decide_cards(_card_tx(spark, source_dir), _clients(spark, source_dir),
                                rules, SEED)
    return routed


def _decide_and_write(card_tx: DataFrame, clients: DataFrame, rules: list[rl.Rule],
                      out: str, **decision) -> DataFrame:
    """Routed records to ``out/topics`` (one folder per topic), rejected pairs to
    ``out/rejects``. Each write pairs anew with the columns it needs, which moves less
    than storing all pairs with their raw text."""
    candidates, rejects = cd.split_candidates(cd.pair_with_clients(card_tx, clients))
    write_routed(cd.encode_decided(cd.decide(candidates, rules, SEED, **decision)), f"{out}/topics")
    write_table(cd.reject_rows(rejects), f"{out}/rejects")
    return read_routed(card_tx.sparkSession, f"{out}/topics").select("topic", "key", "value")


def card_decisioning(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     **decision) -> DataFrame:
    """Decide every card transaction with each record of its client and write the
    routed records to their topics and the rejected pairs to a rejects table;
    returns the routed records as written. ``decision`` takes the topics and the
    scorer of ``operators.cards.decide``."""
    rules, _ = accepted_rules(spark, source_dir)
    out = out_dir or new_work_dir(spark, "card-decisioning")
    return _decide_and_write(_card_tx(spark, source_dir), _clients(spark, source_dir), rules, out,
                             **decision)


def card_decisioning_user_model(spark: SparkSession, source_dir: str, model: PersonModel = ceiling_model,
                                out_dir: str | None = None, **decision) -> DataFrame:
    """Decisioning with the user's own Python model of age and gender in place of the demo score.

    ``decision`` takes the default topics ``valid`` and ``invalid``. The streaming job takes
    the same model as ``scorer=by_person(model)``.
    """
    return card_decisioning(spark, source_dir, out_dir, scorer=by_person(model), **decision)


# Transactions from this moment on are scored by a model of those before it.
RISK_CUT = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)


def card_failure_risk(spark: SparkSession, source_dir: str, cut: dt.datetime = RISK_CUT,
                      model_dir: str | None = None) -> DataFrame:
    """Chance of failure of every card transaction from ``cut`` on, by a model of those before.

    Without ``model_dir`` a model is trained and stored; with it, that stored model is used as it is.
    """
    tx = clean_card_transactions(spark, source_dir, "tx_id", "client_id", "transaction_date", "operation_code",
                                 "tx_type", "amount", "error_code").withColumn("failed", F.col("error_code") != "")
    clients = current_clients(_clients(spark, source_dir))
    past, later = F.col("transaction_date") < F.lit(cut), F.col("transaction_date") >= F.lit(cut)
    if model_dir is None:
        model_dir = new_work_dir(spark, "failure-model")
        train_failure_model(tx.where(past).drop("error_code"), clients, cut, model_dir)
    return with_failure_risk(spark, tx.where(later).drop("error_code"), clients, model_dir).select(
        "tx_id", "client_id", "failed", "risk")


def card_routing_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routing with an empty rule base: valid without error code, invalid otherwise."""
    routed, _ = cd.decide_cards(_card_tx(spark, source_dir), _clients(spark, source_dir),
                                [], SEED)
    return routed


def card_decisioning_current_client(spark: SparkSession, source_dir: str,
                                    out_dir: str | None = None, **decision) -> DataFrame:
    """Decisioning against each client's current record only: no duplicates, no re-emits.

    The client records are upserted by client id into a current-client table
    (latest position wins), and transactions are decided against that table;
    routed records and rejects are written as in ``card_decisioning``.
    """
    rules, _ = accepted_rules(spark, source_dir)
    out = out_dir or new_work_dir(spark, "card-decisioning-current")
    table = f"{out}/current_clients"
    merge_latest_into(spark, table, _clients(spark, source_dir), ["client_id"],
                      cd.CLIENT_ATTRIBUTES)
    current = spark.read.parquet(table)
    return _decide_and_write(_card_tx(spark, source_dir), current, rules, out, **decision)


def decision_route_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decided card records per final topic and rule message."""
    routed = decided_cards(spark, source_dir)
    return (routed.groupBy("topic", F.substring_index("value", ",", -1).alias("rule_message"))
            .agg(F.count(F.lit(1)).alias("rows")))
