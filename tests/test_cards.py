"""Card jobs against DuckDB reference SQL and a brute-force decision-table evaluation."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F
from paywatch.operators.cards import rule_schema
from paywatch.plans import cards as c
from paywatch.plans import cards_sql as q
from tests.frames import assert_same, duck

CASES = [
    (c.card_client_join, q.CARD_CLIENT_JOIN_SQL),
    (c.card_unmatched, q.CARD_UNMATCHED_SQL),
    (c.card_decision_rejects, q.CARD_DECISION_REJECTS_SQL),
    (c.client_demo_score, q.CLIENT_DEMO_SCORE_SQL),
    (c.card_routing_default, q.CARD_ROUTING_DEFAULT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder, sf_small, odd_dir):
    src = sf_small if folder == "sf0.01" else odd_dir
    assert_same(job(spark, src), duck(src), sql)


def test_rule_hits_count_every_match(spark, sf_small):
    hits = {r.position: r.matches for r in c.rule_hit_counts(spark, sf_small).collect()}
    decided = c.apply_decision_table(spark, sf_small).select(F.explode("matched").alias("p"))
    per_rule = {r.p: r["count"] for r in decided.groupBy("p").count().collect()}
    assert {k: v for k, v in hits.items() if v} == per_rule
    rules, _ = c.accepted_rules(spark, sf_small)
    assert set(hits) == {r.position for r in rules}


def test_rejects_plus_candidates_are_all_pairs(spark, sf_small):
    pairs = c.card_client_join(spark, sf_small).count()
    rejects = c.card_decision_rejects(spark, sf_small).count()
    decided = c.card_decisioning(spark, sf_small).count()
    assert rejects + decided == pairs


def test_unmatched_plus_joined_are_all_card_rows(spark, sf_small):
    from paywatch.plans.common import decoded
    from paywatch.sources.layouts import CARD_TX, CLIENT
    tx = decoded(spark, sf_small, CARD_TX)
    ids = decoded(spark, sf_small, CLIENT).select("client_id").distinct()
    joined_rows = tx.join(ids, "client_id", "left_semi").count()
    assert joined_rows + c.card_unmatched(spark, sf_small).count() == tx.count()


def test_current_client_gives_at_most_one_row_per_transaction(spark, sf_small):
    routed = c.card_decisioning_current_client(spark, sf_small)
    raw = spark.read.parquet(f"{sf_small}/card_tx_feed.parquet").count()
    assert routed.count() <= raw
    plain = c.card_decisioning(spark, sf_small).count()
    assert routed.count() <= plain


def test_route_summary_adds_up(spark, sf_small):
    total = sum(r.rows for r in c.decision_route_summary(spark, sf_small).collect())
    assert total == c.card_decisioning(spark, sf_small).count()


def test_default_plan_runs_no_python(spark, sf_small):
    plan = c.decided_cards(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_user_model_scores_every_candidate(spark, sf_small):
    scored = c.client_score_user_model(spark, sf_small)
    assert scored.count() == c.client_demo_score(spark, sf_small).count()
    row = scored.where("gender = 'M' AND age = 40").first()
    if row is not None:
        assert row.score == pytest.approx((35 + 60 + 40 + 5) / 2)


def test_strict_mode_fails_instead_of_diverting(spark, sf_small):
    from paywatch.operators.cards import decide_cards
    from paywatch.plans.common import decoded
    from paywatch.sources.layouts import CARD_TX, CLIENT
    tx = decoded(spark, sf_small, CARD_TX, keep_raw=True)
    clients = decoded(spark, sf_small, CLIENT)
    routed, _ = decide_cards(tx, clients, [], strict=True)
    with pytest.raises(Exception, match="undecidable card transaction"):
        routed.write.format("noop").mode("overwrite").save()
    clean = clients.where("NOT malformed")
    ok, _ = decide_cards(tx.where("NOT malformed"), clean, [], strict=True)
    assert ok.count() == decide_cards(tx.where("NOT malformed"), clean, [])[0].count()


def _rule_frame(spark):
    return spark.createDataFrame([("a", 0.0, "12"), ("b", 50.0, "x")], "tx_id string, amount double, code string")


def test_overlapping_rules_are_counted_as_a_plain_loop_does(spark, sf_small):
    from collections import Counter
    topics = {r.position: r.topic for r in c.accepted_rules(spark, sf_small)[0]}
    expected = Counter()
    for row in c.apply_decision_table(spark, sf_small).select("matched").collect():
        expected.update((a, b) for a in row.matched for b in row.matched
                        if a < b and topics[a] and topics[b] and topics[a] != topics[b])
    found = c.decision_rule_overlap(spark, sf_small).collect()
    assert {(r.first_position, r.second_position): r.candidates for r in found} == expected
