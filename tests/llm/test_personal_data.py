"""Personal data: exact formats against plain patterns, and what the trees add."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from paywatch.llm import personal_data
from paywatch.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plainly_found(text):
    spans = sorted((m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(PATTERNS.items())
                   for m in re.finditer(pattern, text or "") if valid(kind, m.group()))
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    return (*(sum(s[3] == kind for s in spans) for kind in PATTERNS), hashlib.sha256(listed.encode()).hexdigest())


def made_up_texts():
    """Invented addresses, numbers and keys in random order and with odd neighbours."""
    draw = random.Random(7)
    parts = ["ann@mail.example.com", "x@y_z@w.v", "a@b.c%d@e.f", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "007.1.1.1",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0000", "+49 30 1234567", "+1 (0", "émile", "😀",
             "12345", "\n", "...", "+", "0.0.0.0"]
    return ["".join(draw.choice(parts) + draw.choice([" ", "", ", "]) for _ in range(draw.randrange(12))) for _ in range(400)]


def test_exact_formats_equal_plain_patterns(spark):
    texts = [*made_up_texts(), None, "", "1.2.3.4"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 AS row", "2 AS spans")
    found = {r.doc_id: tuple(r)[1:6] for r in find_personal_data(spark, docs.repartition(3)).collect()}
    assert found == {i: plainly_found(text) for i, text in enumerate(texts)}


def test_secrets_are_added_and_decoys_left_alone(spark):
    draw = random.Random(1)
    key = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(40)) + "a1"
    texts = []
    for i in range(300):
        # Invented keys, most of them after a word that gives them away.
        texts += [f'and token = "{key()}" of the', f"order {draw.randrange(10 ** 15, 10 ** 16)} was sent", "nothing to see here"]
    texts += [f'and xyz = "{key()}" of the']
    found = [r.spans for r in find_personal_data(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
             .orderBy("doc_id").collect()]
    assert found[-1] == "secret:11:53"
    assert set(found[2::3][:300]) == {""}
    assert all("number" not in spans for spans in found)


def test_long_texts_take_linear_time(spark):
    long = ["a." * 300000 + "@", "1 " * 300000, "+1" + " " * 300000, "a@" + "b." * 300000 + "c", "1." * 300000, "9" * 600000]
    found = find_personal_data(spark, spark.createDataFrame(list(enumerate(long)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in found] == [(0,) * 4, (0,) * 4, (0,) * 4, (1, 0, 0, 0), (0, 75000, 0, 0), (0,) * 4]


def test_empty_table_and_repeated_rows(spark):
    assert find_personal_data(spark, spark.createDataFrame([], "doc_id int, text string")).collect() == []
    twice = find_personal_data(spark, spark.createDataFrame([(None, "1.2.3.4")] * 2, "doc_id int, text string")).collect()
    assert [(r.doc_id, r.n_ip, r.spans) for r in twice] == [(None, 1, "ip:0:7")] * 2


def test_trees_learn_from_all_proposals(spark, monkeypatch):
    learned = []

    class Watched(personal_data.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.agg(F.sum("n")).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Watched)
    # Made-up numbers, a few of them with a valid check digit.
    texts = [(i, " , ".join(str(10 ** 11 + 1000 * i + j) for j in range(1000))) for i in range(40)]
    find_personal_data(spark, spark.createDataFrame(texts, "doc_id int, text string"))
    assert 0.78 * 40000 < learned[0] < 0.82 * 40000
