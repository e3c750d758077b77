"""Corpus operators against plain Python versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from paywatch.llm import (classifier, contamination, host_rules, licenses, mixture, near_duplicates, packing,
                          snapshots, substrings, suffix_array)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, kept string"


def texts(seed: int = 5) -> list[tuple]:
    """Made-up documents with copies, near copies, shared passages, null, empty and long texts."""
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mé", "ri", "Su", "t#") for b in ("n", "rt", "s.", "", "vo")]
    passage = " ".join(rng.choices(words, k=40))
    rows = []
    for i in range(60):
        text = " ".join(rng.choices(words, k=rng.choice([1, 4, 30, 90, 200])))
        if i % 5 == 0:
            text = f"{text}\n{passage}\n{text[:50]}"
        if i % 7 == 3:
            text = rows[i - 2][1]
        if i % 11 == 5 and rows[i - 1][1]:
            text = rows[i - 1][1] + " end"
        rows.append((i, text, "en", f"host{i % 4}" if i % 9 else None))
    rows += [(60, None, "en", "host1"), (61, "", None, "host1"), (62, " \t\n", "en", "host1"), (None, passage, "en", ""),
             (64, passage * 30, "en", "host2"), (65, "a" * 2500, "en", "host2"), rows[3], rows[3]]
    return [(*r, 0, 7, "x") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def counted(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def last(doc_id: int | None) -> int:
    return 1 << 63 if doc_id is None else doc_id


def test_snapshots_collapse_to_the_longest(spark):
    # Made-up chat turns: 2 continues 1, 3 and 4 are equal, 5 holds a repeated row and a null text.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, "user", "ho"),
            (4, 0, "user", "ho"), (5, 0, "user", None), (5, 0, "user", None), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("n", F.lit(1))
    found = snapshots.collapse_snapshots(turns, "{role}: {text}|")
    assert sorted(map(tuple, found.collect())) == [
        (2, 2, 1, "user: hi|assistant: yes|"), (3, 1, 2, "user: ho|"), (5, 1, 1, "user: |")]
    assert snapshots.collapse_snapshots(turns.limit(0)).count() == 0


def test_licenses_match_as_a_plain_dice_coefficient_says(spark, nothing):
    known = {"A": "one two three four five six", "B": "one two three"}
    lines = ["One, two three four five SIX!", "one two three four five seven", "two three", "one two three x", "", "one"]
    rows = spark.createDataFrame([(1, "\n".join(lines)), (2, None)], "doc_id bigint, text string").withColumn("dice", F.lit(0))

    def pairs(text: str) -> set:
        found = re.findall(r"\w+", text.lower())
        return set(zip(found, found[1:]))

    expected = set()
    for line in lines:
        scores = [(2 * len(pairs(line) & pairs(t)) / (len(pairs(line)) + len(pairs(t))), n) for n, t in known.items()]
        if max(scores)[0] >= 0.8:
            expected.add((1, max(scores)[1], round(max(scores)[0], 6), line))
    found = licenses.find_licenses(spark, rows, known)
    assert {(r.doc_id, r.license, round(r.dice, 6), r.passage) for r in found.collect()} == expected
    assert licenses.find_licenses(spark, nothing).count() == 0


def test_licenses_are_found_among_other_text(spark):
    # Made-up files and sentences around usual notices.
    gpl, mit, notice = (licenses.LICENSES[n] for n in ("GPL-3.0", "MIT text", "GPL-3.0 notice"))
    cut = notice.split()
    header = "\n".join(["# tool.py - sorts parcels by weight and by colour", "#", "# Copyright 2020 A. Nobody and other friends"]
                       + ["#"] + ["# " + " ".join(cut[i:i + 9]) for i in range(0, len(cut), 9)]
                       + ["#", "# " + "This tool is handed out in the hope that parcels arrive whole and dry. " * 4])
    comment = "/*\n * Parcels\n *\n * " + mit.replace(", ", ",\n * ") + "\n *\n * " + " ".join(f"Shelf {i} holds parcel {i + 7}." for i in range(60)) + " */"
    footer = f"Contact us by post or telephone on all working days. {gpl} Our office is closed on every public holiday."
    twice = "Released under the MIT License. Parcels and more, since the old days. Released under the MIT License, too, they say."
    rows = [(1, header), (2, comment), (3, footer), (4, twice), (5, "The GNU of the public work is licensed to walk."), (6, mit)]
    found = licenses.find_licenses(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((r.doc_id, r.license, r.dice) for r in found) == Counter(
        [(1, "GPL-3.0 notice", 1.0), (2, "MIT text", 1.0), (3, "GPL-3.0", 1.0), (4, "MIT", 1.0), (4, "MIT", 1.0), (6, "MIT text", 1.0)])
    assert {r.passage for r in found if r.doc_id == 3} == {gpl.rstrip(".")}


def test_reserved_rights_are_told_from_licenses(spark):
    rows = [(1, "Parcels by weight.\nAll rights reserved."), (2, "Copyright 2020 A. Nobody. All Rights Reserved. Printed on paper."),
            (3, "All seats reserved, rights of way for all.")]
    found = licenses.find_licenses(spark, spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert counted(found, "doc_id", "license", "passage") == Counter(
        [(1, "No licence, rights reserved", "All rights reserved."), (2, "No licence, rights reserved", "All Rights Reserved")])


def test_license_runs_are_the_most_similar_of_all(spark):
    rng = random.Random(3)
    known = {"A": "a b c d e f g h", "B": "c d e", "C": "a b a c a b"}
    rows = [(i, " ".join(rng.choices("abcdefgh", k=3) + "a b c d e f g h".split()[:rng.randint(4, 8)] + rng.choices("abcxyz", k=9)))
            for i in range(150)]

    def pairs(w: list) -> set:
        return set(zip(w, w[1:]))

    expected = set()
    for i, text in rows:
        w = text.split()
        for name, wording in known.items():
            t = pairs(wording.split())
            runs = [pairs(w[a:b]) for a in range(len(w)) for b in range(a + 2, len(w) + 1)]
            if max(2 * len(r & t) / (len(r) + len(t)) for r in runs) >= 0.8:
                expected.add((i, name))
    for name, wording in known.items():
        found = licenses.find_licenses(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), {name: wording})
        assert {r.doc_id for r in found.collect()} == {i for i, n in expected if n == name}


def test_document_measures(spark, docs, nothing):
    def measures(text: str | None) -> tuple:
        w = words(text)
        runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        often = Counter(runs)
        again = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(again))

    judged = host_rules.judge_documents(spark, docs)
    expected = Counter((r[0], *measures(r[1])) for r in texts())
    assert counted(judged, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == expected
    assert judged.where("kept AND (base_failed OR host_rejected)").count() == 0
    assert host_rules.judge_documents(spark, nothing).count() == 0


def test_hosts_are_judged_by_shrunk_rates(spark):
    rows = [("good", i % 20 == 0) for i in range(400)] + [("bad", i % 20 != 0) for i in range(400)] + \
        [("fair", i % 10 == 0) for i in range(400)] + [("new", True), (None, True)]
    found = {r.source: r for r in host_rules.host_verdicts(
        spark.createDataFrame(rows, "source string, failed boolean")).collect()}
    assert {k: r.host_rejected for k, r in found.items() if k != "new"} == {"good": False, "bad": True, "fair": False}
    assert found["new"].host_failure < 1


def test_near_duplicates_form_the_classes_of_all_pairs(spark, docs, nothing):
    rows = texts()
    column = near_duplicates.pa.array([r[1] for r in rows])
    sets = list(near_duplicates._sets(column))
    parent = list(range(len(rows)))

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for i in range(len(rows)):
        for j in range(i):
            same = (rows[i][1] or "") == (rows[j][1] or "")
            if same or len(sets[i][0]) and len(sets[j][0]) and near_duplicates.similarities(sets[i], [sets[j]])[0] >= 0.8:
                parent[root(i)] = root(j)
    classes: dict[int, list] = {}
    for i, row in enumerate(rows):
        classes.setdefault(root(i), []).append(row[0])
    expected = Counter((d, min(c, key=last)) for c in classes.values() for d in c)
    found = near_duplicates.find_near_duplicates(spark, docs).persist()
    assert counted(found, "doc_id", "class_id") == expected
    assert found.where("kept").count() == len(classes)
    assert near_duplicates.find_near_duplicates(spark, nothing).count() == 0


def test_probability_jaccard_and_its_estimate():
    a, b = {1: 2, 2: 1, 3: 4, 9: 1}, {1: 1, 2: 1, 3: 5, 7: 2}
    exact = sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in a | b) for d in a if d in b)
    arrays = [(np.array(sorted(x), np.uint64), np.array([x[k] for k in sorted(x)])) for x in (a, b)]
    assert near_duplicates.similarities(arrays[0], [arrays[1]])[0] == pytest.approx(exact)
    signed = near_duplicates.signatures(*(np.concatenate(x) for x in zip(*arrays)), np.array([0, 4, 8]), 4000)
    assert (signed[0] == signed[1]).mean() == pytest.approx(exact, abs=0.05)


@pytest.mark.parametrize("window", [10, 4])
def test_benchmark_passages(spark, docs, nothing, window):
    rows = texts()
    items = [(1, rows[0][1]), (2, " ".join(words(rows[5][1])[3:9])), (2, "kan"), (3, None), (4, ""), (None, "LORT"), (5, "absent words")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string").withColumn("doc_id", F.lit(0))
    read = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    runs: dict[tuple, set] = {}
    for item, text in items:
        w = read(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            runs.setdefault(tuple(w[i:i + n]), set()).add(item)
    expected = Counter()
    for row in rows:
        w, hit, found = read(row[1]), set(), set()
        for n in {len(r) for r in runs}:
            for i in range(len(w) - n + 1):
                if owners := runs.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= owners
        expected[row[0], len(w), len(hit), tuple(sorted(found - {None}))] += 1
    found = contamination.find_contamination(spark, docs, benchmark, window)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect()) == expected
    assert contamination.find_contamination(spark, docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.find_contamination(spark, nothing, benchmark).count() == 0


def test_benchmark_search_needs_one_python_worker_a_task(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame(texts()[:9], docs.schema).withColumnRenamed("doc_id", "item_id")
    found = contamination.find_contamination(spark, docs, benchmark)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    expected = Counter(map(str, found.collect()))
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 20)
    assert Counter(map(str, contamination.find_contamination(spark, docs, benchmark).collect())) == expected


def test_repeated_sequences(docs, nothing):
    first: dict[tuple, int] = {}
    for row in sorted(texts(), key=lambda r: last(r[0])):
        w = words(row[1])
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), last(row[0]))
    expected = Counter()
    for row in texts():
        w = words(row[1])
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < last(row[0]) for j in range(i, i + 13)}
        expected[row[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert counted(substrings.remove_repeated_sequences(docs), "doc_id", "n_words", "n_removed", "kept") == expected
    assert substrings.remove_repeated_sequences(nothing).count() == 0


def test_repeated_strings(docs, nothing):
    first: dict[bytes, tuple] = {}
    for row in sorted(texts(), key=lambda r: last(r[0])):
        b = (row[1] or "").encode()
        for i in range(len(b) - 99):
            first[b[i:i + 100]] = min(first.get(b[i:i + 100], (1 << 64, 0)), (last(row[0]), i))
    expected = Counter()
    for row in texts():
        b = (row[1] or "").encode()
        gone = bytearray(len(b))
        for i in range(len(b) - 99):
            if first[b[i:i + 100]] < (last(row[0]), i):
                gone[i:i + 100] = b"\1" * 100
        kept = bytes(x for x, y in zip(b, gone) if not y)
        expected[row[0], len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.md5(kept).hexdigest()] += 1
    found = suffix_array.remove_repeated_strings(docs).withColumn("digest", F.md5("kept"))
    assert counted(found, "doc_id", "n_bytes", "n_removed", "n_spans", "digest") == expected
    assert suffix_array.remove_repeated_strings(nothing).count() == 0


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(3)
    for _ in range(100):
        text = bytes(rng.choice(b"\x00aab\xff") for _ in range(rng.randint(0, 50)))
        found = suffix_array.suffix_array(np.frombuffer(text, np.uint8), 64)
        assert found.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("limit", [3, 1000])
def test_subtrees_of_any_size_find_the_same_repeats(limit):
    sequence = np.random.default_rng(2).integers(0, 3, 200).astype(np.uint64)
    starts = np.arange(195)
    numbers = substrings.equal_sequences(sequence, starts, 5, limit)
    groups = {(tuple(sequence[i:i + 5].tolist()), int(n)) for i, n in zip(starts, numbers)}
    assert len(groups) == len({g[0] for g in groups}) == len({g[1] for g in groups})


def test_packed_tokens_give_back_all_texts(docs, nothing):
    tokenizer = packing.default_tokenizer()
    encoding = packing.load_tokenizer(tokenizer)
    found: dict[int | None, Counter] = {}
    for row in packing.pack_documents(docs, tokenizer, length=64).collect():
        ids, positions = (np.frombuffer(x, "<u2") for x in (row.token_ids, row.positions))
        assert len(ids) == row.n_sequences * 64 == row.segment_ends[-1]
        for start, end, doc, first in zip(row.segment_ends, row.segment_ends[1:], row.doc_ids, row.doc_starts):
            assert positions[start:end].tolist() == list(range(end - start)) and start // 64 == (end - 1) // 64
            if first is not None:
                found.setdefault(doc, Counter())[first, tuple(ids[start:end].tolist())] += 1
    expected: dict[int | None, Counter] = {}
    for row in texts():
        ids = encoding.encode_ordinary(row[1] or "")
        for i in range(0, len(ids), 64):
            expected.setdefault(row[0], Counter())[i, tuple(ids[i:i + 64])] += 1
    assert found == expected
    assert packing.pack_documents(nothing, tokenizer).count() == 0


def test_pieces_go_where_they_fit_best():
    rng = random.Random(4)
    for _ in range(50):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 50))]
        packed = packing.best_fit_decreasing(lengths, 20)
        assert sorted(i for s in packed for i in s) == list(range(len(lengths)))
        room: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [r for r in room if r >= length]
            if fits:
                room.remove(min(fits))
            room.append((min(fits) if fits else 20) - length)
        assert sorted(20 - sum(lengths[i] for i in s) for s in packed) == sorted(room)


def test_mixture_meets_its_targets(spark, docs, nothing):
    mixed = mixture.mix_sources(spark, docs, block_words=8).persist()
    size = Counter()
    for row in texts():
        size[row[3]] += len(words(row[1]))
    order = sorted(size, key=lambda s: (s is None, (s or "").encode()))
    weight, held = {s: i % 3 + 1 for i, s in enumerate(order)}, set()
    while True:
        free = [s for s in order if s not in held]
        share = (sum(size.values()) - sum(3 * size[s] for s in held)) / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > 3 * size[s]}
        if not over:
            break
        held |= over
    taken = Counter()
    for r in mixed.collect():
        assert r.target == pytest.approx(3 * size[r.source] if r.source in held else share * weight[r.source])
        assert r.source_size == size[r.source] and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source in order:
        target = 3 * size[source] if source in held else share * weight[source]
        assert abs(taken[source] - target) <= 8
    again = mixture.mix_sources(spark, docs.repartition(5), block_words=8)
    assert counted(again, "doc_id", "taken") == counted(mixed, "doc_id", "taken")
    assert mixture.mix_sources(spark, nothing).count() == 0


def test_classifier_on_documents_it_has_not_seen(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = classifier.scored_documents(spark, source)
    labels = spark.read.parquet(f"{source}/labels.parquet").where("quality IS NOT NULL")
    right = scored.join(labels, "doc_id").where("held_out").groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()
    found = {r.quality: r.share for r in right}
    assert found[1] > 0.97 and found[0] > 0.7


def test_every_row_gets_a_score(spark, docs, nothing):
    weights = np.zeros((1 << 10) + 1, np.float32)
    assert counted(classifier.score(docs, weights), "doc_id", "score", "size") == Counter((r[0], 0.5, 7) for r in texts())
    assert classifier.score(nothing, weights).count() == 0
