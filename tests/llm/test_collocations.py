"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from paywatch.llm.collocations import build_shards, mine_phrases, packed_counts, unpack

A_TO_Z = {c: c + 32 for c in range(65, 91)}


def plainly_mined(rows, common, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= common}
        inside = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if a >= phrases[p[i:i + k]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def made_up_texts():
    """Random words with stock phrases between them, and odd rows."""
    draw = random.Random(5)
    words = ["Red", "red", "böse", "x" * 20, "a", "b", "c d", "e-f", "0"]
    stock = ["the quick brown fox jumps", "New York", "new york city", "a a a a a a"]
    texts = [(draw.choice([" ", "  ", "\t", ", ", ".\n", "\v", "!"]).join(
        draw.choice(words + stock) for _ in range(draw.randrange(30))), draw.choice(["en", "de", None])) for _ in range(300)]
    return texts + texts[:40] + [(None, "en"), ("", "fr"), (" \t\n", None), ("a b " * 30000, "en"), ("one two", "it")]


@pytest.mark.parametrize("shard_words, filter_bits", [(1 << 21, 26), (500, 15)])
def test_equals_plain_counting(spark, shard_words, filter_bits):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS words", "2 AS n").repartition(3)
    found = mine_phrases(spark, docs, common=12, top=40, shard_words=shard_words, filter_bits=filter_bits)
    assert sorted(map(tuple, found.collect())) == plainly_mined(rows, 12, 40)


def test_empty_table(spark):
    assert mine_phrases(spark, spark.createDataFrame([], "text string, lang string")).collect() == []


def test_rare_phrases_travel_in_few_bytes(spark):
    """Pairs of made-up random words are nearly all different; two 64-bit hashes would take 16 bytes a pair."""
    draw = random.Random(7)
    texts = [[f"w{draw.randrange(3000)}" for _ in range(5000)] for _ in range(20)]
    shards = build_shards(spark.createDataFrame([(" ".join(t), "en") for t in texts], "text string, lang string").coalesce(1))
    hashes = np.frombuffer(shards.first()["hashes"], np.uint64)
    packed = packed_counts(shards, spark.sparkContext.broadcast(hashes), [], blocks=3).collect()
    rows = np.concatenate([unpack(r["phrases"], r["size"], 2) for r in packed])
    pairs = Counter(pair for t in texts for pair in zip(t, t[1:]))
    assert {r["block"] for r in packed} == {0, 1, 2}
    assert len(np.unique(rows[:, :2], axis=0)) == len(rows) == len(pairs)
    assert sorted(rows[:, 2]) == sorted(pairs.values())
    assert sum(len(r["phrases"]) for r in packed) < 5 * len(pairs)
