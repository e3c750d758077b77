"""Conversation repair against a plain search for the cheapest, least audit."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from paywatch.llm.conversation_repair import repair_conversations

MAY_FOLLOW = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(messages):
    """Cost, audit and text of the repair, by trying edits in order of cost and audit."""
    open_, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(open_)
        if i == len(messages) and last in ("", "a"):
            return cost, audit, "\n".join(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        steps = [(5, "I", i, name, "") for name in ("user", "assistant")]
        if i < len(messages):
            role, text, fault = messages[i]
            open_more = 5 * (fault == "truncated")
            heapq.heappush(open_, (cost + 2, audit + "D", i + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                steps += [(open_more, "K", i + 1, role, text)]
                steps += [(1 + open_more, "R", i + 1, name, text) for name in ("user", "assistant")]
        for more, edit, to, role, text in steps:
            if (last, role[:1]) in MAY_FOLLOW:
                heapq.heappush(open_, (cost + more, audit + edit, to, role[:1], lines + (f"{role}:{text}",)))


def plainly_repaired(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = []
    for conv, found in conversations.items():
        messages, seen = [], set()
        for _, _, role, text in sorted(found):
            visible = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                     else "truncated" if visible[-1] not in ".!?" else "")
            seen.add((role, text))
            messages.append((role, text, fault))
        turns = [turn for known, turn, _, _ in found if known]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        faults = Counter(fault for _, _, fault in messages)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
        cost, audit, text = cheapest(messages)
        out.append((conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit,
                    hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns():
    """Random conversations, made up for the test, with every kind of fault."""
    draw = random.Random(3)
    rows = []
    for conv in [None, *range(400)]:
        for turn in range(draw.randrange(1, 12)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(["Yes.", "No!", f"Well {turn}?", f"so {turn}", "", " \n", None, "Ünd. \t"])
            rows.append((conv, draw.choice([turn, turn, turn + 1, None]), role, text))
    return rows + [(1000, i, "user" if i % 3 else "assistant", f"{i}.") for i in range(3000)]


@pytest.mark.parametrize("batch", [10000, 7])
def test_equals_plain_search(spark, batch):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "0 AS fault")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = repair_conversations(spark, turns.repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found), key=str) == plainly_repaired(rows)


def test_empty_table(spark):
    assert repair_conversations(spark, spark.createDataFrame([], "conv_id string, turn int, role string, text string")).collect() == []
