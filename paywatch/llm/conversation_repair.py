"""Cheapest edits that give damaged conversations a proper order of roles.

A proper conversation may begin with a system message and then alternates between user and assistant,
ending with the assistant. What was said last decides how it may go on, so a conversation is a path
through nodes of (message, last role). A dynamic programme from the end gives each node the cost that
is still ahead. Of the edits that keep to it, a node takes the one whose initial ranks first. No two
edits of a node share an initial, so ranks of longer audits never have to decide. Pointers along
these edits, doubled from 1 edit to 2, 4 and so on, mark all nodes of the least path.

Conversations are stored in stretches of bounded size, and the costs ahead pass from one stretch to
the one before it. A conversation of any length needs no more memory than its audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paywatch.llm.words import BLANKS
from paywatch.operators.skew import lookup_join
from paywatch.session import new_work_dir, ship_package

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
EDITS = b"DIKR"
NEVER = 1 << 40

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ADDED = np.array([USER, USER, ASSISTANT, USER])
"""The last role after a user or assistant message where only one of them may follow."""

NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = ["s", "u", "a"]
OTHER, END = 3, 4

KEPT = np.full((5, 4), -1)
"""The last role after keeping a message, by its role and the role before; -1 where it may not follow."""
KEPT[0, NOTHING] = SYSTEM
KEPT[1, [NOTHING, SYSTEM, ASSISTANT]] = USER
KEPT[2, USER] = ASSISTANT
KEPT[END, [NOTHING, ASSISTANT]] = NOTHING, ASSISTANT

FOLLOWS = np.zeros((5, 5), bool)
"""Whether a role may follow another; anything may come first."""
FOLLOWS[[0, 1, 2], [1, 2, 1]] = FOLLOWS[END] = True


def _edit_costs(roles: np.ndarray, faults: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
    """Costs ahead of deleting, keeping and reroling messages, given those behind them."""
    rows = (slice(None),) + (None,) * (after.ndim - 1)
    stays = np.array([0, NEVER, NEVER, UNFINISHED])[faults][rows]
    end = np.where(roles == END, NEVER, 0)[rows]
    target = KEPT[roles].reshape((len(roles),) + (1,) * (after.ndim - 2) + (4,))
    keep = np.take_along_axis(after, np.broadcast_to(np.maximum(target, 0), after.shape), -1)
    return after + DELETE + end, keep + stays + np.where(target < 0, NEVER, 0), after[..., ADDED] + REROLE + stays + end


def costs_ahead(roles: np.ndarray, faults: np.ndarray, firsts: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The least cost from each message on, by the last role before it.

    `firsts` are the first messages of the stretches, and `after` the costs behind each of them.
    """
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    ahead, out = after[order], np.zeros((firsts[-1],) + after.shape[1:], np.int64)
    longest = np.sort(-sizes)
    for step in range(int(sizes.max(initial=0)) - 1, -1, -1):
        open_ = np.searchsorted(longest, -step)
        rows = firsts[order[:open_]] + step
        best = np.minimum.reduce(_edit_costs(roles[rows], faults[rows], ahead[:open_]))
        for _ in range(2):
            best = np.minimum(best, best[..., ADDED] + INSERT)
        ahead[:open_] = out[rows] = np.minimum(best, NEVER)
    return out


def least_paths(roles: np.ndarray, faults: np.ndarray, firsts: np.ndarray, after: np.ndarray,
                follows: np.ndarray) -> tuple[np.ndarray, ...]:
    """The edits of all stretches in order: their messages, initials and last roles afterwards.

    A stretch begins with NOTHING said, or where the stretch before it ended if it `follows` it;
    `follows` holds the last role before the stretch, or -1 for that of the stretch before.
    Also returns the cost of each stretch's path and the last role after it.
    """
    n, stretches = firsts[-1], len(firsts) - 1
    costs = np.concatenate([costs_ahead(roles, faults, firsts, after), after])
    behind = np.arange(1, n + 1)
    behind[firsts[1:] - 1] = n + np.arange(stretches)
    delete, keep, rerole = _edit_costs(roles, faults, costs[behind])
    ahead = costs[:n]
    rank = np.select([delete == ahead, ahead[:, ADDED] + INSERT == ahead, keep == ahead], [0, 1, 2], 3)
    said = np.select([rank == 0, rank == 2], [np.arange(4)[None], KEPT[roles]], ADDED[None])
    pointer = np.arange(4 * (n + stretches))
    pointer[:4 * n] = (np.where(rank == 1, np.arange(n)[:, None], behind[:, None]) * 4 + said).ravel()

    doubled = [pointer]
    while (doubled[-1][pointer] != doubled[-1]).any():
        doubled.append(doubled[-1][doubled[-1]])
    entry, exits = np.zeros(stretches, np.int64), np.zeros(stretches, np.int64)
    for i in range(stretches):
        entry[i] = follows[i] if follows[i] >= 0 else exits[i - 1]
        exits[i] = doubled[-1][4 * firsts[i] + entry[i]] % 4
    starts = 4 * firsts[:-1] + entry
    path = starts
    for jump in reversed(doubled):
        path = np.unique(np.concatenate([path, jump[path]]))
    path = path[path < 4 * n]
    path = path[np.lexsort((-costs.ravel()[path], path // 4))]
    return path // 4, rank.ravel()[path], said.ravel()[path], costs.ravel()[starts], exits


def _marked(turns: DataFrame) -> DataFrame:
    """Messages with their first fault (0 for none), and one row for the end of each conversation."""
    blanks = F.lit("".join(map(chr, BLANKS)))
    rows = (turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
            .groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("said", F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)))
    first = rows.groupBy(F.col("said").alias("same")).agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    end = F.right(F.rtrim("text", blanks), F.lit(1))
    repeated = (F.col("copy") > 1) | (F.struct(F.col("turn").isNotNull(), "turn") != F.col("first"))
    marked = (lookup_join(rows, first, "said", "same", derived=True)
              .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
              .select("conv_id", "turn", "role", "text", F.when(end == "", 1).when(repeated, 2)
                      .when(~end.isin(".", "!", "?"), 3).otherwise(0).alias("fault")))
    ends = turns.select("conv_id").distinct().select(
        "conv_id", *[F.lit(None).cast(kind).alias(c) for c, kind in (("turn", "bigint"), ("role", "string"), ("text", "string"))],
        F.lit(0).alias("fault"))
    return marked.unionAll(ends)


def _codes(roles: pa.Array) -> np.ndarray:
    found = roles.dictionary_encode()
    codes = [INITIALS.index(r[:1]) if r[:1] in INITIALS else OTHER for r in found.dictionary.to_pylist()]
    return np.array([*codes, END])[found.indices.fill_null(len(codes)).to_numpy(zero_copy_only=False)]


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    sizes = pc.list_value_length(batch["fault"]).to_numpy(zero_copy_only=False)
    faults = batch["fault"].flatten().to_numpy(zero_copy_only=False)
    return _codes(batch["role"].flatten()), faults, np.append(0, np.cumsum(sizes)).astype(np.int64)


def _stretches(marked: DataFrame) -> DataFrame:
    """Conversations in order, cut into stretches; `through` is the cost from each role to each role."""
    conv = marked.schema["conv_id"]
    lists = [(c, f"array<{marked.schema[c].dataType.simpleString()}>") for c in ("turn", "role", "text", "fault")]
    schema = StructType([conv, *StructType.fromDDL(", ".join(f"{c} {t}" for c, t in lists) + ", stretch bigint, through array<bigint>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch["conv_id"].to_pylist()
            firsts = np.array([i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]] + [len(ids)])
            if not len(ids):
                continue
            offsets = pa.array(firsts, pa.int32())
            ends = np.where(np.eye(4, dtype=bool), 0, NEVER)
            codes = _codes(batch["role"])
            ahead = costs_ahead(codes, batch["fault"].to_numpy(), firsts, np.stack([ends] * (len(firsts) - 1)))
            through = ahead[firsts[:-1]].reshape(-1, 16)
            yield pa.record_batch(
                [batch["conv_id"].take(pa.array(firsts[:-1])),
                 *[pa.ListArray.from_arrays(offsets, batch[c]) for c, _ in lists],
                 pa.array(number + np.arange(len(through))), pa.array(list(through), pa.list_(pa.int64()))],
                names=schema.names)
            number += len(through)

    keys = ["conv_id", F.col("role").isNull(), F.col("turn").isNotNull(), "turn", "role", "text"]
    return marked.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _costs_behind(stretches: DataFrame) -> DataFrame:
    """The costs behind every stretch that its conversation continues after."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, behind = None, None
        for batch in batches:
            rows = []
            for conv, stretch, through in zip(*(batch[c].to_pylist() for c in ("conv_id", "stretch", "through"))):
                if last is not None and last[0] == conv:
                    rows.append((stretch, behind.tolist()))
                else:
                    behind = np.zeros(4, np.int64)
                # `through` holds, for each end, the costs from each beginning.
                behind = np.minimum((np.reshape(through, (4, 4)) + behind[:, None]).min(axis=0), NEVER)
                last = (conv,)
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()),
                                   pa.array([r[1] for r in rows], pa.list_(pa.int64()))], names=["before", "behind"])

    return (stretches.select("conv_id", "stretch", "through").repartition("conv_id")
            .sortWithinPartitions("conv_id", F.desc("stretch")).mapInArrow(run, "before bigint, behind array<bigint>"))


class _Report:
    """What is known of a conversation while its stretches pass."""

    def __init__(self, conv_id, cost: int):
        self.conv_id, self.cost = conv_id, cost
        self.turns, self.distinct, self.last_role = [], 0, END
        self.faults, self.illegal = np.zeros(4, np.int64), 0
        self.audit, self.text, self.lines = bytearray(), hashlib.sha256(), 0

    def count(self, turns: np.ndarray, roles: np.ndarray, faults: np.ndarray) -> None:
        """Adds the turns, faults and role changes of a stretch."""
        if len(turns):
            self.distinct += int((np.diff(turns) != 0).sum()) + (not self.turns or self.turns[1] != turns[0])
            self.turns = [self.turns[0] if self.turns else turns[0], turns[-1]]
        inner = roles != END
        self.faults += np.bincount(faults[inner], minlength=4)
        said = np.append(self.last_role, roles[inner])
        self.illegal += int((~FOLLOWS[said[:-1], said[1:]]).sum())
        self.last_role = said[-1]

    def add(self, line: str) -> None:
        """Adds a message to the repaired text."""
        self.text.update(("\n" + line if self.lines else line).encode())
        self.lines += 1

    def row(self) -> tuple:
        """The finished report."""
        gaps = int(self.turns[1] - self.turns[0]) + 1 - self.distinct if self.turns else 0
        return (self.conv_id, gaps, *self.faults[1:].tolist(), self.illegal, self.cost, self.audit.decode(),
                self.text.hexdigest())


REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Reports of conversations whose stretches come one after the other."""
    report, said = None, NOTHING
    for batch in batches:
        if not batch.num_rows:
            continue
        roles, faults, firsts = _flat(batch)
        turns, names, texts = (batch[c].flatten() for c in ("turn", "role", "text"))
        ids = batch["conv_id"].to_pylist()
        follows = [NOTHING if i and ids[i] != ids[i - 1] else -1 for i in range(len(ids))]
        follows[0] = said if report and report.conv_id == ids[0] else NOTHING
        behind = np.array([b or [0] * 4 for b in batch["behind"].to_pylist()], np.int64)
        rows, ranks, after, costs, exits = least_paths(roles, faults, firsts, behind, np.array(follows))
        edits = np.searchsorted(rows, firsts)
        for i, conv in enumerate(ids):
            if not report or follows[i] == NOTHING and not (i == 0 and report.conv_id == conv):
                if report:
                    yield report.row()
                report = _Report(conv, int(costs[i]))
            own = slice(firsts[i], firsts[i + 1])
            report.count(turns[own].drop_null().to_numpy(zero_copy_only=False), roles[own], faults[own])
            for row, rank, role in zip(*(x[edits[i]:edits[i + 1]].tolist() for x in (rows, ranks, after))):
                if rank == 2 and roles[row] == END:
                    continue
                report.audit.append(EDITS[rank])
                if rank:
                    report.add(f"{names[row] if rank == 2 else NAMES[role]}:{texts[row] if rank > 1 else ''}")
        said = exits[-1]
    if report:
        yield report.row()


def repair_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation; one row per conv_id, null being one of them.

    `turns` has conv_id, turn, role and text; other columns are ignored. Messages are taken by turn,
    null first, then by role and text. Null roles and texts count as one space. The first fault of a
    message counts: `blank` without a visible character, `duplicate` if its role and text came
    before, `truncated` if its last visible character is none of `.!?`. `gaps` counts missing turn
    numbers, and `illegal` neighbours that may not follow each other.

    Edits are Keep (free), Rerole to user or assistant (1), Delete (2, a must for blank and duplicate
    messages) and Insert an empty user or assistant message (5); truncated messages that stay cost 5.
    `audit` holds the initials of the edits with the least total `cost` that leave nothing, or pairs
    of user and assistant after at most one system message; of several, the first in ASCII order.
    `repaired_sha256` is the hash of the repaired messages as lines of `role:text`.
    """
    ship_package(spark)
    folder = new_work_dir(spark, "repair")
    _stretches(_marked(turns)).write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")
    whole = lookup_join(stretches.drop("through"), _costs_behind(stretches), "stretch", "before", "left", derived=True)
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(REPORT)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for row in _repaired(batches):
            found.append(row)
            if len(found) == 1000:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    arrow = to_arrow_schema(schema)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)

    return (whole.repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
            .select("conv_id", "turn", "role", "text", "fault", "behind").mapInArrow(run, schema))
