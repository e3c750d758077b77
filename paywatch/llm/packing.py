"""Token ids in fixed-length training sequences, packed best-fit-decreasing.

Documents are tokenised and cut losslessly into pieces that fit a sequence. The longest pieces are
placed first, each into the sequence whose free room it fills best; a segment tree over the amounts
of free room finds that sequence.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from paywatch.session import ship_package

SEQUENCE = 2048
BLOCK_TOKENS = 1 << 20
MATRIX_ROWS = 16
PAD = 50256

# Splits text into pieces that are tokenised one by one, as the vocabulary asks for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = ("n_sequences int, n_tokens bigint, token_ids binary, segment_ends array<int>, "
          "positions binary, doc_ids array<bigint>, doc_starts array<bigint>")


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file of ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


# The pattern gives up on about a million blanks in a row.
LONG_BLANKS = re.compile(r"(\s{500000})")


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text; blanks too long for the tokenizer's pattern are cut into several runs."""
    try:
        return encoding.encode_to_numpy(text)
    except ValueError:
        return np.concatenate([encoding.encode_to_numpy(part) for part in LONG_BLANKS.split(text) if part])


class FreeRoom:
    """Open sequences by free room, with the least sufficient room found in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        """Notes the free room of a sequence."""
        self.open[room].append(sequence)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (room, sequence) with the least room of at least `need`."""
        node = need + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assigns pieces to sequences; returns the pieces' indices for each sequence."""
    room, sequences = FreeRoom(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free, sequence = room.take(lengths[piece]) or (capacity, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(piece)
        if free > lengths[piece]:
            room.add(free - lengths[piece], sequence)
    return sequences


def _matrices(pieces: list[tuple[int | None, int, np.ndarray]], length: int, pad: int,
              kind: str) -> Iterator[pa.RecordBatch]:
    packed = best_fit_decreasing([len(ids) for _, _, ids in pieces], length)
    for first in range(0, len(packed), MATRIX_ROWS):
        rows = packed[first:first + MATRIX_ROWS]
        ids = np.full((len(rows), length), pad, kind)
        positions = np.zeros((len(rows), length), kind)
        ends, owners, starts = [0], [], []
        for r, row in enumerate(rows):
            at = 0
            for doc, start, piece in (pieces[i] for i in row):
                ids[r, at:at + len(piece)] = piece
                positions[r, at:at + len(piece)] = np.arange(len(piece))
                at += len(piece)
                ends.append(r * length + at)
                owners.append(doc)
                starts.append(start)
            if at < length:
                positions[r, at:] = np.arange(length - at)
                ends.append((r + 1) * length)
                owners.append(None)
                starts.append(None)
        tokens = sum(len(pieces[i][2]) for row in rows for i in row)
        yield pa.record_batch([
            pa.array([len(rows)], pa.int32()), pa.array([tokens]), pa.array([ids.tobytes()], pa.binary()),
            pa.array([ends], pa.list_(pa.int32())), pa.array([positions.tobytes()], pa.binary()),
            pa.array([owners], pa.list_(pa.int64())), pa.array([starts], pa.list_(pa.int64()))],
            names=["n_sequences", "n_tokens", "token_ids", "segment_ends", "positions", "doc_ids", "doc_starts"])


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, pad: int = PAD) -> DataFrame:
    """Packs all documents' tokens into matrices of sequences of `length` ids.

    `tokenizer` is the path of a rank file that every executor can read. One row per matrix:
    `token_ids` and `positions` are little-endian matrices of n_sequences rows, of 16-bit numbers if the
    vocabulary has no more ids than that and else of 32-bit numbers. `segment_ends` are the cumulative
    segment lengths over the flattened matrix, from 0 on. `doc_ids` and `doc_starts` tell each
    segment's document and the place of its first token there; both are null for padding.
    Texts may be of any length and hold any runs of blanks; repeated rows are packed each time.
    Positions start again at 0 in each segment. A document longer than a sequence is cut into full
    sequences and a rest. Null and empty texts have no tokens and do not appear.

    Packing works on blocks of about a million tokens, so memory stays bounded and only a block's
    last sequences hold much padding.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_tokenizer(tokenizer)
        kind = "<u2" if max(encoding.n_vocab, pad + 1, length) <= 1 << 16 else "<u4"
        pieces, size = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = token_ids(encoding, text.as_py() or "")
                pieces += [(doc, i, ids[i:i + length]) for i in range(0, len(ids), length)]
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield from _matrices(pieces, length, pad, kind)
                    pieces, size = [], 0
        yield from _matrices(pieces, length, pad, kind)

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(run, SCHEMA)


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as packed matrices of token ids."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), default_tokenizer())
