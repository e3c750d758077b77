"""Continuous card decisioning: a stream-stream join of card transactions and clients.

The join has no time bound: a transaction waits in state until its client
arrives, however late, and every later record of that client pairs with all of
the client's transactions again, as a stream of client records implies. Both
sides are kept in the state store for the life of the query; on a cluster use
the RocksDB state store provider so that state lives off-heap and on local disk
with checkpointed changelogs (``spark.sql.streaming.stateStore.providerClass``).
For long-running jobs where re-emission is unwanted, decide against a
current-client table instead (see ``card_decisioning_current_client``).

The decision table is loaded and validated once at start and compiled into the
query; each joined batch is split into candidates and rejects, decided,
persisted once and handed to every sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paywatch.operators import cards as cd
from paywatch.operators.rules import Rule
from paywatch.operators.skew import lookup_join
from paywatch.sources.decode import decode, decoded_fields
from paywatch.sources.layouts import CARD_TX, CLIENT
from paywatch.sources.sinks import write_batch
from paywatch.streaming.screening import BatchSink, trigger_args


def routed_sink(path: str) -> BatchSink:
    """Routed records of each batch to ``path/batch_id=N/topic=...``."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df.select("topic", "key", "value"), path, batch_id, partition_by="topic")
    return write


class DecideBatch:
    """The ``foreachBatch`` body: decide joined pairs, write rejects, fan out routed rows.

    ``decision`` takes the topics and the scorer of ``operators.cards.decide``.
    """

    def __init__(self, rules: list[Rule], sinks: Sequence[BatchSink], rejects_path: str | None,
                 seed: int = 42, **decision):
        self.rules = rules
        self.sinks = list(sinks)
        self.rejects_path = rejects_path
        self.seed = seed
        self.decision = decision

    def __call__(self, pairs: DataFrame, batch_id: int) -> None:
        pairs = pairs.persist()
        try:
            candidates, rejects = cd.split_candidates(pairs)
            routed = cd.encode_decided(cd.decide(
                candidates, self.rules, self.seed, **self.decision)).persist()
            for sink in self.sinks:
                sink(routed, batch_id)
            if self.rejects_path:
                write_batch(cd.reject_rows(rejects), self.rejects_path, batch_id)
            routed.unpersist()
        finally:
            pairs.unpersist()


def pair_messages(card_tx: DataFrame, clients: DataFrame) -> DataFrame:
    """The pairs of ``operators.cards.pair_with_clients``, from two feeds of messages.

    Messages are joined as they came and decoded afterwards, so a stream's state
    holds each record's text once and not its typed fields as well.
    """
    client_id = lambda layout: decoded_fields(F.col("value"), layout)["client_id"]
    waiting = card_tx.select("value", "partition", "offset", "timestamp",
                             client_id(CARD_TX).alias("owner"))
    known = clients.select(client_id(CLIENT).alias("client"), F.col("value").alias("client_value"),
                           F.col("offset").alias("client_offset"))
    pairs = decode(lookup_join(waiting, known, "owner", "client"), CARD_TX, keep_raw=True,
                   carry=["client_value", "client_offset"])
    attributes = decoded_fields(F.col("client_value"), CLIENT)
    return pairs.select("*", *[attributes[c] for c in cd.CLIENT_ATTRIBUTES]).drop("client_value")


def decide_cards_stream(card_tx: DataFrame, clients: DataFrame, rules: list[Rule],
                        checkpoint: str, sinks: Sequence[BatchSink],
                        rejects_path: str | None = None, seed: int = 42,
                        available_now: bool = True, **decision) -> StreamingQuery:
    """Start deciding two streams of topic messages (card transactions, clients).

    ``decision`` takes the topics and the scorer of ``operators.cards.decide``.
    """
    pairs = pair_messages(card_tx, clients)
    return (pairs.writeStream.foreachBatch(DecideBatch(rules, sinks, rejects_path, seed, **decision))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_args(available_now)).start())
