"""Transfers whose creditor is not listed yet, held until its first blacklist status arrives.

Screening drops such transfers. Here both topics feed one stream, which keeps what it read as a table beside
its checkpoint, one folder for each batch. Neither topic has to be read before the other: if a status turns up
that was delivered earlier than those known, the account's transfers are decided again, and only changes are
passed on. Of earlier transfers, a batch takes up only those of such accounts and those it delivers again.

Released transfers are written to the topic they name as keyed messages. If a later-read status changes a
decision, the message is sent again, and a message without a value takes it back from a topic it no longer
belongs to, as compacted topics have it. Each batch replaces its own earlier attempt, so a restart neither
repeats nor loses any.

The transfers of one account are spread over ``PARTS`` groups, each of which gets the account's first status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paywatch.operators.screening import encode_screened, route_column
from paywatch.sources.decode import decode, decoded_fields
from paywatch.sources.layouts import BLACKLIST, TRANSFER
from paywatch.sources.sinks import read_batches, write_batch
from paywatch.streaming.screening import trigger_args

PARTS = 4

HISTORY = ("iban string, tx_id string, partition int, offset bigint, delivered timestamp, flag string, raw string, "
           "batch_id bigint, kind string")
WAITING = ("tx_id string, creditor_iban string, delivered timestamp, waits boolean, released timestamp, "
           "blacklisted string, batch_id bigint")


def _events(updates: DataFrame, transfers: DataFrame) -> DataFrame:
    """Both topics in one shape."""
    none = F.lit(None).cast("string")
    at = F.col("broker_time").alias("delivered")
    statuses = decode(updates, BLACKLIST).where("iban IS NOT NULL").select(
        "iban", none.alias("tx_id"), "partition", "offset", at, F.col("blacklisted").alias("flag"), none.alias("raw"),
        F.lit("status").alias("kind"))
    held = decode(transfers, TRANSFER, keep_raw=True).where("tx_id IS NOT NULL").select(
        F.col("creditor_iban").alias("iban"), "tx_id", "partition", "offset", at, none.alias("flag"), "raw",
        F.lit("transfer").alias("kind"))
    return statuses.unionByName(held)


def changed_decisions(history: DataFrame, batch_id: int, parts: int = PARTS) -> DataFrame:
    """Decisions that a batch makes or changes, each with the one it replaces.

    A transfer waits if its creditor's first status was delivered later, or not at all. The first status is the
    one delivered first; of those delivered at once, the one at the higher position.
    """
    before = F.col("batch_id") < batch_id
    status = F.struct("delivered", (-F.col("offset")).alias("offset"), (-F.col("partition")).alias("partition"), "flag")
    firsts = history.where("kind = 'status'").groupBy("iban").agg(
        F.min(status).alias("first"), F.min(F.when(before, status)).alias("was_first"))
    transfers = history.where("kind = 'transfer'")
    if batch_id:
        new, earlier = transfers.where(~before), transfers.where(before)
        listed = firsts.where("NOT first <=> was_first").select("iban")
        transfers = (new.unionByName(earlier.join(new.select("tx_id").distinct(), "tx_id", "left_semi"))
                     .unionByName(earlier.join(listed, "iban", "left_semi")))
    record, position = F.struct("iban", "delivered", "raw"), F.struct("offset", "partition")
    held = transfers.groupBy("tx_id").agg(F.min_by(record, position).alias("now"),
                                          F.min_by(record, F.when(before, position)).alias("was"),
                                          F.max(before).alias("known"))
    held = held.select("*", "now.iban", F.pmod(F.xxhash64("tx_id"), F.lit(parts)).cast("int").alias("part"))
    spread = firsts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def decision(record: str, first: str) -> Column:
        waits = F.coalesce(F.col(f"{first}.delivered") > F.col(f"{record}.delivered"), F.lit(True))
        return F.when(waits, F.struct(f"{record}.delivered", F.col(f"{first}.delivered").alias("released"),
                                      F.col(f"{first}.flag").alias("blacklisted")))

    return (held.join(spread, ["iban", "part"], "left")
            .withColumns({"new": decision("now", "first"), "old": F.when(F.col("known"), decision("was", "was_first"))})
            .where("NOT new <=> old")
            .select("tx_id", F.col("iban").alias("creditor_iban"), "now.delivered", F.col("new").isNotNull().alias("waits"),
                    "new.released", "new.blacklisted", F.col("old.released").isNotNull().alias("was_released"),
                    F.col("old.blacklisted").alias("was_flag"), "now.raw"))


def released_messages(changes: DataFrame) -> DataFrame:
    """Messages ``key, value, topic`` for released transfers, and those that take back earlier ones."""
    fields = decoded_fields(F.col("raw"), TRANSFER)
    typed = changes.select(*[c.alias(name) for name, c in fields.items()], "released", "blacklisted",
                           "was_released", "was_flag")
    now = route_column(F.col("blacklisted"))
    was = route_column(F.col("was_flag"))
    gone = typed.where(F.col("was_released") & (F.col("released").isNull() | (was != now)))
    return encode_screened(typed.where("released IS NOT NULL")).unionByName(
        gone.select(F.col("tx_id").alias("key"), F.lit(None).cast("string").alias("value"), was.alias("topic")))


def hold_transfers_stream(updates: DataFrame, transfers: DataFrame, table_path: str, topics_path: str,
                          checkpoint: str, parts: int = PARTS, available_now: bool = True) -> StreamingQuery:
    """Start holding transfers of unlisted creditors.

    Decisions go to ``table_path`` (see ``read_waiting``), messages to ``topics_path``.
    """
    spark, read = updates.sparkSession, f"{checkpoint}/history"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, read, batch_id, partition_by="kind")
        history = read_batches(spark, read, T.StructType.fromDDL(HISTORY)).where(F.col("batch_id") <= batch_id)
        changes = changed_decisions(history, batch_id, parts).persist()
        try:
            write_batch(released_messages(changes), topics_path, batch_id, partition_by="topic")
            write_batch(changes.select("tx_id", "creditor_iban", "delivered", "waits", "released", "blacklisted"),
                        table_path, batch_id)
        finally:
            changes.unpersist()

    return (_events(updates, transfers).writeStream.foreachBatch(write).outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**trigger_args(available_now)).start())


def read_waiting(spark: SparkSession, table_path: str) -> DataFrame:
    """Every transfer that had to wait, with its release, if any, and the topic it went to."""
    rest = ["creditor_iban", "delivered", "released", "blacklisted", "waits"]
    latest = (read_batches(spark, table_path, T.StructType.fromDDL(WAITING)).groupBy("tx_id")
              .agg(F.max_by(F.struct(*rest), "batch_id").alias("last")).where("last.waits").select("tx_id", "last.*"))
    topic = F.when(F.col("released").isNotNull(), route_column(F.col("blacklisted")))
    return latest.select("tx_id", "creditor_iban", "delivered", "released", "blacklisted", topic.alias("topic"))
