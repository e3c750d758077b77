"""Sinks for routed records and tables written batch by batch.

Routed records have the Kafka sink's column contract (``topic, key, value``);
offline they go to Parquet folders partitioned by ``topic``, so a consumer of
one topic reads only its folder.

Streaming writes from ``foreachBatch`` go to a folder named after the batch id
and overwrite it, so a batch replayed after a failure replaces its own earlier
output instead of adding to it: together with the checkpoint this makes the
file output exactly-once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROUTED = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def stream_path(source_dir: str, table: str) -> str:
    """Path of one topic dump that a file stream source can watch, whether a folder or a single file.

    The source refuses the plain path of a file, so the last letter stands in brackets: a pattern that
    matches exactly that name, in any store.
    """
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    return path[:-1] + "[" + path[-1] + "]"


def write_routed(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Routed records to Parquet, one folder per topic (``path/topic=<name>``).

    The default overwrite makes a rerun over the same input replace its output.
    """
    df.select("topic", "key", "value").write.mode(mode).partitionBy("topic").parquet(path)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Everything under a ``write_routed`` folder, topic recovered from the folder names."""
    return spark.read.schema(ROUTED).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite a Parquet table and return it as read back from storage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    """One micro-batch to its own folder, replacing an earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def write_kafka(df: DataFrame, bootstrap_servers: str) -> None:
    """Routed records to the topics they name (needs the Kafka connector)."""
    (df.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def publish(df: DataFrame, bootstrap_servers: str) -> None:
    """Publish keyed (or, with a NULL key, unkeyed) messages ``topic, key, value``."""
    write_kafka(df, bootstrap_servers)


def kafka_sink(bootstrap_servers: str):
    """A ``foreachBatch`` sink that writes each routed batch to the topics it names."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_kafka(df, bootstrap_servers)
    return write


def write_console(df: DataFrame) -> None:
    """Show the first routed records on the console, untruncated."""
    (df.select("topic", "key", "value").write.format("console").option("truncate", "false")
     .mode("append").save())


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at a path, or None if there is none yet; other errors are raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything written by ``write_batch`` under ``path`` (empty when nothing yet)."""
    stored = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored
