"""Readers for topic dumps and the small lookup tables.

A topic dump has the shape a Kafka stream reader yields: ``key, value, topic,
partition, offset, timestamp``. Every read passes that schema explicitly, so
nothing is inferred and a batch replay and a stream see the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

DECISION_RULES = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("rule_message", T.StringType()),
])

NAME_LISTS = T.StructType([
    T.StructField("entry", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("list_name", T.StringType()),
])


def table_path(source_dir: str, table: str) -> str:
    """Path of one table's Parquet dump inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def spread_small_input(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores.

    A dump written as one Parquet row group is read by a single task, leaving
    the per-record decoding on one core. Only then is it round-robin spread;
    a large input already has more splits than cores and is left untouched.
    """
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (remote clients) leave the scan alone.
        return df
    return df.repartition(2 * cores) if splits < cores else df


def read_feed(spark: SparkSession, source_dir: str, table: str, spread: bool = True) -> DataFrame:
    """A topic dump as a batch DataFrame with the fixed envelope schema."""
    df = spark.read.schema(ENVELOPE).parquet(table_path(source_dir, table))
    return spread_small_input(df, spark) if spread else df


def read_feed_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of topic-dump files as a stream with the fixed envelope schema."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """A live topic; needs the Kafka connector on the classpath."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def read_decision_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The decision table with its fixed schema."""
    return spark.read.schema(DECISION_RULES).parquet(table_path(source_dir, "decision_rules"))


def read_name_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The given-name and surname word lists with their fixed schema."""
    return spark.read.schema(NAME_LISTS).parquet(table_path(source_dir, "name_lists"))


def read_word_list(spark: SparkSession, path: str, gender: str, list_name: str) -> DataFrame:
    """A UTF-8 text file with one entry per line, in the shape of the name-list table."""
    return spark.read.text(path).select(F.col("value").alias("entry"),
                                        F.lit(gender).alias("gender"),
                                        F.lit(list_name).alias("list_name"))
