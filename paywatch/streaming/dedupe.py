"""Streaming deduplication of transfers: one row per transaction id.

Producer retries and duplicated landings carry the same record again; the
state store remembers every transaction id seen, so a repeat is dropped
whatever batch it arrives in. (The batch job picks the lowest position among
copies; a stream keeps the first copy it processes, which carries the same
record.) Ids are kept for the life of the query; bound the state with a
watermark on delivery time where retries are known to stop after some hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paywatch.sources.decode import decode
from paywatch.sources.layouts import TRANSFER
from paywatch.streaming.screening import trigger_args


def first_deliveries(transfers: DataFrame) -> DataFrame:
    """Decoded transfers of a stream, each transaction id once."""
    return decode(transfers, TRANSFER).dropDuplicates(["tx_id"])


def deduplicate_stream(transfers: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append first deliveries to a Parquet table (exactly once through the file sink)."""
    return (first_deliveries(transfers).writeStream.format("parquet").outputMode("append")
            .option("path", table_path).option("checkpointLocation", checkpoint)
            .trigger(**trigger_args(available_now)).start())
