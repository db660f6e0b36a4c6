"""Shared streaming helpers for starting queries and deduplicating redelivered records."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staycast.session import map_batches

# Use RocksDB to keep unbounded streaming state on executor disks rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Number of table versions to retain for readers that are slower than the job's micro-batches.
KEEP_VERSIONS = 50


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if unset, stops once it has caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, with no watermark since duplicates can be arbitrarily late.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the
    shuffle. This prevents a heavily redelivered record from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["record_id"].to_numpy(), return_index=True)[1]
            )

    return df.transform(map_batches, deduplicate_batches, df.schema).dropDuplicates(
        ["record_id"]
    )
