"""Size-aware helpers for safely repartitioning, joining and collecting DataFrames."""

import math
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.functions.hashing import row_hash
from staycast.session import checkpoint, resolve_hadoop_path

BROADCAST_BYTES = 32 << 20
# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20
PARTITION_BYTES = 128 << 20


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to saturate the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count_for_size(spark: SparkSession, size: int, size_per_task: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within ``size_per_task``."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(size / (num_cores * size_per_task)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores if the input files yield too few splits.

    Useful before expensive per-row work. Larger inputs are returned unchanged, without a
    shuffle. ``keys`` should be nearly unique.
    """
    spark = df.sparkSession
    # Use the JVM array directly: the public API fetches each path separately, slow for many files.
    num_cores = spark.sparkContext.defaultParallelism
    files = df._jdf.inputFiles()
    if not 0 < 2 * len(files) <= num_cores:
        return df
    resolved_paths = (resolve_hadoop_path(spark, unquote(uri)) for uri in files)
    file_sizes = (
        file_system.getFileStatus(path).getLen() for file_system, path in resolved_paths
    )
    num_splits = sum(math.ceil(size / MIN_SPLIT_BYTES) for size in file_sizes)
    return df.repartition(num_cores, *keys) if 2 * num_splits <= num_cores else df


def rebalance_blocks(blocks: DataFrame, size: Column) -> DataFrame:
    """Repartition blocks (one per row, ``size`` bytes each) to balance bytes across cores.

    Each pass waits for its slowest task, so rebalancing is worthwhile before iterative work.
    """
    indexed = blocks.withColumns(
        {"_block": F.monotonically_increasing_id(), "_size": size}
    )
    indexed = checkpoint(indexed)
    total = indexed.agg(F.sum("_size")).first()[0] or 1
    num_tasks = task_count_for_size(blocks.sparkSession, total, PARTITION_BYTES)
    # The unpartitioned window only processes each block's ID and size.
    midpoint = F.sum("_size").over(Window.orderBy("_block")) - F.col("_size") / 2
    task_ids = indexed.select(
        "_block", (midpoint * num_tasks / total).cast("int").alias("_task")
    )
    rebalanced = indexed.join(F.broadcast(task_ids), "_block").repartitionById(
        num_tasks, "_task"
    )
    return rebalanced.select(*blocks.columns)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters or other constants, embedded in the query plan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"too many {description}: the limit is {max_rows:,}")
    return table


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, handling skewed join keys.

    Broadcasts the lookup if its estimated size is within ``max_bytes``. Otherwise each row is
    salted with a hash of its values, and lookup rows are replicated once per salt seen with their
    key. This spreads hot keys across many tasks without needlessly replicating rare keys. ``how``
    must be an inner join or any type of left join.
    """
    lookup = checkpoint(lookup)
    lookup_bytes = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[
        0
    ]
    if (lookup_bytes or 0) <= max_bytes:
        return rows.join(F.broadcast(lookup), list(keys), how)
    num_salts = 4 * task_count(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(row_hash(rows.schema), F.lit(num_salts)))
    salted_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup.hint("merge"), list(keys))
    )
    return salted.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def cogroup_with_shards(
    requests: DataFrame,
    shards: DataFrame,
    routing_key: str,
    size: Column,
    size_per_task: int,
) -> PandasCogroupedOps:
    """Cogroup requests with their target ``shard`` of a model stored as a table.

    Each shard gets one replica per ``size_per_task`` of total request ``size``. Requests are
    assigned to replicas by hashing ``routing_key``, so a hot shard is spread across many tasks.
    ``requests`` is read twice.
    """
    num_replicas = F.greatest(F.ceil(F.sum(size) / size_per_task), F.lit(1)).alias(
        "copies"
    )
    replica_counts = checkpoint(requests.groupBy("shard").agg(num_replicas))
    num_tasks = 4 * task_count(requests.sparkSession)
    replica_id = F.pmod(F.xxhash64(routing_key), "copies")
    routed = attach(requests, replica_counts, ["shard"]).withColumn("copy", replica_id)
    replicas = attach(shards, replica_counts, ["shard"]).select(
        F.col("shard").alias("served"),
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("served_copy"),
        *shards.drop("shard").columns,
    )
    left, right = (
        df.drop("copies").repartition(num_tasks, *keys).groupBy(*keys)
        for df, keys in (
            (routed, ("shard", "copy")),
            (replicas, ("served", "served_copy")),
        )
    )
    return left.cogroup(right)
