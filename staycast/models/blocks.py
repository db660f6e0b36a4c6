"""Training data cached as blocks of arrays, with distributed sum aggregation.

Iterative learners scan the same rows about a hundred times. Encoding the rows once into compressed
blocks makes each later pass a single narrow Spark job that returns only sums. Passes keep no state
on the executors, so recovering a lost executor only requires rereading its checkpoint partitions.
"""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.sizing import rebalance_blocks, spread
from staycast.session import checkpoint, map_batches

# Maximum count and total size of partial sums merged at once; beyond that, use tree aggregation.
FAN_IN = 64
FAN_IN_BYTES = 256 << 20

Block = dict[str, np.ndarray]
BlockSums = Callable[[int, Block], Iterable[tuple[int, np.ndarray]]]

BLOCK_SCHEMA = "training_set long, payload binary"


def to_payload(arrays: object) -> bytes:
    """Serialise and compress arrays for a binary column, for use within one application only."""
    raw = pickle.dumps(arrays, pickle.HIGHEST_PROTOCOL)
    return len(raw).to_bytes(8) + pa.compress(raw, "lz4", asbytes=True)


def from_payload(payload: bytes):
    """Decompress and deserialise a payload created by :func:`to_payload`."""
    return pickle.loads(
        pa.decompress(memoryview(payload)[8:], int.from_bytes(payload[:8]), "lz4")
    )


def block_record(training_set: int, block: Block) -> pa.RecordBatch:
    """Serialise a block as a single-row record batch matching ``BLOCK_SCHEMA``."""
    return pa.record_batch(
        {"training_set": [training_set], "payload": [to_payload(block)]}
    )


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a task's batches as tuples. Intended for rows that hold whole blocks."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


class Blocks:
    """A checkpointed table of ``training_set`` and ``payload``, cached within a ``with`` block.

    The data is cached as an RDD, which passes its bytes to Python unchanged, so a pass needs
    neither query planning nor Arrow conversion.
    """

    def __init__(self, blocks: DataFrame):
        self._store(blocks)
        self.partitions = self.cached.getNumPartitions()

    def _store(self, blocks: DataFrame) -> None:
        self.table = checkpoint(blocks)
        self.cached = self.table.rdd

    def __enter__(self) -> "Blocks":
        self.cached.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_) -> None:
        self.cached.unpersist()

    def rewrite(self, transform: Callable[[int, Block], Block]) -> None:
        """Apply ``transform`` to every block and store the results in a new checkpoint."""

        def transform_blocks(batches):
            for training_set, payload in records(batches):
                yield block_record(
                    training_set, transform(training_set, from_payload(payload))
                )

        self.cached.unpersist()
        self._store(map_batches(self.table, transform_blocks, BLOCK_SCHEMA))
        self.cached.persist(StorageLevel.MEMORY_AND_DISK)

    def sum(self, block_sums: BlockSums, result_size: int) -> dict[int, np.ndarray]:
        """Sum by key the arrays that ``block_sums`` yields for each block.

        ``result_size`` is the approximate number of elements in the result.
        """
        partials = self._partial_sums(block_sums, result_size).collect()
        return _sum_by_key(
            (key, from_payload(payload)) for (key, _), payload in partials
        )

    def sum_then(
        self,
        block_sums: BlockSums,
        size: int,
        finalise: Callable[[int, np.ndarray], np.ndarray],
    ) -> dict[int, np.ndarray]:
        """Aggregate like :meth:`sum`, then apply ``finalise`` to each key's total on the executors.

        ``size`` is the approximate number of elements in each key's total.
        """

        def finalise_partition(partials):
            totals = _sum_by_key(
                (key, from_payload(payload)) for (key, _), payload in partials
            )
            return ((key, finalise(key, sums)) for key, sums in totals.items())

        partials = self._partial_sums(block_sums, size)
        by_key = partials.partitionBy(
            partials.context.defaultParallelism, itemgetter(0)
        )
        return dict(by_key.mapPartitions(finalise_partition).collect())

    def _partial_sums(self, block_sums: BlockSums, result_size: int) -> RDD:
        """Return partial sums as ``((key, bucket), payload)`` pairs, with few buckets per key."""

        def sum_partition(bucket, blocks):
            sums = (
                kv
                for index, data in blocks
                for kv in block_sums(index, from_payload(data))
            )
            return (
                ((key, bucket), to_payload(total))
                for key, total in _sum_by_key(sums).items()
            )

        partials = self.cached.mapPartitionsWithIndex(sum_partition)
        num_buckets = self.partitions
        fan_in = min(FAN_IN, max(2, FAN_IN_BYTES // (8 * result_size)))
        while num_buckets > fan_in:
            num_buckets = math.ceil(num_buckets / fan_in)
            partials = _merge_partial_sums(partials, num_buckets)
        return partials


def _merge_partial_sums(partials: RDD, num_buckets: int) -> RDD:
    def sum_buckets(partition):
        totals = _sum_by_key((key, from_payload(payload)) for key, payload in partition)
        return ((key, to_payload(total)) for key, total in totals.items())

    rekeyed = partials.map(lambda kv: ((kv[0][0], kv[0][1] % num_buckets), kv[1]))
    num_partitions = max(num_buckets, partials.context.defaultParallelism)
    return rekeyed.partitionBy(num_partitions).mapPartitions(sum_buckets)


def _sum_by_key(sums: Iterable[tuple[Hashable, np.ndarray]]) -> dict:
    totals = {}
    for key, value in sums:
        totals[key] = totals.get(key, 0) + value
    return totals


def store_blocks(
    df: DataFrame,
    encode: Callable,
    rows_per_set: Sequence[int],
    task_rows: int,
    rebalance: bool,
) -> Blocks:
    """Encode the batches of ``df`` into checkpointed blocks using ``encode``.

    Below ``task_rows`` rows, a task's startup overhead exceeds its run time, so a small table is
    first repartitioned by ``_key`` into partitions of about that size. Each training set gets its
    own partitions, provided they hold at least a quarter of ``task_rows``. With ``rebalance``, the
    blocks of a larger table are shuffled once to distribute them evenly across cores.
    """
    num_partitions = max(2, math.ceil(max(rows_per_set) / task_rows))
    if num_partitions >= df.sparkSession.sparkContext.defaultParallelism:
        blocks = map_batches(spread(df, "_key"), encode, BLOCK_SCHEMA)
        return Blocks(
            rebalance_blocks(blocks, F.length("payload")) if rebalance else blocks
        )
    blocks = map_batches(df.repartition(num_partitions, "_key"), encode, BLOCK_SCHEMA)
    if len(rows_per_set) > 1:
        max_tasks = max(num_partitions, math.ceil(4 * sum(rows_per_set) / task_rows))
        target = (
            F.col("training_set").cast("int") * num_partitions + F.spark_partition_id()
        )
        tasks = min(len(rows_per_set) * num_partitions, max_tasks)
        blocks = (
            blocks.withColumn("target", target)
            .repartitionById(tasks, "target")
            .drop("target")
        )
    return Blocks(blocks)
