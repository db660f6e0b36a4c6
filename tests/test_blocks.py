"""Tests for aggregating and rebalancing cached blocks of training rows."""

import numpy as np
from pyspark.sql import functions as F

from staycast.models.blocks import BLOCK_SCHEMA, Blocks, to_payload
from staycast.operators.sizing import rebalance_blocks, local_table
from staycast.session import ship_package


def test_aggregation_skips_query_planning_and_cache_is_released(spark, monkeypatch):
    ship_package(spark)
    rows = [(i % 2, to_payload({"values": np.full(3, i)})) for i in range(10)]
    df = local_table(spark, rows, BLOCK_SCHEMA)

    def key_by_training_set(training_set, block):
        return [(training_set, block["values"])]

    with Blocks(df) as blocks:
        blocks.rewrite(lambda _, block: {"values": 2 * block["values"]})
        monkeypatch.setattr(type(df), "mapInArrow", None)
        sums = blocks.sum(key_by_training_set, 6)
        assert {key: total.tolist() for key, total in sums.items()} == {
            0: [40] * 3,
            1: [50] * 3,
        }
        assert blocks.sum_then(
            key_by_training_set, 3, lambda key, total: key + total.sum()
        ) == {0: 120, 1: 151}
        assert blocks.cached.is_cached
    assert not blocks.cached.is_cached


def test_single_partition_is_rebalanced_evenly_across_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    blocks_df = spark.range(0, 10 * num_cores, numPartitions=1)
    partitions = rebalance_blocks(blocks_df, 100 + F.col("id") % 2).rdd.glom().collect()
    assert [len(partition) for partition in partitions] == [10] * num_cores
    assert (
        sorted(row for partition in partitions for row in partition)
        == blocks_df.collect()
    )
