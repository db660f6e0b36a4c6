"""Running totals, ranking and top-k operators that avoid sorting a whole group in one task."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions import ColumnOrName
from staycast.functions.hashing import shuffle_key
from staycast.operators.sizing import task_count
from staycast.session import checkpoint

RANGES_PER_TASK = 4
SAMPLE_PER_RANGE = 50


def sample_for_cuts(df: DataFrame, size: int | None = None) -> DataFrame:
    """Sample about ``size`` rows; by default, enough to define a few ranges per task."""
    size = size or SAMPLE_PER_RANGE * RANGES_PER_TASK * task_count(df.sparkSession)
    return df.sample(size / max(df.count(), size), seed=0)


def range_cuts(sample: DataFrame, column: str) -> list[float]:
    """Return cut points that split a :func:`sample_for_cuts` column into ranges of similar size.

    The cut points only affect load balancing; results do not depend on their exact values.
    """
    values = np.sort(sample.select(column).toArrow()[column].to_numpy())
    return np.unique(values[np.isfinite(values)][::SAMPLE_PER_RANGE] + 0.0).tolist()


def with_range_id(
    df: DataFrame, column: str, cuts: Sequence[float], output_col: str
) -> DataFrame:
    """Add the index of the range containing ``column``. Ranges include their lower bound."""
    splits = [-math.inf, *(cuts or [0.0]), math.inf]
    # Adding zero normalises -0.0 to 0.0, so both fall in the same range.
    df = df.withColumn(column, F.col(column) + 0.0)
    return Bucketizer(splits=splits, inputCol=column, outputCol=output_col).transform(
        df
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    measures: Mapping[str, Column],
    cuts: Sequence[float],
    descending: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Compute running totals ordered by ``column``, with one row per group and distinct value.

    Each of the ``measures`` must be an additive aggregate, such as a count. It is returned for the
    value itself, as an inclusive ``running_<measure>``, and as the group's ``total_<measure>``.
    Data is partitioned at the ``cuts`` from :func:`range_cuts`, across the session's shuffle
    partitions or ``tasks`` partitions. Setting ``tasks`` shuffles rows before aggregating them, so
    pre-aggregate frequent values to avoid skew.
    """
    # Cast to int: Spark would normalise a double key for the window, causing an extra shuffle.
    range_id = F.col("_range").cast("int")
    bucketed = with_range_id(df, column, cuts, "_range").withColumn("_range", range_id)
    bucketed = _repartition_by_range_id(bucketed, keys, tasks)
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    order = F.desc if descending else F.asc
    by_value = bucketed.groupBy(*keys, "_range", column).agg(*aggregates)
    by_range = by_value.groupBy(*keys, "_range").agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    return _sum_across_ranges(
        by_value, by_range, keys, order("_range"), [order(column)], tasks
    )


def _repartition_by_range_id(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    return df.repartition(tasks, "_range", *keys) if tasks else df


def shuffled_positions(
    df: DataFrame, keys: Sequence[str], id_column: str, seed: int
) -> DataFrame:
    """Add ``position``, a uniformly random permutation of 1 to n drawn independently per group."""
    sort_key = shuffle_key("position", seed, *keys, id_column)
    range_bits = (RANGES_PER_TASK * task_count(df.sparkSession)).bit_length()
    bucketed = df.withColumns(
        {"_range": F.shiftright(sort_key, 64 - range_bits), "one": F.lit(1)}
    )
    counts = bucketed.groupBy(*keys, "_range").agg(F.count("*").alias("one"))
    numbered = _sum_across_ranges(
        bucketed, counts, keys, F.asc("_range"), [sort_key, id_column]
    )
    return numbered.select(*df.columns, F.col("running_one").alias("position"))


def _sum_across_ranges(
    df: DataFrame,
    range_sums: DataFrame,
    keys: Sequence[str],
    range_order: Column,
    row_order: Sequence[ColumnOrName],
    tasks: int | None = None,
) -> DataFrame:
    """Compute prefix sums per range, starting from a carry row with the total of preceding ranges.

    The only window that spans a whole group processes one row per range.
    """
    measures = [name for name in range_sums.columns if name not in (*keys, "_range")]
    group_window = Window.partitionBy(*keys).orderBy(range_order)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_rows = range_sums.withColumns(
        {
            **{m: F.sum(m).over(preceding_window) for m in measures},
            **{f"total_{m}": F.sum(m).over(full_window) for m in measures},
            "_carry": F.lit(True),
        }
    )
    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(F.desc_nulls_last("_carry"), *row_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _repartition_by_range_id(
            df.unionByName(carry_rows, allowMissingColumns=True), keys, tasks
        )
        .withColumns(
            {
                **{f"running_{m}": F.sum(m).over(running_window) for m in measures},
                **{
                    f"total_{m}": F.max(f"total_{m}").over(running_window)
                    for m in measures
                },
            }
        )
        .filter(F.isnull("_carry"))
        .drop("_carry", "_range")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must define a total order.

    Rows are range-partitioned on the full sort key, so this scales to large tables and to skew in
    the first column. Range boundaries are sampled, so the result is checkpointed to keep them
    stable across retries.
    """
    df = df.persist()
    try:
        partitioned = checkpoint(
            df.repartitionByRange(task_count(df.sparkSession), *order_by)
            .sortWithinPartitions(*order_by)
            .withColumns(
                {
                    "_range": F.spark_partition_id(),
                    name: F.monotonically_increasing_id(),
                }
            )
        )
    finally:
        df.unpersist()
    # One row per partition: the offset that maps its last ID to the cumulative row count.
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.max(name).alias("last"))
        .withColumn(
            "_shift", F.sum("rows").over(Window.orderBy("_range")) - F.col("last")
        )
        .select("_range", "_shift")
    )
    numbered = partitioned.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(name, F.col(name) + F.col("_shift")).drop(
        "_range", "_shift"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per
    group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1).drop("place")


def with_rank(
    summary: DataFrame, order_by: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``place`` rank to a small table bounded by model size, such as one row per feature."""
    return summary.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def sample_rows(df: DataFrame, id_column: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, independent of input row order."""
    return df.orderBy(shuffle_key("sample", seed, id_column), id_column).limit(size)
