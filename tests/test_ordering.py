import random
from collections import Counter
from itertools import accumulate, permutations

import pytest
from pyspark.sql import functions as F

from staycast.operators import ordering
from staycast.operators.sizing import attach, collect_bounded, local_table, spread
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "cuts", [[], [-3.0, 0.0, 10.0, 10.5], list(map(float, range(-20, 20)))]
)
def test_running_totals_are_independent_of_range_boundaries(spark, cuts):
    rows = [
        (key, float(value), value % 3)
        for key in ("a", None)
        for value in range(15, -15, -1)
    ]
    df = local_table(spark, rows, "key string, value double, n long")
    result = ordering.running_totals(
        df, ["key"], "value", {"n": F.sum("n")}, cuts, True
    )
    sums = list(accumulate(n for _, _, n in rows[:30])) * 2
    expected = [
        (key, value, total, sums[-1]) for (key, value, _), total in zip(rows, sums)
    ]
    assert_same_rows(
        result.select("key", "value", "running_n", "total_n").collect(), expected
    )


def test_number_rows_handles_many_tied_scores(spark):
    rng = random.Random(1)
    rows = [(f"c{i}", rng.choice([0.5, 0.5, rng.random()])) for i in range(3000)]
    df = local_table(spark, rows, "id string, score double").repartition(5)
    numbered = ordering.number_rows(df, [F.desc("score"), "id"], "rank").collect()
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert_same_rows(
        numbered, [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    )


def test_shuffled_positions_samples_permutations_uniformly(spark):
    n_groups = 1200
    df = local_table(
        spark, [(g, i) for g in range(n_groups) for i in "abc"], "g int, id string"
    )
    rows = sorted(ordering.shuffled_positions(df, ["g"], "id", seed=1).collect())
    counts = Counter(
        tuple(row.position for row in rows[3 * g : 3 * g + 3]) for g in range(n_groups)
    )
    assert counts.keys() == set(permutations([1, 2, 3]))
    assert all(150 < count < 250 for count in counts.values())


def test_sample_rows_is_independent_of_partitioning(spark):
    ids_df = spark.range(500)
    first, second = (
        ordering.sample_rows(df, "id", 20, 3).collect()
        for df in (ids_df, ids_df.repartition(7))
    )
    assert first == second
    assert len(set(first)) == 20


@pytest.mark.parametrize("max_bytes", [0, 1 << 20], ids=["salted", "broadcast"])
def test_attach_handles_skewed_join_key(spark, max_bytes):
    rows = [(i, "hot" if i % 3 else f"k{i}") for i in range(300)] + [
        (0, None),
        (1, "hot"),
    ]
    lookup = {"hot": 1, "k3": 2, "absent": 3}
    dfs = (
        local_table(spark, rows, "id int, key string"),
        local_table(spark, lookup.items(), "key string, value int"),
    )
    joined = attach(*dfs, ["key"], max_bytes=max_bytes).select("id", "key", "value")
    assert_same_rows(
        joined.collect(), [(i, key, lookup[key]) for i, key in rows if key in lookup]
    )
    unmatched = attach(*dfs, ["key"], "left_anti", max_bytes).select("id", "key")
    assert_same_rows(
        unmatched.collect(), [(i, key) for i, key in rows if key not in lookup]
    )


@pytest.mark.parametrize(
    "extra", ["map('n', id)", "struct(array(map('n', id)))", "parse_json(string(id))"]
)
def test_salted_attach_preserves_unhashable_columns(spark, extra):
    df = spark.range(6).selectExpr("id", "id % 2 AS key", f"{extra} AS extra")
    lookup_df = local_table(spark, [(0, 10), (1, 11)], "key long, value long")
    joined = attach(df, lookup_df, ["key"], max_bytes=0)
    expected = df.selectExpr("id", "key + 10", "string(extra)").collect()
    assert_same_rows(
        joined.selectExpr("id", "value", "string(extra)").collect(), expected
    )


def test_collect_bounded_fails_instead_of_truncating(spark):
    assert collect_bounded(spark.range(10), 10, "rows").num_rows == 10
    with pytest.raises(ValueError, match="too many rows"):
        collect_bounded(spark.range(11), 10, "rows")


def test_spread_repartitions_only_when_input_has_too_few_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for n_files in (1, cores):
        spark.range(0, 100, 1, n_files).write.parquet(
            str(tmp_path / f"in {n_files}"), mode="ignore"
        )
    one_file, many_files = (
        spark.read.parquet(str(tmp_path / f"in {n}")) for n in (1, cores)
    )
    assert spread(one_file, "id").rdd.getNumPartitions() == cores
    assert spread(many_files, "id") is many_files
