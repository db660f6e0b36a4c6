from collections import Counter

import pytest
from pyspark.sql import functions as F
from staycast.queries import preparation


def customers(spark, n_rows, n_positives):
    ids_df = spark.range(n_rows)
    return ids_df.selectExpr(
        "concat('C', id) AS customerid", f"int(id < {n_positives}) AS y_true"
    )


def sizes(df, split_column):
    """Return the row count and positive label count for each split."""
    counts = df.groupBy(split_column).agg(F.count("*"), F.sum("y_true")).collect()
    return {split: (n_rows, n_positives) for split, n_rows, n_positives in counts}


def test_splits_share_test_set_and_folds_are_independent(spark, awkward_dir):
    stratified, nested, folds = (
        {row[0]: row[2] for row in query(spark, awkward_dir).collect()}
        for query in (
            preparation.stratified_split,
            preparation.nested_split,
            preparation.stratified_folds,
        )
    )
    test_ids = {
        customer_id for customer_id, split in stratified.items() if split == "test"
    }
    assert test_ids == {
        customer_id for customer_id, split in nested.items() if split == "test"
    }
    assert len(test_ids) == 200
    assert max(Counter(folds[customer_id] for customer_id in test_ids).values()) < 65
