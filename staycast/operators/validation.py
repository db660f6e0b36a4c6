"""Validate incoming records against a data dictionary and the training data."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.reshape import name_variables, unpivot_categorical
from staycast.operators.sizing import attach


def meets_rules(rules: Mapping[str, Column]) -> Column:
    """Return a predicate for rows that pass every column rule. Null results count as passing."""
    return F.coalesce(reduce(operator.and_, rules.values()), F.lit(True))


def rule_violations(df: DataFrame, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per record and failing column, with the invalid value as a string."""
    bad_values = {
        name: F.when(~rule, F.col(name).cast("string")) for name, rule in rules.items()
    }
    unpivoted = df.withColumns(bad_values).unpivot(
        key, list(rules), "column_name", "bad_value"
    )
    return unpivoted.filter(F.isnotnull("bad_value"))


def unseen_categories(
    training: DataFrame,
    incoming: DataFrame,
    columns: Sequence[str],
    record_key: str,
    customer_key: str,
) -> DataFrame:
    """Return categories not seen in training, with record and customer counts and record share.

    Rows with the same ``record_key`` are treated as duplicates and counted once.
    """
    join_keys = ["variable", "category"]
    known_categories = unpivot_categorical(training, columns).distinct()
    observed = unpivot_categorical(
        incoming, columns, [record_key, customer_key]
    ).filter(F.isnotnull("category"))
    total_records = incoming.agg(F.count_distinct(record_key)).scalar()
    return (
        attach(observed, known_categories, join_keys, "left_anti")
        .groupBy(*join_keys)
        .agg(
            F.count_distinct(record_key).alias("records"),
            F.count_distinct(customer_key).alias("customers"),
        )
        .withColumn("share", F.col("records") / total_records)
        .transform(name_variables, columns)
    )
