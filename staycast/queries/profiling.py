"""Customer table profiling: schema, missing values, duplicates, cardinality and class balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.customers import (
    CUSTOMER_COLUMNS,
    ID,
    NUMERIC_PREDICTORS,
    MODEL_INPUTS,
    build_features,
    quality_checks,
    with_label,
    parse_total_charges,
)
from staycast.operators import distributions, profile, rates
from staycast.operators.reshape import split_columns_by_role
from staycast.plans import explore
from staycast.sources.tables import read_train_test_splits, read_table, table_path

PREVIEW_ROWS = 5


def customer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five subscribers ordered by ID, as a preview of the table."""
    return read_table(spark, data_dir, "subscribers").orderBy(ID).limit(PREVIEW_ROWS)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, stored type and missing value count of each subscriber column."""
    return profile.table_profile(
        spark.read.parquet(table_path(data_dir, "subscribers"))
    )


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify inputs as numeric (scaled) or categorical (one-hot) and count missing values."""
    features_df = build_features(read_table(spark, data_dir, "subscribers")).select(
        *MODEL_INPUTS
    )
    numeric_columns, _ = split_columns_by_role(features_df, MODEL_INPUTS)
    column_name = F.col("column_name")
    role = F.when(column_name.isin(numeric_columns), "numeric").otherwise("categorical")
    return profile.table_profile(features_df).select(
        column_name.alias("input_name"), role.alias("feature_role"), "missing"
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts from the pre-training data quality checks."""
    raw_df = spark.read.parquet(table_path(data_dir, "subscribers"))
    return profile.quality_summary(raw_df, quality_checks())


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of numeric subscriber columns."""
    return explore.numeric_summary(read_table(spark, data_dir, "subscribers"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and proportions for subscriber columns except ID and monthly charges."""
    columns = [name for name in CUSTOMER_COLUMNS if name not in (ID, "monthlycharges")]
    return profile.value_counts(read_table(spark, data_dir, "subscribers"), columns)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed duplicates: redelivered rows, unchanged records and repeated customer IDs."""
    dedup_keys = {
        # Feed rows with the same record_id are identical, so comparing that column is enough.
        "all_columns": ["record_id"],
        "customer_columns": CUSTOMER_COLUMNS,
        "customerid": [ID],
    }
    return profile.duplicate_counts(
        read_table(spark, data_dir, "subscriber_feed"), dedup_keys
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of tenure and charges in the feed, within 0.001 relative rank error."""
    feed_df = parse_total_charges(read_table(spark, data_dir, "subscriber_feed"))
    return distributions.approx_quartiles(feed_df, NUMERIC_PREDICTORS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed column's cardinality to find those with too many values to encode."""
    return profile.approx_distinct_counts(
        read_table(spark, data_dir, "subscriber_feed")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and balanced class weights for the train and test splits."""
    splits = read_train_test_splits(spark, data_dir)
    return rates.class_balance({name: with_label(df) for name, df in splits.items()})
