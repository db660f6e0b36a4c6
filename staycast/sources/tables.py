"""Parquet tables shared by the churn jobs, each stored as ``<data_dir>/<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from staycast.customers import CUSTOMER_SCHEMA, ID, build_labelled_features
from staycast.operators.sizing import spread

SCHEMAS = {
    "subscribers": CUSTOMER_SCHEMA,
    "holdout_subscribers": CUSTOMER_SCHEMA,
    "subscriber_feed": (
        f"record_id long, extracted_at timestamp_ntz, sent_at timestamp_ntz, {CUSTOMER_SCHEMA}"
    ),
    "export_lines": "file_name string, line_no long, line_text string",
    "saved_scores": (
        "customerid string, split string, y_true int, churn_probability double, "
        "decision_threshold double"
    ),
    "replayed_scores": "customerid string, churn_probability double, decision_threshold double",
    "fold_scores": (
        "candidate_id long, fold int, split string, customerid string, y_true int, "
        "churn_probability double"
    ),
    "search_candidates": "candidate_id long, model_name string, params string",
    "model_metadata": "model_name string, intercept double, metadata_json string",
    "model_features": (
        "feature string, slot long, kind string, input_name string, category string, "
        "center double, spread double, when_missing double, coefficient double"
    ),
    "model_trees": (
        "tree_id long, level_features array<string>, level_borders array<double>, "
        "leaf_values array<double>, leaf_weights array<double>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_train_test_splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the training customers as ``train`` and the later holdout extract as ``test``."""
    return {
        "train": read_table(spark, data_dir, "subscribers"),
        "test": read_table(spark, data_dir, "holdout_subscribers"),
    }


def read_features(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a customer table as ID, feature and label columns."""
    return build_labelled_features(read_table(spark, data_dir, name))


def read_for_scoring(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_features`, but partitioned across all cores even for one small file."""
    return build_labelled_features(spread(read_table(spark, data_dir, name), ID))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream source requires a directory or a glob. This glob also matches a single file.
    return reader.parquet(re.sub("t$", "[t]", table_path(data_dir, name)))
