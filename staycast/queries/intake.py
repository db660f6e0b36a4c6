"""Loading, cleaning and validating customer data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.customers import (
    CUSTOMER_COLUMNS,
    CUSTOMER_TYPES,
    ID,
    NUMERIC_PREDICTORS,
    MODEL_INPUTS,
    TARGET,
    build_features,
    parse_total_charges,
)
from staycast.functions.flags import missing_flag
from staycast.operators import validation
from staycast.operators.reshape import split_columns_by_role
from staycast.operators.sizing import spread
from staycast.plans import ingest, snapshot
from staycast.session import make_scratch_path
from staycast.sources import csv_lines
from staycast.sources.tables import read_table


def ingest_subscriber_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the CSV exports into a typed customer table."""
    scratch_dir = make_scratch_path(spark, "ingest")
    lines_df = _read_export_lines(spark, data_dir)
    return ingest.ingest_lines(
        lines_df, f"{scratch_dir}/customers", f"{scratch_dir}/quarantine"
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, empty and rejected lines per CSV export, with rejections split by reason."""
    validated_df = csv_lines.parse_and_validate_lines(
        _read_export_lines(spark, data_dir), CUSTOMER_TYPES, ID
    )
    return csv_lines.build_load_audit(validated_df)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and roles per export; any non-numeric value makes a column a string."""
    return csv_lines.infer_schema(_read_export_lines(spark, data_dir), CUSTOMER_COLUMNS)


def clean_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse total charges, flagging missing or unparseable values and filling them with 0."""
    return parse_total_charges(read_table(spark, data_dir, "subscribers")).select(
        ID,
        F.col("totalcharges").alias("parsed_total"),
        missing_flag("totalcharges").alias("totalcharges_was_missing"),
        F.coalesce("totalcharges", F.lit(0.0)).alias("totalcharges"),
    )


def blank_total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers with blank total charges or zero tenure, to show how the two overlap."""
    return (
        read_table(spark, data_dir, "subscribers")
        .filter(F.col("totalcharges").rlike(r"\A\s*\z") | (F.col("tenure") == 0))
        .select(ID, *NUMERIC_PREDICTORS, TARGET)
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers with no missing values after parsing total charges."""
    return parse_total_charges(read_table(spark, data_dir, "subscribers")).dropna()


def dictionary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed values that violate the data dictionary, one row per record and column."""
    scratch_dir = make_scratch_path(spark, "validation")
    feed_df = spread(read_table(spark, data_dir, "subscriber_feed"), "record_id")
    return ingest.validate_feed(
        feed_df, f"{scratch_dir}/valid", f"{scratch_dir}/quarantine"
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed categories absent from the training data, which would encode as all zeros."""
    train_df = build_features(read_table(spark, data_dir, "subscribers"))
    feed_df = build_features(read_table(spark, data_dir, "subscriber_feed"))
    _, categorical_columns = split_columns_by_role(train_df, MODEL_INPUTS)
    return validation.unseen_categories(
        train_df, feed_df, categorical_columns, "record_id", ID
    )


def merge_feed_into_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest feed record into a subscriber snapshot and read it back."""
    scratch_dir = make_scratch_path(spark, "snapshot")
    snapshot.create_snapshot(
        read_table(spark, data_dir, "subscribers"), f"{scratch_dir}/customers"
    )
    feed_df = read_table(spark, data_dir, "subscriber_feed")
    snapshot.merge_feed(
        feed_df, f"{scratch_dir}/customers", f"{scratch_dir}/quarantine"
    )
    return snapshot.read_snapshot(spark, f"{scratch_dir}/customers")


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "export_lines"), "file_name", "line_no")
