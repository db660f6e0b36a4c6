"""Streaming queries that process all available feed data and return the resulting tables."""

from pyspark.sql import DataFrame, SparkSession

from staycast.models.store import read_model_tables
from staycast.session import make_scratch_path
from staycast.sources.tables import stream_table
from staycast.streaming import monitoring, scoring


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one prediction per feed record with a non-null customer ID."""
    scratch_dir = make_scratch_path(spark, "scores")
    saved_model = read_model_tables(spark, data_dir)["boosted"]
    for query in scoring.start_scoring(
        _read_feed_stream(spark, data_dir), saved_model, scratch_dir
    ):
        query.awaitTermination()
    return scoring.read_predictions(spark, scratch_dir)


def stream_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn risk based on their latest feed record."""
    scratch_dir = make_scratch_path(spark, "risk")
    saved_model = read_model_tables(spark, data_dir)["boosted"]
    scoring.start_latest_risk(
        _read_feed_stream(spark, data_dir), saved_model, scratch_dir
    ).awaitTermination()
    return scoring.read_latest_risk(spark, scratch_dir)


def stream_segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates per segment from each customer's latest labelled record."""
    scratch_dir = make_scratch_path(spark, "segment-rates")
    monitoring.start_segment_rates(
        _read_feed_stream(spark, data_dir), scratch_dir
    ).awaitTermination()
    return monitoring.read_segment_rates(spark, scratch_dir)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics for the feed."""
    scratch_dir = make_scratch_path(spark, "daily-quality")
    monitoring.start_daily_quality(
        _read_feed_stream(spark, data_dir), scratch_dir
    ).awaitTermination()
    return monitoring.read_daily_quality(spark, scratch_dir)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "subscriber_feed")
