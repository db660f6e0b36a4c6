"""Ingest customer records by parsing CSV exports and validating the record feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.customers import CUSTOMER_COLUMNS, CUSTOMER_TYPES, ID, validation_rules
from staycast.operators.validation import meets_rules, rule_violations
from staycast.session import run_concurrently
from staycast.sources.csv_lines import (
    ACCEPTED,
    REJECTIONS,
    parse_and_validate_lines,
    read_lines,
    validate_headers,
)
from staycast.sources.files import stage_table, write_table


def ingest_folder(
    spark: SparkSession, input_dir: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load a directory of CSV files with headers into a typed customer table and return it."""
    parsed = _parse_and_stage_lines(read_lines(spark, input_dir))
    validate_headers(parsed.filter(~F.col("accepted")), CUSTOMER_COLUMNS)
    return _write_table_and_quarantine(parsed, table_path, quarantine_path)


def ingest_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted lines as customers and quarantine rejects with their file, line and reason."""
    return _write_table_and_quarantine(
        _parse_and_stage_lines(lines), table_path, quarantine_path
    )


def _parse_and_stage_lines(lines: DataFrame) -> DataFrame:
    """Parse lines once and stage them, partitioned by ``accepted``; accepted rows omit raw text."""
    is_accepted = F.col("verdict").eqNullSafe(ACCEPTED)
    parsed = parse_and_validate_lines(lines, CUSTOMER_TYPES, ID).withColumns(
        {"accepted": is_accepted, "line_text": F.when(~is_accepted, F.col("line_text"))}
    )
    return stage_table(parsed, "judged-lines", partition_by=["accepted"])


def _write_table_and_quarantine(
    parsed: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    accepted = parsed.filter("accepted").select(*CUSTOMER_COLUMNS)
    rejected = (
        parsed.filter(~F.col("accepted") & F.col("verdict").isin(*REJECTIONS))
        .drop("accepted", *CUSTOMER_COLUMNS)
        .withColumnRenamed("verdict", "reason")
    )
    customers, _ = run_concurrently(
        parsed.sparkSession,
        [
            lambda: write_table(accepted, table_path),
            lambda: write_table(rejected, quarantine_path),
        ],
    )
    return customers


def validate_feed(feed: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Validate against the data dictionary and write deduplicated valid and quarantine tables.

    Returns the violations, one row per quarantined record and failing column.
    """
    rules = validation_rules()

    def write_records(condition, path: str) -> DataFrame:
        return write_table(feed.filter(condition).distinct(), path)

    is_valid = meets_rules(rules)
    _, quarantined = run_concurrently(
        feed.sparkSession,
        [
            lambda: write_records(is_valid, valid_path),
            lambda: write_records(~is_valid, quarantine_path),
        ],
    )
    return rule_violations(quarantined, "record_id", rules)
