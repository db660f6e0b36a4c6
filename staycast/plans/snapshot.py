"""Maintain a snapshot table with one row per customer, upserted from the record feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.customers import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA, ID
from staycast.operators.ordering import first_row_per_group
from staycast.session import run_concurrently
from staycast.sources.tables import SCHEMAS
from staycast.sources.versioned import UpsertTable

# `record_id` and `extracted_at` prevent a late-arriving older record from overwriting a newer one.
# `known` marks customers that were present in the initial snapshot.
_SNAPSHOT_SCHEMA = (
    f"{CUSTOMER_SCHEMA}, record_id long, extracted_at timestamp_ntz, known boolean"
)


def latest_records(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each customer's latest row by ``extracted_at``, then ``record_id`` (nulls last)."""
    newest_first = [F.desc_nulls_last("extracted_at"), F.desc_nulls_last("record_id")]
    return first_row_per_group(records, [ID, *within], newest_first)


def create_snapshot(customers: DataFrame, path: str) -> None:
    """Write the initial snapshot if it does not already exist."""
    table = _snapshot_table(customers.sparkSession, path)
    if not table.version():
        metadata_columns = {
            "record_id": F.lit(None).cast("long"),
            "extracted_at": F.lit(None).cast("timestamp_ntz"),
            "known": F.lit(True),
        }
        table.replace(customers.select(*CUSTOMER_COLUMNS).withColumns(metadata_columns))


def merge_feed(feed: DataFrame, path: str, quarantine_path: str) -> None:
    """Upsert each customer's latest record and quarantine records with a null customer ID.

    Only customers in the feed are written, and existing rows are not read. The merge is
    idempotent, and the result does not depend on how the feed is batched or ordered.
    """
    spark = feed.sparkSession
    table = _snapshot_table(spark, path)
    valid = feed.filter(F.isnotnull(ID)).select(
        *CUSTOMER_COLUMNS, "record_id", "extracted_at"
    )
    updates = latest_records(valid).withColumn("known", F.lit(False))
    rejected = _deduplicate_records(feed.filter(F.isnull(ID)))
    quarantine = quarantine_table(spark, quarantine_path)
    run_concurrently(
        spark, [lambda: table.upsert(updates), lambda: quarantine.upsert(rejected)]
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Return customers with their ``record_id`` and ``outcome`` (kept, updated or inserted)."""
    outcome = (
        F.when(F.isnull("record_id"), "kept")
        .when(F.col("known"), "updated")
        .otherwise("inserted")
    )
    snapshot = _snapshot_table(spark, path).read()
    return snapshot.select(*CUSTOMER_COLUMNS, "record_id", outcome.alias("outcome"))


def quarantine_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of records quarantined during merges, deduplicated by ``record_id``."""
    return UpsertTable(
        spark, path, SCHEMAS["subscriber_feed"], "record_id", _deduplicate_records
    )


def _snapshot_table(spark: SparkSession, path: str) -> UpsertTable:
    def resolve_conflicts(df: DataFrame) -> DataFrame:
        return latest_records(
            df.withColumn("known", F.max("known").over(Window.partitionBy(ID)))
        )

    return UpsertTable(spark, path, _SNAPSHOT_SCHEMA, ID, resolve_conflicts)


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(["record_id"])
