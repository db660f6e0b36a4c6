"""Streaming metrics for the record feed: churn rates per segment and daily data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.customers import (
    ID,
    LABEL,
    SEGMENT_VARIABLES,
    TARGET,
    quality_checks,
    with_label,
)
from staycast.operators.rates import category_rates
from staycast.plans.snapshot import latest_records
from staycast.sources.versioned import UpsertTable, VersionedTable
from staycast.streaming.running import KEEP_VERSIONS, deduplicate_records, start

MEMBER_COLUMNS = (ID, "record_id", "extracted_at", LABEL, *SEGMENT_VARIABLES)
MEMBERS_SCHEMA = (
    "customerid string, record_id long, extracted_at timestamp_ntz, y_true int, "
    + (", ".join(f"{name} string" for name in SEGMENT_VARIABLES))
)
RATES_SCHEMA = (
    "variable string, category string, customers long, churners long, churn_rate double"
)
DAILY_SCHEMA = (
    "record_date date, deliveries long, records long, missing_id long, totalcharges_missing long, "
    "tenure_zero long, churn_positive long"
)


def start_segment_rates(
    feed: DataFrame,
    output_dir: str,
    interval: str | None = None,
    keep_versions: int = KEEP_VERSIONS,
) -> StreamingQuery:
    """Incrementally update the ``rates`` table from each customer's latest labelled record.

    The ``members`` table stores those records. Each micro-batch retracts its customers' previous
    records from the counts and adds their current ones, so other customers are never recounted.
    """
    rates = _rates_table(feed.sparkSession, output_dir, keep_versions)
    # Retain one extra version: members is a version ahead until the batch commits its rates.
    members = UpsertTable(
        feed.sparkSession,
        f"{output_dir}/members",
        MEMBERS_SCHEMA,
        ID,
        latest_records,
        keep_versions=keep_versions + 1,
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # The rates table is written last, so its version is the latest committed to both tables.
        base_version = rates.version()
        updates_df = latest_records(batch_df).persist()
        previous_df = members.lookup(updates_df, base_version).persist()
        try:
            members.upsert(updates_df, base_version + 1)
            current_df = latest_records(previous_df.unionByName(updates_df))
            changes = (
                category_rates(df, SEGMENT_VARIABLES)
                for df in (previous_df, current_df)
            )
            rates.replace(
                _update_segment_rates(rates.read(base_version), *changes),
                base_version + 1,
            )
        finally:
            previous_df.unpersist()
            updates_df.unpersist()

    labelled_df = with_label(feed.dropna(subset=[ID, TARGET])).select(*MEMBER_COLUMNS)
    writer = labelled_df.writeStream.foreachBatch(process_batch)
    return start(feed.sparkSession, writer, f"{output_dir}/progress/rates", interval)


def _update_segment_rates(
    rates_df: DataFrame, removed_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    count_cols = ("customers", "churners")
    retractions_df = removed_df.withColumns({name: -F.col(name) for name in count_cols})
    return (
        rates_df.unionByName(retractions_df)
        .unionByName(added_df)
        .groupBy("variable", "category")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(F.col("customers") > 0)
        .withColumn("churn_rate", F.try_divide("churners", "customers"))
    )


def read_segment_rates(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest version of the table maintained by :func:`start_segment_rates`."""
    return _rates_table(spark, output_dir).read()


def _rates_table(
    spark: SparkSession, output_dir: str, keep_versions: int | None = None
) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/rates", RATES_SCHEMA, keep_versions=keep_versions
    )


def start_daily_quality(
    feed: DataFrame,
    output_dir: str,
    interval: str | None = None,
    keep_versions: int = KEEP_VERSIONS,
) -> StreamingQuery:
    """Maintain the ``daily`` data quality table. Late records update their event date's counts.

    ``deliveries`` counts all rows, including duplicates; the other columns count each record once.
    """
    checks = {"missing_id": F.isnull(ID), **quality_checks()}
    del checks["missing_at_tenure_zero"]
    record_date = F.to_date(F.coalesce("extracted_at", "sent_at")).alias("record_date")
    flags = [condition.alias(name) for name, condition in checks.items()]
    deduplicated_df = deduplicate_records(feed.select(record_date, "record_id", *flags))
    daily_df = (
        deduplicated_df.unionByName(feed.select(record_date), allowMissingColumns=True)
        .groupBy("record_date")
        .agg(
            F.count_if(F.isnull("record_id")).alias("deliveries"),
            F.count("record_id").alias("records"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )
    table = _daily_table(feed.sparkSession, output_dir, keep_versions)
    writer = daily_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return start(feed.sparkSession, writer, f"{output_dir}/progress/daily", interval)


def read_daily_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest version of the table maintained by :func:`start_daily_quality`."""
    return _daily_table(spark, output_dir).read()


def _daily_table(
    spark: SparkSession, output_dir: str, keep_versions: int | None = None
) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/daily", DAILY_SCHEMA, keep_versions=keep_versions
    )
