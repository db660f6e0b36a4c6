"""Streaming scoring jobs that maintain a prediction log and each customer's latest churn risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.customers import ID, PREDICTION, SCORE, THRESHOLD, build_features
from staycast.models.scoring import score, with_decision
from staycast.models.store import SavedModel
from staycast.plans.snapshot import latest_records
from staycast.sources.versioned import UpsertTable
from staycast.streaming.running import KEEP_VERSIONS, deduplicate_records, start

PREDICTIONS_SCHEMA = (
    "record_id long, customerid string, churn_probability double, decision_threshold double, "
    "churn_prediction int"
)
RISK_SCHEMA = (
    "customerid string, record_id long, extracted_at timestamp_ntz, churn_probability double, "
    "churn_prediction int"
)


def start_scoring(
    feed: DataFrame,
    saved_model: SavedModel,
    output_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append each record once to ``predictions``, or to ``quarantine`` if it has no customer ID."""
    scored_df = score(
        build_features(feed.filter(F.isnotnull(ID))),
        saved_model.model,
        ["record_id", ID],
    )
    tables = {
        "predictions": with_decision(
            deduplicate_records(scored_df.drop("log_odds")), saved_model.threshold
        ),
        "quarantine": deduplicate_records(feed.filter(F.isnull(ID))),
    }
    return [
        start(
            feed.sparkSession,
            df.writeStream.format("parquet").option("path", f"{output_dir}/{name}"),
            f"{output_dir}/progress/{name}",
            interval,
        )
        for name, df in tables.items()
    ]


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions that :func:`start_scoring` has committed so far."""
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(f"{output_dir}/predictions")


def start_latest_risk(
    feed: DataFrame,
    saved_model: SavedModel,
    output_dir: str,
    interval: str | None = None,
    keep_versions: int = KEEP_VERSIONS,
) -> StreamingQuery:
    """Upsert the score of each customer's latest record into the ``risk`` table.

    Each micro-batch is deduplicated by customer before scoring. An older record never
    supersedes a stored one, so replaying a batch is idempotent.
    """
    table = _risk_table(feed.sparkSession, output_dir, keep_versions)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        features_df = build_features(latest_records(batch_df))
        scored_df = score(
            features_df, saved_model.model, [ID, "record_id", "extracted_at"]
        )
        risk_df = with_decision(scored_df, saved_model.threshold).drop(
            "log_odds", THRESHOLD
        )
        table.upsert(risk_df)

    writer = feed.filter(F.isnotnull(ID)).writeStream.foreachBatch(upsert_batch)
    return start(feed.sparkSession, writer, f"{output_dir}/progress/risk", interval)


def read_latest_risk(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest version of the table maintained by :func:`start_latest_risk`."""
    return (
        _risk_table(spark, output_dir).read().select(ID, "record_id", SCORE, PREDICTION)
    )


def _risk_table(
    spark: SparkSession, output_dir: str, keep_versions: int | None = None
) -> UpsertTable:
    path = f"{output_dir}/risk"
    return UpsertTable(
        spark, path, RISK_SCHEMA, ID, latest_records, keep_versions=keep_versions
    )
