"""Command-line interface. Run with ``python -m staycast <job> ...`` or ``spark-submit``."""

import argparse
import importlib
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staycast.models.store import load_saved_model
from staycast.plans.audit import audit_provenance
from staycast.plans.calibrate import calibrate as calibrate_scores
from staycast.plans.explain import explain_model
from staycast.plans.explore import exploration_report, explore_and_encode
from staycast.plans.ingest import ingest_folder, validate_feed
from staycast.plans.monitor import monitor_model
from staycast.plans.select import select_model
from staycast.plans.snapshot import create_snapshot, merge_feed
from staycast.plans.train import apply_model, replay_model, train_model
from staycast.session import build_session
from staycast.sources.files import read_customers, temporary_staging, write_table
from staycast.sources.tables import read_table, stream_table
from staycast.streaming import monitoring, scoring


def ingest(spark: SparkSession, exports: str, table: str, quarantine: str) -> None:
    """Load a folder of CSV exports into a typed customer table."""
    ingest_folder(spark, exports, table, quarantine)


def validate(spark: SparkSession, data_dir: str, valid: str, quarantine: str) -> None:
    """Validate the record feed against the data dictionary and quarantine invalid rows."""
    validate_feed(read_table(spark, data_dir, "subscriber_feed"), valid, quarantine)


def merge(spark: SparkSession, data_dir: str, snapshot: str, quarantine: str) -> None:
    """Merge the record feed into the stored customer snapshot."""
    create_snapshot(read_table(spark, data_dir, "subscribers"), snapshot)
    merge_feed(read_table(spark, data_dir, "subscriber_feed"), snapshot, quarantine)


def explore(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Write all exploration reports for a customer table."""
    customers = read_customers(spark, data)
    explore_and_encode(customers, f"{output}/established")
    return exploration_report(customers, f"{output}/all")


def select(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Compare all classifier families, then finalise and save the best model."""
    return select_model(spark, data, output).orderBy("place")


def train(spark: SparkSession, data: str, model: str, metadata: str) -> None:
    """Train and save the production model."""
    train_model(spark, data, model, metadata)


def apply(
    spark: SparkSession, data: str, model: str, output: str, metadata: str | None = None
) -> None:
    """Write a saved model's predictions for its test split."""
    apply_model(spark, data, model, metadata, output)


def replay(
    spark: SparkSession,
    data: str,
    model: str,
    stored: str,
    output: str,
    metadata: str | None = None,
) -> DataFrame:
    """Check that a saved model reproduces stored test predictions."""
    return replay_model(spark, data, model, metadata, stored, output)


def explain(spark: SparkSession, data: str, model: str, output: str) -> DataFrame:
    """Rank feature importance for a saved model of any family, using labelled customers."""
    return explain_model(spark, model, data, output).orderBy("place", "method")


def provenance(spark: SparkSession, model: str, output: str) -> DataFrame:
    """Report whether test data leaked into a saved model's preprocessing or threshold."""
    return audit_provenance(spark, model, output)


def monitor(
    spark: SparkSession,
    data_dir: str,
    model: str,
    output: str,
    metadata: str | None = None,
) -> DataFrame:
    """Report a saved model's metrics and feature drift for each month of the feed."""
    tables = (
        read_table(spark, data_dir, name) for name in ("subscribers", "subscriber_feed")
    )
    return monitor_model(load_saved_model(spark, model, metadata), *tables, output)


def calibrate(spark: SparkSession, scores: str, mapping: str, output: str) -> None:
    """Fit and save a mapping from scores to observed churn, and write the calibrated scores."""
    write_table(calibrate_scores(spark.read.parquet(scores), mapping), output)


def stream(
    spark: SparkSession,
    data_dir: str,
    model: str,
    output: str,
    metadata: str | None = None,
    interval: str | None = None,
    files_per_batch: str | None = None,
) -> None:
    """Run the four streaming jobs until caught up, or indefinitely if an interval is set."""
    feed = stream_table(spark, data_dir, "subscriber_feed", int(files_per_batch or 0))
    saved_model = load_saved_model(spark, model, metadata)
    queries = [
        *scoring.start_scoring(feed, saved_model, output, interval),
        scoring.start_latest_risk(feed, saved_model, output, interval),
        monitoring.start_segment_rates(feed, output, interval),
        monitoring.start_daily_quality(feed, output, interval),
    ]
    # Poll the queries in turn so that the first failure in any of them is raised.
    while queries:
        queries = [q for q in queries if not q.awaitTermination(1)]


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query by name, e.g. exploration.segment_rates."""
    module_name, _, function_name = name.partition(".")
    query_fn = getattr(
        importlib.import_module(f"staycast.queries.{module_name}"), function_name
    )
    result = query_fn(spark, data_dir)
    return write_table(result, output) if output else result


JOBS = (
    *(ingest, validate, merge, explore),
    *(select, train, apply, replay),
    *(explain, provenance, monitor, calibrate, stream, query),
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job argument."""
    parser = argparse.ArgumentParser(prog="staycast")
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            required = parameter.default is parameter.empty
            command.add_argument(f"--{name.replace('_', '-')}", required=required)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of its result, if any."""
    arguments = vars(build_parser().parse_args(argv))
    spark = build_session()
    with temporary_staging(spark):
        result = arguments.pop("job")(spark, **arguments)
        if result is not None:
            result.show(50, truncate=60)
