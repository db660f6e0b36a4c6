"""Tests that streaming jobs match batch results regardless of batching, order and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from staycast import cli
from staycast.queries import streams_sql
from staycast.streaming import monitoring, scoring
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def output(spark, awkward_dir, tmp_path_factory) -> str:
    """Run the streaming jobs three times and return their output directory.

    The input arrives in chunks from an out-of-order feed with many duplicates.
    """
    root = tmp_path_factory.mktemp("streams")
    input_dir = root / "subscriber_feed.parquet"
    output_dir = root / "output"
    input_dir.mkdir()
    feed = pq.read_table(Path(awkward_dir) / "subscriber_feed.parquet")
    path_args = [
        f"--data-dir={root}",
        f"--model={awkward_dir}",
        f"--output={output_dir}",
    ]
    for run, chunks in enumerate(
        [[feed[1200:]], [feed[:700]], [feed[700:900], feed[900:1200]]]
    ):
        for index, chunk in enumerate(chunks):
            pq.write_table(chunk, input_dir / f"piece-{run}-{index}.parquet")
        cli.main(["stream", *path_args, "--files-per-batch=1"])
        if run == 1:
            # Simulate each job crashing after writing its batch but before the checkpoint commit.
            for commits_dir in output_dir.glob("progress/*/commits"):
                (commits_dir / "1").unlink()
                (commits_dir / ".1.crc").unlink(missing_ok=True)
    return str(output_dir)


@pytest.mark.parametrize(
    ("read", "sql"),
    [
        (scoring.read_predictions, streams_sql.STREAM_SCORES),
        (scoring.read_latest_risk, streams_sql.STREAM_LATEST_RISK),
        (monitoring.read_segment_rates, streams_sql.STREAM_SEGMENT_RATES),
        (monitoring.read_daily_quality, streams_sql.STREAM_DAILY_QUALITY),
    ],
    ids=["predictions", "risk", "rates", "daily"],
)
def test_output_tables_match_batch_sql(spark, awkward_dir, output, read, sql):
    assert_matches_sql(read(spark, output), sql, awkward_dir)


def test_records_with_null_customer_id_are_quarantined_exactly_once(
    spark, awkward_dir, output
):
    quarantined = spark.read.parquet(f"{output}/quarantine").select(
        "record_id", "tenure"
    )
    sql = "SELECT DISTINCT record_id, tenure FROM subscriber_feed WHERE customerid IS NULL"
    assert_matches_sql(quarantined, sql, awkward_dir)
