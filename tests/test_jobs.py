"""End-to-end tests that run the batch jobs and check their output files."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staycast import cli
from staycast.customers import CUSTOMER_COLUMNS
from staycast.models import families
from staycast.models.families import Candidate
from staycast.models.scoring import score
from staycast.plans import explore, ingest, snapshot
from staycast.queries import intake_sql
from staycast.sources.files import read_csv, write_csv
from staycast.sources.tables import read_table, table_path
from tests.support import assert_matches_sql, assert_same_rows, run_sql
from tests.synthetic import roc_auc

QUICK_BOOSTING = Candidate(families.balanced_boosting, {"trees": 10, "rate": 0.3})


def read_json(output_dir: Path) -> dict:
    return json.loads("".join(part.read_text() for part in output_dir.glob("part-*")))


def test_ingest_from_csv_files(spark, awkward_dir, tmp_path):
    exports, table, quarantine = (
        tmp_path / name for name in ("exports", "table", "quarantine")
    )
    exports.mkdir()
    lines = pd.read_parquet(table_path(awkward_dir, "export_lines")).sort_values(
        "line_no"
    )
    for name, file_lines in lines.groupby("file_name"):
        (exports / name).write_text(
            "\r\n".join(file_lines["line_text"]) + "\r\n", encoding="utf-8"
        )
    for _ in range(2):
        cli.main(
            [
                "ingest",
                f"--exports={exports}",
                f"--table={table}",
                f"--quarantine={quarantine}",
            ]
        )
    assert_matches_sql(
        spark.read.parquet(str(table)), intake_sql.INGEST_SUBSCRIBER_CSV, awkward_dir
    )
    rejected = pd.read_parquet(quarantine)
    audit = run_sql(intake_sql.CSV_LOAD_AUDIT, awkward_dir).to_pandas()
    expected_counts = audit[["bad_shape", "missing_id", "bad_number"]].sum().to_dict()
    assert rejected["reason"].value_counts().to_dict() == expected_counts
    assert len(rejected.merge(lines)) == len(rejected)


def test_ingest_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(reversed(CUSTOMER_COLUMNS)) + "\n")
    with pytest.raises(ValueError, match="a.csv has an unexpected header"):
        ingest.ingest_folder(
            spark, str(tmp_path), f"{tmp_path}/table", f"{tmp_path}/quarantine"
        )


def test_validation_writes_every_record_once(spark, awkward_dir, tmp_path):
    feed_df = read_table(spark, awkward_dir, "subscriber_feed")
    paths = [str(tmp_path / name) for name in ("valid", "quarantine")]
    violations = ingest.validate_feed(feed_df, *paths).toPandas()
    valid, quarantined = (pd.read_parquet(path)["record_id"].tolist() for path in paths)
    assert sorted(valid + quarantined) == sorted(
        {row.record_id for row in feed_df.collect()}
    )
    assert set(quarantined) == set(violations["record_id"])


def test_incremental_merge_matches_full_merge(spark, awkward_dir, tmp_path):
    table = str(tmp_path / "table")
    quarantine = str(tmp_path / "quarantine")
    feed_df = read_table(spark, awkward_dir, "subscriber_feed")
    for batch_id in (1, 0, 1):
        snapshot.create_snapshot(read_table(spark, awkward_dir, "subscribers"), table)
        snapshot.merge_feed(
            feed_df.where(F.col("record_id") % 2 == batch_id), table, quarantine
        )
    merged_df = snapshot.read_snapshot(spark, table)
    assert_matches_sql(merged_df, intake_sql.MERGE_FEED_INTO_SNAPSHOT, awkward_dir)
    null_key_df = feed_df.where("customerid IS NULL").select("record_id").distinct()
    quarantined_df = (
        snapshot.quarantine_table(spark, quarantine).read().select("record_id")
    )
    assert_same_rows(quarantined_df.collect(), null_key_df.collect())


def test_merge_writes_only_customers_in_feed(spark, small_dir, tmp_path):
    table = tmp_path / "table"
    quarantine = tmp_path / "quarantine"
    snapshot.create_snapshot(read_table(spark, small_dir, "subscribers"), str(table))
    feed_df = (
        read_table(spark, small_dir, "subscriber_feed")
        .where("customerid IS NOT NULL")
        .limit(3)
    )
    snapshot.merge_feed(feed_df, str(table), str(quarantine))
    base_count, change_count = (
        len(pd.read_parquet(path)) for path in sorted(table.iterdir())
    )
    assert base_count == 1000 and 0 < change_count <= 3


def test_exploration_writes_reports_and_encoded_table(spark, small_dir, tmp_path):
    customers_df = read_table(spark, small_dir, "subscribers")
    sparse = explore.explore_and_encode(customers_df, str(tmp_path)).toPandas()
    reports = {path.name: pd.read_parquet(path) for path in tmp_path.iterdir()}
    assert len(reports) == 13
    assert not any(report.empty for report in reports.values())
    assert set(reports["profile"]["row_count"]) == {1000}
    assert 0 not in set(reports["tenure_trend"]["tenure"])
    encoded = reports["encoded"]
    assert encoded.select_dtypes("number").shape == (len(sparse), encoded.shape[1])
    assert (
        encoded.filter(like="_").to_numpy().sum() == sparse["indicators"].map(len).sum()
    )


def test_high_cardinality_error_does_not_block_other_reports(
    spark, small_dir, tmp_path
):
    customers_df = read_table(spark, small_dir, "subscribers")
    with pytest.raises(ValueError, match="too many categories"):
        explore.explore_and_encode(customers_df, str(tmp_path), max_indicators=5)
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 12


def test_search_grid_has_21_candidates_in_ten_families():
    candidates = families.expand_grid(families.SEARCH_GRID)
    assert len({candidate.learner for candidate in candidates}) == 21
    assert len({candidate.name for candidate in candidates}) == 10
