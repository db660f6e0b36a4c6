"""Test calibration and drift monitoring against reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from staycast.customers import MODEL_INPUTS, build_features
from staycast.models.store import read_model_tables
from staycast.operators.sizing import local_table
from staycast.plans.calibrate import apply_calibration, calibrate
from staycast.queries import audits, scoring
from staycast.sources.tables import read_table, table_path
from tests.synthetic import roc_auc

SCORES_SCHEMA = "split string, y_true int, churn_probability double"


def test_calibration_matches_hand_computed_values(spark, tmp_path):
    val_pairs = [
        (0, 0.1),
        (1, 0.2),
        (2, 0.4),
        (0, 0.4),
        (1, 0.8),
        (1, math.nan),
        (1, None),
    ]
    test_scores = [0.0, 0.15, 0.3, 0.6, math.inf]
    rows = [("validation", *row) for row in val_pairs] + [
        ("test", 1, score) for score in test_scores
    ]
    scores_df = local_table(spark, rows, SCORES_SCHEMA)
    actual = calibrate(scores_df, str(tmp_path)).collect()
    expected = [0, 1 / 3, 1 / 3, 1 / 3, 1, None, None, 0, 1 / 6, 1 / 3, 2 / 3, 1]
    assert [row.calibrated_probability for row in actual] == pytest.approx(expected)
    reloaded_df = apply_calibration(
        scores_df.where("split = 'test'"), spark.read.parquet(str(tmp_path))
    )
    assert reloaded_df.collect() == actual[len(val_pairs) :]
    uncalibrated_df = calibrate(scores_df, str(tmp_path), learn_from="absent")
    assert {row.calibrated_probability for row in uncalibrated_df.collect()} == {None}


def test_calibration_matches_isotonic_max_min_formula(spark, awkward_dir):
    scores = pd.read_parquet(table_path(awkward_dir, "saved_scores"))
    actual = scores.merge(
        scoring.calibrate_scores(spark, awkward_dir).toPandas(), validate="1:1"
    )
    val_rows = scores[scores["split"] == "validation"]
    points = (
        val_rows["y_true"]
        .eq(1)
        .groupby(val_rows["churn_probability"])
        .agg(["sum", "size"])
    )
    positives, counts = (np.append(0, points[name].cumsum()) for name in points)
    fitted_values = [
        (
            (positives[i + 1 :, None] - positives[: i + 1])
            / (counts[i + 1 :, None] - counts[: i + 1])
        )
        .min(axis=0)
        .max()
        for i in range(len(points))
    ]
    expected = np.interp(scores["churn_probability"], points.index, fitted_values)
    np.testing.assert_allclose(actual["calibrated_probability"], expected, atol=1e-12)


def stability_index(baseline: pd.Series, current: pd.Series) -> float:
    if baseline.dtype != object:
        values = np.sort(baseline[np.isfinite(baseline)])
        bin_edges = values[[-(-k * len(values) // 10) - 1 for k in range(1, 10)]]
        baseline, current = (
            pd.Series(np.where(np.isfinite(s), np.searchsorted(bin_edges, s), -1))
            for s in (baseline, current)
        )
    proportions = [
        s.fillna("(missing)").value_counts(normalize=True) for s in (current, baseline)
    ]
    p, q = pd.concat(proportions, axis=1).fillna(0).clip(lower=1e-4).to_numpy().T
    return ((p - q) * np.log(p / q)).sum()


def test_monthly_report(spark, awkward_dir):
    saved = read_model_tables(spark, awkward_dir)["boosted"]

    def score_table(table_name: str) -> pd.DataFrame:
        features = build_features(read_table(spark, awkward_dir, table_name)).toArrow()
        (batch,) = features.combine_chunks().to_batches()
        log_odds = saved.model.classifier.output(saved.model.encoding.matrix(batch))
        return batch.to_pandas().assign(churn_probability=1 / (1 + np.exp(-log_odds)))

    baseline = score_table("subscribers")
    feed = score_table("subscriber_feed").dropna(subset="customerid")
    feed["month"] = feed["extracted_at"].fillna(feed["sent_at"]).dt.strftime("%Y-%m")
    feed = feed.sort_values(["extracted_at", "record_id"], na_position="first")
    monthly_groups = feed.drop_duplicates(["month", "customerid"], keep="last").groupby(
        "month"
    )
    report = {
        row[:3]: row[3:]
        for row in audits.monitor_saved_model(spark, awkward_dir).collect()
    }
    assert len(report) == 41 * len(monthly_groups)
    for month, rows in monthly_groups:
        for name in (*MODEL_INPUTS, "churn_probability"):
            expected = len(rows), stability_index(baseline[name], rows[name])
            assert report[month, "drift", name] == pytest.approx(expected, abs=1e-9)
        labeled = rows.dropna(subset="churn")
        labels = labeled["churn"].eq("Yes").to_numpy()
        scores = labeled["churn_probability"].to_numpy()
        if 0 < labels.sum() < len(labels):
            recall = (scores[labels] >= saved.threshold).mean()
            for name, value in (
                ("recall", recall),
                ("roc_auc", roc_auc(labels, scores)),
            ):
                assert report[month, "performance", name] == pytest.approx(
                    (len(labeled), value)
                )
