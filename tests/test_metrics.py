import math
import random

import pytest
from pyspark.sql import functions as F

from staycast.operators import metrics, replay
from staycast.operators.sizing import local_table
from staycast.queries import evaluation as queries
from staycast.queries.common_sql import ranking_metrics_sql
from tests.support import run_sql


def make_scores_df(spark, pairs, threshold=0.5):
    df = local_table(spark, pairs, "y_true int, churn_probability double")
    return df.withColumn("decision_threshold", F.lit(threshold))


def reference_ranking_metrics(pairs):
    """Compute average precision and ROC-AUC by brute-force pairwise comparison."""
    positives = [score for label, score in pairs if label == 1]
    negatives = [score for label, score in pairs if label != 1]
    precisions = [
        sum(s >= threshold for s in positives) / sum(s >= threshold for _, s in pairs)
        for threshold in positives
    ]
    concordance = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
    return sum(precisions) / len(positives), sum(concordance) / len(concordance)


@pytest.mark.parametrize(
    ("pairs", "pr_auc", "roc_auc"),
    [
        (
            [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (1, None), (0, math.nan)],
            5 / 6,
            0.75,
        ),
        ([(1, 0.3), (0, 0.3), (0, 0.3), (0, 0.3)], 0.25, 0.5),
        ([(1, 0.0), (0, -0.0)], 0.5, 0.5),
        ([(0, 0.2), (0, 0.7)], 0.0, None),
        ([(1, 0.2)], 1.0, None),
    ],
)
def test_ranking_metrics_on_small_inputs(spark, pairs, pr_auc, roc_auc):
    row = metrics.ranking_metrics(make_scores_df(spark, pairs)).first()
    assert (row.pr_auc, row.roc_auc) == pytest.approx((pr_auc, roc_auc))


def test_ranking_metrics_with_large_and_small_tie_groups(spark):
    rng = random.Random(2)
    scores = [
        rng.choice([0.4, round(rng.random(), 2), rng.random()]) for _ in range(600)
    ]
    pairs = [(int(rng.random() < score), score) for score in scores]
    row = metrics.ranking_metrics(make_scores_df(spark, pairs)).first()
    assert (row.pr_auc, row.roc_auc) == pytest.approx(
        reference_ranking_metrics(pairs), abs=1e-12
    )


def test_approx_ranking_falls_back_to_exact_for_clustered_scores(spark):
    rng = random.Random(3)
    samples = [(int(rng.random() < u), u) for u in (rng.random() for _ in range(400))]
    transforms = {
        "plain": lambda u: u,
        "near zero": lambda u: u**80,
        "near one": lambda u: 1 - (1 - u) * 1e-9,
        "two values": lambda u: float(u > 0.5),
        None: lambda u: 0.3 + u * 1e-9,
    }
    rows = [
        (name, label, fn(u)) for name, fn in transforms.items() for label, u in samples
    ]
    df = local_table(spark, rows, "name string, y_true int, churn_probability double")
    result = metrics.approx_ranking_metrics(df, ["name"]).collect()
    assert len(result) == len(transforms)
    for row in result:
        exact = reference_ranking_metrics(
            [record[1:] for record in rows if record[0] == row.name]
        )
        assert (row.n, row.pr_auc, row.roc_auc) == pytest.approx(
            (400, *exact), abs=0.01
        )


def test_large_tie_group_does_not_trigger_exact_fallback(spark, monkeypatch):
    rng = random.Random(4)
    scores = [rng.choice([0.4, rng.random(), rng.random()]) for _ in range(1500)] + [
        0.4 + 1e-9
    ]
    pairs = [(int(rng.random() < score), score) for score in scores]
    monkeypatch.delattr(metrics, "ranking_metrics")
    row = metrics.approx_ranking_metrics(
        make_scores_df(spark, pairs), ["decision_threshold"]
    ).first()
    assert (row.pr_auc, row.roc_auc) == pytest.approx(
        reference_ranking_metrics(pairs), abs=0.01
    )


def test_approx_ranking_matches_exact_on_grid_search_scores(spark, medium_dir):
    exact = run_sql(
        f"FROM {ranking_metrics_sql('fold_scores', 'candidate_id, split')} ORDER BY ALL",
        medium_dir,
    )
    result = sorted(queries.approx_ranking_metrics(spark, medium_dir).collect())
    for row, expected in zip(result, exact.to_pylist(), strict=True):
        assert row.asDict() == pytest.approx(expected, abs=0.01)


def test_decision_metrics_match_known_confusion_matrix(spark):
    pairs = [(1, 0.31)] * 340 + [(0, 0.9)] * 461 + [(1, 0.3)] * 34 + [(0, 0.0)] * 574
    row = metrics.decision_metrics(make_scores_df(spark, pairs, 0.31)).first()
    actual = (
        row.accuracy,
        row.precision,
        row.recall,
        row.f1,
        row.f2,
        row.predicted_positive_rate,
    )
    assert actual == pytest.approx(
        (0.6487, 0.4245, 0.9091, 0.5787, 0.7401, 0.5685), abs=5e-5
    )


def test_decision_metrics_are_zero_without_positive_predictions(spark):
    row = metrics.decision_metrics(make_scores_df(spark, [(1, 0.1), (0, 0.2)])).first()
    assert (row.precision, row.recall, row.f1, row.f2) == (0, 0, 0, 0)


# True positives (of 299 churners) and false positives (of 828 non-churners) at thresholds 0.10 to
# 0.90, from a validation set whose two best thresholds differ by only 0.00005 in F2.
TRUE_POSITIVES = """
295 295 295 295 295 295 290 289 289 289 286 286 284 282 280 278 278 277 276 273 273 272 270 268
266 263 262 260 256 256 256 254 254 251 251 249 249 248 246 243 240 235 233 230 227 223 220 220
218 218 218 214 212 209 205 199 197 188 181 172 166 163 155 148 142 134 123 113 105 97 91 84 78
69 63 54 47 43 37 22 14"""
FALSE_POSITIVES = """
584 560 543 529 513 505 495 485 478 468 460 454 443 436 424 413 408 400 395 389 381 370 360 350
337 331 325 317 310 303 296 288 278 268 261 254 248 242 232 226 218 215 205 193 183 177 171 167
163 153 143 140 129 119 115 109 102 97 88 84 77 70 64 58 53 48 44 38 37 32 30 23 19 17 13 10 7 5
4 4 2"""


def test_compare_predictions_ignores_row_order(spark):
    rows = [("a", 0.2, 0.5), ("b", 0.5, 0.5), ("c", None, 0.5)]
    schema = "customerid string, churn_probability double, decision_threshold double"
    runs = (local_table(spark, run_rows, schema) for run_rows in (rows, rows[::-1]))
    row = replay.compare_predictions(*runs).first()
    assert (row.pairs, row.same_predictions, row.max_probability_difference) == (
        3,
        True,
        0,
    )
