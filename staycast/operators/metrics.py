"""Binary classification and ranking metrics, for any grouping of a scored table.

A label of 1 is positive and anything else is negative. Rows whose score is null or NaN are
unscored and excluded from all metrics. Unless a condition is given, a row is flagged (predicted
positive) when its score is at or above its own ``decision_threshold``.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.customers import LABEL, SCORE, THRESHOLD
from staycast.functions.numbers import ratio_or_zero
from staycast.functions.statistics import f_beta
from staycast.operators.ordering import (
    range_cuts,
    running_totals,
    sample_for_cuts,
    with_range_id,
)
from staycast.operators.sizing import attach
from staycast.session import checkpoint

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
DECISION_METRICS = ("accuracy", "precision", "recall", "f1", "f2")
RANKING_METRICS = ("pr_auc", "roc_auc")
PREDICTED_POSITIVE_RATE = "predicted_positive_rate"

CELLS_PER_LOGIT = 256
# A score is frequent if it occurs at least TIE_SAMPLE_HITS times in a sample of TIE_SAMPLE_ROWS.
TIE_SAMPLE_ROWS = 20_000
TIE_SAMPLE_HITS = 10


def is_scored(score: str = SCORE) -> Column:
    """Return whether the score is neither null nor NaN."""
    return F.isnotnull(score) & ~F.isnan(score)


def reaches_threshold(score: str = SCORE) -> Column:
    """Return whether the score is at or above the row's decision threshold."""
    return F.col(score) >= F.col(THRESHOLD)


def default_decision(score: str = SCORE) -> Column:
    """Return whether the score exceeds 0.5, the default when no threshold has been tuned."""
    return F.col(score) > 0.5


def with_decision_metrics(counts: DataFrame) -> DataFrame:
    """Add the metrics derived from ``tp``, ``fp``, ``fn`` and ``tn``, using 0 where undefined."""
    return counts.withColumns(_decision_ratios())


@cache
def _decision_ratios() -> dict[str, Column]:
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)
    total = tp + fp + fn + tn
    return {
        "accuracy": ratio_or_zero(tp + tn, total),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": f_beta(tp, fp, fn, 1),
        "f2": f_beta(tp, fp, fn, 2),
        PREDICTED_POSITIVE_RATE: ratio_or_zero(tp + fp, total),
    }


def decision_metrics(
    df: DataFrame,
    keys: Sequence[str] = (),
    flagged: Column | None = None,
    label: str = LABEL,
    score: str = SCORE,
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1, F2 and flagged rate per group."""
    flagged = reaches_threshold(score) if flagged is None else flagged
    prediction = F.when(is_scored(score), flagged)
    positive = F.col(label).eqNullSafe(1)
    counts = df.groupBy(*keys).agg(
        F.count_if(F.isnull(prediction)).alias("unscored"),
        F.count(prediction).alias("n"),
        F.count_if(prediction & positive).alias("tp"),
        F.count_if(prediction & ~positive).alias("fp"),
        F.count_if(~prediction & positive).alias("fn"),
        F.count_if(~prediction & ~positive).alias("tn"),
    )
    return with_decision_metrics(counts)


def confusion_matrix(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the output of :func:`decision_metrics` into four confusion matrix rows per group."""
    cells = [
        ("Yes", "Yes", "tp"),
        ("No", "Yes", "fp"),
        ("Yes", "No", "fn"),
        ("No", "No", "tn"),
    ]
    stack_args = [
        arg for y_true, y_pred, n in cells for arg in (F.lit(y_true), F.lit(y_pred), n)
    ]
    return counts.filter(F.col("n") > 0).select(
        *keys,
        F.stack(F.lit(4), *stack_args).alias(
            "y_true_label", "churn_prediction_label", "n"
        ),
    )


def classification_report(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Reshape the output of :func:`decision_metrics` into per-class, accuracy and average rows."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)
    n, n_pos, n_neg = F.col("n"), tp + fn, tn + fp
    pos_stats = [F.col("precision"), F.col("recall"), F.col("f1")]
    neg_stats = [
        ratio_or_zero(tn, tn + fn),
        ratio_or_zero(tn, n_neg),
        f_beta(tn, fn, fp, 1),
    ]
    entries = {
        "No Churn": [*neg_stats, n_neg],
        "Churn": [*pos_stats, n_pos],
        "accuracy": [F.lit(None), F.lit(None), F.col("accuracy"), n],
        "macro avg": [*((a + b) / 2 for a, b in zip(neg_stats, pos_stats)), n],
        "weighted avg": [
            *((a * n_neg + b * n_pos) / n for a, b in zip(neg_stats, pos_stats)),
            n,
        ],
    }
    stack_args = [
        arg for name, stats in entries.items() for arg in (F.lit(name), *stats)
    ]
    report_rows = F.stack(F.lit(len(entries)), *stack_args)
    return counts.filter(n > 0).select(
        *keys, report_rows.alias("entry", "precision", "recall", "f1", "support")
    )


def score_metrics(
    df: DataFrame,
    keys: Sequence[str] = (),
    flagged: Column | None = None,
    label: str = LABEL,
    score: str = SCORE,
    cuts: Sequence[float] | None = None,
    weight_col: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute exact average precision, ROC-AUC and all decision metrics per group.

    ``pr_auc`` is a sum over distinct scores without interpolation, and 0 without positives.
    ``roc_auc`` counts ties as half, and is null unless both classes occur. ``cuts`` and ``tasks``
    are passed to ``running_totals``. Without ``cuts``, ``df`` is also counted and sampled, so
    persist scores that are expensive to compute. ``weight_col`` names a frequency weight column.
    """
    flagged = reaches_threshold(score) if flagged is None else flagged
    positive = F.col(label).eqNullSafe(1)
    conditions = {
        "pos": positive,
        "neg": ~positive,
        "tp": flagged & positive,
        "flagged": flagged,
    }
    score_counts = _cumulative_score_counts(
        df, keys, score, conditions, cuts, weight_col, tasks
    )
    pos, neg, cum_tp, cum_fp = map(F.col, ("pos", "neg", "running_pos", "running_neg"))
    positives = F.sum(pos)
    negatives = F.sum(neg)
    tp = F.sum("tp")
    fp = F.sum("flagged") - tp
    concordant_pairs = F.sum(neg * (cum_tp - pos / 2))
    return with_decision_metrics(
        score_counts.groupBy(*keys).agg(
            (positives + negatives).alias("n"),
            positives.alias("positives"),
            ratio_or_zero(F.sum(pos * (cum_tp / (cum_tp + cum_fp))), positives).alias(
                "pr_auc"
            ),
            F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
                "roc_auc"
            ),
            tp.alias("tp"),
            fp.alias("fp"),
            (positives - tp).alias("fn"),
            (negatives - fp).alias("tn"),
        )
    ).filter(F.col("n") > 0)


def ranking_metrics(
    df: DataFrame, keys: Sequence[str] = (), label: str = LABEL, score: str = SCORE
) -> DataFrame:
    """Return the threshold-independent subset of :func:`score_metrics`."""
    metrics = score_metrics(df, keys, F.lit(False), label, score)
    return metrics.select(*keys, "n", "positives", *RANKING_METRICS)


def precision_recall_curve(
    df: DataFrame, keys: Sequence[str] = (), label: str = LABEL, score: str = SCORE
) -> DataFrame:
    """Compute the precision-recall and ROC curves, with one point per distinct score."""
    positive = F.col(label).eqNullSafe(1)
    tp = F.col("running_pos")
    fp = F.col("running_neg")
    return _cumulative_score_counts(
        df, keys, score, {"pos": positive, "neg": ~positive}
    ).select(
        *keys,
        F.col(score).alias("score"),
        tp.alias("tp"),
        fp.alias("fp"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, "total_pos").alias("recall"),
        ratio_or_zero(fp, "total_neg").alias("false_positive_rate"),
    )


def _cumulative_score_counts(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    conditions: dict[str, Column],
    cuts: Sequence[float] | None = None,
    weight_col: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute counts per distinct score and their running totals in descending score order."""
    counts = {
        name: (
            F.sum(F.when(cond, F.col(weight_col)).otherwise(0))
            if weight_col
            else F.count_if(cond)
        )
        for name, cond in conditions.items()
    }
    cuts = (
        range_cuts(sample_for_cuts(df.select(score)), score) if cuts is None else cuts
    )
    scored = df.filter(is_scored(score))
    return running_totals(
        scored, keys, score, counts, cuts, descending=True, tasks=tasks
    )


def approx_ranking_metrics(
    df: DataFrame,
    keys: Sequence[str],
    tolerance: float = 0.01,
    label: str = LABEL,
    score: str = SCORE,
) -> DataFrame:
    """Estimate :func:`ranking_metrics` to within ``tolerance``, usually without shuffling raw rows.

    Probabilities are counted in equal-width log-odds bins, which keep their resolution near 0 and
    1 and number about 200,000 at most. Frequent scores get their own bins. The counts also bound
    the error, and any group whose bound exceeds ``tolerance`` falls back to the exact computation.
    """
    scored = df.filter(is_scored(score)).withColumn("_group", F.struct(*keys))
    estimates = checkpoint(_estimate_metrics_with_bounds(scored, label, score))
    within_tolerance = F.col("error") <= tolerance
    metrics = estimates.filter(within_tolerance).drop("error")
    fallback_groups = estimates.filter(~within_tolerance).select("_group")
    if not fallback_groups.isEmpty():
        fallback_rows = attach(scored, fallback_groups, ["_group"])
        metrics = metrics.unionByName(
            ranking_metrics(fallback_rows, ["_group"], label, score)
        )
    return metrics.select("_group.*", "n", "positives", *RANKING_METRICS)


def _cuts_around_ties(scored: DataFrame, score: str) -> list[float]:
    """Return cut points that isolate each frequent score in its own range."""
    sample = (
        sample_for_cuts(scored.select(score), TIE_SAMPLE_ROWS)
        .toArrow()[score]
        .to_numpy()
    )
    values, counts = np.unique(sample[np.isfinite(sample)] + 0.0, return_counts=True)
    frequent_scores = values[counts >= TIE_SAMPLE_HITS]
    return np.union1d(frequent_scores, np.nextafter(frequent_scores, np.inf)).tolist()


def _estimate_metrics_with_bounds(
    scored: DataFrame, label: str, score: str
) -> DataFrame:
    """Estimate metrics with each bin treated as a tie, and bound the error from in-bin ordering."""
    p = F.col(score)
    positive = F.col(label).eqNullSafe(1)
    logit = F.when(p <= 0, -1000.0).when(p >= 1, 1000.0).otherwise(F.log(p / (1 - p)))
    bucketed = with_range_id(scored, score, _cuts_around_ties(scored, score), "_range")
    bin_id = F.floor(logit * CELLS_PER_LOGIT) + F.col("_range")
    bin_counts = bucketed.groupBy("_group", bin_id.alias("cell")).agg(
        F.count_if(positive).alias("pos"),
        F.count_if(~positive).alias("neg"),
        (F.min(p) < F.max(p)).cast("double").alias("mixed"),
    )
    running_window = Window.partitionBy("_group").orderBy(F.desc("cell"))
    bin_counts = bin_counts.withColumns(
        {
            "tp": F.sum("pos").over(running_window),
            "fp": F.sum("neg").over(running_window),
        }
    )

    pos, neg, mixed, tp, fp = map(F.col, ("pos", "neg", "mixed", "tp", "fp"))
    positives = F.sum(pos)
    total_pairs = F.sum(pos).cast("double") * F.sum(neg)
    best_precision = ratio_or_zero(tp, tp + fp - neg)
    worst_precision = (tp - pos + 1) / (tp - pos + 1 + fp)
    return bin_counts.groupBy("_group").agg(
        F.sum(pos + neg).alias("n"),
        positives.alias("positives"),
        ratio_or_zero(F.sum(pos * (tp / (tp + fp))), positives).alias("pr_auc"),
        F.try_divide(F.sum(neg * (tp - pos / 2)), total_pairs).alias("roc_auc"),
        F.greatest(
            ratio_or_zero(
                F.sum(mixed * pos * (best_precision - worst_precision)), positives
            ),
            ratio_or_zero(F.sum(mixed * pos * neg / 2), total_pairs),
        ).alias("error"),
    )
