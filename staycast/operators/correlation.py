"""Linear dependence among numeric columns: correlations and variance inflation."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.numbers import finite_or_null
from staycast.functions.statistics import clip_correlation
from staycast.operators.reshape import pad_domain_keys
from staycast.operators.sizing import local_table
from staycast.session import map_batches

# A fit is treated as perfect when its unexplained variance (1 - R^2) is within this tolerance.
PERFECT_FIT_TOLERANCE = 1e-12

_MOMENTS_SCHEMA = (
    "a long, b long, n long, product double, "
    "mean_a double, squares_a double, low_a double, high_a double, "
    "mean_b double, squares_b double, low_b double, high_b double"
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered column pair, over the ``n`` rows finite in both.

    ``r`` is null if either column is constant on those rows. Each partition is reduced to central
    moments with matrix products, because hundreds of separate covariance aggregates are too wide
    for codegen. Spark then merges the partition moments around the global means.
    """
    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")
    moments = map_batches(
        df.select(*columns), _compute_partition_moments, _MOMENTS_SCHEMA
    ).withColumns(
        {
            f"center_{side}": F.sum(n * F.col(f"mean_{side}")).over(pair_window)
            / F.sum(n).over(pair_window)
            for side in "ab"
        }
    )
    delta_a, delta_b = (
        F.col(f"mean_{side}") - F.col(f"center_{side}") for side in "ab"
    )
    comoment = F.sum(F.col("product") + n * delta_a * delta_b)
    sum_squares_a = F.sum(F.col("squares_a") + n * delta_a * delta_a)
    sum_squares_b = F.sum(F.col("squares_b") + n * delta_b * delta_b)
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    r = F.when(F.col("a") == F.col("b"), 1.0).otherwise(
        F.try_divide(comoment, F.sqrt(sum_squares_a) * F.sqrt(sum_squares_b))
    )
    correlations = moments.groupBy("a", "b").agg(
        F.sum(n).alias("n"), F.when(both_vary, r).alias("r")
    )
    indexed = list(enumerate(columns))
    pairs = local_table(
        df.sparkSession,
        [
            (min(i, j), max(i, j), name_a, name_b)
            for i, name_a in indexed
            for j, name_b in indexed
        ],
        "a long, b long, column_a string, column_b string",
    )
    return pairs.join(F.broadcast(correlations), ["a", "b"], "left").select(
        "column_a",
        "column_b",
        F.coalesce(n, F.lit(0)).alias("n"),
        clip_correlation(F.col("r")).alias("r"),
    )


def binary_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`correlation_matrix` for a few nullable 0/1 columns, entirely in the JVM.

    Rows are pre-aggregated by value combination, which has low cardinality.
    """
    counts = df.groupBy(*columns).count()
    flags = F.map_from_arrays(F.lit(list(columns)), F.array(*columns))
    a, b = F.col("a"), F.col("b")
    weight = F.when(a.isNotNull() & b.isNotNull(), F.col("count")).otherwise(0)
    n, sum_a, sum_b, dot = (
        F.sum(weight * term).cast("double") for term in (1, a, b, a * b)
    )
    r = F.try_divide(
        n * dot - sum_a * sum_b, F.sqrt(sum_a * (n - sum_a) * (sum_b * (n - sum_b)))
    )
    return (
        pad_domain_keys(counts, local_table(df.sparkSession, [[0]], "count long"))
        .select("*", F.explode(flags).alias("column_a", "a"))
        .select("*", F.explode(flags).alias("column_b", "b"))
        .groupBy("column_a", "column_b")
        .agg(F.sum(weight).alias("n"), clip_correlation(r).alias("r"))
    )


class _PairMoments:
    """Running moments: entry [i, j] describes column i over rows where both i and j are finite."""

    def __init__(self, n_cols: int):
        self.n, self.mean, self.squares, self.product = np.zeros((4, n_cols, n_cols))
        self.low = np.full((n_cols, n_cols), np.inf)
        self.high = np.full((n_cols, n_cols), -np.inf)

    def add(
        self, cols_a: list[int], cols_b: list[int], a: np.ndarray, b: np.ndarray
    ) -> None:
        """Update the moments with rows that are complete in ``cols_a`` (a) and ``cols_b`` (b)."""
        idx_ab = np.ix_(cols_a, cols_b)
        idx_ba = np.ix_(cols_b, cols_a)
        n_rows = a.shape[1]
        mean_a = a.mean(axis=1, keepdims=True)
        mean_b = b.mean(axis=1, keepdims=True)
        weight = n_rows / (self.n[idx_ab] + n_rows)
        delta_ab = (mean_a - self.mean[idx_ab]) * (mean_b - self.mean[idx_ba]).T
        self.product[idx_ab] += (a - mean_a) @ (b - mean_b).T + self.n[
            idx_ab
        ] * weight * delta_ab
        self.product[idx_ba] = self.product[idx_ab].T
        self._add_side(idx_ab, a, mean_a, weight)
        if cols_a != cols_b:
            self._add_side(idx_ba, b, mean_b, weight.T)

    def _add_side(
        self, idx: tuple, values: np.ndarray, mean: np.ndarray, weight: np.ndarray
    ):
        delta = mean - self.mean[idx]
        batch_sum_squares = ((values - mean) ** 2).sum(axis=1, keepdims=True)
        self.squares[idx] += batch_sum_squares + self.n[idx] * weight * delta**2
        self.mean[idx] += weight * delta
        self.n[idx] += values.shape[1]
        self.low[idx] = np.minimum(self.low[idx], values.min(axis=1, keepdims=True))
        self.high[idx] = np.maximum(self.high[idx], values.max(axis=1, keepdims=True))

    def as_batch(self) -> pa.RecordBatch:
        a, b = np.triu(self.n).nonzero()
        pairs = {
            "a": a,
            "b": b,
            "n": self.n[a, b].astype(int),
            "product": self.product[a, b],
        }
        for side, idx in {"a": (a, b), "b": (b, a)}.items():
            for name in ("mean", "squares", "low", "high"):
                pairs[f"{name}_{side}"] = getattr(self, name)[idx]
        return pa.record_batch(pairs)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = None
    for batch in batches:
        moments = moments or _PairMoments(batch.num_columns)
        values = np.array(
            [c.to_numpy(zero_copy_only=False) for c in batch.columns], dtype=float
        )
        is_finite = np.isfinite(values)
        # Group columns by missingness pattern to share a row mask; most have no missing values.
        columns_by_mask: dict[bytes, list[int]] = {}
        for index, mask in enumerate(is_finite):
            columns_by_mask.setdefault(mask.tobytes(), []).append(index)
        for cols_a, cols_b in combinations_with_replacement(
            columns_by_mask.values(), 2
        ):
            valid = is_finite[cols_a[0]] & is_finite[cols_b[0]]
            if valid.any():
                moments.add(
                    cols_a,
                    cols_b,
                    *(values[cols].compress(valid, 1) for cols in (cols_a, cols_b)),
                )
    if moments:
        yield moments.as_batch()


def variance_inflation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the variance inflation factor of each column and the intercept, on complete rows.

    Every regression is derived from one aggregation of means and covariances. ``vif`` is null
    where the fit is perfect or undefined.
    """
    values = F.array(*(finite_or_null(name) for name in columns))
    cleaned = df.select(values.alias("values")).select(
        *(F.get("values", i).alias(name) for i, name in enumerate(columns))
    )
    n, varies, means, covariance = (
        cleaned.dropna()
        .agg(
            F.count("*"),
            F.array(*(F.min(name) < F.max(name) for name in columns)),
            F.array(*map(F.avg, columns)),
            F.array(*(F.array(*(F.covar_pop(a, b) for b in columns)) for a in columns)),
        )
        .first()
    )
    vifs = [None] * (len(columns) + 1)
    if n:
        means, covariance = np.array(means), np.array(covariance) * np.outer(
            varies, varies
        )
        raw_moments = np.outer([*means, 1.0], [*means, 1.0]) + np.pad(
            covariance, (0, 1)
        )
        vifs = [_compute_vif(covariance, index) for index in range(len(columns))]
        vifs.append(_compute_vif(raw_moments, len(columns)))
    rows = [(name, n, vif) for name, vif in zip([*columns, "intercept"], vifs)]
    return local_table(df.sparkSession, rows, "variable string, n long, vif double")


def _compute_vif(moments: np.ndarray, target: int) -> float | None:
    """Return 1 / (1 - R^2) for the least-squares regression of one variable on all the others."""
    scale = np.sqrt(np.diag(moments))
    if not np.isfinite(moments).all() or scale[target] == 0:
        return None
    predictors = [i for i in range(len(moments)) if i != target and scale[i] > 0]
    r_xx = moments[np.ix_(predictors, predictors)] / np.outer(
        scale[predictors], scale[predictors]
    )
    r_xy = moments[predictors, target] / (scale[predictors] * scale[target])
    unexplained = (
        1 - r_xy @ np.linalg.pinv(r_xx, PERFECT_FIT_TOLERANCE, hermitian=True) @ r_xy
    )
    return float(1 / unexplained) if unexplained > PERFECT_FIT_TOLERANCE else None
