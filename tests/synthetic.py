"""Synthetic labelled data with a known signal, missing values and ~1/3 duplicate feature rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staycast.models.scoring import score
from staycast.models.training import Model

INPUTS = ["amount", "months", "noise", "plan", "constant"]


def synthetic_batch(size: int, seed: int) -> pa.RecordBatch:
    rng = np.random.default_rng(seed)
    amount = rng.normal(size=size)
    months = rng.integers(0, 12, size)
    noise = rng.random(size)
    plan = rng.choice(["basic", "plus", "max"], size)
    is_duplicate = rng.random(size) < 1 / 3
    (
        amount[is_duplicate],
        months[is_duplicate],
        noise[is_duplicate],
        plan[is_duplicate],
    ) = (0.25, 1, 0.5, "plus")
    log_odds = 1.5 * amount - 0.3 * months + 2 * (plan == "basic") - 0.5
    return pa.record_batch(
        {
            "customerid": [f"C{seed}-{i:05d}" for i in range(size)],
            "amount": np.where(rng.random(size) < 0.03, np.nan, amount),
            "months": pa.array(months, mask=rng.random(size) < 0.03),
            "noise": noise,
            "plan": pa.array(plan, mask=rng.random(size) < 0.03),
            "constant": np.ones(size),
            "y_true": (rng.logistic(size=size) < log_odds).astype(np.int32),
            "part": rng.integers(0, 2, size, np.int32),
        }
    )


def to_dataframe(
    spark: SparkSession, batch: pa.RecordBatch, n_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(pa.table(batch)).repartition(n_partitions)


def predict_probabilities(df: DataFrame, model: Model) -> np.ndarray:
    """Return churn probabilities sorted by customer ID, which matches the batch's row order."""
    scores = score(df, model, ["customerid"]).toArrow().sort_by("customerid")
    return scores["churn_probability"].to_numpy()


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(differences).mean() + 1) / 2)


def reference_decision_path(tree: np.ndarray, row: np.ndarray) -> list[int]:
    """Return the root-to-leaf node indices for one encoded row using a naive tree traversal."""
    path = [0]
    while (node := tree[path[-1]])["slot"] >= 0:
        path.append(int(node["left"] + (row[node["slot"]] > node["border"])))
    return path
