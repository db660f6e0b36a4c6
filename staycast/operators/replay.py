"""Reconcile saved predictions with a replayed scoring run by ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.customers import ID, SCORE
from staycast.functions.numbers import nan_to_null
from staycast.operators.metrics import is_scored, reaches_threshold
from staycast.operators.reshape import union_tables

UNFLAGGED, FLAGGED, UNSCORED = range(3)


def compare_predictions(
    saved: DataFrame, replayed: DataFrame, id_column: str = ID
) -> DataFrame:
    """Return a one-row summary of ID, decision and score differences between the two runs."""
    in_saved = F.col("in_saved")
    replay_count = F.col("replay_rows")
    counts = {
        "pairs": F.sum(F.when(in_saved, replay_count)),
        "only_saved": F.count_if(replay_count == 0),
        "only_replayed": F.sum(F.when(~in_saved, replay_count)),
        "repeated_ids": F.count_if(replay_count > 1),
        "different_decisions": F.sum("different_decisions"),
    }
    summary = _compare_ids(saved, replayed, id_column).agg(
        *(F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items()),
        F.max("max_difference").alias("max_probability_difference"),
    )
    mismatches = F.greatest(
        "only_saved", "only_replayed", "repeated_ids", "different_decisions"
    )
    return summary.withColumn("same_predictions", mismatches == 0)


def prediction_mismatches(
    saved: DataFrame, replayed: DataFrame, id_column: str = ID
) -> DataFrame:
    """Return the IDs that differ between the two runs, each with its most severe ``problem``."""
    replay_count = F.col("replay_rows")
    mismatch_type = (
        F.when(replay_count == 0, "only_saved")
        .when(~F.col("in_saved"), "only_replayed")
        .when(F.col("different_decisions") > 0, "decision")
        .when(F.col("max_difference") > 0, "probability")
        .when(replay_count > 1, "repeated")
    )
    return (
        _compare_ids(saved, replayed, id_column)
        .select(
            id_column, mismatch_type.alias("problem"), "replay_rows", "max_difference"
        )
        .filter(F.isnotnull("problem"))
    )


def _compare_ids(saved: DataFrame, replayed: DataFrame, id_column: str) -> DataFrame:
    """Return one comparison row per ID in either run. IDs must be unique in ``saved``.

    Uses an aggregation instead of a join, so a heavily duplicated replay ID is partially
    aggregated to counts and min/max values before the shuffle.
    """
    decision = F.when(is_scored(), reaches_threshold().cast("int")).otherwise(UNSCORED)
    columns = [id_column, nan_to_null(SCORE).alias("score"), decision.alias("decision")]
    runs = {"saved": saved.select(*columns), "replayed": replayed.select(*columns)}
    is_saved, score, decision = (
        F.col("run") == "saved",
        F.col("score"),
        F.col("decision"),
    )

    saved_score = F.max(F.when(is_saved, score))
    replay_score = F.when(~is_saved, score)
    replays_by_decision = F.array(
        *(
            F.count_if(~is_saved & (decision == code))
            for code in (UNFLAGGED, FLAGGED, UNSCORED)
        )
    )
    match_count = F.get(replays_by_decision, F.max(F.when(is_saved, decision)))
    return (
        union_tables(runs, "run")
        .groupBy(id_column)
        .agg(
            F.bool_or(is_saved).alias("in_saved"),
            F.count_if(~is_saved).alias("replay_rows"),
            (F.count_if(~is_saved) - match_count).alias("different_decisions"),
            F.greatest(
                F.abs(saved_score - F.min(replay_score)),
                F.abs(saved_score - F.max(replay_score)),
            ).alias("max_difference"),
        )
    )
