"""Track which customers were used to fit a model's preprocessing and decision threshold."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.customers import ID
from staycast.operators.reshape import union_tables


@dataclass(frozen=True)
class Provenance:
    """Data usage and leakage flags for a training run. Unrecorded fields are None."""

    test_rows: int | None = None
    preprocessing_rows: int | None = None
    threshold_rows: int | None = None
    threshold_split: str | None = None
    preprocessing_saw_test: bool | None = None
    threshold_selected_on_test: bool | None = None


def compute_provenance(
    test_df: DataFrame, preprocessing_df: DataFrame, threshold_df: DataFrame
) -> Provenance:
    """Compute provenance from the ids and ``split`` of the rows actually used in each stage."""
    stage_dfs = {
        "test": test_df,
        "preprocessing": preprocessing_df,
        "threshold": threshold_df,
    }
    usage_df = union_tables(
        {stage: df.select(ID, "split") for stage, df in stage_dfs.items()}, "use"
    )
    customer_usage_df = usage_df.groupBy(ID).agg(
        *(F.count_if(F.col("use") == stage).alias(stage) for stage in stage_dfs),
        F.max(F.when(F.col("use") == "threshold", F.col("split"))).alias("split"),
    )
    summary_df = customer_usage_df.agg(
        *(F.sum(stage) for stage in stage_dfs),
        F.array_join(F.array_sort(F.collect_set("split")), "+"),
        *(
            F.bool_or(F.least("test", stage) > 0)
            for stage in ("preprocessing", "threshold")
        ),
    )
    return Provenance(*summary_df.first())
