"""Tests for the physical plan properties that let queries scale to large tables."""

import contextlib
import io
import re

import pytest
from staycast.queries import (
    audits,
    classifiers,
    evaluation,
    exploration,
    preparation,
    profiling,
    scoring,
)
from staycast.sources.tables import read_table


def get_query_plan(query, spark, data_dir) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        query(spark, data_dir).explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        preparation.build_features,
        preparation.nested_split,
        preparation.stratified_folds,
        preparation.impute_missing,
        audits.profile_fingerprints,
        classifiers.majority_baseline,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_query_plan(query, spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        profiling.describe_numeric,
        exploration.binary_correlations,
        exploration.chi_square_tests,
        exploration.pairwise_category_tests,
        evaluation.precision_recall_curve,
        evaluation.segment_metrics,
        scoring.calibrate_scores,
        audits.cross_split_rows,
        audits.prediction_mismatches,
    ],
)
def test_queries_avoid_cross_joins_and_single_task_bottlenecks(spark, small_dir, query):
    forbidden = "SinglePartition|Cartesian|NestedLoop|collect_(list|set)|Python|Arrow"
    assert not re.search(forbidden, get_query_plan(query, spark, small_dir))


def test_running_totals_over_scores_are_partitioned_by_range(spark, small_dir):
    plan = get_query_plan(evaluation.ranking_metrics, spark, small_dir)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_range" in window for window in windows)


def test_top_risk_customers_pushes_down_limit_and_filter_and_prunes_columns(
    spark, small_dir
):
    plan = get_query_plan(scoring.top_risk_customers, spark, small_dir)
    assert re.search(r"row_number\(\), 20, Partial", plan)
    assert "IsNotNull(churn_probability)" in plan
    assert (
        "struct<customerid:string,internetservice:string,contract:string,churn:string>"
        in plan
    )
