import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from staycast.operators import (
    association,
    correlation,
    distributions,
    indicators,
    rates,
)
from staycast.operators.sizing import local_table
from staycast.plans.explore import ONE_HOT_COLUMNS
from staycast.queries import preparation, profiling
from staycast.queries.common_sql import with_total
from tests.support import run_sql


def numbers(spark, **columns):
    rows = zip(
        *(
            [None if v is None else float(v) for v in values]
            for values in columns.values()
        )
    )
    return local_table(spark, rows, ", ".join(f"{name} double" for name in columns))


def test_describe_numeric_interpolates_quartiles_and_keeps_empty_columns(spark):
    df = numbers(
        spark,
        x=[1, 2, 3, 4, math.inf],
        one=[7, None, None, None, None],
        none=[math.nan] * 5,
    )
    stats = {
        row.variable: row
        for row in distributions.describe_numeric(df, df.columns).collect()
    }
    assert stats["x"][1:] == pytest.approx(
        (4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4)
    )
    assert stats["one"][1:] == (1, 7, None, 7, 7, 7, 7, 7)
    assert stats["none"][1:] == (0, *[None] * 7)


@pytest.mark.parametrize(
    "values",
    [[0, 1, 2, 9, 10], [3, 3], np.linspace(0.1, 0.8, 36)],
    ids=[
        "gaps",
        "constant",
        "on edges",
    ],
)
def test_histograms_match_numpy(spark, values):
    rows = (
        distributions.histograms(numbers(spark, x=values), ["x"], bins=5)
        .orderBy("bin")
        .collect()
    )
    counts, edges = np.histogram(values, 5)
    assert [row.n for row in rows] == counts.tolist()
    assert [row.lower_edge for row in rows] + [rows[-1].upper_edge] == edges.tolist()


def test_density_integrates_to_one_and_skips_constant_groups(spark):
    df = numbers(spark, x=[*range(50), 5, 5], g=[0] * 50 + [1, 1])
    curve = distributions.kernel_density(df, "x", ["g"]).orderBy("point").toPandas()
    assert set(curve["g"]) == {0}
    assert np.trapezoid(curve["density"], curve["position"]) == pytest.approx(
        1, abs=0.01
    )


def test_chi_square_applies_yates_correction_and_skips_constant_columns(spark):
    counts = {
        ("a", "No"): 10,
        ("a", "Yes"): 20,
        ("b", "No"): 30,
        ("b", "Yes"): 15,
        (None, "No"): 3,
    }
    rows = [(*cell, "same") for cell, count in counts.items() for _ in range(count)]
    df = local_table(spark, rows, "plan string, churn string, constant string")
    contingency_df = association.cell_counts(df, ["plan", "constant"], "churn")
    (chi_square,) = association.chi_square_tests(contingency_df).collect()
    assert (chi_square.n, chi_square.statistic, chi_square.p_value) == pytest.approx(
        (75, 6.752232, 0.009363), abs=1e-6
    )
    (pairwise,) = association.pairwise_tests(contingency_df).collect()
    assert (pairwise.p_value, pairwise.difference) == pytest.approx(
        (chi_square.p_value, 1 / 3)
    )


def test_variance_inflation(spark):
    a = np.arange(1, 7)
    b = np.array([2, 1, 4, 3, 7, 5])
    df = numbers(
        spark, a=a, b=b, product=a * b, twice=2 * a, constant=[0.1] * 6, none=[None] * 6
    )

    def compute_vifs(*columns):
        return [
            row.vif for row in correlation.variance_inflation(df, columns).collect()
        ]

    assert compute_vifs("a", "b", "product") == pytest.approx(
        [9.808455, 17.657380, 39.466717, 30.812026]
    )
    assert [vif is None for vif in compute_vifs("a", "twice", "b")] == [
        True,
        True,
        False,
        False,
    ]
    assert compute_vifs("a", "constant") == [pytest.approx(1), None, None]
    assert compute_vifs("a", "none") == [None, None, None]


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(400, 3)).cumsum(axis=1), columns=["a", "b", "far"]
    )
    pdf = pdf.assign(far=pdf["far"] + 1e6, constant=0.1).mask(
        rng.random((400, 4)) < 0.2
    )
    pdf["empty"] = math.nan
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = numbers(session, **pdf).repartition(3)
    rows = correlation.correlation_matrix(df, df.columns).collect()
    assert len(rows) == 25
    for row in rows:
        pair = pdf[[row.column_a, row.column_b]].dropna().to_numpy()
        undefined = {"constant", "empty"} & {row.column_a, row.column_b}
        assert row.n == len(pair)
        assert row.r == (
            None if undefined else pytest.approx(np.corrcoef(pair.T)[0, 1], abs=1e-9)
        )


def test_rate_trend_handles_single_point_and_constant_rate(spark):
    def fit_trend(rows):
        return rates.rate_trend(
            local_table(spark, rows, "key int, y_true int"), "key"
        ).first()[3:]

    assert fit_trend([(1, 0), (1, 1)]) == (None,) * 5
    assert fit_trend([(1, 1), (2, 1)]) == (1, 0, 1, None, None)


def test_approximate_quartiles_are_within_rank_error_bound(spark, medium_dir):
    feed = run_sql(f"FROM {with_total('subscriber_feed')}", medium_dir).to_pandas()
    rows = profiling.approx_quartiles(spark, medium_dir).collect()
    assert len(rows) == 9
    for row in rows:
        values = feed[row.variable][np.isfinite(feed[row.variable])]
        assert row.n == len(values)
        assert (values < row.estimate).sum() <= (row.quartile / 4 + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (row.quartile / 4 - 0.001) * row.n - 1


def test_approximate_distinct_counts_are_within_error_bound(spark, awkward_dir):
    feed = pd.read_parquet(f"{awkward_dir}/subscriber_feed.parquet")
    rows = profiling.approx_distinct_counts(spark, awkward_dir).collect()
    assert {row.column_name: row.present for row in rows} == feed.count().to_dict()
    for row in rows:
        assert row.distinct_estimate == pytest.approx(
            feed[row.column_name].nunique(), rel=0.05, abs=1
        )


def test_one_hot_encoding_matches_pandas(spark, awkward_dir):
    source = pd.read_parquet(f"{awkward_dir}/subscribers.parquet").sort_values(
        "customerid"
    )
    expected = pd.get_dummies(
        source[list(ONE_HOT_COLUMNS)], dummy_na=True, drop_first=True
    )
    expected = expected.loc[:, expected.any()]
    table = (
        preparation.one_hot_table(spark, awkward_dir).toArrow().sort_by("customerid")
    )
    encoded = table.to_pandas().iloc[:, -expected.shape[1] :]
    assert table.num_columns == 21 - len(ONE_HOT_COLUMNS) + expected.shape[1]
    assert [name.split("#")[0] for name in encoded] == list(expected)
    assert (encoded.to_numpy() == expected.to_numpy()).all()


def test_one_hot_encoding_raises_on_unseen_category(spark):
    df = local_table(spark, zip("abc"), "plan string")
    with pytest.raises(PySparkException, match="unseen category in plan: c"):
        indicators.one_hot_drop_first(df, {"plan": ["a", "b"]}).collect()
