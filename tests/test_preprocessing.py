import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier

from staycast.models import summary
from staycast.models.encoding import MAX_FEATURES
from staycast.models.imputation import learn_fill_values
from staycast.models.stages import FeatureBuilder, Preprocessor
from staycast.models.store import load_encoding, save_encoding
from staycast.models.summary import fit_encoding, summarize
from staycast.operators.sizing import local_table
from staycast.sources.tables import read_train_test_splits

SCHEMA = "x double, plan string, constant int, empty double"
INPUTS = ["plan", "x", "constant", "empty"]


@pytest.fixture(scope="module")
def encoding(spark):
    rows = zip(
        [1.0, 2.0, 3.0, 4.0, None], ["b", "a", "c", None, None], [7] * 5, [math.nan] * 5
    )
    return fit_encoding(local_table(spark, rows, SCHEMA), INPUTS)


def test_fit_encoding_learns_features_fill_values_and_scaling(encoding):
    assert [f.name for f in encoding.features] == [
        "x",
        "constant",
        "plan_a",
        "plan_b",
        "plan_c",
    ]
    assert [f.fill for f in encoding.features] == [2.5, 7, 1, 0, 0]
    assert [(f.center, f.spread) for f in encoding.features[:2]] == [(2.5, 1), (7, 1)]


def test_column_expression_and_arrow_batch_encodings_match(spark, encoding):
    rows = [(4.5, "c", 9, 1.0), (math.inf, None, None, None), (None, "unseen", 7, None)]
    df = local_table(spark, rows, SCHEMA)
    expected = [[2, 2, 0, 0, 1], [0, 0, 1, 0, 0], [0, 0, 0, 0, 0]]
    assert [row[0] for row in df.select(encoding.vector()).collect()] == expected
    assert (
        encoding.matrix(df.toArrow().combine_chunks().to_batches()[0]).T.tolist()
        == expected
    )


def test_encoding_save_load_round_trip(spark, encoding, tmp_path):
    save_encoding(spark, encoding, str(tmp_path / "encoding"))
    assert load_encoding(spark, str(tmp_path / "encoding")) == encoding


@pytest.mark.parametrize("subcells", [8, summary.SUBCELLS])
def test_summarize_computes_exact_statistics_per_training_set(
    spark, monkeypatch, subcells
):
    monkeypatch.setattr(summary, "SUBCELLS", subcells)
    rng, n_rows = np.random.default_rng(0), 901
    folds = rng.integers(0, 3, n_rows)
    labels = rng.integers(0, 2, n_rows)
    columns = {
        "signed": rng.normal(folds - 1, 1) * 10.0 ** rng.integers(-30, 30, n_rows),
        "crowded": 1e6 + rng.random(n_rows),
        "tied": np.where(rng.random(n_rows) < 0.4, 0.5, rng.random(n_rows)),
        "gappy": np.where(rng.random(n_rows) < 0.3, np.nan, rng.integers(0, 9, n_rows)),
    }
    rows = zip(*(values.tolist() for values in (folds, labels, *columns.values())))
    schema = "part int, y_true int, " + ", ".join(f"{name} double" for name in columns)
    train_sets = [[0], [0, 1], [1, 2]]
    for train_folds, result in zip(
        train_sets,
        summarize(local_table(spark, rows, schema), list(columns), train_sets),
    ):
        train_mask = np.isin(folds, train_folds)
        assert result.class_rows.tolist() == np.bincount(labels[train_mask]).tolist()
        for index, feature in enumerate(result.encoding.features):
            values = columns[feature.name][train_mask]
            filled = np.nan_to_num(values, nan=np.nanmedian(values))
            scaled_positives = ((filled - filled.mean()) / filled.std())[
                labels[train_mask] == 1
            ]
            assert feature.fill == np.nanmedian(values)
            assert (feature.center, feature.spread) == pytest.approx(
                (filled.mean(), filled.std())
            )
            assert result.class_means[1, index] == pytest.approx(
                scaled_positives.mean(), abs=1e-7
            )
            assert result.class_variances[1, index] == pytest.approx(
                scaled_positives.var()
            )


def test_high_cardinality_column_can_be_imputed_but_not_encoded(spark):
    df = spark.range(MAX_FEATURES + 1).selectExpr(
        "string(id) AS note", "double(null) AS empty"
    )
    assert learn_fill_values(df, df.columns) == {"note": "0", "empty": None}
    with pytest.raises(ValueError, match="too many categories"):
        fit_encoding(df, ["note"])


def test_mllib_pipeline_with_custom_stages_save_load_round_trip(
    spark, awkward_dir, tmp_path
):
    train, test = read_train_test_splits(spark, awkward_dir).values()
    stages = [
        FeatureBuilder(),
        Preprocessor(),
        DecisionTreeClassifier(labelCol="y_true"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(train)
    pipeline_model.save(str(tmp_path / "model"))
    expected, actual = (
        sorted(
            model.transform(test.drop("churn"))
            .select("customerid", "probability")
            .collect()
        )
        for model in (pipeline_model, PipelineModel.load(str(tmp_path / "model")))
    )
    assert expected == actual
    assert len({row.probability[1] for row in actual}) > 3
