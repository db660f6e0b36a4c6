"""Feature engineering and preprocessing stages for ``pyspark.ml`` pipelines.

These let any MLlib classifier train on the same features as the built-in model families::

    Pipeline(stages=[FeatureBuilder(), Preprocessor(), GBTClassifier(labelCol="y_true")])
"""

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from staycast.customers import MODEL_INPUTS, TARGET, build_features, with_label
from staycast.models.encoding import Encoding, Feature
from staycast.models.summary import fit_encoding


class FeatureBuilder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds derived features to raw customer rows, plus the label if the target column exists."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = build_features(dataset)
        return with_label(features_df) if TARGET in dataset.columns else features_df


class PreprocessorModel(
    Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the imputed, standardised and one-hot encoded inputs as a vector column."""

    features = Param(Params._dummy(), "features", "the fitted features, as JSON")

    @property
    def encoding(self) -> Encoding:
        feature_specs = json.loads(self.getOrDefault(self.features))
        return Encoding(tuple(Feature(*spec) for spec in feature_specs))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), array_to_vector(self.encoding.vector())
        )


class Preprocessor(
    Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Learns exact medians, modes, population scaling and sorted vocabularies."""

    def __init__(
        self, inputCols: Sequence[str] = MODEL_INPUTS, outputCol: str = "features"
    ):
        super().__init__()
        self._set(inputCols=list(inputCols), outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        features_json = json.dumps(fit_encoding(dataset, self.getInputCols()).features)
        return PreprocessorModel()._set(
            features=features_json, outputCol=self.getOutputCol()
        )
