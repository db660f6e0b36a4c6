"""Save and load models and their metadata. Models are stored as plain data, never as code."""

import json
from dataclasses import asdict, dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from staycast.models.binning import Binning
from staycast.models.classifiers import Constant, GaussianClasses, Linear, TreeEnsemble
from staycast.models.encoding import (
    MAX_FEATURES,
    Encoding,
    Feature,
    indicator_feature,
    numeric_feature,
)
from staycast.models.provenance import Provenance
from staycast.models.stored_forest import SUBTREE_SCHEMA, StoredForest
from staycast.models.training import Model
from staycast.models.trees import LEAF, NODE_DTYPE
from staycast.operators.sizing import collect_bounded, local_table
from staycast.session import run_concurrently
from staycast.sources.files import (
    glob_paths,
    read_json_config,
    write_json_config,
    write_table,
)
from staycast.sources.tables import read_table, table_path

MAX_TABLE_ROWS = 100_000

_MODEL_SCHEMA = "kind string, features string, parameters string, trees array<binary>, provenance string"
_CLASSIFIERS = {
    cls.__name__: cls for cls in (Constant, GaussianClasses, Linear, TreeEnsemble)
}


@dataclass(frozen=True)
class Metadata:
    """Model metadata for scoring jobs, including the decision threshold and data split settings."""

    selected_model: str
    decision_threshold: float
    random_state: int
    test_size: float
    threshold_validation_size: float
    hyperparameters: dict

    @classmethod
    def from_document(cls, document: dict) -> "Metadata":
        values = {field.name: document[field.name] for field in fields(cls)}
        return cls(
            **{**values, "decision_threshold": float(values["decision_threshold"])}
        )


@dataclass(frozen=True)
class SavedModel:
    """A model together with its metadata."""

    model: Model
    metadata: Metadata

    @property
    def threshold(self) -> float:
        return self.metadata.decision_threshold


def save_metadata(spark: SparkSession, metadata: Metadata, path: str) -> None:
    """Write the metadata as JSON."""
    write_json_config(spark, asdict(metadata), path)


def load_metadata(spark: SparkSession, path: str) -> Metadata:
    """Read JSON metadata."""
    return Metadata.from_document(read_json_config(spark, path))


def save_encoding(spark: SparkSession, encoding: Encoding, path: str) -> None:
    """Write a fitted encoding as a standalone table with one row per feature."""
    write_table(encoding.describe(spark), path)


def load_encoding(
    spark: SparkSession, path: str, max_features: int = MAX_FEATURES
) -> Encoding:
    """Load an encoding written by :func:`save_encoding`, raising if it exceeds ``max_features``."""
    table = collect_bounded(spark.read.parquet(path), max_features, "features").sort_by(
        "slot"
    )
    return Encoding(
        tuple(
            (
                numeric_feature(
                    row["input_name"], row["fill_number"], row["center"], row["spread"]
                )
                if row["category"] is None
                else indicator_feature(
                    row["input_name"], row["category"], row["is_mode"]
                )
            )
            for row in table.to_pylist()
        )
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write the model's encoding, classifier and provenance, overwriting any existing model."""
    classifier = model.classifier
    if isinstance(classifier, StoredForest):
        write_table(classifier.pieces, f"{path}/pieces")
        borders = np.split(
            classifier.binning.borders, classifier.binning.first_border[1:]
        )
        parameters, trees = {"borders": borders, "trees": classifier.trees}, None
    else:
        parameters = {
            field.name: getattr(classifier, field.name) for field in fields(classifier)
        }
        trees = parameters.pop("trees", None)
    record = (
        type(classifier).__name__,
        json.dumps([feature._asdict() for feature in model.encoding.features]),
        json.dumps(parameters, default=np.ndarray.tolist),
        None if trees is None else [tree.tobytes() for tree in trees],
        json.dumps(asdict(model.provenance)),
    )
    write_table(local_table(spark, [record], _MODEL_SCHEMA), f"{path}/model")


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`."""
    record = spark.read.schema(_MODEL_SCHEMA).parquet(f"{path}/model").first()
    encoding = Encoding(tuple(Feature(**spec) for spec in json.loads(record.features)))
    parameters = json.loads(record.parameters)
    provenance = Provenance(**json.loads(record.provenance or "{}"))
    trees = [np.frombuffer(tree, NODE_DTYPE) for tree in record.trees or []]
    if record.kind == StoredForest.__name__:
        binning = Binning([np.array(borders) for borders in parameters["borders"]])
        subtrees_df = spark.read.schema(SUBTREE_SCHEMA).parquet(f"{path}/pieces")
        return Model(
            encoding,
            StoredForest(binning, parameters["trees"], subtrees_df),
            provenance,
        )
    kwargs = {
        k: np.array(v) if isinstance(v, list) else v for k, v in parameters.items()
    }
    if record.trees is not None:
        kwargs["trees"] = trees
    return Model(encoding, _CLASSIFIERS[record.kind](**kwargs), provenance)


def load_saved_model(
    spark: SparkSession,
    model_path: str,
    metadata_path: str | None = None,
    name: str = "boosted",
) -> SavedModel:
    """Load a model saved by a training job, or the model ``name`` from exported model tables.

    Model tables include their own metadata, which ``metadata_path`` overrides.
    """
    metadata = load_metadata(spark, metadata_path) if metadata_path else None
    if glob_paths(spark, table_path(model_path, "model_metadata")):
        exported = read_model_tables(spark, model_path)[name]
        return SavedModel(exported.model, metadata or exported.metadata)
    if metadata is None:
        raise ValueError(
            f"{model_path} holds no model tables, so a metadata path is required"
        )
    return SavedModel(load_model(spark, model_path), metadata)


def read_model_tables(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_TABLE_ROWS
) -> dict[str, SavedModel]:
    """Load the ``boosted`` and ``linear`` models from exported model tables.

    ``model_features`` holds the shared preprocessing and the linear coefficients, ``model_trees``
    the symmetric trees, and ``model_metadata`` each model's intercept and settings. The tables are
    collected to the driver, so any table with more than ``max_rows`` rows raises an error.
    """

    def collect_table(name: str) -> pa.Table:
        return collect_bounded(
            read_table(spark, data_dir, name), max_rows, f"rows in {name}"
        )

    names = ("model_metadata", "model_features", "model_trees")
    metadata, features, trees = run_concurrently(
        spark, [partial(collect_table, name) for name in names]
    )
    features = features.sort_by("slot").to_pylist()
    encoding = Encoding(tuple(map(_exported_feature, features)))
    slot_by_name = {
        feature.name: slot for slot, feature in enumerate(encoding.features)
    }
    trees = [
        _build_symmetric_tree(row, slot_by_name)
        for row in trees.sort_by("tree_id").to_pylist()
    ]
    coefficients = np.array([row["coefficient"] for row in features])
    return {
        row["model_name"]: SavedModel(
            Model(
                encoding,
                (
                    Linear(row["intercept"], coefficients)
                    if row["model_name"] == "linear"
                    else TreeEnsemble(trees, row["intercept"])
                ),
            ),
            Metadata.from_document(json.loads(row["metadata_json"])),
        )
        for row in metadata.sort_by("model_name").to_pylist()
    }


def _exported_feature(row: dict) -> Feature:
    center = row["center"]
    spread = row["spread"]
    missing = row["when_missing"]
    category = None if row["kind"] == "numeric" else row["category"]
    fill = center + spread * missing if category is None else missing
    return Feature(
        row["feature"], row["input_name"], category, center, spread, missing, fill
    )


def _build_symmetric_tree(row: dict, slot_by_name: dict[str, int]) -> np.ndarray:
    """Expand a symmetric tree (one split condition per level) into a level-order node array."""
    num_splits = len(row["leaf_values"]) - 1
    tree = np.zeros(2 * num_splits + 1, NODE_DTYPE)
    weights = np.array(row["leaf_weights"])
    for level, (feature, border) in enumerate(
        zip(row["level_features"], row["level_borders"])
    ):
        nodes = tree[2**level - 1 :][: 2**level]
        nodes["slot"], nodes["border"] = slot_by_name[feature], border
        nodes["cover"] = weights.reshape(2**level, -1).sum(axis=1)
    tree["left"][:num_splits] = 2 * np.arange(num_splits) + 1
    leaves = tree[num_splits:]
    leaves["slot"], leaves["value"], leaves["cover"] = LEAF, row["leaf_values"], weights
    return tree
