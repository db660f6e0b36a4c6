"""Model audit queries for data leakage, provenance, drift and reproducibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.customers import ID, LABEL, PROFILE_COLUMNS, build_features, with_label
from staycast.models.store import read_model_tables
from staycast.operators import leakage, replay
from staycast.operators.reshape import union_tables
from staycast.plans.audit import PROVENANCE_FLAGS, audit_model, audit_provenance
from staycast.plans.monitor import monitor_model
from staycast.plans.train import train_model
from staycast.session import make_scratch_path
from staycast.sources.tables import read_train_test_splits, read_table, table_path


def profile_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic fingerprint of each train and test customer's model inputs."""
    return _read_with_fingerprints(spark, data_dir).select("split", ID, "fingerprint")


def profile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by identical inputs and return each group's size, splits and labels."""
    return leakage.profile_groups(_read_with_fingerprints(spark, data_dir))


def cross_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose exact inputs occur in both the train and test splits."""
    return leakage.cross_split_rows(_read_with_fingerprints(spark, data_dir))


def shared_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles present in both splits and how many have conflicting labels."""
    return leakage.shared_profile_summary(_read_with_fingerprints(spark, data_dir))


def shared_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs present in both the train and test splits."""
    return leakage.shared_ids(
        union_tables(read_train_test_splits(spark, data_dir), "split")
    )


def labels_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's train and test labels, with null if absent from a split."""
    train_df, test_df = (
        with_label(df).select(ID, F.col(LABEL).alias(f"{split}_label"))
        for split, df in read_train_test_splits(spark, data_dir).items()
    )
    return train_df.join(test_df, ID, "full")


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the saved boosted model for ID and profile overlap, target leakage and overfitting."""
    saved_model = read_model_tables(spark, data_dir)["boosted"]
    report = audit_model(
        _read_train_and_test(spark, data_dir),
        saved_model,
        make_scratch_path(spark, "audit"),
    )
    gap_columns = ["train_minus_test_f2", "train_minus_test_roc_auc"]
    return report.select(
        *report.drop(
            "train_metrics", "test_metrics", *gap_columns, *PROVENANCE_FLAGS
        ).columns,
        *(
            F.col(f"{split}_metrics.{metric}").alias(f"{split}_{metric}")
            for metric in ("f2", "roc_auc")
            for split in ("train", "test")
        ),
        *gap_columns,
    )


def audit_model_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a newly trained model and each exported model for test set contamination."""
    output_dir = make_scratch_path(spark, "provenance")
    train_model(
        spark,
        table_path(data_dir, "subscribers"),
        f"{output_dir}/model",
        f"{output_dir}/metadata",
    )
    exported_models = {
        name: saved_model.model
        for name, saved_model in read_model_tables(spark, data_dir).items()
    }
    audits = {
        name: audit_provenance(spark, model, f"{output_dir}/audit-{index}")
        for index, (name, model) in enumerate(
            {**exported_models, "trained": f"{output_dir}/model"}.items()
        )
    }
    return union_tables(audits, "model_name")


def monitor_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved boosted model's monthly metrics and input drift on the subscriber feed."""
    saved_model = read_model_tables(spark, data_dir)["boosted"]
    tables = (
        read_table(spark, data_dir, name) for name in ("subscribers", "subscriber_feed")
    )
    return monitor_model(saved_model, *tables, make_scratch_path(spark, "monitoring"))


def compare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the replayed scoring run reproduces the saved run."""
    return replay.compare_predictions(*_read_scoring_runs(spark, data_dir))


def prediction_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose saved and replayed predictions differ, with the mismatch type."""
    return replay.prediction_mismatches(*_read_scoring_runs(spark, data_dir))


def _read_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = union_tables(read_train_test_splits(spark, data_dir), "split")
    return with_label(build_features(customers))


def _read_with_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return leakage.with_fingerprint(
        _read_train_and_test(spark, data_dir), PROFILE_COLUMNS
    )


def _read_scoring_runs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("saved_scores", "replayed_scores")
    ]
