"""Training data preparation: feature engineering, data splits and fitted preprocessing."""

from pyspark.sql import DataFrame, SparkSession

from staycast.customers import ID, LABEL, MODEL_INPUTS, with_label
from staycast.models.imputation import impute, learn_fill_values
from staycast.models.store import save_encoding
from staycast.models.summary import fit_encoding
from staycast.operators import splits
from staycast.operators.rates import with_balanced_weights
from staycast.plans.explore import encoded_table
from staycast.session import make_scratch_path
from staycast.sources.tables import read_features, read_for_scoring, read_table


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 35 model inputs and the label for each subscriber."""
    return read_features(spark, data_dir, "subscribers")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split subscribers 80/20 deterministically, with exact stratification by label."""
    return splits.stratified_split(_read_labels(spark, data_dir))


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 64/16/20 into fit, validation and test sets, so tuning excludes the test rows."""
    return splits.nested_split(_read_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign subscribers to five shuffled, stratified folds of equal size."""
    return splits.stratified_folds(_read_labels(spark, data_dir))


def balanced_row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-subscriber sample weights that give both classes equal total weight."""
    return with_balanced_weights(_read_labels(spark, data_dir))


def one_hot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode subscribers into a numeric table, dropping each column's first category."""
    return encoded_table(read_table(spark, data_dir, "subscribers"))


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save fill values, scaling and vocabularies; return one row per encoded feature."""
    encoding = fit_encoding(read_features(spark, data_dir, "subscribers"), MODEL_INPUTS)
    save_encoding(spark, encoding, make_scratch_path(spark, "preprocessor"))
    return encoding.describe(spark)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing holdout inputs with the training medians and modes."""
    fill_values = learn_fill_values(
        read_features(spark, data_dir, "subscribers"), MODEL_INPUTS
    )
    return impute(
        read_features(spark, data_dir, "holdout_subscribers").drop(LABEL), fill_values
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build holdout feature vectors using the encoding fitted on the training data."""
    encoding = fit_encoding(read_features(spark, data_dir, "subscribers"), MODEL_INPUTS)
    holdout_df = read_for_scoring(spark, data_dir, "holdout_subscribers")
    return holdout_df.select(ID, LABEL, encoding.vector().alias("features"))


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(read_table(spark, data_dir, "subscribers")).select(ID, LABEL)
