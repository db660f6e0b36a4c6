"""Exploratory analysis queries: churn rates, distributions, association tests and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.customers import (
    ID,
    LABEL,
    NUMERIC_PREDICTORS,
    MODEL_INPUTS,
    SEGMENT_VARIABLES,
    TARGET,
    TENURE_EDGES,
    TENURE_GROUPS,
    build_labelled_features,
    with_label,
    parse_total_charges,
)
from staycast.operators import association, correlation, distributions, rates
from staycast.operators.reshape import split_columns_by_role
from staycast.operators.sizing import spread
from staycast.plans import explore
from staycast.session import checkpoint, make_scratch_path
from staycast.sources.tables import read_table


def segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per customer segment and flag rates at or above the average."""
    return rates.segment_rates(
        with_label(_read_subscribers(spark, data_dir)), SEGMENT_VARIABLES
    )


def churn_by_tenure_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each of the five tenure bands."""
    labelled_df = with_label(_read_subscribers(spark, data_dir))
    band_rates = rates.rate_by_band(labelled_df, "tenure", TENURE_EDGES, TENURE_GROUPS)
    return band_rates.withColumnRenamed("band", "tenure_group")


def tenure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per month of tenure and fit a linear trend to those rates."""
    return explore.tenure_trend(_read_subscribers(spark, data_dir))


def churn_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate categorical predictors against churn: counts, proportions, expected counts."""
    return explore.churn_crosstab(
        explore.churn_cell_counts(_read_subscribers(spark, data_dir))
    )


def churn_crosstab_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the crosstabs to retained and churned columns per category, excluding unknown labels."""
    column_by_label = {"No": "stayers", "Yes": "churners"}
    labelled_df = _read_subscribers(spark, data_dir).filter(
        F.col(TARGET).isin(*column_by_label)
    )
    return association.wide_crosstab(
        explore.churn_cell_counts(labelled_df), column_by_label
    )


def mosaic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mosaic plot tiles for six predictors against churn."""
    return explore.plan_mosaics(_read_subscribers(spark, data_dir))


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each categorical predictor and churn."""
    return association.chi_square_tests(
        explore.churn_cell_counts(_read_subscribers(spark, data_dir))
    )


def significant_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical predictors associated with churn at the 5% significance level."""
    return association.significant_variables(
        explore.churn_cell_counts(_read_subscribers(spark, data_dir))
    )


def pairwise_category_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn rates between each pair of categories for predictors associated with churn."""
    cell_counts = checkpoint(
        explore.churn_cell_counts(_read_subscribers(spark, data_dir))
    )
    return association.pairwise_tests(cell_counts)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of tenure, monthly charges and total charges with 30 equal-width bins."""
    return explore.measure_histograms(_read_subscribers(spark, data_dir))


def histograms_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of tenure, monthly charges and total charges per churn class."""
    return explore.measure_histograms_by_churn(_read_subscribers(spark, data_dir))


def charge_density_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of monthly charges per churn class for a violin plot."""
    return explore.charge_density(_read_subscribers(spark, data_dir))


def box_stats_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and whiskers of tenure and both charge columns per churn class."""
    parsed_df = parse_total_charges(_read_subscribers(spark, data_dir))
    return distributions.box_stats(parsed_df, NUMERIC_PREDICTORS, [TARGET])


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors for tenure and charges, with and without total charges."""
    return explore.charge_collinearity(_read_subscribers(spark, data_dir))


def binary_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the five yes/no columns, including churn."""
    return explore.binary_correlations(_read_subscribers(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the numeric model inputs and the label, one row per pair."""
    features = build_labelled_features(spread(_read_subscribers(spark, data_dir), ID))
    numeric_inputs, _ = split_columns_by_role(features, MODEL_INPUTS)
    matrix = correlation.correlation_matrix(features, [*numeric_inputs, LABEL])
    return matrix.filter(F.col("column_a") < F.col("column_b"))


def explore_and_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main exploration reports and return encoded records for established customers."""
    output_dir = make_scratch_path(spark, "exploration")
    return explore.explore_and_encode(_read_subscribers(spark, data_dir), output_dir)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overview reports for all customers and return their summary statistics."""
    output_dir = make_scratch_path(spark, "overview")
    return explore.exploration_report(_read_subscribers(spark, data_dir), output_dir)


def _read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")
