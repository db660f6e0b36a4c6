"""Exploratory data analysis of a customer table: individual reports and two jobs that run them."""

from collections.abc import Callable, Mapping
from functools import partial
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.customers import (
    CATEGORICAL_PREDICTORS,
    CUSTOMER_TYPES,
    ID,
    NUMERIC_PREDICTORS,
    TARGET,
    YES_NO_COLUMNS,
    quality_checks,
    with_label,
    parse_total_charges,
)
from staycast.functions.labels import encode_yes_no, recode
from staycast.operators import (
    association,
    correlation,
    distributions,
    indicators,
    profile,
    rates,
)
from staycast.operators.indicators import MAX_INDICATORS
from staycast.operators.reshape import nans_as_nulls, union_tables
from staycast.session import checkpoint, run_concurrently
from staycast.sources.files import write_table

DEMOGRAPHICS = ("gender", "seniorcitizen", "partner", "dependents")
PLAN_VARIABLES = (
    "contract",
    "internetservice",
    "paymentmethod",
    "paperlessbilling",
    "seniorcitizen",
    "techsupport",
)
ONE_HOT_COLUMNS = tuple(
    name
    for name in CATEGORICAL_PREDICTORS
    if CUSTOMER_TYPES[name] == "string" and name not in YES_NO_COLUMNS
)

# Abbreviated category names that fit on mosaic plot tiles.
SHORT_NAMES = {
    "paymentmethod": {
        "Electronic check": "E-check",
        "Mailed check": "Mail check",
        "Bank transfer (automatic)": "Bank transfer",
        "Credit card (automatic)": "Credit card",
    },
    "internetservice": {"Fiber optic": "Fiber", "No": "No internet"},
    "techsupport": {"No internet service": "No internet"},
}


def numeric_summary(customers: DataFrame) -> DataFrame:
    """Compute moments and exact quartiles of the four numeric columns."""
    return distributions.describe_numeric(
        parse_total_charges(customers), ["seniorcitizen", *NUMERIC_PREDICTORS]
    )


def churn_cell_counts(customers: DataFrame) -> DataFrame:
    """Return contingency counts of each categorical predictor by churn, for association tests."""
    return association.cell_counts(customers, CATEGORICAL_PREDICTORS, TARGET)


def churn_crosstab(cell_counts: DataFrame) -> DataFrame:
    """Build complete crosstabs from the output of :func:`churn_cell_counts`."""
    return association.crosstab(cell_counts).withColumnRenamed("outcome", TARGET)


def plan_mosaics(customers: DataFrame) -> DataFrame:
    """Compute mosaic plot tiles of the plan variables by churn, using short category names."""
    recoded = customers.withColumns(
        {c: recode(c, mapping) for c, mapping in SHORT_NAMES.items()}
    )
    cell_counts = association.cell_counts(recoded, PLAN_VARIABLES, TARGET)
    return association.mosaic_shares(cell_counts).withColumnRenamed("outcome", TARGET)


def measure_histograms(customers: DataFrame) -> DataFrame:
    """Compute histograms of tenure, monthly charges and total charges."""
    return distributions.histograms(parse_total_charges(customers), NUMERIC_PREDICTORS)


def measure_histograms_by_churn(customers: DataFrame) -> DataFrame:
    """Compute tenure and charge histograms per known churn class, with per-class bin edges."""
    labelled = customers.filter(F.col(TARGET).isin("Yes", "No"))
    return distributions.histograms(
        parse_total_charges(labelled), NUMERIC_PREDICTORS, [TARGET]
    )


def charge_density(customers: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of monthly charges per churn value."""
    density = distributions.kernel_density(customers, "monthlycharges", [TARGET])
    return density.withColumnRenamed("position", "charge")


def charge_collinearity(customers: DataFrame) -> DataFrame:
    """Compute variance inflation factors of tenure and charges, with and without total charges."""
    variable_sets = {
        "with_total": NUMERIC_PREDICTORS,
        "without_total": ("tenure", "monthlycharges"),
    }
    parsed = parse_total_charges(customers)
    steps = [
        partial(correlation.variance_inflation, parsed, cols)
        for cols in variable_sets.values()
    ]
    results = run_concurrently(customers.sparkSession, steps)
    return union_tables(dict(zip(variable_sets, results)), "variable_set")


def tenure_trend(customers: DataFrame) -> DataFrame:
    """Return the churn rate per month of tenure, along with the fitted linear trend."""
    return rates.rate_trend(with_label(customers), "tenure")


def with_binary_columns(customers: DataFrame) -> DataFrame:
    """Encode the yes/no columns as 1, 0 or null."""
    return customers.withColumns({name: encode_yes_no(name) for name in YES_NO_COLUMNS})


def binary_correlations(customers: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the yes/no columns."""
    return correlation.binary_correlation_matrix(
        with_binary_columns(customers), YES_NO_COLUMNS
    )


def encoded_table(
    customers: DataFrame, max_indicators: int = MAX_INDICATORS
) -> DataFrame:
    """Encode all predictors and the target numerically, dummy coding multi-category strings."""
    encoded = with_binary_columns(parse_total_charges(nans_as_nulls(customers)))
    vocabulary = indicators.fit_vocabulary(customers, ONE_HOT_COLUMNS, max_indicators)
    return indicators.one_hot_drop_first(encoded, vocabulary, check=False)


def explore_and_encode(
    customers: DataFrame, output_dir: str, max_indicators: int = MAX_INDICATORS
) -> DataFrame:
    """Profile all customers, then analyse and encode all but those with zero tenure.

    Writes one table per report to ``output_dir``, plus the all-numeric ``encoded`` table, which
    omits total charges because they approximately equal tenure times monthly charges. Returns the
    encoded rows in sparse form, with their IDs. Exceeding ``max_indicators`` categories raises an
    error, but only after all other reports have been written.
    """
    tenured = customers.filter(~F.col("tenure").eqNullSafe(0))
    cell_counts = checkpoint(churn_cell_counts(tenured))
    get_vocab = cache(
        lambda: indicators.fit_vocabulary(tenured, ONE_HOT_COLUMNS, max_indicators)
    )
    encoded = with_binary_columns(nans_as_nulls(tenured.drop("totalcharges")))
    _write_reports(
        customers,
        output_dir,
        {
            "encoded": lambda: indicators.one_hot_drop_first(
                encoded, get_vocab(), False
            ).drop(ID),
            "numeric_summary": lambda: numeric_summary(customers),
            "pairwise_tests": lambda: association.pairwise_tests(cell_counts),
            "chi_square_tests": lambda: association.chi_square_tests(cell_counts),
            "crosstabs": lambda: churn_crosstab(cell_counts),
            "mosaic_shares": lambda: plan_mosaics(tenured),
            "histograms_by_churn": lambda: measure_histograms_by_churn(tenured),
            "charge_density": lambda: charge_density(tenured),
            "variance_inflation": lambda: charge_collinearity(tenured),
            "tenure_trend": lambda: tenure_trend(tenured),
            "binary_correlations": lambda: binary_correlations(tenured),
        },
    )
    sparse = encoded.withColumn("indicators", indicators.active_indicators(get_vocab()))
    return sparse.drop(*ONE_HOT_COLUMNS)


def exploration_report(customers: DataFrame, output_dir: str) -> DataFrame:
    """Profile all customers, including those with zero tenure.

    Writes one table per report to ``output_dir``, plus the all-numeric ``encoded`` table.
    Returns the headline metrics by ``section``, ``variable`` and ``item``.
    """
    reports = _write_reports(
        customers,
        output_dir,
        {
            "encoded": lambda: encoded_table(customers.drop(ID)),
            "histograms": lambda: measure_histograms(customers),
            "histograms_by_churn": lambda: measure_histograms_by_churn(customers),
            "crosstabs": lambda: churn_crosstab(churn_cell_counts(customers)),
            "binary_correlations": lambda: binary_correlations(customers),
            "tenure_trend": lambda: tenure_trend(customers),
            "value_counts": lambda: profile.value_counts(
                customers, [TARGET, *DEMOGRAPHICS]
            ),
            "quality_summary": lambda: profile.quality_summary(
                customers, quality_checks()
            ),
        },
    )
    return _headline_metrics(reports)


def _write_reports(
    customers: DataFrame,
    output_dir: str,
    reports: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Write the reports, duplicate counts and profile concurrently; return the saved tables."""
    reports = {
        **reports,
        "duplicates": lambda: profile.duplicate_counts(
            customers, {"all_columns": customers.columns}
        ),
        "profile": lambda: profile.table_profile(customers),
    }
    steps = [
        lambda name=name: write_table(reports[name](), f"{output_dir}/{name}")
        for name in reports
    ]
    return dict(zip(reports, run_concurrently(customers.sparkSession, steps)))


def _headline_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    variable = F.col("variable")
    counts = reports["value_counts"]
    churn_share = F.sum(F.when(F.col(TARGET) == "Yes", F.col("share")).otherwise(0.0))
    trend_columns = ("slope", "intercept", "r2")
    sections = {
        "share": counts.filter(variable == TARGET).select(
            variable, "category", "share_of_present"
        ),
        "count": counts.filter(variable != TARGET).select(variable, "category", "n"),
        "churn_share": (
            reports["crosstabs"]
            .filter(variable.isin(*PLAN_VARIABLES))
            .groupBy(variable, "category")
            .agg(churn_share)
        ),
        "trend": (
            reports["tenure_trend"]
            .agg(
                F.lit("tenure").alias("variable"),
                *(F.max(c).alias(c) for c in trend_columns),
            )
            .unpivot("variable", list(trend_columns), "item", "figure")
        ),
        "correlation": (
            reports["binary_correlations"]
            .filter((F.col("column_a") != TARGET) & (F.col("column_b") == TARGET))
            .select("column_a", "column_b", "r")
        ),
    }
    aligned = {
        name: df.toDF("variable", "item", "figure") for name, df in sections.items()
    }
    return union_tables(aligned, "section")
