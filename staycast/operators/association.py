"""Association between categorical columns and a target: crosstabs, mosaics and chi-square tests.

The input is aggregated to cell counts in one pass, and every operator works on those counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.statistics import chi_square_tail, apply_yates_correction
from staycast.operators.reshape import count_categories
from staycast.operators.sizing import attach, task_count

ALPHA = 0.05
CATEGORY_KEYS = ["variable", "category"]


def cell_counts(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Count rows (``n``) per variable, non-null category and ``outcome`` (the nullable target)."""
    return count_categories(
        df.withColumn("outcome", F.col(target)), columns, ["outcome"]
    )


def crosstab(cells: DataFrame) -> DataFrame:
    """Return the count, share and expected count of every category and outcome combination.

    Scales to high-cardinality variables: each window partition holds only one row per outcome.
    """
    cells = cells.filter(F.isnotnull("outcome"))
    category_totals = cells.groupBy(*CATEGORY_KEYS).agg(
        F.sum("n").alias("category_rows")
    )
    outcome_totals = (
        cells.groupBy("variable", "outcome")
        .agg(F.sum("n").cast("double").alias("outcome_rows"))
        .withColumn("rows", F.sum("outcome_rows").over(Window.partitionBy("variable")))
    )
    n = F.coalesce("n", F.lit(0))
    return (
        attach(category_totals, outcome_totals, ["variable"])
        .join(cells, [*CATEGORY_KEYS, "outcome"], "left")
        .select(
            *CATEGORY_KEYS,
            "outcome",
            n.alias("n"),
            (n / F.col("category_rows")).alias("share"),
            (F.col("category_rows") * F.col("outcome_rows") / F.col("rows")).alias(
                "expected"
            ),
        )
    )


def wide_crosstab(cells: DataFrame, outcome_columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per category, with a count column per outcome in ``outcome_columns``."""
    counts = (
        cells.groupBy(*CATEGORY_KEYS).pivot("outcome", list(outcome_columns)).sum("n")
    )
    return counts.fillna(0).withColumnsRenamed(dict(outcome_columns))


def mosaic_shares(cells: DataFrame) -> DataFrame:
    """Compute mosaic tiles: width is the category's share, height the outcome's share within it."""
    cells = cells.filter(F.isnotnull("outcome"))
    variable_totals = cells.groupBy("variable").agg(F.sum("n").alias("rows"))
    category_rows = F.sum("n").over(Window.partitionBy(*CATEGORY_KEYS))
    return cells.join(F.broadcast(variable_totals), "variable").select(
        *CATEGORY_KEYS,
        "outcome",
        "n",
        (category_rows / F.col("rows")).alias("width"),
        (F.col("n") / category_rows).alias("height"),
        (F.col("n") / F.col("rows")).alias("area"),
    )


def chi_square_tests(cells: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run Pearson's independence test for each variable whose contingency table is at least 2x2."""
    deviation = F.col("n") - F.col("expected")
    variable_stats = (
        crosstab(cells)
        .groupBy("variable")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.pow(deviation, 2) / F.col("expected")).alias("plain"),
            F.sum(
                F.pow(apply_yates_correction(deviation), 2) / F.col("expected")
            ).alias("corrected"),
            F.count("*").alias("cells"),
            F.count_distinct("outcome").alias("outcomes"),
        )
        .withColumn("dof", F.expr("(cells div outcomes - 1) * (outcomes - 1)"))
        .filter(F.col("dof") > 0)
    )
    statistic = F.when(F.col("dof") == 1, F.col("corrected")).otherwise(F.col("plain"))
    return (
        variable_stats.select("variable", "n", statistic.alias("statistic"), "dof")
        .withColumn("p_value", chi_square_tail("statistic", "dof"))
        .withColumn("significant", F.col("p_value") < alpha)
    )


def significant_variables(cells: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Return the chi-square results whose p-value is strictly below ``alpha``."""
    return chi_square_tests(cells, alpha).filter("significant").drop("significant")


def pairwise_tests(
    cells: DataFrame, pos_label: str = "Yes", alpha: float = ALPHA
) -> DataFrame:
    """Compare positive rates for every pair of categories of each significant variable.

    A pair is tested only if it has exactly two distinct outcomes. The p-values are not adjusted
    for multiple comparisons. The self-join runs on category aggregates rather than raw rows, and
    is salted with a block ID to spread a high-cardinality variable across tasks.
    """
    significant = significant_variables(cells, alpha).select("variable")
    cell = F.when(F.isnotnull("outcome"), F.struct("outcome", "n"))
    positives = F.sum(F.when(F.col("outcome") == pos_label, F.col("n")).otherwise(0))
    categories = (
        cells.groupBy(*CATEGORY_KEYS)
        .agg(
            (positives / F.sum("n")).alias("rate"),
            F.sum(cell["n"]).cast("double").alias("rows"),
            F.min(cell).alias("first"),
            F.max("outcome").alias("last"),
            F.count("outcome").alias("outcomes"),
        )
        .filter(F.col("outcomes").between(1, 2))
        .join(F.broadcast(significant), "variable")
        .select(
            "variable",
            F.struct("category", "rate", "rows", "first", "last").alias("side"),
        )
    )
    num_blocks = task_count(cells.sparkSession)
    block_id = F.pmod(F.hash("side.category"), F.lit(num_blocks))
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    left = categories.select(
        "variable", block_id.alias("block"), F.col("side").alias("a")
    )
    right = categories.select(
        "variable", all_block_ids.alias("block"), F.col("side").alias("b")
    )
    outcomes = F.array_distinct(
        F.array("a.first.outcome", "a.last", "b.first.outcome", "b.last")
    )
    return (
        left.join(right, ["variable", "block"])
        .filter((F.col("a.category") < F.col("b.category")) & (F.size(outcomes) == 2))
        .withColumn("statistic", _yates_chi_square())
        .select(
            "variable",
            F.col("a.category").alias("category_a"),
            F.col("b.category").alias("category_b"),
            chi_square_tail("statistic", F.lit(1)).alias("p_value"),
            F.col("a.rate").alias("rate_a"),
            F.col("b.rate").alias("rate_b"),
            (F.col("a.rate") - F.col("b.rate")).alias("difference"),
        )
    )


def _yates_chi_square() -> Column:
    """Compute the Yates-corrected statistic of a 2x2 table, whose four cells deviate equally."""
    outcome = F.least("a.first.outcome", "b.first.outcome")
    observed_a, observed_b = (
        F.when(
            F.col(f"{side}.first.outcome") == outcome, F.col(f"{side}.first.n")
        ).otherwise(0)
        for side in "ab"
    )
    n_a, n_b = F.col("a.rows"), F.col("b.rows")
    pooled_rate = (observed_a + observed_b) / (n_a + n_b)
    deviation = apply_yates_correction(observed_a - n_a * pooled_rate)
    return F.pow(deviation, 2) * (1 / n_a + 1 / n_b) / (pooled_rate * (1 - pooled_rate))
