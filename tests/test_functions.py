import math
import random

import pytest
from pyspark.sql import functions as F

from staycast.customers import (
    CUSTOMER_COLUMNS,
    CUSTOMER_SCHEMA,
    build_features,
    tenure_group,
)
from staycast.functions import flags, labels, numbers, statistics
from staycast.operators.sizing import local_table


def evaluate_column(spark, column, values, dtype):
    """Evaluate a column expression for each input value of ``x``."""
    return [
        row[0]
        for row in local_table(spark, zip(values), f"x {dtype}")
        .select(column)
        .collect()
    ]


def test_parse_number_is_stricter_than_cast(spark):
    valid = {
        " 1.5 ": 1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-2E3\n": -2000.0,
        "-Infinity": -math.inf,
    }
    invalid = [
        None,
        "",
        " ",
        "1d",
        "NaN",
        "1,204.50",
        "$88.10",
        "４２０",
        "0x1F",
        "1e",
        "9" * 5000 + "x",
    ]
    parsed = evaluate_column(
        spark, numbers.parse_number("x"), [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_number_matches_python_float_on_random_text(spark):
    rng = random.Random(5)
    tokens = ["1", "07", ".", "-", "+", "e", "E", " ", "inf", "INITY", "d", ","]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(5000)]

    def try_float(text):
        try:
            return float(text)
        except ValueError:
            return None

    assert evaluate_column(spark, numbers.parse_number("x"), texts, "string") == [
        *map(try_float, texts)
    ]


def test_parse_integer_accepts_only_int32(spark):
    texts = [" 7 ", "-2147483648", "2147483648", "7.0", "seven"]
    assert evaluate_column(spark, numbers.parse_integer("x"), texts, "string") == [
        7,
        -(2**31),
        None,
        None,
        None,
    ]


def test_safe_ratio_returns_zero_on_invalid_divisor_or_overflow(spark):
    divisors = [2.0, 0.0, None, math.nan, 1e-320]
    assert evaluate_column(
        spark, numbers.safe_ratio(F.lit(1.0), "x"), divisors, "double"
    ) == [0.5, 0, 0, 0, 0]


def test_flags_treat_null_as_not_equal(spark):
    values = ["No", "no", None]
    assert evaluate_column(spark, flags.equals_flag("x", "No"), values, "string") == [
        1,
        0,
        0,
    ]
    assert evaluate_column(
        spark, flags.not_equals_flag("x", "No"), values, "string"
    ) == [0, 1, 1]


def test_tenure_groups_include_upper_bound(spark):
    tenure_df = local_table(spark, zip([-1, 0, 6, 7, 12, 48, 49, None]), "tenure int")
    groups = [row[0] for row in tenure_df.select(tenure_group()).collect()]
    assert groups == [None, "0-6", "0-6", "7-12", "7-12", "25-48", "49+", None]


def test_recode_keeps_unmapped_values_and_decode_returns_null(spark):
    values = ["a", "b", None]
    assert evaluate_column(spark, labels.recode("x", {"a": "A"}), values, "string") == [
        "A",
        "b",
        None,
    ]
    assert evaluate_column(spark, labels.decode("x", {"a": "A"}), values, "string") == [
        "A",
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("format_figure", "figure", "text"),
    [
        (labels.format_count, 1234567.0, "1.234.567"),
        (labels.format_fixed, 1234.0625, "1234.062"),
        (labels.format_percent, 0.25949, "25.9%"),
    ],
)
def test_display_formats(spark, format_figure, figure, text):
    assert evaluate_column(spark, format_figure("x"), [figure, None], "double") == [
        text,
        None,
    ]


def test_effect_direction_treats_zero_as_increase(spark):
    effects = evaluate_column(
        spark, labels.effect_direction("x"), [0.0, -1e-9, None], "double"
    )
    assert effects == ["increases", "reduces", None]


def test_chi_square_tail_matches_closed_forms(spark):
    values = [0.0, 0.3, 6.75, 80.0, 1200.0]
    p_dof1, p_dof2 = (
        evaluate_column(
            spark, statistics.chi_square_tail("x", F.lit(dof)), values, "double"
        )
        for dof in (1, 2)
    )
    assert p_dof1 == pytest.approx(
        [math.erfc(math.sqrt(x / 2)) for x in values], rel=1e-10, abs=0
    )
    assert p_dof2 == pytest.approx([math.exp(-x / 2) for x in values], rel=1e-10, abs=0)
    assert evaluate_column(
        spark, statistics.chi_square_tail("x", F.lit(1)), [1400.0, None], "double"
    ) == [0, None]


def test_build_features_handles_new_customer_with_missing_values(spark):
    customer = dict.fromkeys(CUSTOMER_COLUMNS) | {
        "tenure": 0,
        "totalcharges": " ",
        "monthlycharges": 50.0,
    }
    row = build_features(
        local_table(spark, [customer.values()], CUSTOMER_SCHEMA)
    ).first()
    assert (row.totalcharges, row.totalcharges_was_missing) == (0, 1)
    assert (row.avg_charge_per_tenure, row.charges_gap) == (0, 50)
    assert (
        row.has_fiber_optic,
        row.has_internet_service,
        row.total_services_count,
    ) == (0, 1, 1)
