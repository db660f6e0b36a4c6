"""Schema, data dictionary and feature engineering for the customer table."""

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.flags import (
    above_flag,
    all_flags,
    count_matches,
    equals_flag,
    missing_flag,
    not_equals_flag,
)
from staycast.functions.labels import bucketize
from staycast.functions.numbers import is_number, nan_to_null, parse_number, safe_ratio

ID = "customerid"
TARGET = "churn"
LABEL = "y_true"
SCORE = "churn_probability"
THRESHOLD = "decision_threshold"
PREDICTION = "churn_prediction"

# The 21 customer columns in file order, with their types. totalcharges arrives as a string.
CUSTOMER_TYPES = {
    "customerid": "string",
    "gender": "string",
    "seniorcitizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phoneservice": "string",
    "multiplelines": "string",
    "internetservice": "string",
    "onlinesecurity": "string",
    "onlinebackup": "string",
    "deviceprotection": "string",
    "techsupport": "string",
    "streamingtv": "string",
    "streamingmovies": "string",
    "contract": "string",
    "paperlessbilling": "string",
    "paymentmethod": "string",
    "monthlycharges": "double",
    "totalcharges": "string",
    "churn": "string",
}
CUSTOMER_COLUMNS = tuple(CUSTOMER_TYPES)
CUSTOMER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CUSTOMER_TYPES.items())

PREDICTORS = tuple(name for name in CUSTOMER_COLUMNS if name not in (ID, TARGET))
NUMERIC_PREDICTORS = ("tenure", "monthlycharges", "totalcharges")
CATEGORICAL_PREDICTORS = tuple(
    name for name in PREDICTORS if name not in NUMERIC_PREDICTORS
)
SUPPORT_SERVICES = ("onlinesecurity", "onlinebackup", "deviceprotection", "techsupport")
STREAMING_SERVICES = ("streamingtv", "streamingmovies")
PHONE_SERVICES = ("phoneservice", "multiplelines")
YES_NO_COLUMNS = ("partner", "dependents", "phoneservice", "paperlessbilling", "churn")
SEGMENT_VARIABLES = (
    "contract",
    "internetservice",
    "paymentmethod",
    "onlinesecurity",
    "techsupport",
    "paperlessbilling",
)

# Data dictionary: the allowed values for each categorical column.
ALLOWED_VALUES = {
    "gender": ("Female", "Male"),
    "seniorcitizen": (0, 1),
    **dict.fromkeys(YES_NO_COLUMNS, ("Yes", "No")),
    "multiplelines": ("Yes", "No", "No phone service"),
    "internetservice": ("DSL", "Fiber optic", "No"),
    **dict.fromkeys(
        SUPPORT_SERVICES + STREAMING_SERVICES, ("Yes", "No", "No internet service")
    ),
    "contract": ("Month-to-month", "One year", "Two year"),
    "paymentmethod": (
        "Electronic check",
        "Mailed check",
        "Bank transfer (automatic)",
        "Credit card (automatic)",
    ),
}

# Tenure buckets in months; upper bounds are inclusive.
TENURE_EDGES = (-1, 6, 12, 24, 48, math.inf)
TENURE_GROUPS = ("0-6", "7-12", "13-24", "25-48", "49+")

DERIVED_INPUTS = (
    "totalcharges_was_missing",
    "avg_charge_per_tenure",
    "charges_gap",
    "tenure_is_zero",
    "tenure_group",
    "is_month_to_month",
    "has_fiber_optic",
    "is_electronic_check",
    "paperless_billing_flag",
    "digital_payment_risk",
    "support_services_count",
    "streaming_services_count",
    "phone_or_addon_services_count",
    "has_internet_service",
    "total_services_count",
    "has_support_services",
)
MODEL_INPUTS = PREDICTORS + DERIVED_INPUTS
# These columns uniquely identify a profile, since all other model inputs are derived from them.
PROFILE_COLUMNS = (*PREDICTORS, "totalcharges_was_missing")


def with_label(customers: DataFrame, positive: str = "Yes") -> DataFrame:
    """Add ``y_true``: 1 if the customer is known to have churned, else 0."""
    return customers.withColumn(LABEL, equals_flag(TARGET, positive))


def parse_total_charges(customers: DataFrame) -> DataFrame:
    """Parse ``totalcharges`` as a double; invalid values become null."""
    return customers.withColumn("totalcharges", parse_number("totalcharges"))


def build_features(customers: DataFrame) -> DataFrame:
    """Clean the charge columns and add the derived features; other columns pass through.

    This is a plain projection, so it works on streams and never shuffles.
    """
    return parse_total_charges(customers).withColumns(_feature_columns())


def build_labelled_features(customers: DataFrame) -> DataFrame:
    """Return the customer id, the 35 model inputs and the label."""
    return with_label(build_features(customers)).selectExpr(ID, *MODEL_INPUTS, LABEL)


def tenure_group() -> Column:
    """Return the customer's tenure bucket, or null if tenure is missing or negative."""
    return bucketize("tenure", TENURE_EDGES, TENURE_GROUPS)


def quality_checks() -> dict[str, Column]:
    """Return the named data quality conditions counted on raw customer rows before training."""
    is_total_invalid = ~is_number("totalcharges")
    is_zero_tenure = F.col("tenure") == 0
    return {
        "totalcharges_missing": is_total_invalid,
        "tenure_zero": is_zero_tenure,
        "missing_at_tenure_zero": is_zero_tenure & is_total_invalid,
        "churn_positive": F.col(TARGET) == "Yes",
    }


def validation_rules() -> dict[str, Column]:
    """Map each validated column to the condition its non-null values must satisfy."""
    rules = {name: F.col(name).isin(*values) for name, values in ALLOWED_VALUES.items()}
    return {**rules, "tenure": F.col("tenure") >= 0}


@cache
def _feature_columns() -> dict[str, Column]:
    monthly_charges = nan_to_null("monthlycharges")
    total_charges = F.coalesce("totalcharges", F.lit(0.0))
    avg_charge = safe_ratio(total_charges, "tenure")
    is_electronic_check = equals_flag("paymentmethod", "Electronic check")
    is_paperless = equals_flag("paperlessbilling", "Yes")
    support_count = count_matches(SUPPORT_SERVICES)
    streaming_count = count_matches(STREAMING_SERVICES)
    service_count = support_count + streaming_count + count_matches(PHONE_SERVICES)
    has_internet = not_equals_flag("internetservice", "No")
    return {
        "monthlycharges": monthly_charges,
        "totalcharges": total_charges,
        "totalcharges_was_missing": missing_flag("totalcharges"),
        "avg_charge_per_tenure": avg_charge,
        "charges_gap": monthly_charges - avg_charge,
        "tenure_is_zero": equals_flag("tenure", 0),
        "tenure_group": tenure_group(),
        "is_month_to_month": equals_flag("contract", "Month-to-month"),
        "has_fiber_optic": equals_flag("internetservice", "Fiber optic"),
        "is_electronic_check": is_electronic_check,
        "paperless_billing_flag": is_paperless,
        "digital_payment_risk": all_flags([is_electronic_check, is_paperless]),
        "support_services_count": support_count,
        "streaming_services_count": streaming_count,
        "phone_or_addon_services_count": service_count,
        "has_internet_service": has_internet,
        "total_services_count": service_count + has_internet,
        "has_support_services": above_flag(support_count),
    }
