"""Test queries on a few synthetic customers against hand-computed results."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staycast.customers import CUSTOMER_COLUMNS
from staycast.queries import (
    intake,
    streams,
)
from staycast.sources.tables import SCHEMAS
from tests.support import assert_same_rows

MONTHLY, YEARLY = "Month-to-month", "One year"
CUSTOMER_FIELDS = "customerid contract internetservice tenure totalcharges churn"
MONDAY = datetime(2024, 1, 1, 23)
TUESDAY = datetime(2024, 1, 2, 1)
HIGH_RISK, LOW_RISK = (1 / (1 + math.exp(-log_odds)) for log_odds in (2, -4))


def build_export_line(**fields: str) -> str:
    return ",".join(fields.get(name, "") for name in CUSTOMER_COLUMNS)


# Columns that are not listed are null.
TABLES = {
    f"subscribers {CUSTOMER_FIELDS}": [
        ("a", MONTHLY, "Fiber optic", 1, "10", "Yes"),
        ("b", MONTHLY, "Fiber optic", 1, "+10.0", "No"),
        ("c", MONTHLY, "Fiber", 3, "30", "Yes"),
        ("d", YEARLY, "No", 2, "20", "No"),
        ("e", YEARLY, "No", 3, "30", "No"),
        ("f", YEARLY, None, 4, "40", "No"),
        ("g", None, None, 50, "500", "No"),
        ("h", YEARLY, "No", 2, "21", None),
    ],
    f"holdout_subscribers {CUSTOMER_FIELDS}": [
        ("x", MONTHLY, "Fiber optic", 1, "10", "No"),
        ("y", YEARLY, "No", 9, "90", "No"),
    ],
    f"subscriber_feed record_id extracted_at sent_at {CUSTOMER_FIELDS}": [
        (1, TUESDAY, TUESDAY, "a", YEARLY, None, 1, "10", "Yes"),
        (2, MONDAY, TUESDAY, "a", "Weekly", None, 0, " ", "No"),
        (2, MONDAY, TUESDAY, "a", "Weekly", None, 0, " ", "No"),
        (3, None, TUESDAY, None, "Weekly", None, 1, "10", "Yes"),
        (4, MONDAY, MONDAY, "b", YEARLY, None, 1, "10", "No"),
        (5, MONDAY, MONDAY, "b", MONTHLY, None, 1, "10", None),
    ],
    "saved_scores customerid split y_true churn_probability decision_threshold": [
        ("a", "test", 1, 0.9, 0.5),
        ("b", "test", 0, 0.5, 0.5),
        ("c", "test", 1, 0.2, 0.5),
        ("d", "train", 1, 0.7, 0.5),
        ("e", "train", 0, 0.1, 0.5),
        ("f", "test", 0, math.nan, 0.5),
    ],
    "replayed_scores customerid churn_probability decision_threshold": [
        ("a", 0.9, 0.5),
        ("b", 0.25, 0.5),
        ("c", 0.3, 0.5),
        ("d", 0.7, 0.5),
        ("d", 0.7, 0.5),
        ("f", None, 0.5),
        ("z", 0.1, 0.5),
    ],
    "export_lines file_name line_no line_text": [
        ("one.csv", 1, ",".join(CUSTOMER_COLUMNS)),
        (
            "one.csv",
            2,
            build_export_line(seniorcitizen="1", tenure="+3", totalcharges="1.5"),
        ),
        (
            "one.csv",
            3,
            build_export_line(seniorcitizen="NA", tenure="4", totalcharges=" "),
        ),
        ("one.csv", 4, "too,short"),
    ],
    # A single stump: log-odds 2 for a monthly contract and -4 otherwise (weighted mean -2.5).
    "model_trees tree_id level_features level_borders leaf_values leaf_weights": [
        (0, [f"contract_{MONTHLY}"], [0.5], [-4.0, 2.0], [3.0, 1.0])
    ],
}


def write_tables(
    sample_dir: str, output_dir: Path, overrides: dict[str, list[tuple]]
) -> str:
    """Copy the sample tables, applying the overrides and setting model intercepts to zero."""
    tables = {name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in SCHEMAS}
    records = {
        "model_metadata": [
            r | {"intercept": 0} for r in tables["model_metadata"].to_pylist()
        ]
    }
    for header, rows in overrides.items():
        name, *columns = header.split()
        records[name] = [dict(zip(columns, row, strict=True)) for row in rows]
    for name, table in tables.items():
        table = (
            pa.Table.from_pylist(records[name], table.schema)
            if name in records
            else table
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def tiny_dir(small_dir, tmp_path_factory) -> str:
    return write_tables(small_dir, tmp_path_factory.mktemp("tiny"), TABLES)


def test_stream_scores(spark, tiny_dir):
    expected = [
        (1, "a", LOW_RISK, 0),
        (2, "a", LOW_RISK, 0),
        (4, "b", LOW_RISK, 0),
        (5, "b", HIGH_RISK, 1),
    ]
    assert_same_rows(
        streams.stream_scores(spark, tiny_dir).drop("decision_threshold").collect(),
        expected,
    )


def test_blank_total_customers_detects_all_blank_variants(spark, small_dir, tmp_path):
    totals = {
        "empty": "",
        "space": " ",
        "spaces": "   ",
        "tab": "\t",
        "null": None,
        "padded": " 5 ",
    }
    rows = [(f"{name} {n}", n, total) for name, total in totals.items() for n in (0, 7)]
    data_dir = write_tables(
        small_dir, tmp_path, {"subscribers customerid tenure totalcharges": rows}
    )
    actual = {
        row.customerid
        for row in intake.blank_total_customers(spark, data_dir).collect()
    }
    assert actual == {f"{name} 0" for name in totals} | {
        "empty 7",
        "space 7",
        "spaces 7",
        "tab 7",
    }
