"""Generate a copy of the sample tables with schema-valid edge cases injected."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staycast.customers import CATEGORICAL_PREDICTORS, PREDICTORS
from staycast.sources.tables import SCHEMAS

# Synthetic corrupt values and lines for the tests.
EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "yes",
    "a.b `c`",
    'say "no", 1:2|',
    "é",
    "é",
    "😀",
    "￮",
]
EDGE_CASE_VALUES = {
    **dict.fromkeys(CATEGORICAL_PREDICTORS, EDGE_CASE_TEXT),
    "internetservice": [*EDGE_CASE_TEXT, "Fiber"],
    "seniorcitizen": [None, 2, -1],
    "tenure": [None, -5, 0, 6, 48, 500],
    "monthlycharges": [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 1e-20],
    "totalcharges": [
        None,
        "",
        "\t5\n",
        "+.5",
        "5.",
        "-0",
        "1E3",
        "-Inf",
        "1e",
        ".",
        "0x1F",
        "٣",
    ],
    "churn": [None, "yes", ""],
}
EDGE_CASE_SCORES = [
    None,
    math.nan,
    0.0,
    1.0,
    0.5,
    0.29,
    0.57,
    0.36,
    1e-300,
    0.5 + 1e-15,
]
_FILLER_FIELDS = "Yes,No,DSL,No,No,No,No,No,No,One year,No"
EDGE_CASE_LINES = [
    "",
    " ",
    "," * 20,
    f'A-1,5" disk,0,"a,""b""",""," 7 ",{_FILLER_FIELDS},"NA",-INF, ,No',
    f"A-2,Male,+1,No,No,2147483648,{_FILLER_FIELDS},Mailed check,1,1,No",
    f"A-3,Male,0,No,No,-2147483648,{_FILLER_FIELDS},Mailed check, 1e2 ,1,",
    f"A-4,Male,0,No,No,1.0,{_FILLER_FIELDS},Mailed check,1,1,No",
    f'A-5,Male,0,No,No,1,{_FILLER_FIELDS},Mailed check,1,1,"No',
    f'A-6,Male,0,No,No,1,{_FILLER_FIELDS},"{'""x,' * 5000}",1,1,No',
]


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy every table from ``source`` to ``target``, injecting edge cases and shuffling rows."""
    rng = random.Random(7)
    common_profile = (
        pq.read_table(source / "subscribers.parquet").select(PREDICTORS).to_pylist()[3]
    )
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if "churn" in table.column_names:
            _inject_customer_edge_cases(rows, common_profile, rng)
        if "churn_probability" in table.column_names:
            _inject_score_edge_cases(rows, rng)
        rows = _EDGE_CASE_GENERATORS.get(name, lambda rows, rng: rows)(rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _inject_customer_edge_cases(
    rows: list[dict], common_profile: dict, rng: random.Random
) -> None:
    for row in rows:
        for column, values in EDGE_CASE_VALUES.items():
            if rng.random() < 0.04:
                row[column] = rng.choice(values)
        if rng.random() < 1 / 3:
            row.update(common_profile)


def _inject_score_edge_cases(rows: list[dict], rng: random.Random) -> None:
    for row in rows:
        if rng.random() < 0.15:
            row["churn_probability"] = rng.choice(EDGE_CASE_SCORES)
        if "y_true" in row and rng.random() < 0.02:
            row["y_true"] = 2


def _add_feed_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    records = list({row["record_id"]: row for row in rows}.values())
    for record in records:
        record["customerid"] = rng.choices(
            [record["customerid"], "HOT", "", None], [60, 33, 2, 5]
        )[0]
        if rng.random() < 0.2:
            record["extracted_at"] = rng.choice([None, records[0]["sent_at"]])
    return records + rng.sample(records, 100) + records[:1] * 700


def _add_saved_score_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    rows[0].update(split="unscored", churn_probability=None)
    rows[1].update(split="one leaver", churn_probability=0.9, y_true=1)
    rows[2].update(split="one stayer", churn_probability=0.05, y_true=0)
    rows[3].update(split="test", churn_probability=0.7, decision_threshold=0.7)
    return rows


def _add_replayed_score_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    return rows + [
        {**rows[5], "churn_probability": rng.choice(EDGE_CASE_SCORES)}
        for _ in range(500)
    ]


def _add_export_line_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    header = next(row["line_text"] for row in rows if row["line_no"] == 1)
    files = {
        "header_only.csv": [header],
        "strange.csv": [header, *EDGE_CASE_LINES, header],
    }
    return rows + [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


_EDGE_CASE_GENERATORS = {
    "subscriber_feed": _add_feed_edge_cases,
    "saved_scores": _add_saved_score_edge_cases,
    "replayed_scores": _add_replayed_score_edge_cases,
    "export_lines": _add_export_line_edge_cases,
}
