import csv
import io
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from staycast.customers import CUSTOMER_COLUMNS
from staycast.operators.ordering import first_row_per_group
from staycast.operators.sizing import local_table
from staycast.session import get_shared_dir
from staycast.sources import files
from staycast.sources.csv_lines import read_lines, split_fields
from staycast.sources.versioned import UpsertTable, VersionedTable
from tests.support import assert_same_rows


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        "",
        None,
        " ",
        " padded ",
        'a,"b"',
        "back\\slash",
        "two\nlines",
        "#hash",
        "NA",
        "é😀",
    ]
    df = local_table(
        spark, [(t, 0.1 + i / 3) for i, t in enumerate(texts)], "t string, x double"
    )
    path = str(tmp_path / "out")
    files.write_csv(df.limit(1), path)
    files.write_csv(df, path)
    assert (
        sorted(files.read_csv(spark, path, df.schema).collect(), key=lambda r: r.x)
        == df.collect()
    )


def test_split_fields_parses_csv_writer_output(spark):
    rng = random.Random(6)
    records = [
        [
            "".join(rng.choices('ab ,"\\é', k=rng.randint(0, 4)))
            for _ in range(rng.randint(2, 5))
        ]
        for _ in range(2000)
    ]
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
    lines_df = local_table(spark, zip(buffer.getvalue().splitlines()), "line string")
    assert [
        row[0] for row in lines_df.select(split_fields(lines_df["line"])).collect()
    ] == records


def test_nested_values_are_written_to_csv_as_json(spark, tmp_path):
    files.write_csv(
        spark.sql("SELECT 1 AS n, map('depth', 4) AS params"), str(tmp_path)
    )
    assert tuple(files.read_csv(spark, str(tmp_path)).first()) == (1, '{"depth":4}')


def test_reports_keep_null_fields(spark, tmp_path):
    report_df = spark.sql(
        "SELECT double(null) AS auc, named_struct('f2', 0.1D + 0.2D) AS test"
    )
    assert files.write_report(report_df, str(tmp_path)).collect() == report_df.collect()
    (report_path,) = tmp_path.glob("*.json")
    assert json.loads(report_path.read_text()) == {
        "auc": None,
        "test": {"f2": 0.1 + 0.2},
    }


def test_read_customers_resolves_csv_columns_by_name(spark, small_dir, tmp_path):
    source_path = f"{small_dir}/subscribers.parquet"
    source_pdf = pd.read_parquet(source_path).astype(
        {"seniorcitizen": "Int32", "tenure": "Int32"}
    )
    source_pdf.iloc[:, ::-1].rename(columns=str.upper).assign(extra=1).to_csv(
        tmp_path / "a.csv", index=False
    )
    expected_df = files.read_customers(spark, source_path).replace(
        float("nan"), None, "monthlycharges"
    )
    expected_df = expected_df.replace(["", "NaN"], None, "totalcharges")
    for path in (tmp_path, tmp_path / "a.csv"):
        customers_df = files.read_customers(spark, str(path))
        assert customers_df.dtypes == expected_df.dtypes
        assert_same_rows(customers_df.collect(), expected_df.collect())


def test_read_customers_raises_on_missing_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(CUSTOMER_COLUMNS[:-1]) + "\n")
    with pytest.raises(ValueError, match="lacks the customer columns churn"):
        files.read_customers(spark, str(tmp_path))


def test_read_lines_returns_all_lines_and_one_header_across_splits(spark, tmp_path):
    contents = {
        "a.csv": ["head", "", *(f"line {i}" for i in range(300))],
        "b.csv": ["head"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    rows = read_lines(session, str(tmp_path)).collect()
    expected = [
        (name, line) for name, file_lines in contents.items() for line in file_lines
    ]
    assert_same_rows([(row.file_name, row.line_text) for row in rows], expected)
    for name, line_no, line, split_offset, split_line_no in rows:
        remaining_lines = (
            (tmp_path / name)
            .read_text()[split_offset:]
            .split("\n")[bool(split_offset) :]
        )
        assert remaining_lines[split_line_no - 1] == line
        assert line_no == (None if split_offset else split_line_no)
    assert [row.line_no for row in rows if row.line_text == "head"] == [1, 1]


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            files.write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_upserts_recover_from_interrupted_write_and_are_compacted(spark, tmp_path):
    schema = "key string, age int"
    table = UpsertTable(
        spark,
        str(tmp_path),
        schema,
        "key",
        lambda df: first_row_per_group(df, ["key"], ["age"]),
        2,
    )
    assert table.read().collect() == []
    table.upsert(local_table(spark, [("a", 5), ("b", 5)], schema))
    # Simulate the partial output of an interrupted write; the file content is arbitrary.
    (tmp_path / "0000000002-changes").mkdir()
    (tmp_path / "0000000002-changes" / "part-0.parquet").write_text("torn")
    assert dict(table.read().collect()) == {"a": 5, "b": 5}
    for change in [("a", 1), ("b", 9), ("c", 2)]:
        table.upsert(local_table(spark, [change], schema))
    assert dict(table.read().collect()) == {"a": 1, "b": 5, "c": 2}
    assert dict(table.read(version=1).collect()) == {"a": 5, "b": 5}
    assert (tmp_path / "0000000003-full").is_dir()


def test_lookup_avoids_full_table_scan(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = UpsertTable(
        session, str(tmp_path), "key long, age long", "key", lambda df: df
    )
    table.replace(session.range(0, 400_000, 1, 1).selectExpr("id AS key", "-id AS age"))
    matched_df = table.lookup(local_table(session, [[7], [12_345]], "key long"))
    assert dict(matched_df.collect()) == {7: -7, 12_345: -12_345}
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 80_000


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id long").replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id long", keep_versions=2)
    for num_rows in range(2, 6):
        table.replace(spark.range(num_rows))
    assert sorted(int(version_dir.name[:10]) for version_dir in tmp_path.iterdir()) == [
        1,
        4,
        5,
    ]
    assert table.read(version=4).count() == 4


def test_temporary_staging_removes_only_its_own_tables_on_exit(spark):
    retained_df = files.stage_table(spark.range(3), "lasting")
    with files.temporary_staging(spark):
        assert files.stage_table(spark.range(2), "fleeting").count() == 2
    assert not list(Path(get_shared_dir(spark)).glob("fleeting-*"))
    assert retained_df.count() == 3


def test_shared_dir_is_read_from_session_config(spark):
    assert Path(get_shared_dir(spark)) == Path(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
