"""Read and write customer files, result tables and reports on any storage Spark supports.

Writers overwrite a previous run's output at the same path, but refuse to overwrite other files.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from staycast.customers import CUSTOMER_COLUMNS, CUSTOMER_TYPES
from staycast.functions import ColumnOrName, as_column
from staycast.functions.numbers import parse_integer, parse_number
from staycast.operators.reshape import lowercase_columns
from staycast.operators.sizing import local_table
from staycast.session import checkpoint, resolve_hadoop_path, make_scratch_path

# Strings treated as null in CSV files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

PARSERS = {"int": parse_integer, "double": parse_number, "string": as_column}

# Quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Stack of staged directories, with one list per active ``temporary_staging`` context.
_staged_folders: list[list[str]] = []


def normalize_null_tokens(text: ColumnOrName) -> Column:
    """Replace any value in ``NULL_TOKENS`` with null."""
    text = as_column(text)
    return F.when(~F.array_contains(_null_tokens(), text), text)


@cache
def _null_tokens() -> Column:
    return F.lit(list(NULL_TOKENS))


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Read the 21 customer columns from Parquet or CSV with a header; raise if any is missing.

    Column names may be in any case and order. Unparseable numbers in CSV become null;
    to quarantine those lines instead, run the ingest job first.
    """
    if _is_csv_source(spark, path):
        raw_df = _select_required_columns(
            spark.read.options(**CSV_DIALECT).csv(path), path
        )
        return raw_df.withColumns(
            {
                name: PARSERS[dtype](normalize_null_tokens(name))
                for name, dtype in CUSTOMER_TYPES.items()
            }
        )
    df = _select_required_columns(spark.read.parquet(path), path)
    return df.selectExpr(
        *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in CUSTOMER_TYPES.items())
    )


def _is_csv_source(spark: SparkSession, path: str) -> bool:
    if path.endswith(".parquet"):
        return False
    first_file = spark.read.format("binaryFile").load(path).select("path").first()
    return bool(
        first_file and re.search(r"\.csv(\.\w+)?$", first_file.path, re.IGNORECASE)
    )


def _select_required_columns(df: DataFrame, path: str) -> DataFrame:
    df = lowercase_columns(df)
    missing_columns = [name for name in CUSTOMER_COLUMNS if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{path} lacks the customer columns {', '.join(missing_columns)}"
        )
    return df.select(*CUSTOMER_COLUMNS)


def _get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer; raise if ``path`` contains anything but previous output."""
    file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    if file_system.exists(hadoop_path):
        previous_output = file_system.globStatus(
            hadoop_path.suffix("/{part-*,_*,.*.crc}")
        )
        if len(previous_output) != len(file_system.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{path} holds files that are not the output of an earlier run"
            )
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_table(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a large table in the shared scratch directory for repeated partial reads."""
    staging_dir = make_scratch_path(df.sparkSession, name)
    df.write.parquet(staging_dir, partitionBy=list(partition_by) or None)
    if _staged_folders:
        _staged_folders[-1].append(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`stage_table` created within this context.

    Write any results that are still needed elsewhere before exiting. Tables staged outside a
    context are not deleted. Contexts in one process may be nested but must not run concurrently.
    """
    _staged_folders.append([])
    try:
        yield
    finally:
        for staging_dir in _staged_folders.pop():
            file_system, hadoop_path = resolve_hadoop_path(spark, staging_dir)
            file_system.delete(hadoop_path, True)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers. Nested columns are serialized as JSON."""
    nested_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, ArrayType | MapType | StructType)
    ]
    serialized_df = df.withColumns({name: F.to_json(name) for name in nested_cols})
    _get_overwrite_writer(serialized_df, path).options(**CSV_DIALECT).csv(path)


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as CSV and return it, checkpointed to avoid recomputation."""
    checkpointed_df = checkpoint(df)
    write_csv(checkpointed_df, path)
    return checkpointed_df


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the output of :func:`write_csv`, inferring the schema if none is given."""
    # A nullValue that never occurs distinguishes a quoted empty string from an empty field.
    reader = spark.read.options(**CSV_DIALECT, multiLine=True, nullValue="\0")
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Write a report as JSON, including null fields, and return a DataFrame that reads it back."""
    _get_overwrite_writer(report_df, path).json(path, ignoreNullFields=False)
    return read_report(report_df.sparkSession, path, report_df.schema)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a single-line or multiline JSON record."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def write_json_config(spark: SparkSession, config: Mapping, path: str) -> None:
    """Write ``config`` as one indented JSON object."""
    json_df = local_table(spark, [[json.dumps(config, indent=2)]], "value string")
    _get_overwrite_writer(json_df, path).text(path)


def read_json_config(spark: SparkSession, path: str) -> dict:
    """Read one JSON object from a file or a directory written by :func:`write_json_config`."""
    return json.loads(spark.read.text(path, wholetext=True).first().value)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]
