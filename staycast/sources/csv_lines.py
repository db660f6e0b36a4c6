"""Line-level parsing of CSV exports, so that every input line can be audited.

Spark's CSV reader silently drops blank lines and accepts unclosed quotes. These functions
work on a DataFrame of ``file_name``, ``line_no`` and ``line_text`` instead. Line 1 of each
file is its header, and multiline records are not supported.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.labels import literal_at
from staycast.functions.numbers import is_integer, is_number
from staycast.session import map_batches
from staycast.sources.files import PARSERS, normalize_null_tokens

ACCEPTED, EMPTY = "accepted", "empty_lines"
BAD_SHAPE, MISSING_ID, BAD_NUMBER = REJECTIONS = (
    "bad_shape",
    "missing_id",
    "bad_number",
)

# A field is quoted, with inner quotes doubled, or is plain text that does not start with a quote.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as numbered lines, in one scan and without a shuffle.

    Spark divides a large file into input splits. ``piece_start`` is the byte offset of a line's
    split, and ``piece_line`` is its number within the split, counted from the first line that
    starts after that offset. The absolute ``line_no`` is only set for the first split.
    """
    lines = spark.read.text(path).select(
        F.concat_ws("@", "_metadata.file_path", "_metadata.file_block_start").alias(
            "piece"
        ),
        "_metadata.file_name",
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("piece_start"),
    )
    numbered_df = map_batches(
        lines, _number_lines, lines.drop("piece").schema.add("piece_line", "long")
    )
    line_no = F.when(F.col("piece_start") == 0, F.col("piece_line")).alias("line_no")
    return numbered_df.select(
        "file_name", line_no, "line_text", "piece_start", "piece_line"
    )


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prev_split_id, last_line_no = None, 0
    for batch in batches:
        split_runs = pc.run_end_encode(batch["piece"])
        start = 0
        for split_id, end in zip(
            split_runs.values.to_pylist(), split_runs.run_ends.to_pylist()
        ):
            line_nos = np.arange(1, end - start + 1) + (
                last_line_no if split_id == prev_split_id else 0
            )
            yield batch[start:end].drop_columns("piece").append_column(
                "piece_line", line_nos
            )
            prev_split_id = split_id
            last_line_no = line_nos[-1]
            start = end


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if a quote is unclosed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), F.transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def validate_headers(lines: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` unless every file's lowercased header matches ``columns`` in order."""
    matches_columns = split_fields(F.lower("line_text")).eqNullSafe(
        F.lit(list(columns))
    )
    bad_header = lines.filter((F.col("line_no") == 1) & ~matches_columns).first()
    if bad_header:
        raise ValueError(
            f"{bad_header.file_name} has an unexpected header: {bad_header.line_text}"
        )


def parse_and_validate_lines(
    lines: DataFrame, types: Mapping[str, str], id_column: str
) -> DataFrame:
    """Add the typed columns and a validation status, ``verdict``, which is null for headers."""
    fields = {
        name: normalize_null_tokens(F.get("fields", index))
        for index, name in enumerate(types)
    }
    parsed_df = lines.withColumn(
        "fields", split_fields(F.col("line_text"))
    ).withColumns({name: PARSERS[dtype](fields[name]) for name, dtype in types.items()})
    has_parse_error = F.lit(False)
    for name, dtype in types.items():
        if dtype != "string":
            has_parse_error |= F.isnotnull(fields[name]) & F.isnull(name)
    status = (
        F.when(F.col("line_no") == 1, None)
        .when(F.col("line_text") == "", EMPTY)
        .when(~F.array_size("fields").eqNullSafe(len(types)), BAD_SHAPE)
        .when(F.isnull(id_column), MISSING_ID)
        .when(has_parse_error, BAD_NUMBER)
        .otherwise(ACCEPTED)
    )
    # explode() stops the optimizer from inlining the verdict expression into filters, which
    # would parse each line several times.
    return parsed_df.withColumn("verdict", F.explode(F.array(status))).drop("fields")


def build_load_audit(validated_df: DataFrame) -> DataFrame:
    """Count each file's non-header lines, in total and by validation status."""
    statuses = (EMPTY, *REJECTIONS, ACCEPTED)
    return validated_df.groupBy("file_name").agg(
        F.count("verdict").alias("data_lines"),
        *(F.count_if(F.col("verdict") == status).alias(status) for status in statuses),
    )


def infer_schema(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer, per file and column, the narrowest type that fits all values in well-formed lines."""
    valid_fields = F.when(F.array_size("fields") == len(columns), F.col("fields"))
    values_df = (
        lines.filter(~F.col("line_no").eqNullSafe(1))
        .withColumn("fields", split_fields(F.col("line_text")))
        .select("file_name", F.posexplode(valid_fields).alias("position", "text"))
        .withColumn("text", normalize_null_tokens("text"))
        .withColumn("numeric", is_number("text"))
    )
    counts_df = values_df.groupBy("file_name", "position").agg(
        F.count("text").alias("non_null"),
        (F.count("text") - F.count_if("numeric")).alias("non_numeric"),
        F.bool_and(F.col("numeric") & is_integer("text")).alias("integers"),
    )
    is_text = F.col("non_numeric") > 0
    inferred_type = (
        F.when(is_text, "string").when(F.col("integers"), "integer").otherwise("double")
    )
    return counts_df.select(
        "file_name",
        literal_at(columns, "position").alias("column_name"),
        "non_null",
        "non_numeric",
        inferred_type.alias("inferred_type"),
        F.when(is_text, "categorical").otherwise("numeric").alias("feature_role"),
    )
