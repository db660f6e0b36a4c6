"""Helpers for reading corpus tables, sampling training data and joining decisions to documents."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators.ordering import sample_rows
from staycast.operators.sizing import attach, spread
from staycast.session import checkpoint
from staycast.sources.tables import table_path

ID_COLUMNS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "embeddings": "vec_id",
    "pages": "page_id",
    "conversations": "conv_id",
}

DOCUMENT_KEY = ["id_key", "text_key"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table partitioned across all cores, even if it is a single small file."""
    return spread(read_table(spark, data_dir, name), ID_COLUMNS[name])


def fold_id(n_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id cast to string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` documents by id hash, as ``doc_id``, ``text`` and ``label``.

    Null ids, null labels and ids with conflicting labels are dropped, and rows are deduplicated
    by id. Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "label")
    )
    sampled_labels = F.broadcast(
        checkpoint(sample_rows(valid_labels, "doc_id", sample_size, seed))
    )
    sampled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    deduplicated = sampled_docs.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    return deduplicated.repartition(parallelism, "doc_id")


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, without sorting the rows.

    The cutoff comes from a log-scale histogram of the counts, so rows in the same bucket are kept
    or dropped together. ``counts`` is scanned twice.
    """
    log_bucket = F.floor(8 * F.log2("count"))
    n_rows, min_bucket = 0, math.inf
    for bucket, bucket_size in sorted(
        counts.groupBy(log_bucket).count().collect(), reverse=True
    ):
        n_rows += bucket_size
        min_bucket = bucket if n_rows <= limit else min_bucket
    return counts.filter(log_bucket >= min_bucket)


def document_key() -> list[Column]:
    """Return two non-null join key columns that match only for rows with the same id and text."""
    return [
        F.coalesce("doc_id", F.lit(0)).alias("id_key"),
        F.xxhash64(F.isnull("doc_id"), F.isnull("text"), "text").alias("text_key"),
    ]


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents to a table with one row per :func:`document_key`.

    Document columns are nested in the ``row`` struct to avoid column name collisions.
    """
    keyed_docs = docs.select(F.struct("*").alias("row"), *document_key())
    return attach(keyed_docs, decisions, DOCUMENT_KEY, how)
