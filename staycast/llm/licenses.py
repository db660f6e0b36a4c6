"""Licence detection by canonical digests, using only built-in DataFrame functions.

Texts are normalized to a canonical form that ignores differences with no effect on a licence:
case, whitespace, punctuation, comment markers, list numbers, copyright lines and equivalent
spellings. The SHA-256 of that form is joined to the digests of known licences. Matching is
therefore exact: a licence with one clause changed is not reported as the original.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.corpus import DOCUMENT_KEY, document_key
from staycast.llm.license_catalog import (
    CATEGORIES,
    EQUIVALENT_SPELLINGS,
    known_digests,
    known_texts,
)
from staycast.operators.sizing import attach, local_table

# A copyright statement has a year or a copyright sign, unlike a clause starting with "copyright".
_COPYRIGHT_LINE = r"\A[^\p{L}\p{N}©(]*+(?:copyright:?\s*+(?:\(c\)|©|[\[<{]|\d{4})|(?:\(c\)|©)\s*+\d{4})"
_LIST_NUMBER = r"\A[^\p{L}\p{N}]*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s"
# ASCII letters are listed first only as a fast path.
_SEPARATORS = r"[^a-z\p{L}\p{N}]+"


def build_license_catalog(texts: DataFrame) -> DataFrame:
    """Build a catalog for :func:`scan_licenses` from ``license_id``, ``category`` and ``text``."""
    lines = texts.select(
        "license_id", "category", _canonical_lines("text").alias("lines")
    )
    normalized = lines.withColumn("unit", _join_lines(F.col("lines")))
    return normalized.select(
        "license_id", "category", _digest(F.col("unit")).alias("digest")
    )


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return the digests of common licences, their file headers and one-sentence notices."""
    texts = local_table(
        spark, known_texts(), "license_id string, category string, text string"
    )
    digests = local_table(
        spark, known_digests(), "license_id string, category string, digest string"
    )
    return build_license_catalog(texts).unionByName(digests)


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Find exact catalog matches for each document's full text, paragraphs and lines.

    Returns ``doc_id``, the ``digest`` of the full text, ``licenses`` (sorted ids), ``whole_text``
    (whether the entire document is a licence), ``first_line`` (zero-based line of the first match)
    and the most restrictive ``category``. The last two are null if there is no match.

    Null texts and texts without words have a null digest and match nothing. Null ids are
    preserved, and rows are deduplicated by id and text. Texts are never shuffled.
    """
    catalog = default_catalog(docs.sparkSession) if catalog is None else catalog
    licenses_by_digest = catalog.groupBy("digest").agg(
        F.collect_set("license_id").alias("ids"),
        F.max(_with_strictness_rank("category")).alias("terms"),
    )
    candidates = (
        docs.select("doc_id", *document_key(), _canonical_lines("text").alias("lines"))
        .select("doc_id", *DOCUMENT_KEY, F.inline(_match_candidates(F.col("lines"))))
        .select("doc_id", *DOCUMENT_KEY, "line", _digest(F.col("unit")).alias("digest"))
    )
    is_whole_text = F.isnull("line")
    is_match = F.isnotnull("ids")
    return (
        attach(candidates, licenses_by_digest, ["digest"], "left")
        .filter(is_whole_text | is_match)
        .groupBy("doc_id", *DOCUMENT_KEY)
        .agg(
            F.max(F.when(is_whole_text, F.col("digest"))).alias("digest"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias(
                "licenses"
            ),
            F.bool_or(is_whole_text & is_match).alias("whole_text"),
            F.min(F.when(is_match, F.zeroifnull("line"))).alias("first_line"),
            F.max("terms")["category"].alias("category"),
        )
        .drop(*DOCUMENT_KEY)
    )


def _canonical_lines(text_col: str) -> Column:
    """Normalize each line to single-spaced lower-case words; copyright lines become empty."""

    def normalize_line(line: Column) -> Column:
        words = F.replace(
            F.regexp_replace(line, _LIST_NUMBER, ""), F.lit(" & "), F.lit(" and ")
        )
        words = F.trim(F.regexp_replace(words, _SEPARATORS, " "))
        return F.when(line.rlike(_COPYRIGHT_LINE), "").otherwise(words)

    return F.transform(
        F.split(F.lower(F.coalesce(text_col, F.lit(""))), "\n"), normalize_line
    )


def _match_candidates(lines: Column) -> Column:
    """Return each candidate text (``unit``) with its start ``line``, null for the whole text."""

    def make_candidate(start_line: Column, text: Column) -> Column:
        return F.struct(start_line.alias("line"), text.alias("unit"))

    def slice_paragraph(span: Column) -> Column:
        return make_candidate(
            span.start,
            _join_lines(F.slice(lines, span.start + 1, span.end - span.start)),
        )

    def split_paragraphs(blank_indices: Column) -> Column:
        """Return multi-line paragraphs, excluding one that spans every line of the text."""
        starts = F.transform(F.array_prepend(blank_indices, -1), lambda i: i + 1)
        spans = F.arrays_zip(
            starts.alias("start"),
            F.array_append(blank_indices, F.size(lines)).alias("end"),
        )
        spans = F.filter(
            spans, lambda span: (span.end - span.start).between(2, F.size(lines) - 1)
        )
        return F.transform(spans, slice_paragraph)

    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(line == "", i))
    )
    return F.concat(
        F.array(make_candidate(F.lit(None).cast("int"), _join_lines(lines))),
        split_paragraphs(blank_indices),
        F.transform(lines, lambda line, i: make_candidate(i, line)),
    )


def _join_lines(lines: Column) -> Column:
    return F.array_join(F.array_remove(lines, ""), " ")


def _digest(text: Column) -> Column:
    """Return the SHA-256 of canonical text after normalizing spellings and removing spaces."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    pairs = F.lit(
        [
            [f" {variant}", f" {canonical}"]
            for variant, canonical in EQUIVALENT_SPELLINGS.items()
        ]
    )
    normalized = F.aggregate(
        pairs, padded, lambda acc, pair: F.replace(acc, pair[0], pair[1])
    )
    # A single regex check lets most texts skip the replacements.
    has_variant = padded.rlike(f" (?:{'|'.join(map(re.escape, EQUIVALENT_SPELLINGS))})")
    words = F.when(has_variant, normalized).when(text != "", text)
    return F.sha2(F.replace(words, F.lit(" ")), 256)


def _with_strictness_rank(category_col: str) -> Column:
    """Return a ``(strictness, category)`` struct. Unknown categories rank as the strictest."""
    position = F.array_position(F.lit(list(reversed(CATEGORIES))), F.col(category_col))
    return F.struct(
        (-F.zeroifnull(position)).alias("strictness"),
        F.col(category_col).alias("category"),
    )
