"""Quality rules: label each line as content or boilerplate, and filter documents by content share.

A conditional random field (CRF) labels a document's lines jointly, so a heading or short remark is
content within prose but boilerplate within a menu. Duplicates of an earlier line are always
boilerplate and are excluded from the CRF sequence, since a repeated footer carries no signal about
the surrounding prose. Applying the rules takes a single pass over the texts and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm import runs
from staycast.llm.crf import LinearChainCRF, fit_crf
from staycast.llm.line_features import FEATURES, LineFeatures, extract_line_features
from staycast.llm.words import chunk_texts, chunk_text_batches
from staycast.session import map_batches, ship_package

SEGMENT_LINES = 16
SEGMENT_SCHEMA = "features array<double>, is_content array<boolean>"
REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityRules:
    """The line model and thresholds used to filter documents."""

    line_model: LinearChainCRF
    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


def assess_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``doc_id`` and the following quality metrics for each row of ``docs``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words inside an 8-word window that occurs more than once.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``boilerplate_lines``: zero-based line numbers. Blank lines are not labelled.
    - ``content_share``: the fraction of ``word_chars`` on content lines.
    - ``kept``: the base rules pass and the content share meets the threshold.

    Null and empty texts have all-zero metrics and are not kept. Rows are evaluated independently,
    so null ids and duplicate rows pass through.
    """
    return docs.select("doc_id", _report_column(docs, rules).alias("report")).select(
        "doc_id", "report.*"
    )


def filter_by_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, unchanged."""
    return docs.filter(_report_column(docs, rules)["kept"])


def _report_column(docs: DataFrame, rules: QualityRules) -> Column:
    ship_package(docs.sparkSession)

    @F.arrow_udf(f"struct<{REPORT_SCHEMA}>")
    def build_report(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _evaluate_rules(extract_line_features(chunk), rules)
                for chunk in chunk_texts(texts)
            ]
        )

    return build_report(docs["text"])


def _evaluate_rules(lines: LineFeatures, rules: QualityRules) -> pa.StructArray:
    is_first = ~lines.is_duplicate
    is_content = np.zeros(len(lines.words), bool)
    is_content[is_first] = rules.line_model.decode(
        lines.features[is_first], lines.total(is_first)
    )
    report = {
        "n_words": lines.total(lines.words),
        "word_chars": lines.total(lines.chars),
        "n_symbols": lines.total(lines.symbols),
        "n_dup_lines": lines.total(lines.is_duplicate),
        "n_repeat_words": lines.total(lines.repeated_words),
    }
    is_repetitive = (
        100 * report["n_repeat_words"] > rules.max_repeat_percent * report["n_words"]
    )
    base_failed = (report["n_words"] < rules.min_words) | is_repetitive
    content_share = lines.total(lines.chars * is_content) / np.maximum(
        report["word_chars"], 1
    )
    boilerplate_lines = lines.numbers[~is_content].astype(np.int32)
    report |= {
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": runs.to_lists(boilerplate_lines, lines.total(~is_content)),
    }
    return pa.record_batch(report).to_struct_array()


def fit_line_model(
    labelled: DataFrame, max_segments: int = 3_000, seed: int = 0
) -> LinearChainCRF:
    """Train the line model on at most ``max_segments`` segments of up to 16 consecutive lines.

    ``labelled`` has ``text`` and ``label`` columns. A label is either an array with one flag per
    line (true for content), or a document-level value applied to every line (1 for content, 0 for
    boilerplate).

    Segments are concatenated in random pairs, so the model sees transitions between content and
    boilerplate even if each document has a single class. With no training examples, the model
    labels every line as content.
    """
    labelled = labelled.filter(F.col("label").isNotNull()).select("text", "label")
    segments = map_batches(labelled, _extract_segments, SEGMENT_SCHEMA)
    sort_key = F.xxhash64(F.lit(seed), "features", "is_content")
    sample = segments.distinct().orderBy(sort_key).limit(max_segments).toArrow()
    lengths = pc.list_value_length(sample["is_content"]).to_numpy()
    return fit_crf(
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES)),
        pc.list_flatten(sample["is_content"]).to_numpy(),
        np.add.reduceat(lengths, np.arange(0, len(lengths), 2)),
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in chunk_text_batches(batches):
        lines = extract_line_features(texts)
        is_first = ~lines.is_duplicate
        starts = np.flatnonzero(
            runs.ranges(0, lines.total(is_first)) % SEGMENT_LINES == 0
        )
        lengths = np.diff(starts, append=is_first.sum())
        features = runs.to_lists(
            lines.features[is_first].ravel(), lengths * len(FEATURES)
        )
        is_content = runs.to_lists(
            _line_labels(batch["label"], lines)[is_first], lengths
        )
        yield pa.record_batch({"features": features, "is_content": is_content})


def _line_labels(labels: pa.Array, lines: LineFeatures) -> np.ndarray:
    text_idx = runs.run_ids(lines.per_text)
    if not pa.types.is_list(labels.type):
        return labels.cast(pa.bool_()).to_numpy(zero_copy_only=False)[text_idx]
    label_counts = pc.list_value_length(labels).to_numpy()
    if (lines.numbers >= label_counts[text_idx]).any():
        raise ValueError("a labelled text has more lines than labels")
    flags = (
        labels.flatten()
        .cast(pa.bool_())
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    return flags[runs.bounds(label_counts)[text_idx] + lines.numbers]
