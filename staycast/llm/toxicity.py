"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

Toxicity comes from a few words, whose signal a kernel over the whole sentence would dilute. Each
labelled text is therefore treated as a bag of word-sized spans (multiple-instance learning): every
span of a clean text is a negative instance, and a toxic text is represented by its *witnesses*,
the spans that best explain its label. A bag can be a labelled sentence or a labelled document.

Spark counts spans and mines hard negatives; the SVM is trained on a few thousand strings.
Scoring is a single pass over whole texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm import runs
from staycast.llm.fitting import Calibration
from staycast.llm.spans import Spans
from staycast.llm.string_kernel import StringKernelSVM, fit_svm
from staycast.llm.words import CHUNK_BYTES, chunk_texts, chunk_text_batches
from staycast.operators.ordering import top_k_per_group
from staycast.session import checkpoint, map_batches, run_concurrently, ship_package

THRESHOLD = 0.3
WITNESSES_PER_TEXT = 5
EXAMPLES_PER_ROUND = 1_000

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 99)
# Pseudo-count added to each stem's clean count, so a few chance occurrences do not score highly.
_EVIDENCE_SMOOTHING = 6
# Minimum evidence score for a witness, as a fraction of the highest score in its text.
_WITNESS_SHARE = 0.7
_AUGMENTED_WITNESSES = 100
_POOLING_TEMPERATURE = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A span-level SVM and the calibration that maps a text's pooled margin to a probability."""

    machine: StringKernelSVM
    calibration: Calibration


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``worst_span`` for each document.

    ``predicted`` is 1 when the score is at least ``threshold``. Null texts and texts with no words
    get the lowest score and a null span. Rows are scored independently from their text, so null
    ids and duplicate rows are preserved.
    """
    scored = docs.select("doc_id", _predict_toxicity(docs, model).alias("verdict"))
    predicted = (F.col("verdict.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "verdict.score", predicted, "verdict.worst_span")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    return docs.filter(_predict_toxicity(docs, model)["score"] < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    ship_package(docs.sparkSession)

    def score_chunk(texts: pa.Array) -> pa.Array:
        spans = Spans.of(texts)
        margins = model.machine.margins(spans.strings)
        score = model.calibration.probability(
            _pool_margins(margins, spans.codes, spans.counts)
        )
        order = np.argsort(margins)
        worst = runs.reduce(np.maximum, np.argsort(order)[spans.codes], spans.counts)
        worst = spans.strings.take(
            pa.array(order).take(pa.array(worst, mask=spans.counts == 0))
        )
        return pa.StructArray.from_arrays([score, worst], ["score", "worst_span"])

    @F.arrow_udf("struct<score: double, worst_span: string>")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        # Each distinct span is scored once per chunk, so larger chunks reduce repeated work.
        return pa.concat_arrays(
            [score_chunk(c) for c in chunk_texts(texts, 3 * CHUNK_BYTES)]
        )

    return toxicity_udf(F.make_valid_utf8(docs["text"]))


def _pool_margins(
    margins: np.ndarray, codes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Pool each text's margins with a smooth maximum. Margins of -1 or less contribute nothing."""
    evidence = np.expm1((np.clip(margins, -1, 1) + 1) / _POOLING_TEMPERATURE)
    return _POOLING_TEMPERATURE * np.log1p(runs.sums(evidence[codes], counts)) - 1


def fit_toxicity(
    labelled: DataFrame,
    num_landmarks: int = 500,
    cost: float = 10.0,
    mining_rounds: int = 2,
) -> ToxicityModel:
    """Fit a model on sentences or documents with ``text`` and ``label`` (1 toxic, 0 clean).

    ``labelled`` may be of any size; :func:`staycast.llm.corpus.sample_labelled_documents` draws a
    bounded sample. Each of the ``mining_rounds`` adds hard negatives: the clean spans that the
    current SVM scores as most toxic. The strongest witnesses and the hardest negatives serve as
    Nystroem landmarks, up to ``num_landmarks`` in total.

    Null labels are ignored. If either class has no words, every text gets the same score: the
    smoothed fraction of toxic examples, or nearly 0 if there are none.
    """
    text = F.make_valid_utf8("text").alias("text")
    labelled = labelled.select(F.col("label").cast("int"), text).filter(
        "label IN (0, 1)"
    )
    bags = map_batches(labelled, _extract_span_bags, "label int, spans array<string>")
    bags = checkpoint(bags.withColumn("bag", F.monotonically_increasing_id()))
    occurrences = bags.select("bag", "label", F.explode("spans").alias("span")).filter(
        "span != ''"
    )
    span_counts = checkpoint(
        occurrences.groupBy("span").agg(
            F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
        )
    )
    witnesses = _select_witnesses(occurrences.filter("label = 1"), span_counts)
    witness_df = F.broadcast(labelled.sparkSession.createDataFrame(witnesses))
    clean_spans = (
        span_counts.filter("clean > 0")
        .join(witness_df, "span", "left_anti")
        .drop("toxic")
    )

    def top_negatives(sort_key: Column) -> pa.Table:
        ranked = clean_spans.withColumn("order", sort_key).orderBy("order", "span")
        return ranked.limit(EXAMPLES_PER_ROUND).drop("order").toArrow()

    seed_jobs = [
        lambda: top_negatives(-F.col("clean")),
        lambda: top_negatives(F.xxhash64("span")),
    ]
    negatives = pa.concat_tables(run_concurrently(labelled.sparkSession, seed_jobs))
    svm = StringKernelSVM(np.zeros(0, int), np.zeros(0))
    if len(witnesses) and len(negatives):
        svm = _fit_span_classifier(
            witnesses, negatives, negatives[:0], num_landmarks, cost
        )
        for _ in range(mining_rounds):
            hard_negatives = top_negatives(-_span_margin(svm))
            negatives = pa.concat_tables([negatives, hard_negatives])
            svm = _fit_span_classifier(
                witnesses, negatives, hard_negatives, num_landmarks, cost
            )
    return ToxicityModel(svm, _calibrate(bags, svm))


def _extract_span_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in chunk_text_batches(batches):
        spans = Spans.of(texts)
        span_lists = runs.to_lists(spans.strings.take(spans.codes), spans.counts)
        yield pa.record_batch({"label": batch["label"], "spans": span_lists})


def _select_witnesses(toxic_df: DataFrame, span_counts: DataFrame) -> pa.Table:
    """Return the spans that best explain the toxic bags, sorted by descending ``weight``.

    A span's evidence score comes from its most predictive stem, so rare variants of an insult
    reinforce each other. Several variants in one bag count less than one each in separate bags.
    """
    stems = F.array(
        *(F.substring(F.concat("span", F.lit(" ")), 1, n) for n in _STEM_LENGTHS)
    )
    stem = F.explode(F.array_distinct(stems)).alias("stem")
    pos_stems = toxic_df.select("bag", stem).groupBy("bag", "stem").count()
    pos_stems = pos_stems.select(
        "stem", F.sqrt("count").alias("for"), F.lit(0).alias("against")
    )
    neg_stems = span_counts.select(
        stem, F.lit(0.0).alias("for"), F.col("clean").alias("against")
    )
    precision = F.sum("for") / (F.sum("for") + F.sum("against") + _EVIDENCE_SMOOTHING)
    stem_scores = (
        pos_stems.unionByName(neg_stems)
        .groupBy("stem")
        .agg(precision.alias("precision"))
    )
    purity = (F.col("toxic") + 1) / (F.col("toxic") + F.col("clean") + 1)
    evidence = (
        span_counts.filter("toxic > 0")
        .select("span", purity.alias("purity"), stem)
        .join(stem_scores.filter("precision > 0"), "stem")
        .groupBy("span")
        .agg(F.round(F.max(F.col("precision") * F.col("purity")), 9).alias("evidence"))
    )
    top_spans = top_k_per_group(
        toxic_df.join(evidence, "span"),
        ["bag"],
        [F.desc("evidence"), "span"],
        WITNESSES_PER_TEXT,
    )
    return (
        top_spans.withColumn(
            "highest", F.max("evidence").over(Window.partitionBy("bag"))
        )
        .filter(F.col("evidence") >= _WITNESS_SHARE * F.col("highest"))
        .groupBy("span")
        .agg((F.sqrt(F.count("*")) * F.max("evidence") ** 2).alias("weight"))
        .orderBy(F.desc("weight"), "span")
        .limit(EXAMPLES_PER_ROUND)
        .toArrow()
    )


def _fit_span_classifier(
    witnesses: pa.Table,
    negatives: pa.Table,
    hard_negs: pa.Table,
    num_landmarks: int,
    cost: float,
) -> StringKernelSVM:
    """Fit the SVM, augmenting the top witnesses by inserting ``*`` at each interior position."""
    toxic = dict(zip(witnesses["span"].to_pylist(), witnesses["weight"].to_pylist()))
    clean = dict(
        zip(negatives["span"].to_pylist(), np.sqrt(negatives["clean"].to_numpy()))
    )
    landmarks = [*list(toxic)[: num_landmarks // 2], *hard_negs["span"].to_pylist()][
        :num_landmarks
    ]
    for span, weight in list(toxic.items())[:_AUGMENTED_WITNESSES]:
        toxic |= {
            f"{span[:i]}*{span[i:]}": 2 * weight / len(span)
            for i in range(1, len(span))
        }
    labels = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    costs = cost * np.array([*toxic.values(), *clean.values()])
    return fit_svm(pa.array([*toxic, *clean]), labels, costs, pa.array(landmarks))


def _span_margin(svm: StringKernelSVM) -> Column:
    @F.arrow_udf("double")
    def margin_udf(spans: pa.Array) -> pa.Array:
        return pa.array(svm.margins(spans))

    return margin_udf("span")


def _calibrate(bags: DataFrame, svm: StringKernelSVM) -> Calibration:
    @F.arrow_udf("double")
    def pooled_margin_udf(spans: pa.Array) -> pa.Array:
        encoded = spans.flatten().dictionary_encode()
        counts = pc.list_value_length(spans)
        margins = svm.margins(encoded.dictionary)
        return pa.array(
            _pool_margins(margins, encoded.indices.to_numpy(), counts.to_numpy())
        )

    scored = bags.select(
        F.round(pooled_margin_udf("spans"), 2).alias("margin"), "label"
    )
    histogram = scored.groupBy("margin", "label").count().toArrow()
    histogram = histogram.sort_by([("margin", "ascending"), ("label", "ascending")])
    if not histogram["label"].to_numpy().any():
        return Calibration(slope=0.0, intercept=-10.0)
    return Calibration.fit(*(column.to_numpy() for column in histogram.columns))
