"""Rule-based URL filtering, with two character-level models as a fallback for unmatched URLs.

One model is trained on allowed URLs and the other on blocked URLs. Their per-character
log-likelihood ratio is calibrated into the probability that a URL should be blocked.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.fitting import Calibration
from staycast.llm.markov import MarkovModel, fit_markov
from staycast.llm.words import chunk_texts
from staycast.session import run_concurrently, ship_package

ALLOW, BLOCK = "allow", "block"
_CALIBRATION_FOLDS = 5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Character-level models of allowed and blocked URLs, with their log-ratio calibration."""

    accepted: MarkovModel
    rejected: MarkovModel
    calibration: Calibration


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and has A-Z lower-cased; the path stops at ``?`` or ``#``.
    Both are empty for a null URL or one without ``://``. The longest matching rule takes
    precedence, and block rules win ties. Rule and verdict are null if no rule matches.
    """
    host, path = _host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    matched = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK)
    ):
        host_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        value = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matched = F.when(
            host_match & F.col("path").startswith(rule.path), value
        ).otherwise(matched)
    return parsed.withColumn("found", matched).select(*parsed.columns, "found.*")


def fit_url_model(
    labelled: DataFrame, order: int = 6, min_context: int = 3, max_ngrams: int = 500_000
) -> UrlModel:
    """Fit a model on every ``url`` whose ``verdict`` is "allow" or "block".

    A fifth of the URLs, selected by hash, is held out for calibration. If the holdout set is
    missing a class, the block probability is constant (0.5 when there are no labels).
    """
    spark = labelled.sparkSession
    examples = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        _model_input_text(F.col("url")).alias("text"),
        (F.col("verdict") == BLOCK).alias("blocked"),
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    train_dfs = (
        examples.filter(~is_holdout & (F.col("blocked") == flag))
        for flag in (False, True)
    )
    allow_lm, block_lm = run_concurrently(
        spark,
        [partial(fit_markov, df, order, min_context, max_ngrams) for df in train_dfs],
    )
    # Smoothing bounds the ratio, so the histogram stays small regardless of the number of URLs.
    ratio = F.round(_log_ratio(spark, allow_lm, block_lm, F.col("text")), 2).alias(
        "ratio"
    )
    scored = examples.filter(is_holdout).select(ratio, "blocked")
    histogram = scored.groupBy("ratio", "blocked").count().toArrow()
    histogram = histogram.sort_by([("ratio", "ascending"), ("blocked", "ascending")])
    return UrlModel(
        allow_lm, block_lm, Calibration.fit(*(c.to_numpy() for c in histogram.columns))
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify URLs with :func:`apply_rules`, falling back to the model when no rule matches.

    Drops ``url`` and adds ``log_ratio`` (blocked vs. allowed, per character) and
    ``block_probability``. The model blocks URLs whose probability exceeds ``threshold``. A null URL
    is scored as an empty string. Rows are classified independently, so null ids and duplicate rows
    are preserved.
    """
    text = _model_input_text(F.col("url"))
    ratio = _log_ratio(pages.sparkSession, model.accepted, model.rejected, text)
    log_odds = (
        model.calibration.slope * F.col("log_ratio") + model.calibration.intercept
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        apply_rules(pages, rules)
        .withColumn("log_ratio", ratio)
        .withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
        .drop("url")
    )


def _host_and_path(url: Column) -> tuple[Column, Column]:
    url = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.translate(host, _UPPER, _LOWER), path


def _model_input_text(url: Column) -> Column:
    """Concatenate host and path. Scheme, query and fragment carry little signal about a page."""
    return F.concat(*_host_and_path(url))


def _log_ratio(
    spark: SparkSession, allow_lm: MarkovModel, block_lm: MarkovModel, text: Column
) -> Column:
    ship_package(spark)
    broadcast_models = spark.sparkContext.broadcast((allow_lm, block_lm))

    @F.arrow_udf("double")
    def log_ratio_udf(texts: pa.Array) -> pa.Array:
        allowed, blocked = broadcast_models.value
        ratios = [
            blocked.log_likelihood(c) - allowed.log_likelihood(c)
            for c in chunk_texts(texts)
        ]
        return pa.array(np.concatenate(ratios))

    return log_ratio_udf(text)
