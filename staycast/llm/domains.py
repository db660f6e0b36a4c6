"""A naive Bayes text domain classifier, trained and applied using only DataFrame functions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.corpus import DOCUMENT_KEY, document_key
from staycast.session import checkpoint

# Number of feature hashing buckets, which bounds the size of the broadcast model.
NUM_FEATURES = 1 << 18
MAX_DOMAINS = 64


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted model with log priors and a table of per-domain log-likelihoods by ``feature``."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    likelihoods: DataFrame


def fit_domain_classifier(
    labelled_docs: DataFrame, domains: Sequence[str], smoothing: float = 1.0
) -> DomainClassifier:
    """Estimate word frequencies from the (``text``, ``label``) rows whose label is in ``domains``.

    Each feature gets a pseudocount of ``smoothing``, split across domains in proportion to their
    size so that rare words do not favour small domains. A domain with no examples gets a near-zero
    prior.
    """
    if not 0 < len(domains) <= MAX_DOMAINS:
        raise ValueError(f"give between 1 and {MAX_DOMAINS} domains")
    domain_cols = [f"domain_{i}" for i in range(len(domains))]
    label = F.col("label").cast("string")
    words = labelled_docs.filter(label.isin(*domains)).select(label, _explode_words())
    counts = checkpoint(
        words.groupBy(_feature_index().alias("feature")).agg(
            *(
                F.count_if(label == domain).alias(c)
                for c, domain in zip(domain_cols, domains)
            ),
            *(
                F.count_if((label == domain) & (F.col("place") == 0)).alias(
                    f"texts_{c}"
                )
                for c, domain in zip(domain_cols, domains)
            ),
        )
    )
    totals = counts.agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns)
    ).first()
    min_prob = smoothing / max(sum(totals[c] for c in domain_cols), 1)
    log_probs = (
        F.log(F.col(c) / max(totals[c], 1) + min_prob).alias(c) for c in domain_cols
    )
    likelihoods = counts.dropna(subset="feature").select("feature", *log_probs)
    log_priors = tuple(math.log(totals[f"texts_{c}"] + 1e-9) for c in domain_cols)
    return DomainClassifier(tuple(domains), log_priors, likelihoods)


def domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier, max_effective_words: float = 8.0
) -> DataFrame:
    """Return ``doc_id``, its key, ``n_rows``, ``n_tokens`` (words) and each domain's ``posterior``.

    All words contribute, but the log-likelihood is tempered to count as at most
    ``max_effective_words`` independent words. A text that mixes two domains therefore gets
    probability in both, whereas plain naive Bayes would be overconfident in one. A text with no
    known words falls back to the priors. Duplicate rows are collapsed into one and counted in
    ``n_rows``. Words are aggregated per document before the shuffle.
    """
    domain_cols = classifier.likelihoods.columns[1:]
    doc_totals = (
        docs.select("doc_id", *document_key(), "text")
        .select("doc_id", *DOCUMENT_KEY, _explode_words())
        .withColumn("feature", _feature_index())
        .join(F.broadcast(classifier.likelihoods), "feature", "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.count_if(F.col("place") == 0).alias("n_rows"),
            F.count("feature").alias("words"),
            F.count(domain_cols[0]).alias("known"),
            *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in domain_cols),
        )
    )
    temperature = F.greatest("n_rows", F.col("known") / max_effective_words)
    logits = [
        prior + F.col(c) / temperature
        for c, prior in zip(domain_cols, classifier.log_priors)
    ]
    return (
        doc_totals.withColumn("highest", F.array_max(F.array(*logits)))
        .withColumns(
            {
                c: F.exp(logit - F.col("highest"))
                for c, logit in zip(domain_cols, logits)
            }
        )
        .withColumn("evidence", sum(map(F.col, domain_cols)))
        .select(
            "doc_id",
            *DOCUMENT_KEY,
            "n_rows",
            F.expr("words div n_rows").alias("n_tokens"),
            F.array(*(F.col(c) / F.col("evidence") for c in domain_cols)).alias(
                "posterior"
            ),
        )
    )


def _explode_words() -> Column:
    """Explode text into ``word`` and position ``place``. Null or empty text gives one empty word."""
    return F.posexplode(F.split(F.coalesce("text", F.lit("")), r"\s+")).alias(
        "place", "word"
    )


def _feature_index() -> Column:
    return F.when(F.col("word") != "", F.xxhash64("word").bitwiseAND(NUM_FEATURES - 1))
