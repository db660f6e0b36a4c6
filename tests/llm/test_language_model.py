import math
import zlib
from collections import Counter

import numpy as np
import pytest

from staycast.llm import bloom, queries
from staycast.llm.language_model import fit_language_model, score_texts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows

TRAINING_TEXTS = [generate_text(seed % 25) for seed in range(40)] + EDGE_CASE_TEXTS[:8]


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), " end"]


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    padded = [" start"] * (order - 1) + tokenize(text)
    return list(zip(*(padded[offset:] for offset in range(order))))


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.minimum(rng.zipf(2, len(keys)), 2**40)
    bloom_filter = bloom.fill(keys, counts)
    level_errors = bloom.probe(bloom_filter, keys) - np.array(
        [count.bit_length() for count in counts.tolist()]
    )
    assert level_errors.min() == 0
    assert (
        level_errors.mean() < 0.025
        and bloom.probe(bloom_filter, absent_keys).mean() < 0.025
    )


@pytest.fixture(scope="module")
def trigrams(spark):
    return fit_language_model(documents(spark, TRAINING_TEXTS), order=3)


def test_scores_match_reference_model_without_bloom_filter(spark, trigrams):
    counts = Counter(
        ngram
        for text in TRAINING_TEXTS
        for n in (1, 2, 3)
        for ngram in extract_ngrams(text, n)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def get_quantized_count(ngram: tuple) -> float:
        estimated_count = bloom.ESTIMATED_COUNT_BY_LEVEL[counts[ngram].bit_length()]
        return len(TRAINING_TEXTS) if ngram[-1] == " start" else estimated_count

    def log_probability(ngram: tuple) -> float:
        prob = (get_quantized_count(ngram[2:]) + 0.1) / (
            sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        )
        for suffix in (ngram[1:], ngram):
            if context_count := get_quantized_count(suffix[:-1]):
                prob = 0.7 * prob + 0.3 * get_quantized_count(suffix) / context_count
        return math.log10(prob)

    texts = [
        generate_text(3),
        generate_text(100),
        generate_text(100, syllables="zu xi qo"),
    ]
    actual = [
        row.score
        for row in sorted(score_texts(documents(spark, texts), trigrams).collect())
    ]
    assert actual == pytest.approx(
        [sum(map(log_probability, extract_ngrams(t, 3))) for t in texts], rel=0.03
    )
    per_token_scores = [
        score / len(tokenize(text)) for score, text in zip(actual, texts)
    ]
    assert per_token_scores == sorted(per_token_scores, reverse=True)


def test_scores_are_unchanged_when_filter_exceeds_broadcast_limit(
    spark, trigrams, monkeypatch
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1), generate_text(1), generate_text(200)]
    docs_df = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None])
    expected = score_texts(docs_df, trigrams).collect()
    monkeypatch.setattr(bloom, "KEYS_AT_ONCE", 500)
    actual = score_texts(
        docs_df, trigrams, max_broadcast_bytes=0, common_tokens=5
    ).collect()
    assert len(actual) == len(texts)
    assert_same_rows(actual, expected)


def test_query_returns_exact_unigram_stats(spark, odd_corpus):
    tokens_by_doc = {
        row["doc_id"]: tokenize(row["text"])
        for row in read_rows(odd_corpus, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(b"%d" % doc_id) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    n_train_tokens = counts.total()
    smoothed_total = n_train_tokens + 0.1 * (len(counts) + 1)

    def compute_unigram_stats(tokens: list[str]) -> tuple:
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            n_train_tokens,
            base_score,
        )

    rows = queries.language_model_scores(spark, odd_corpus).collect()
    expected = [
        (doc_id, doc_id in held_out_ids, *compute_unigram_stats(tokens))
        for doc_id, tokens in tokens_by_doc.items()
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).count() == 0
    assert score_texts(documents(spark, ["a b"]), model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
