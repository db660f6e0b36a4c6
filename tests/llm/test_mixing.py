from collections import Counter

import numpy as np
import pytest

from staycast.llm import queries, recipe
from staycast.llm.domains import domain_posteriors, fit_domain_classifier
from staycast.llm.mixing import fit_mixture, resample
from staycast.operators.sizing import local_table
from tests.llm.samples import (
    documents,
    generate_text,
    read_rows,
    uses_python_udf,
    split_words,
)

DIALECT_SYLLABLES = {"north": "ka lo mi", "south": "zu ve ra"}


def generate_mixed_text(n_north_words: int, n_south_words: int, seed: int) -> str:
    word_lists = (
        generate_text(seed, 30, syllables).split()
        for syllables in DIALECT_SYLLABLES.values()
    )
    return " ".join(
        word
        for words, count in zip(word_lists, (n_north_words, n_south_words))
        for word in words[:count]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_text(n, 12, syllables), dialect)
        for dialect, syllables in DIALECT_SYLLABLES.items()
        for n in range(20)
    ]
    labelled_df = local_table(
        spark, [*rows, (None, "north"), ("x", None)], "text string, label string"
    )
    return fit_domain_classifier(labelled_df, [*DIALECT_SYLLABLES, "unseen"])


def test_posteriors_are_soft_for_mixed_texts(spark, classifier):
    texts = [
        generate_mixed_text(99, 0, 50),
        generate_mixed_text(100, 100, 51),
        None,
        " ka  lo\n",
        " ka  lo\n",
        " ka  lo\n",
    ]
    docs_df = documents(spark, texts, [0, 1, 2, 3, 3, None])
    rows = {row.doc_id: row for row in domain_posteriors(docs_df, classifier).collect()}
    assert rows[0].posterior == pytest.approx([1, 0, 0], abs=1e-3)
    assert rows[1].posterior == pytest.approx([0.5, 0.5, 0], abs=0.1)
    assert rows[2].posterior == pytest.approx([21 / 41, 20 / 41, 0], abs=1e-6)
    assert rows[3].posterior == pytest.approx(rows[None].posterior)
    assert [(rows[n].n_rows, rows[n].n_tokens) for n in (0, 2, 3)] == [
        (1, 99),
        (1, 0),
        (2, 2),
    ]


@pytest.mark.parametrize(("south_share", "reachable"), [(0.55, True), (0.99, False)])
def test_sampling_rates_solve_bounded_least_squares(
    spark, classifier, south_share, reachable
):
    """Every document contains both domains, so each sampling rate affects both token totals."""
    texts = [generate_mixed_text(100 + 3 * (n % 5), 105, n) for n in range(60)]
    weights = {"north": 1 - south_share, "south": south_share, "unseen": 0.5}
    mixture = fit_mixture(
        documents(spark, texts), classifier, weights, 9_000, 1.5, max_steps=25
    )
    rows = mixture.rates.collect()
    rates = np.array([row.rate for row in rows])
    domain_tokens = np.array(
        [row.n_tokens * np.array(row.posterior[:2]) for row in rows]
    )
    residual = 9_000 * np.array([1 - south_share, south_share]) - rates @ domain_tokens
    assert list(mixture.expected_tokens.values())[:2] == pytest.approx(
        rates @ domain_tokens
    )
    assert 0 <= rates.min() < rates.max() <= 1.5
    assert (np.abs(residual).max() <= 9) == reachable
    # At the optimum, another projected gradient step leaves the rates unchanged.
    step = (
        domain_tokens
        @ (residual / domain_tokens.sum(axis=0))
        / domain_tokens.sum(axis=1)
    )
    assert np.clip(rates + step, 0, 1.5) == pytest.approx(rates, abs=0.02)


def test_resample_upsamples_and_downsamples_rows(spark, classifier):
    texts = [
        generate_mixed_text(50, 0, n) if n % 4 else generate_mixed_text(0, 50, n)
        for n in range(400)
    ]
    docs_df = documents(spark, [*texts, None])
    resampled_df = resample(
        docs_df, fit_mixture(docs_df, classifier, {"north": 1, "south": 3})
    )
    copy_counts = Counter(row.doc_id for row in resampled_df.collect())
    assert resampled_df.columns == docs_df.columns
    assert {copy_counts[n] for n in range(0, 400, 4)} == {3} and not copy_counts[400]
    assert copy_counts.total() == pytest.approx(400, abs=25)


def test_query_matches_target_language_weights(spark, odd_corpus):
    result_df = queries.domain_mixture(spark, odd_corpus)
    rates = result_df.toPandas().set_index("doc_id")
    language_tokens = (
        rates.filter(like="p_").mul(rates["rate"] * rates["n_tokens"], axis=0).sum()
    )
    assert not uses_python_udf(result_df)
    assert list(language_tokens / rates["n_tokens"].sum()) == pytest.approx(
        list(recipe.LANGUAGE_WEIGHTS.values()), abs=2e-3
    )
    labelled_ids = {row["doc_id"] for row in read_rows(odd_corpus, "labels")}
    docs = read_rows(odd_corpus, "documents")
    predictions = rates.filter(like="p_").idxmax(axis=1)
    assert all(
        rates["n_tokens"][doc["doc_id"]] == len(split_words(doc["text"]))
        for doc in docs
    )
    unseen_docs = [
        doc for doc in docs if doc["lang"] and doc["doc_id"] not in labelled_ids
    ]
    assert (
        np.mean(
            [predictions[doc["doc_id"]] == f"p_{doc['lang']}" for doc in unseen_docs]
        )
        > 0.95
    )
