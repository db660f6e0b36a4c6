import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from staycast.llm import queries, urls
from staycast.llm.markov import fit_markov
from staycast.llm.queries_sql import URL_RULE_VERDICTS
from staycast.operators.sizing import local_table
from tests.llm.samples import generate_text, run_sql, with_conflicting_columns


def extract_byte_transitions(text: str, order: int) -> list[tuple[bytes, int]]:
    padded = b"\xfe" * order + text.encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def test_markov_model_matches_witten_bell_reference(spark):
    texts = ["abab", "abé", "abab", "", "bba"]
    transition_counts = defaultdict(Counter)
    for context, byte in (
        transition
        for text in texts
        for n in range(4)
        for transition in extract_byte_transitions(text, n)
    ):
        transition_counts[context][byte] += 1

    def log_probability(context: bytes, byte: int) -> float:
        prob = 1 / 256
        for counts in (transition_counts[context[3 - n :]] for n in range(4)):
            if counts.total() >= 2:
                prob = (counts[byte] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    model = fit_markov(local_table(spark, zip(texts), "text string"), 3, 2, 1_000)
    eval_texts = ["abab", "", "zéb"]
    expected = [
        sum(log_probability(*s) for s in extract_byte_transitions(t, 3))
        / len(extract_byte_transitions(t, 3))
        for t in eval_texts
    ]
    assert model.log_likelihood(pa.array(eval_texts)) == pytest.approx(expected)


def test_model_classifies_unseen_urls(spark):
    # Synthetic URLs with a different vocabulary for each class.
    def generate_url(seed: int) -> str:
        words = generate_text(
            seed, 1, "win bet 4u x-" if seed % 2 else "lib ra ry no te"
        ).split()
        return f"https://{words[1]}.example/{'/'.join(words[2 : 3 + seed % 4])}"

    labelled_rows = [
        (generate_url(n), (urls.ALLOW, urls.BLOCK)[n % 2]) for n in range(400)
    ] + [(None, None)]
    model = urls.fit_url_model(
        local_table(spark, labelled_rows, "url string, verdict string"), max_ngrams=300
    )
    pages_df = local_table(
        spark,
        [(n, generate_url(n)) for n in range(400, 600)],
        "page_id long, url string",
    )
    rows = urls.classify_urls(pages_df, [], model).collect()
    assert all(row.verdict == (urls.ALLOW, urls.BLOCK)[row.page_id % 2] for row in rows)
    assert sum(row.block_probability for row in rows) == pytest.approx(100, abs=5)


def test_query_applies_longest_matching_rule(spark, odd_corpus):
    rows = queries.url_verdicts(spark, odd_corpus).collect()
    rule_verdicts = [(*row[:4], row.rule and row.verdict) for row in rows]
    assert sorted(rule_verdicts) == sorted(run_sql(URL_RULE_VERDICTS, odd_corpus))
    assert {row.verdict for row in rows if row.rule is None} == {urls.ALLOW, urls.BLOCK}


def test_only_rules_block_urls_without_training_data(spark):
    model = urls.fit_url_model(local_table(spark, [], "url string, verdict string"))
    rules = [
        urls.Rule(urls.BLOCK, "a.example"),
        urls.Rule(urls.ALLOW, "example", "/xy"),
    ]
    rows = [(None, None), (1, "ftp://a.example/xy"), (1, "ftp://a.example/xy")]
    pages_df = with_conflicting_columns(
        local_table(spark, rows, "page_id long, url string")
    )
    assert [
        r.verdict for r in urls.classify_urls(pages_df, rules, model).collect()
    ] == ["allow", "block", "block"]
    assert urls.classify_urls(pages_df.limit(0), rules, model).collect() == []
