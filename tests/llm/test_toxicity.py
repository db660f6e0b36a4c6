import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from staycast.llm import queries, string_kernel, toxicity
from staycast.llm.spans import Spans
from staycast.operators.sizing import local_table
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, read_rows

# Mild insults to insert into synthetic sentences.
INSULTS = ("idiot", "stupid", "worthless")


def subsequence_weights(string: str) -> Counter:
    padded, weights, sum_of_squares = f"\n{string}\n", Counter(), 0
    for length in string_kernel.SUBSEQUENCE_LENGTHS:
        for indices in combinations(range(len(padded)), length):
            if (
                n_skipped := indices[-1] - indices[0] + 1 - length
            ) <= string_kernel.MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**n_skipped
                )
                sum_of_squares += string_kernel.DECAY ** (2 * n_skipped)
    return Counter(
        {key: weight / sum_of_squares**0.5 for key, weight in weights.items()}
    )


def test_kernel_matrix_matches_reference():
    strings = ["idiot", "idxiot", "banana", "ananas", "é", "", "straße"]
    weights = list(map(subsequence_weights, strings))
    expected = [[sum(a[key] * b[key] for key in a) for b in weights] for a in weights]
    actual = string_kernel.kernel_matrix(pa.array(strings), pa.array(strings))
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_svm_margins_are_weighted_sums_of_landmark_kernels():
    strings = pa.array(
        ["idiot", "idiots", "riot", "idiom", "patriot", "radio", "iota", "audit"]
    )
    labels = np.array([1.0, 1, -1, -1, -1, -1, -1, -1])
    svm = string_kernel.fit_svm(strings, labels, np.full(8, 20.0), strings[:4])
    margins = svm.margins(strings)
    kernels = string_kernel.kernel_matrix(strings, strings[:4])
    assert (np.sign(margins) == labels).all()
    assert np.linalg.lstsq(kernels, margins + 1)[1] < 1e-9


def test_extracts_normalized_spans():
    spans = Spans.of(pa.array(["You,FOOL! a b", "c d e x-1y", "", "f g"]))
    actual = np.split(
        spans.strings.take(spans.codes).to_numpy(False), spans.counts.cumsum()[:-1]
    )
    assert list(map(set, actual)) == [
        {"youfool", "you", "fool", "a", "b"},
        {"c", "d", "e", "cde", "xy", "x", "y"},
        set(),
        {"f", "g"},
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train a toxicity model on labelled sentences that contain no obfuscated insults."""
    rng = random.Random(0)
    rows = [(None, 0), ("", 1), ("idiot", None)]
    for seed in range(600):
        words = generate_text(seed, 1).split()
        is_toxic = seed % 5 == 0
        if is_toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((" ".join(words), int(is_toxic)))
    return toxicity.fit_toxicity(local_table(spark, rows, "text string, label int"))


def test_detects_obfuscated_insults_in_long_texts(spark, model):
    # Synthetic obfuscations.
    obfuscated_insults = [
        "IDIOT!",
        "i.d.i.o.t",
        "i d i o t",
        "idiiot",
        "stuxpid",
        "worth-less",
        "worthxless",
    ]
    obfuscated_insults += [
        "st*upid",
        "you,idiot",
        "kalomi" * 20 + "worthless" + "suta" * 20,
    ]
    toxic_texts = [
        f"{generate_text(n + 1_000, 400)} {insult}"
        for n, insult in enumerate(obfuscated_insults)
    ]
    clean_texts = [generate_text(n + 2_000, 400) for n in range(10)] + EDGE_CASE_TEXTS
    rows = toxicity.score_toxicity(
        documents(spark, toxic_texts + clean_texts), model
    ).collect()
    assert [row.predicted for row in rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert [row.worst_span for row in rows[:3]] == ["idiot"] * 3
    assert all(0 <= row.score <= 1 for row in rows)


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    docs_df = documents(
        spark, ["Ka lo stupid.", None, "Ka lo.", "Ka lo."], [1, None, 2, 2]
    )
    assert toxicity.drop_toxic(docs_df, model).collect() == docs_df.collect()[1:]


def test_predicts_non_toxic_when_trained_without_toxic_examples(spark):
    negative_only_model = toxicity.fit_toxicity(
        local_table(spark, [("Ka lo.", 0)], "text string, label int")
    )
    assert (
        toxicity.score_toxicity(documents(spark, ["idiot"]), negative_only_model)
        .first()
        .predicted
        == 0
    )


def test_held_out_accuracy(spark, odd_corpus):
    rows = queries.toxicity_scores(spark, odd_corpus).collect()
    assert len(rows) == len(read_rows(odd_corpus, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(odd_corpus, "labels")}
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.75 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.05 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
