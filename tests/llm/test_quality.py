from itertools import product

import numpy as np

from staycast.llm import quality, queries, recipe
from staycast.llm.crf import LinearChainCRF, fit_crf
from staycast.llm.queries_sql import BASE_QUALITY_MEASURES
from staycast.operators.sizing import local_table
from tests.llm.samples import documents, generate_text, read_rows, run_sql

# A synthetic navigation bar.
NAV_MENU_TEMPLATE = "Home | News {0} | Shop {0} | Sign in | Contact | Help {0}"


def path_features(features: np.ndarray, states: tuple[int, ...]) -> np.ndarray:
    transition_counts = np.bincount(
        [2 * a + b for a, b in zip(states, states[1:])], minlength=4
    )
    return np.concatenate([np.array(states) @ features, transition_counts])


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    lengths = np.array([1, 0, 7, 2, 9, 8])
    features = rng.normal(size=(lengths.sum(), 3))
    expected = []
    parameters = np.append(model.weights, model.transitions)
    for sequence in filter(len, np.split(features, lengths.cumsum())):
        paths = product((0, 1), repeat=len(sequence))
        expected += max(
            paths, key=lambda path: path_features(sequence, path) @ parameters
        )
    assert model.decode(features, lengths).tolist() == expected


def test_fit_crf_maximizes_regularized_conditional_likelihood():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 6, 30)
    features = rng.normal(size=(lengths.sum(), 2))
    states = (features[:, 0] + rng.normal(size=len(features)) > 0).astype(int)
    model = fit_crf(features, states, lengths, penalty=1.0)
    gradient = parameters = np.append(model.weights, model.transitions)
    for sequence, labels in zip(
        *(np.split(a, lengths.cumsum()[:-1]) for a in (features, states))
    ):
        paths = np.array(
            [path_features(sequence, p) for p in product((0, 1), repeat=len(sequence))]
        )
        potentials = np.exp(paths @ parameters)
        gradient = (
            gradient
            + potentials @ paths / potentials.sum()
            - path_features(sequence, tuple(labels))
        )
    assert np.abs(gradient).max() < 0.1


def test_query_metrics_match_sql_and_predictions_match_labels(spark, odd_corpus):
    rows = queries.line_quality(spark, odd_corpus).collect()
    assert sorted(row[:7] for row in rows) == sorted(
        run_sql(BASE_QUALITY_MEASURES, odd_corpus)
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = {row["doc_id"]: row["quality"] for row in read_rows(odd_corpus, "labels")}
    eval_rows = [row for row in rows if not row.base_failed and row.doc_id in labels]
    assert {labels[row.doc_id] for row in eval_rows} == {0, 1}
    assert all(row.kept == labels[row.doc_id] for row in eval_rows)


def test_model_trained_on_document_labels_detects_boilerplate_in_unseen_texts(
    spark, medium_dir
):
    menu = "\n".join(map(NAV_MENU_TEMPLATE.format, range(3)))
    texts = [
        f"{menu}\n\n{generate_text(1, 9)}\nYes.\n{generate_text(2, 9)}",
        f"{generate_text(3, 1)}\n{menu}",
        None,
    ]
    docs_df = documents(spark, [*texts, texts[0]], [None, 1, 2, None])
    rules = recipe.quality_rules(spark, medium_dir)
    page, low_quality, empty, duplicate = quality.assess_quality(
        docs_df, rules
    ).collect()
    assert (page.boilerplate_lines, page.kept, duplicate) == ([0, 1, 2], True, page)
    assert not low_quality.base_failed and not low_quality.kept
    assert empty[1:] == (0, 0, 0, 0, 0, True, False, 0.0, [])
    assert quality.filter_by_quality(docs_df, rules).collect() == docs_df.collect()[::3]


def test_model_trained_on_line_labels_detects_boilerplate(spark):
    rows = [
        (f"{generate_text(n, 6)}\n\nPAGE {n} OF 2024", [True, True, None, False])
        for n in range(30)
    ]
    model = quality.fit_line_model(
        local_table(spark, rows, "text string, label array<boolean>")
    )
    docs_df = documents(spark, [f"PAGE 77 OF 1999\n{generate_text(99)}"])
    report_df = quality.assess_quality(docs_df, quality.QualityRules(model))
    assert report_df.first().boilerplate_lines == [0]


def test_classifies_all_lines_as_content_without_training_data(spark):
    model = quality.fit_line_model(local_table(spark, [], "text string, label int"))
    report_df = quality.assess_quality(
        documents(spark, [generate_text(1)]), quality.QualityRules(model)
    )
    assert report_df.first().content_share == 1
