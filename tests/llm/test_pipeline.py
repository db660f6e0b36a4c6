from collections import Counter

import pytest

import corpus_pipeline
from staycast.llm.corpus import read_table
from staycast.llm.recipe import LANGUAGE_WEIGHTS
from staycast.sources.files import stage_table
from tests.llm.samples import read_rows, with_conflicting_columns, split_words


@pytest.fixture(scope="module")
def results(spark, odd_corpus) -> dict[str, list]:
    """Collect each stage's rows for input with edge-case texts, duplicates and extra columns."""
    docs_df = read_table(spark, odd_corpus, "documents")
    null_id_df = docs_df.filter("doc_id < 20").selectExpr(
        "NULL AS doc_id", *docs_df.columns[1:]
    )
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id < 50")).union(null_id_df)
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_table(stage(spark, docs_df, odd_corpus), name)
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def ids(rows: list) -> set:
    return {row.doc_id for row in rows}


def test_filters_only_remove_rows(results):
    row_counts = [Counter(rows) for rows in list(results.values())[:-1]]
    assert all(
        0 < after.total() and after < before
        for before, after in zip(row_counts, row_counts[1:])
    )


def test_drops_low_quality_and_toxic_documents_and_keeps_clean_ones(
    results, odd_corpus
):
    labels = read_rows(odd_corpus, "labels")
    low_quality_ids = {row["doc_id"] for row in labels if row["quality"] == 0}
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"] == 1}
    clean_ids = {row["doc_id"] for row in labels} - low_quality_ids - toxic_ids
    assert not low_quality_ids & ids(results["quality_rules"])
    assert len(toxic_ids & ids(results["toxicity"])) <= 0.1 * len(toxic_ids)
    assert len(clean_ids & ids(results["toxicity"])) >= 0.9 * len(clean_ids)


def test_removes_duplicates(results):
    rows = results["simhash_near_dedup"]
    assert len(rows) == len(ids(rows)) == len({row.text for row in rows})


def test_language_shares_approximate_target_weights(results):
    word_counts = Counter()
    for row in filter(lambda row: row.lang, results["mixing"]):
        word_counts[row.lang] += len(split_words(row.text))
    shares = {
        language: count / word_counts.total() for language, count in word_counts.items()
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.12)


def test_every_remaining_document_is_packed(results):
    pieces = results["packing"]
    assert ids(pieces) == ids(results["mixing"])
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (1024 - row.offset) for row in pieces
    )


def test_empty_tables(spark, odd_corpus, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, odd_corpus, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
