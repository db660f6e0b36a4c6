"""Test operators on the salted join path, used when lookup tables are too large to broadcast."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.corpus import document_key
from staycast.llm.embedding_duplicates import group_similar_embeddings
from staycast.llm.mixing import Mixture, resample
from staycast.llm.simhash import drop_near_duplicates
from staycast.operators.sizing import attach, local_table
from tests.llm.samples import documents, generate_text


@pytest.fixture(autouse=True)
def no_lookup_is_small(monkeypatch):
    join_type, _ = attach.__defaults__
    monkeypatch.setattr(attach, "__defaults__", (join_type, -1))


def with_metadata(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumn("metadata", F.create_map(F.lit("id"), "doc_id"))


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    texts = [generate_text(1)] * 30 + [
        generate_text(2),
        generate_text(3),
        generate_text(3),
        None,
        "",
    ]
    docs_df = with_metadata(documents(spark, texts, [*range(31), 31, 31, 32, 33]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.metadata["id"] for row in deduplicated_df.collect()) == [
        0,
        30,
        31,
        32,
    ]


def test_resample_emits_requested_copies_per_document(spark):
    docs_df = with_metadata(
        documents(spark, [generate_text(seed) for seed in range(4)])
    )
    rates_df = docs_df.select(*document_key(), F.col("doc_id").alias("copies"))
    resampled_df = resample(docs_df, Mixture(rates_df, {}, {}))
    assert resampled_df.columns == docs_df.columns
    assert sorted(row.metadata["id"] for row in resampled_df.collect()) == [
        1,
        2,
        2,
        3,
        3,
        3,
    ]


def test_transitively_linked_vectors_form_one_component(spark):
    vectors = [[1.0, 0.0], [1.0, 0.4], [1.0, 0.9], [1.0, 0.9], [-1.0, 0.0]]
    embeddings_df = local_table(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )
    actual = (
        group_similar_embeddings(embeddings_df)
        .select("vec_id", "n_links", "component_id")
        .collect()
    )
    assert sorted(actual) == [(0, 1, 0), (1, 3, 0), (2, 2, 0), (3, 2, 0), (4, 0, 4)]
