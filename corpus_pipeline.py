"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` holds the training tables for its model.
All stages except the last filter rows and preserve the schema. See the underlying operators for
how each stage handles nulls, duplicate rows, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from staycast.llm import mixing, packing, quality, recipe, simhash, toxicity
from staycast.llm.corpus import read_table
from staycast.operators.sizing import spread
from staycast.sources.files import stage_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or mostly boilerplate."""
    return quality.filter_by_quality(
        spread(docs, "doc_id"), recipe.quality_rules(spark, sf_dir)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain insults. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        spread(docs, "doc_id"), recipe.train_toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash group. Texts with no words form a single group."""
    return simhash.drop_near_duplicates(spread(docs, "doc_id"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the largest corpus with the target language mix, dropping texts with no words.

    Sampling rates are capped at 1, since upsampling would reintroduce duplicates.
    """
    classifier = recipe.train_language_classifier(spark, sf_dir)
    weights = recipe.LANGUAGE_WEIGHTS
    mixture = mixing.fit_mixture(
        spread(docs, "doc_id"), classifier, weights, max_rate=1.0
    )
    return mixing.resample(docs, mixture)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    packed = packing.pack_pieces(recipe.build_token_pieces(spread(docs, "doc_id")))
    return packed.select(*(name for name in packed.columns if name != "ids"), "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to shared staging as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs
