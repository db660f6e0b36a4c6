"""Queries that run each operator on its full table with production settings.

Each query is called as ``query(spark, data_dir)``, where ``data_dir`` contains the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm import chat, packing, quality, recipe, simhash, toxicity, urls
from staycast.llm.corpus import read_repartitioned, read_table
from staycast.llm.embedding_duplicates import group_similar_embeddings
from staycast.llm.language_model import fit_language_model, score_texts
from staycast.llm.licenses import scan_licenses
from staycast.llm.mixing import fit_mixture


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copies for the target mix."""
    classifier = recipe.train_language_classifier(spark, data_dir)
    docs = read_repartitioned(spark, data_dir, "documents")
    mixture = fit_mixture(docs, classifier, recipe.LANGUAGE_WEIGHTS)
    posteriors = (
        F.col("posterior")[i].alias(f"p_{domain}")
        for i, domain in enumerate(classifier.domains)
    )
    return mixture.rates.select(
        "doc_id", "n_rows", "n_tokens", *posteriors, "rate", "copies"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and ``kept`` flag."""
    rules = recipe.quality_rules(spark, data_dir)
    return quality.assess_quality(
        read_repartitioned(spark, data_dir, "documents"), rules
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. ``held_out`` marks the holdout set."""
    model = recipe.train_toxicity_model(spark, data_dir)
    scored = toxicity.score_toxicity(
        read_repartitioned(spark, data_dir, "documents"), model
    )
    held_out = recipe.is_toxicity_holdout().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "worst_span")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed 1,024-token sequences."""
    pieces = recipe.build_token_pieces(read_repartitioned(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.9), its group and whether it is kept."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document matches, by full text or by notice."""
    return scan_licenses(read_repartitioned(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return chat.render_perspectives(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained without ``held_out`` rows."""
    docs = read_repartitioned(spark, data_dir, "documents")
    held_out = recipe.is_language_model_holdout()
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.smoothing.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_repartitioned(spark, data_dir, "documents")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to models trained on rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    model = urls.fit_url_model(urls.apply_rules(pages, recipe.URL_RULES))
    return urls.classify_urls(pages, recipe.URL_RULES, model)
