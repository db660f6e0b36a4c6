"""Production settings and model training helpers shared by the queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm import packing, quality, toxicity
from staycast.llm.corpus import fold_id, sample_labelled_documents, read_table
from staycast.llm.domains import DomainClassifier, fit_domain_classifier
from staycast.llm.urls import ALLOW, BLOCK, Rule

# Maximum number of labelled documents used to train each model.
LANGUAGE_SAMPLE = 10_000
QUALITY_SAMPLE = 3_000
TOXICITY_SAMPLE = 8_000

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# Target fraction of tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def train_language_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a classifier for the target languages on the documents listed in ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    labelled_ids = read_table(spark, data_dir, "labels").select("doc_id")
    languages = docs.select("doc_id", "lang").join(labelled_ids, "doc_id", "left_semi")
    labelled = sample_labelled_documents(docs, languages, "lang", LANGUAGE_SAMPLE)
    return fit_domain_classifier(labelled, list(LANGUAGE_WEIGHTS))


def quality_rules(spark: SparkSession, data_dir: str) -> quality.QualityRules:
    """Build rules with the default thresholds and a line model trained on ``labels.quality``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    labelled = sample_labelled_documents(docs, labels, "quality", QUALITY_SAMPLE)
    return quality.QualityRules(quality.fit_line_model(labelled))


def is_toxicity_holdout() -> Column:
    """Return a predicate for the 25% of documents held out to test the toxicity model."""
    return fold_id(4).eqNullSafe(2)


def is_language_model_holdout() -> Column:
    """Return a predicate for the 10% of documents held out from language model training."""
    return fold_id(10).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``labels.toxic``, excluding the holdout set."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    labels = labels.filter(~is_toxicity_holdout())
    return toxicity.fit_toxicity(
        sample_labelled_documents(docs, labels, "toxic", TOXICITY_SAMPLE)
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents into pieces and add a checksum of each piece's token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.tokenize_and_split(docs, tokenizer_file, END_OF_DOCUMENT).withColumn(
        "ids_crc32", F.crc32("ids")
    )
