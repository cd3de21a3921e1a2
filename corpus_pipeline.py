"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Null text is treated as empty but stays null in the output. The three filter stages
deduplicate rows with the same id and text, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partkin.llm import bpe, pii
from partkin.llm.decontamination import drop_contaminated
from partkin.llm.quality import drop_low_quality
from partkin.llm.simhash import drop_near_duplicates
from partkin.llm.steps import save
from partkin.llm.tables import Corpus, load_vocabulary
from partkin.sources.scratch import drop_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a model trained on the trusted documents."""
    return drop_low_quality(docs, Corpus(spark, sf_dir).trusted)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids``, ``token_starts`` and ``n_tokens`` columns."""
    encoded = bpe.encode(docs, load_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for stage_index, (_, stage) in enumerate(STAGES):
        previous = docs
        docs = save(stage(spark, docs, sf_dir))
        if stage_index:
            drop_materialized(previous)
    return docs
