"""Queries that run each operator on a full corpus table and return a compact, auditable result.

Operator outputs such as texts, spans and tokens are summarized as counts and SHA-256 digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partkin.llm import bpe, chat, pii
from partkin.llm.chat import template
from partkin.llm.decontamination import measure_contamination
from partkin.llm.embeddings import group_similar_embeddings
from partkin.llm.maxent import MaxEnt
from partkin.llm.pii.candidates import BASE_KINDS
from partkin.llm.quality import classify_quality
from partkin.llm.simhash import cluster_by_simhash
from partkin.llm.substrings import remove_repeats
from partkin.llm.tables import Corpus, load_vocabulary
from partkin.llm.tasks import ColumnBatch, map_partitions, slice_batches
from partkin.llm.url_rules import ALLOW, BLOCK
from partkin.llm.urls import classify_urls, mine_url_rules

# Manually curated URL rules, as (host, path, verdict).
LISTED_URLS = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

_DIGEST_BATCH_SIZE = 4096


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and component at Hamming distance <= 2."""
    clusters = cluster_by_simhash(
        Corpus(spark, data_dir).documents, shingle_words=3, max_bits=2
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clusters.select("doc_id", fingerprint, "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the corpus."""
    documents = Corpus(spark, data_dir).documents
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = MaxEnt.fit(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity 0.9, its cluster and keep flag."""
    return group_similar_embeddings(
        Corpus(spark, data_dir).table("embeddings"), threshold=0.9
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word sequences that occur earlier in the corpus."""
    cleaned = remove_repeats(Corpus(spark, data_dir).documents, min_words=20)
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts and digest, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.base)
    return pii.find_personal_data(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        _sha256(format_spans(base_spans), "base"),
        format_spans(F.col("spans")).alias("spans"),
    )


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format turn rows as chats, parse the formatted text back, and hash each conversation.

    Hashing needs a conversation's parts in order, so one task streams them in constant memory.
    """
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    formatted = chat.format_chats(chat.records_from_turns(turns.repartition("conv_id")))
    parsed = formatted.withColumn("turns", template.parse(F.col("formatted")))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts = parsed.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("text"),
        template.extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias(
            "loss"
        ),
        F.length("formatted").alias("formatted_chars"),
    )
    return map_partitions(
        parts.sortWithinPartitions("conv_id", F.asc_nulls_last("part")),
        _digest_conversations,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, and its keep flag."""
    corpus = Corpus(spark, data_dir)
    return classify_quality(corpus.documents, corpus.trusted).drop("digest")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_dir)
    return bpe.encode(
        Corpus(spark, data_dir).documents, vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ","), "ids"),
        _sha256(F.col("decoded"), "decoded"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: matched words and items."""
    corpus = Corpus(spark, data_dir)
    return measure_contamination(
        corpus.documents, corpus.table("benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ","), "items"),
        "contaminated",
        "n_near",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the manual URL rules, falling back to rules mined from labels."""
    corpus = Corpus(spark, data_dir)
    manual_rules = spark.createDataFrame(
        LISTED_URLS, "host string, path string, verdict string"
    )
    mined_rules = mine_url_rules(corpus.labeled_urls)
    return classify_urls(corpus.table("pages"), manual_rules, mined_rules).drop("url")


def _sha256(value: Column, prefix: str) -> Column:
    return F.sha2(value, 256).alias(f"{prefix}_sha256")


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    buffer = []
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
        }
        for part in parts:
            turns_hash.update(part["text"].encode())
            loss_hash.update(part["loss"].encode())
            totals["n_turns"] += part["n_turns"]
            totals["loss_chars"] += len(part["loss"])
            totals["formatted_chars"] += part["formatted_chars"]
        buffer.append(
            totals
            | {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
        )
        if len(buffer) == _DIGEST_BATCH_SIZE:
            yield pa.Table.from_pylist(buffer).to_pydict()
            buffer = []
    if buffer:
        yield pa.Table.from_pylist(buffer).to_pydict()
