"""Helpers for reading document tables and joining results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.llm.steps import save_with_metrics

# Maximum number of ids (eight bytes each) to broadcast for map-side filtering of documents.
BROADCAST_IDS = 4_000_000


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def text_digest() -> Column:
    """Return a hash that distinguishes different texts with the same ``doc_id``."""
    return F.xxhash64(text_bytes()).alias("digest")


def _id_key() -> Column:
    return F.coalesce(doc_id(), F.lit(0)).alias("id_key")


def row_keys(digest: Column) -> list[Column]:
    """Return two non-null join keys for matching results to their source rows."""
    return [_id_key(), F.xxhash64(digest, doc_id().isNull()).alias("text_key")]


ROW_KEYS = ["id_key", "text_key"]


def filter_selected_rows(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Filter ``documents`` to the ``selected`` subset, keeping all columns.

    ``selected`` identifies rows by ``doc_id`` and ``digest``. Rows with the same id and text are
    deduplicated, map-side before any shuffle, so a heavily duplicated row does not cause skew.

    Texts are shuffled only if their id is not unique, or if there are too many ids to broadcast.
    """
    keyed_rows = documents.select(*row_keys(text_digest()), F.struct("*").alias("row"))
    selected_keys = selected.select(*row_keys(F.col("digest")))

    def deduplicate_and_filter(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(ROW_KEYS).join(
            selected_keys.distinct(), ROW_KEYS, "left_semi"
        )

    flagged_ids, metrics = save_with_metrics(
        _dropped_or_shared_ids(documents, selected),
        ids=F.count("*"),
        wanted=F.count_if("wanted"),
    )
    if metrics["ids"] > BROADCAST_IDS:
        return deduplicate_and_filter(keyed_rows).select("row.*")
    result = keyed_rows.join(
        F.broadcast(flagged_ids.select("id_key")), "id_key", "left_anti"
    )
    if metrics["wanted"]:
        shared_ids = F.broadcast(flagged_ids.filter("wanted").select("id_key"))
        result = result.unionByName(
            deduplicate_and_filter(keyed_rows.join(shared_ids, "id_key", "left_semi"))
        )
    return result.select("row.*")


def _dropped_or_shared_ids(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return each unselected or non-unique ``id_key``; ``wanted`` marks those with a selected row."""
    input_ids = documents.select(_id_key(), F.lit(False).alias("chosen"))
    return (
        input_ids.union(selected.select(_id_key(), F.lit(True)))
        .groupBy("id_key")
        .agg(
            F.count_if(~F.col("chosen")).alias("rows"),
            F.bool_or("chosen").alias("wanted"),
        )
        .filter((F.col("rows") > 1) | ~F.col("wanted"))
    )
