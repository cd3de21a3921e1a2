"""Detect and drop training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.llm.documents import ROW_KEYS, filter_selected_rows, row_keys
from partkin.llm.positional_index import build_index, get_indexed_documents, search
from partkin.llm.steps import save
from partkin.operators.joins import skew_join
from partkin.sources.scratch import drop_materialized


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Measure each row's overlap with the items (``item_id``, ``text``) in ``benchmark``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Returns
    ``doc_id``, ``digest``, ``n_words``; ``n_hit``, the number of words in exact window matches;
    ``item_ids``, the ids of those items as sorted strings; ``n_near``, the number of words in matches
    interrupted by up to ``slop`` inserted words; and ``contaminated``, which is ``n_hit > 0``.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate
    documents and those with a null id each get a result row. Duplicate items count once, and an item
    with a null id can match but is omitted from ``item_ids``. An empty benchmark flags no documents,
    and empty ``documents`` gives an empty result.
    """
    index = build_index(documents)
    is_exact = F.col("exact")
    span = F.struct("start", "end")
    hits = (
        search(index, benchmark, window, slop)
        .select(*row_keys(F.col("digest")), "item_id", "start", "end", "exact")
        .groupBy(*ROW_KEYS)
        .agg(
            _count_covered_words(F.collect_set(F.when(is_exact, span))).alias("n_hit"),
            F.array_sort(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                "item_ids"
            ),
            _count_covered_words(F.collect_set(F.when(~is_exact, span))).alias(
                "n_near"
            ),
        )
    )
    indexed_docs = get_indexed_documents(index).select("*", *row_keys(F.col("digest")))
    report = save(
        skew_join(indexed_docs, hits, ROW_KEYS, "left").select(
            "doc_id",
            "digest",
            F.col("n_words").cast("long"),
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.zeroifnull("n_near").alias("n_near"),
        )
    )
    drop_materialized(index)
    return report.withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the uncontaminated rows with all their columns, deduplicated by id and text."""
    report = measure_contamination(documents, benchmark, window, slop=0)
    return filter_selected_rows(documents, report.filter(~F.col("contaminated")))


def _count_covered_words(spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    initial = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), initial, add_span)["words"]
