"""Top-k candidate generation per visitor, without shuffling a row for every rule.

Each key's rules are split into pages in descending order of confidence. Pages are joined as arrays
to the visitors who searched the key and aggregated per visitor, keeping only the keys that can
still reach the top k.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.operators.joins import (
    add_lookup_column,
    lookup_join,
    prefilter_by_keys,
    skew_join,
)
from partkin.operators.pairs import tiled_join
from partkin.operators.parallelism import estimate_num_tasks
from partkin.operators.sequences import global_rank
from partkin.sources.scratch import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
)
from partkin.sources.workers import prepare_workers

# Tuning parameters: these affect performance, never the result.
RULES_PER_PAGE = 128
PAGES_PER_BATCH = 16_000
_BATCHES_PER_TASK = 8
_DEPTH_GROWTH_FACTOR = 4


def find_top_k_candidates(visits: DataFrame, rules: DataFrame, limit: int) -> DataFrame:
    """Return partial scores for each unvisited key that may rank in a visitor's top ``limit``.

    A candidate's rows add up to its score, the sum of ``confidence`` over the rules of all the
    visitor's keys. Each key's rules are scanned in descending order of confidence until the unread
    rules combined cannot reach the score at rank ``limit``. Only the remaining candidates are then
    looked up in the truncated rule lists, so a hot key's rules are not replicated to each of its
    visitors.
    """
    prepare_workers(visits.sparkSession)
    page_counts = rules.groupBy("part_key").agg(
        F.ceil(F.count("*") / RULES_PER_PAGE).alias("pages")
    )
    multi_page_keys = materialize(page_counts.filter(F.col("pages") > 1))
    multi_page_rules = materialize(
        _with_page_number(skew_join(rules, multi_page_keys, "part_key"))
    )
    single_page_rules = skew_join(rules, multi_page_keys, "part_key", "left_anti")
    single_page_rules = single_page_rules.withColumns(
        {"pages": F.lit(1), "page": F.lit(1)}
    )
    pages = materialize(
        _group_into_pages(single_page_rules.unionByName(multi_page_rules))
    )

    pending_visits = visits
    pending_pages = pages
    depth = 1
    candidate_dfs = []
    truncated_dfs = []
    while True:
        candidates, metrics = materialize_with_metrics(
            _scan_top_pages(
                pending_visits, pending_pages, multi_page_keys, depth, limit
            ),
            unsettled=F.count_if(~F.col("settled")),
        )
        truncated = skew_join(
            pending_visits,
            multi_page_keys.filter(F.col("pages") > depth),
            "part_key",
            "left_semi",
        )
        if not metrics["unsettled"]:
            break
        rescan_visitors = materialize(
            candidates.filter(~F.col("settled")).select("visitor").distinct()
        )
        candidate_dfs.append(
            skew_join(candidates, rescan_visitors, "visitor", "left_anti")
        )
        truncated_dfs.append(
            skew_join(truncated, rescan_visitors, "visitor", "left_anti")
        )
        pending_visits = materialize(
            skew_join(pending_visits, rescan_visitors, "visitor", "left_semi")
        )
        pending_pages = prefilter_by_keys(pages, pending_visits, "part_key")
        depth = depth * _DEPTH_GROWTH_FACTOR

    candidates = reduce(DataFrame.union, candidate_dfs, candidates)
    candidates = candidates.select(
        "visitor", F.inline(F.arrays_zip("next", "confidence"))
    )
    truncated_visits = materialize(reduce(DataFrame.union, truncated_dfs, truncated))
    lookup_keys = tiled_join(
        candidates.select("visitor", "next"), truncated_visits, "visitor"
    )
    matched_rules = skew_join(
        lookup_keys, multi_page_rules, ["part_key", "next"]
    ).select(*candidates.columns)
    return matched_rules.union(candidates).toDF("visitor", "part_key", "confidence")


def _with_page_number(rules: DataFrame) -> DataFrame:
    """Add each rule's 1-based ``page`` number within its key's rule list."""
    ranked = global_rank(rules, ["part_key", F.desc("confidence"), "next"], "rule")
    ranked = add_lookup_column(
        ranked, ranked.groupBy("part_key").min("rule"), "part_key", "first"
    )
    page = F.floor((F.col("rule") - F.col("first")) / RULES_PER_PAGE) + 1
    return ranked.select(*rules.columns, page.alias("page"))


def _group_into_pages(rules: DataFrame) -> DataFrame:
    """Aggregate rules into one row per page, with ``next`` and ``confidence`` as arrays."""
    sorted_rules = F.sort_array(F.collect_list(F.struct("confidence", "next"))).alias(
        "rules"
    )
    pages = rules.groupBy("part_key", "page", "pages").agg(sorted_rules)
    return pages.select("part_key", "page", "pages", "rules.next", "rules.confidence")


def _scan_top_pages(
    visits: DataFrame,
    pages: DataFrame,
    multi_page_keys: DataFrame,
    depth: int,
    limit: int,
) -> DataFrame:
    """Apply ``_prune_candidates`` to the first ``depth`` pages of each visited key."""
    visit_pages = lookup_join(visits, multi_page_keys, "part_key", "pages", default=1)
    visitor_pages = visit_pages.groupBy("visitor").agg(
        F.sum(F.least("pages", F.lit(depth))).alias("pages")
    )
    visitor_pages, observation = observe_metrics(visitor_pages, total=F.sum("pages"))
    shard_counts = visitor_pages.select(
        "visitor", F.ceil(F.col("pages") / PAGES_PER_BATCH).alias("shares")
    )
    shard_counts = materialize(shard_counts.filter(F.col("shares") > 1))

    is_truncated = (F.col("page") == depth) & (F.col("pages") > depth)
    unread_bound = F.when(is_truncated, F.array_min("confidence")).alias("rest")
    pages = pages.filter(F.col("page") <= depth).select(
        "part_key", "next", "confidence", unread_bound
    )
    visits_with_shards = lookup_join(
        visits, shard_counts, "visitor", "shares", default=1
    )
    candidates = _shard_candidates(
        skew_join(visits_with_shards, pages, "part_key", "left")
    )

    num_tasks = estimate_num_tasks(
        visits.sparkSession,
        observation.get["total"] or 0,
        PAGES_PER_BATCH * _BATCHES_PER_TASK,
    )
    batch_id = F.pmod(
        F.xxhash64("visitor", "share"), F.lit(num_tasks * _BATCHES_PER_TASK)
    )
    batches = (
        candidates.withColumn("batch", batch_id)
        .repartition(num_tasks, "batch")
        .groupBy("batch")
    )
    dtypes = dict(candidates.dtypes)
    schema = (
        f"visitor {dtypes['visitor']}, next {dtypes['next']}, confidence array<long>"
    )
    return batches.applyInArrow(
        lambda table: _prune_candidates(table, limit), f"{schema}, settled boolean"
    )


def _shard_candidates(candidates: DataFrame) -> DataFrame:
    """Hash each visitor's candidate keys into ``shares`` shards to avoid task skew from bots.

    A page is sent to the shards of its candidate keys, and to the shard of its source key so that
    the key can be excluded as already visited. A page with a non-null ``rest``, the upper bound on
    what a later page can add to a key's score, is replicated to all shards.
    """

    def get_shard_id(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.col("shares"))

    def filter_to_shard(array_col: str) -> Column:
        filtered = F.filter(
            array_col, lambda _, i: get_shard_id(F.get("next", i)) == F.col("share")
        )
        return F.when(is_single_shard, F.col(array_col)).otherwise(filtered)

    is_single_shard = F.col("shares") == 1
    keys = F.coalesce(F.array_append("next", F.col("part_key")), F.array("part_key"))
    target_shards = F.when(
        is_single_shard | F.col("rest").isNotNull(),
        F.sequence(F.lit(0), F.col("shares") - 1),
    ).otherwise(F.array_distinct(F.transform(keys, get_shard_id)))
    sharded = candidates.withColumn("share", F.explode_outer(target_shards))
    scalar_cols = ["visitor", "share", "part_key", "rest"]
    array_cols = ["next", "confidence"]
    # Rename after the select: inside a lambda, an alias from the same select shadows the column.
    return sharded.select(*scalar_cols, *map(filter_to_shard, array_cols)).toDF(
        *scalar_cols, *array_cols
    )


def _prune_candidates(candidates: pa.Table, limit: int) -> pa.Table:
    """Return the unvisited keys that can still reach the top ``limit``, per visitor and shard.

    The returned scores are summed over fully read rule lists only. A shard is ``settled`` when no
    unread key can reach the top ``limit``, and looking up its candidates in the truncated lists
    takes no more rows than were already read.
    """
    columns = {
        name: candidates[name].combine_chunks() for name in candidates.column_names
    }
    visitor_ids = (
        columns["visitor"].dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    _, first_rows, row_shard = np.unique(
        visitor_ids << 32 | columns["share"].to_numpy(),
        return_index=True,
        return_inverse=True,
    )
    encoded_keys = pa.concat_arrays(
        [columns["part_key"], columns["next"].flatten()]
    ).dictionary_encode()
    source_key_ids, next_key_ids = np.split(
        encoded_keys.indices.to_numpy(), [len(candidates)]
    )
    num_keys = len(encoded_keys.dictionary)
    num_shards = len(first_rows)
    visit_ids = row_shard * num_keys + source_key_ids
    is_truncated = columns["rest"].is_valid().to_numpy(zero_copy_only=False)
    is_fully_read = ~np.isin(visit_ids, visit_ids[is_truncated])
    unread_bound = columns["rest"].fill_null(0).to_numpy()

    rule_row = pc.list_parent_indices(columns["next"]).to_numpy()
    confidence = columns["confidence"].flatten().to_numpy()
    candidate_ids, rule_candidate = np.unique(
        row_shard[rule_row] * num_keys + next_key_ids, return_inverse=True
    )
    is_unvisited = ~np.isin(candidate_ids, visit_ids)
    partial_score, fully_read_score, consumed_bound = (
        np.bincount(rule_candidate, weights)[is_unvisited].astype(np.int64)
        for weights in (
            confidence,
            confidence * is_fully_read[rule_row],
            unread_bound[rule_row],
        )
    )
    candidate_shard, candidate_key = np.divmod(candidate_ids[is_unvisited], num_keys)

    shard_starts = np.searchsorted(candidate_shard, np.arange(num_shards + 1))
    has_enough = np.diff(shard_starts) >= limit
    kth_score = np.zeros(num_shards)
    kth_score[has_enough] = partial_score[
        np.lexsort((-partial_score, candidate_shard))[
            shard_starts[:-1][has_enough] + limit - 1
        ]
    ]
    shard_bound = np.bincount(row_shard, unread_bound)
    is_viable = (
        partial_score + shard_bound[candidate_shard] - consumed_bound
        >= kth_score[candidate_shard]
    )
    offsets = np.searchsorted(
        candidate_shard[is_viable], np.arange(num_shards + 1)
    ).astype(np.int32)
    num_truncated = np.bincount(row_shard, is_truncated)
    is_lookup_cheap = np.diff(offsets) * num_truncated <= np.bincount(
        row_shard[rule_row], minlength=num_shards
    )
    return pa.table(
        {
            "visitor": columns["visitor"].take(first_rows),
            "next": pa.ListArray.from_arrays(
                offsets, encoded_keys.dictionary.take(candidate_key[is_viable])
            ),
            "confidence": pa.ListArray.from_arrays(
                offsets, fully_read_score[is_viable]
            ),
            "settled": (num_truncated == 0)
            | ((shard_bound < kth_score) & is_lookup_cheap),
        }
    )
