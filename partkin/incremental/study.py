"""Incremental maintenance of the stored direct study result as links and the catalog change.

Each load identifies the affected key pairs, retracts their rows and recomputes them from only the
relevant links, equivalences and manufacturers. It writes just the delta, as rows with a signed
count in ``copies``, which is summed on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.functions.text import nulls_to_empty
from partkin.incremental.links import (
    KEY_COLUMNS,
    merge_delivery,
    build_initial_versions,
    newest_versions,
)
from partkin.operators.filters import filter_category_pair, filter_max_weight
from partkin.operators.joins import prefilter_by_keys, skew_join
from partkin.operators.sequences import repeat_rows
from partkin.plans.catalog import (
    EXPORT_SCHEMA,
    clean_catalog,
    build_manufacturer_lookup,
)
from partkin.plans.direct import direct_study
from partkin.schemas import PAIR_COLUMNS, PAIRS_WITH_BOTH_MANUFACTURERS, RELATED_PARTS
from partkin.sources.named import read_validated_named_table
from partkin.sources.quarantine import filter_valid_rows, quarantine
from partkin.sources.results import Report
from partkin.sources.scratch import materialize, materialize_with_metrics
from partkin.sources.store import LoadTransaction, SnapshotStore


def init_study(
    store: SnapshotStore,
    links: DataFrame,
    equivalences: DataFrame,
    catalog: DataFrame,
    category: str,
    max_weight: int,
) -> Report:
    """Run the study on a summary and a clean catalog, and store its initial result and settings.

    The summary may contain several rows per link. They all appear in the initial result, and the
    first link delivery deduplicates them to each link's current version.
    """

    def apply_changes(txn: LoadTransaction) -> None:
        txn.notes.update(category=category, max_weight=max_weight, has_repeats=True)
        equivalence_pairs = txn.replace(
            "equivalences",
            equivalences.select(*nulls_to_empty(*PAIR_COLUMNS)).distinct(),
        )
        manufacturers = txn.replace("makers", build_manufacturer_lookup(catalog))
        txn.replace("links", build_initial_versions(links))
        txn.replace(
            "result",
            _net_changes(
                _derive_result_rows(txn, links, equivalence_pairs, manufacturers)
            ),
        )

    return store.apply("start", apply_changes)


def load_links(store: SnapshotStore, name: str, lines: DataFrame) -> Report:
    """Apply a delivery of dated link lines."""

    def apply_changes(txn: LoadTransaction) -> Report:
        previous_links = txn.read("links")
        delivered_links, report = merge_delivery(txn, lines)
        updated_keys = delivered_links.select(*KEY_COLUMNS)
        if txn.notes.pop("has_repeats", False):
            updated_keys = updated_keys.union(
                materialize(previous_links.filter("had_rivals").select(*KEY_COLUMNS))
            )
        # A link that fails the study's filters matters only if it supersedes one in the result.
        stale_rows = materialize(
            _filter_by_keys(txn.read("result"), updated_keys.toDF(*PAIR_COLUMNS))
        )
        eligible_keys = _filter_study_links(txn, delivered_links).select(*KEY_COLUMNS)
        _refresh_result(
            txn,
            stale_rows,
            *_read_stored_inputs(
                txn, eligible_keys.union(stale_rows.select(*PAIR_COLUMNS))
            ),
        )
        return report

    return store.apply(name, apply_changes)


def load_catalog(store: SnapshotStore, name: str, export_path: str) -> Report:
    """Replace the catalog with the full export at ``export_path``."""
    validated = read_validated_named_table(
        store.spark, export_path, EXPORT_SCHEMA, shared_header=True
    )

    def apply_changes(txn: LoadTransaction) -> Report:
        old_lookup = txn.read("makers")
        new_lookup = txn.replace(
            "makers",
            build_manufacturer_lookup(clean_catalog(filter_valid_rows(validated))),
        )
        symmetric_diff = (
            old_lookup.union(new_lookup)
            .groupBy(*old_lookup.columns)
            .count()
            .filter(F.col("count") == 1)
        )
        has_null_manufacturer = F.bool_or(F.col("manufacturer").isNull()).alias(
            "unnamed"
        )
        changed_parts, metrics = materialize_with_metrics(
            symmetric_diff.groupBy("part_number").agg(has_null_manufacturer),
            unnamed=F.count_if("unnamed"),
        )
        stale_rows = materialize(
            _get_rows_for_parts(txn.read("result"), changed_parts.select("part_number"))
        )
        # ``copies`` may also count superseded links, or a null manufacturer alongside ``#####``.
        if txn.notes.get("has_repeats") or metrics["unnamed"]:
            links, equivalences = _read_stored_inputs(
                txn, stale_rows.select(*PAIR_COLUMNS)
            )
        else:
            links, equivalences = _reconstruct_inputs(txn, stale_rows)
        _refresh_result(txn, stale_rows, links, equivalences)
        return {"rejected_export_lines": quarantine(validated, txn.folder, "export")}

    return store.apply(name, apply_changes)


def read_study(store: SnapshotStore) -> DataFrame:
    """Return the current labeled pairs with both manufacturers."""
    return repeat_rows(_net_changes(store.read("result")), "copies").select(
        *PAIRS_WITH_BOTH_MANUFACTURERS.names
    )


def _net_changes(changes: DataFrame) -> DataFrame:
    rows = changes.groupBy(*PAIRS_WITH_BOTH_MANUFACTURERS.names).agg(
        F.sum("copies").alias("copies")
    )
    return rows.filter(F.col("copies") != 0)


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return skew_join(
        prefilter_by_keys(df, keys, keys.columns), keys, keys.columns, "left_semi"
    )


def _derive_result_rows(
    txn: LoadTransaction,
    links: DataFrame,
    equivalences: DataFrame,
    manufacturers: DataFrame,
) -> DataFrame:
    category = txn.notes["category"]
    max_weight = txn.notes["max_weight"]
    links = links.select(*RELATED_PARTS.names)
    rows = direct_study(
        links, equivalences, manufacturers, category, category, max_weight
    )
    return rows.withColumn("copies", F.lit(1))


def _filter_study_links(txn: LoadTransaction, links: DataFrame) -> DataFrame:
    category = txn.notes["category"]
    max_weight = txn.notes["max_weight"]
    return filter_max_weight(
        filter_category_pair(links, category, category), max_weight
    )


def _get_rows_for_parts(result: DataFrame, parts: DataFrame) -> DataFrame:
    """Return the distinct rows with either endpoint in ``parts``, with their net ``copies``."""
    endpoints = result.select(
        "*", F.posexplode(F.array(*PAIR_COLUMNS)).alias("end", "part_number")
    )
    # Sum per endpoint to avoid double-counting a row that matches on both.
    copies_by_endpoint = [
        F.sum(F.when(F.col("end") == pos, F.col("copies")))
        for pos in range(len(PAIR_COLUMNS))
    ]
    grouped = _filter_by_keys(endpoints, parts).groupBy(
        *PAIRS_WITH_BOTH_MANUFACTURERS.names
    )
    return grouped.agg(F.coalesce(*copies_by_endpoint).alias("copies")).filter(
        F.col("copies") != 0
    )


def _read_stored_inputs(
    txn: LoadTransaction, affected_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read the study's current links and their equivalences for the affected key pairs."""
    affected_keys = materialize(affected_keys.toDF(*KEY_COLUMNS).distinct())
    links = materialize(
        _filter_study_links(
            txn, newest_versions(_filter_by_keys(txn.read("links"), affected_keys))
        )
    )
    return links, prefilter_by_keys(
        txn.read("equivalences"),
        links.select(*KEY_COLUMNS).toDF(*PAIR_COLUMNS),
        PAIR_COLUMNS,
    )


def _reconstruct_inputs(
    txn: LoadTransaction, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Reconstruct links and equivalences from net result ``rows`` without scanning the store.

    Each link produces one row per manufacturer combination, so the ``copies`` of any single
    combination equals the number of links.
    """
    link_counts = rows.groupBy(*PAIR_COLUMNS, "weight", "isfff").agg(
        F.min("copies").alias("copies")
    )
    key_columns = {key: F.col(column) for key, column in zip(KEY_COLUMNS, PAIR_COLUMNS)}
    category_columns = dict.fromkeys(
        ("category1", "category2"), F.lit(txn.notes["category"])
    )
    links = materialize(repeat_rows(link_counts, "copies")).withColumns(
        key_columns | category_columns
    )
    return links, links.filter(F.col("isfff") == "Y")


def _refresh_result(
    txn: LoadTransaction,
    stale_rows: DataFrame,
    links: DataFrame,
    equivalences: DataFrame,
) -> None:
    """Replace ``stale_rows`` in the result with rows recomputed from ``links``."""
    parts = links.select(F.explode(F.array(*KEY_COLUMNS)).alias("part_number"))
    new_rows = _derive_result_rows(
        txn,
        links,
        equivalences,
        prefilter_by_keys(txn.read("makers"), parts, "part_number"),
    )
    retractions = stale_rows.withColumn("copies", -F.col("copies"))
    txn.merge("result", _net_changes(retractions.unionByName(new_rows)), _net_changes)
