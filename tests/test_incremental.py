"""Tests that incremental loads are idempotent and independent of load order."""

import pytest
from pyspark.sql import functions as F

from partkin import schemas
from partkin.incremental import audience, catalog, labels, links, study
from partkin.jobs import stores
from partkin.plans.catalog import clean_catalog
from partkin.plans.direct import label_direct_pairs
from partkin.queries import DEFAULT_CATEGORY
from partkin.sources.replay import split_into_deliveries
from partkin.sources.store import SnapshotStore
from partkin.sources.tables import InputTables
from partkin.sources.text import write_tsv
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    settings,
    work_done,
    write_parquet,
    write_text,
)

HEADER = ("MfrPartNumber", "IhsClass", "IhsCategory", "SubCategory", "Manufacturer")


@pytest.fixture
def tables(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, f"{tmp_path}/store")


def test_upsert_handles_duplicate_and_out_of_order_deliveries(spark, tables, store):
    stores.start_link_summary(spark, tables.path("related_parts"), store.path)
    first_df, second_df = split_into_deliveries(
        tables.related_lines, "delivery_date", 2
    )
    links.load_delivery(store, "second", second_df)
    report = stores.upsert_links(
        spark, tables.path("related_lines"), store.path, name="both"
    )
    links.load_delivery(store, "first", first_df)
    assert report["rejected_links"] > 0
    expected = get_expected_rows(tables.folder, "upsert_related_parts")
    assert_same_rows(links.read_summary(store), expected)


def test_catalog_merge_tracks_change_status_across_exports(spark, store, tmp_path):
    def merge_export(name, *records):
        export_path = write_text(tmp_path / name / "0.txt", records)
        stores.merge_catalog_export(spark, export_path, store.path, name=name)
        entries = catalog.read_catalog(store).collect()
        return {entry.part_number: (entry.ihs_class, entry.status) for entry in entries}

    a, b, reclassified_b = [
        (n, ihs_class, "c", "s", "Acme") for n, ihs_class in ("AX", "BX", "BY")
    ]
    clean_path = write_parquet(tmp_path / "clean.parquet", schemas.CATALOG, [a, b])
    stores.start_catalog(spark, clean_path, store.path)
    expected_after_first = {"A": ("X", "removed"), "B": ("Y", "changed")}
    assert merge_export("first", HEADER, reclassified_b) == expected_after_first
    with pytest.raises(ValueError, match="Manufacturer"):
        merge_export("broken", HEADER[:4], a)
    assert merge_export("first", HEADER, reclassified_b) == expected_after_first
    assert merge_export("first-again", HEADER, reclassified_b) == expected_after_first
    assert merge_export("second", HEADER, a, reclassified_b) == {
        "A": ("X", "added"),
        "B": ("Y", "unchanged"),
    }


def test_overlapping_log_batches_are_deduplicated(spark, tables, store):
    log_df = tables.search_log
    audience.load_batch(store, "later", log_df.filter(F.col("search_id") > 400))
    audience.load_batch(store, "earlier", log_df.filter(F.col("search_id") < 700))
    stores.load_search_batch(
        spark, tables.path("search_log"), store.path, name="all-again"
    )
    assert store.load_names() == ["later", "earlier", "all-again"]
    expected = get_expected_rows(tables.folder, "incremental_unique_users")
    assert_same_rows(audience.read_counts(store), expected)


def test_relabeling_preserves_rows_and_is_idempotent(spark, tables, store, tmp_path):
    labeled_df = label_direct_pairs(
        tables.related_parts,
        tables.equivalence_pairs,
        DEFAULT_CATEGORY,
        DEFAULT_CATEGORY,
    )
    write_tsv(labeled_df, f"{tmp_path}/labeled")
    stores.start_labels(spark, f"{tmp_path}/labeled", store.path)
    for name in ("groups", "groups-again"):
        stores.relabel_from_groups(
            spark, tables.path("equivalence_groups"), store.path, name=name
        )
        expected = get_expected_rows(tables.folder, "label_direct_pairs_from_groups")
        assert_same_rows(labels.read_pairs(store), expected)
    assert labels.read_flips(store).isEmpty()


def test_small_incremental_load_does_not_shuffle_history(spark, store, tmp_path):
    def make_search_log(ids_df):
        timestamp_exprs = [
            f"timestamp_seconds(id) {name}" for name in ("search_ts", "logged_ts")
        ]
        string_exprs = [
            f"hex(id % 20000) {name}" for name in schemas.SEARCH_LOG.names[3:]
        ]
        return ids_df.selectExpr("id search_id", *timestamp_exprs, *string_exprs)

    history_df = spark.range(20_000)
    batch_df = spark.range(20_000, 20_010)
    related_df = history_df.selectExpr("hex(id)", "hex(id + 1)", "1", "'C'", "'C'")
    related_df = related_df.toDF(*schemas.RELATED_PARTS.names)
    manufacturers_df = history_df.selectExpr(
        "hex(id) part_number", "'Acme' manufacturer"
    )
    line_col = F.concat_ws(
        "\t", F.lit("A"), F.hex(F.col("id") % 20 + 5), F.lit("2\tC\tC")
    )
    lines_df = batch_df.select("id", F.current_date(), line_col).toDF(
        *schemas.RELATED_LINES.names
    )
    study_store = SnapshotStore(spark, f"{tmp_path}/study")
    audience.load_batch(store, "history", make_search_log(history_df))
    study.init_study(study_store, related_df, related_df, manufacturers_df, "C", 9)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        audience.load_batch(store, "few", make_search_log(batch_df))
        study.load_links(study_store, "few", lines_df)
    assert 0 < metrics["shuffled"] < 1000
    assert study.read_study(study_store).count() == 20_009
