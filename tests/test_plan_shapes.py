"""Tests for the physical plan properties that performance at scale depends on."""

import pytest

from partkin.plans import audience, catalog, direct, links
from partkin.sources.quarantine import filter_valid_rows
from partkin.sources.tables import InputTables
from tests.support import get_physical_plan, settings


@pytest.fixture
def tables(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield InputTables(spark, awkward_dir)


def test_clean_catalog_has_no_shuffle_or_python_udf(tables):
    plan = get_physical_plan(catalog.clean_catalog(tables.catalog_raw))
    assert "Exchange" not in plan and "Python" not in plan and "description" not in plan


def test_category_and_weight_filters_are_pushed_down_to_links_scan(tables):
    clean_df = catalog.clean_catalog(tables.catalog_raw)
    study = direct.direct_study(
        tables.related_parts, tables.equivalence_pairs, clean_df, "A", "B", 9
    )
    plan = get_physical_plan(study)
    for predicate in (
        "EqualTo(category1,A)",
        "EqualTo(category2,B)",
        "LessThanOrEqual(weight,9)",
    ):
        assert predicate in plan
    assert "struct<mfrpartnumber:string,manufacturer:string>" in plan


def test_unbounded_tables_are_not_force_broadcast(spark, tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shares = audience.manufacturer_audience_share(
            tables.search_log, tables.catalog_raw
        )
        assert "Broadcast" not in get_physical_plan(shares)


def test_unique_users_shuffles_by_part_and_visitor_first(tables):
    plan = get_physical_plan(audience.unique_users_per_part(tables.search_log, "A"))
    by_part, by_part_and_visitor = [
        line for line in plan.splitlines() if "Exchange" in line
    ]
    assert "ct_user_agent" in by_part_and_visitor and "ct_user_agent" not in by_part
    assert "search_ts" not in plan


def test_line_split_is_evaluated_once_despite_downstream_filters(tables):
    valid_df = filter_valid_rows(links.parse_link_lines(tables.related_lines))
    assert (
        get_physical_plan(direct.direct_pairs(valid_df, "A", "B")).count("split(") == 1
    )
