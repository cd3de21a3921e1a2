"""Parts catalog cleaning, summary reports and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from partkin.functions.aggregates import value_at_max
from partkin.functions.parts import (
    clean_catalog_part_number,
    normalize_part_key,
    strip_tags,
)
from partkin.functions.text import evaluate_once, unquote, unquote_or_default
from partkin.operators.joins import skew_join
from partkin.operators.projections import project_by_name
from partkin.plans.keyed import keyed_catalog, manufacturer_lists_by_key
from partkin.schemas import MISSING_VALUE, PAIR_COLUMNS, TAXONOMY_COLUMNS

# Maps the required catalog export columns to their names in the clean catalog.
EXPORT_COLUMN_MAPPING = {
    "MfrPartNumber": "part_number",
    "IhsClass": "ihs_class",
    "IhsCategory": "ihs_category",
    "SubCategory": "sub_category",
    "Manufacturer": "manufacturer",
}
EXPORT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in EXPORT_COLUMN_MAPPING]
)

# Legal entity suffixes in company names.
LEGAL_SUFFIXES = ("inc", "ltd", "corp", "co", "gmbh")


def clean_catalog(catalog_raw: DataFrame) -> DataFrame:
    """Clean the part number, taxonomy and manufacturer columns, filling blanks with ``#####``."""
    cleaned_columns = {
        name: unquote_or_default(name) for name in (*TAXONOMY_COLUMNS, "manufacturer")
    }
    cleaned_columns["part_number"] = clean_catalog_part_number("part_number")
    return project_by_name(catalog_raw, EXPORT_COLUMN_MAPPING).withColumns(
        cleaned_columns
    )


def distinct_manufacturers(catalog: DataFrame) -> DataFrame:
    """Count the ``records`` for each part number and manufacturer in a clean catalog."""
    return catalog.groupBy("part_number", "manufacturer").agg(
        F.count("*").alias("records")
    )


def build_manufacturer_lookup(catalog: DataFrame) -> DataFrame:
    """Build the (part number, manufacturer) lookup table used to enrich pairs."""
    return distinct_manufacturers(catalog).drop("records")


def _keyed_with_taxonomy(catalog_raw: DataFrame) -> DataFrame:
    levels = {
        new: unquote_or_default(old)
        for old, new in EXPORT_COLUMN_MAPPING.items()
        if new in TAXONOMY_COLUMNS
    }
    return keyed_catalog(catalog_raw).withColumns(levels)


def master_records(catalog_raw: DataFrame) -> DataFrame:
    """Build one record per part key, with all its manufacturers and a single taxonomy path.

    The path is chosen as a whole: by fewest missing levels, then most records, then sort order.
    """
    path_counts = (
        _keyed_with_taxonomy(catalog_raw).groupBy("part_key", *TAXONOMY_COLUMNS).count()
    )
    num_missing = sum(
        (F.col(level) == MISSING_VALUE).cast("int") for level in TAXONOMY_COLUMNS
    )
    parts = path_counts.groupBy("part_key").agg(
        F.min(F.struct(num_missing, -F.col("count"), *TAXONOMY_COLUMNS)).alias("usual"),
        F.sum("count").alias("records"),
        F.count("*").alias("paths"),
    )
    return parts.join(
        manufacturer_lists_by_key(catalog_raw), "part_key", "left"
    ).select(
        "part_key",
        *[F.col("usual")[level].alias(level) for level in TAXONOMY_COLUMNS],
        F.coalesce("manufacturers", F.array()).alias("manufacturers"),
        "records",
        "paths",
    )


def taxonomy_rollup(catalog_raw: DataFrame) -> DataFrame:
    """Count records, distinct parts and distinct manufacturers overall and per taxonomy node."""
    manufacturer = F.nullif(unquote("manufacturer"), F.lit(""))
    records = _keyed_with_taxonomy(catalog_raw).withColumn("maker", manufacturer)
    depth = len(TAXONOMY_COLUMNS) - sum(
        F.grouping(level).cast("int") for level in TAXONOMY_COLUMNS
    )
    nodes = records.rollup(*TAXONOMY_COLUMNS).agg(
        depth.alias("depth"),
        F.count("*").alias("records"),
        F.count_distinct("part_key").alias("part_count"),
        F.count_distinct("maker").alias("maker_count"),
    )
    # A rollup of empty input has no grand total row, so add a row of zeros to guarantee one.
    count_columns = ("records", "part_count", "maker_count")
    zero_row = nodes.sparkSession.range(1).select(
        [F.lit(0).alias(n) for n in ("depth", *count_columns)]
    )
    nodes = nodes.unionByName(zero_row, allowMissingColumns=True).fillna("")
    return nodes.groupBy("depth", *TAXONOMY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def manufacturer_name_variants(catalog_raw: DataFrame) -> DataFrame:
    """Map each manufacturer name variant to the company's most frequent spelling.

    Names belong to the same company if they differ only in case, punctuation or a legal suffix.
    """
    variants = (
        catalog_raw.groupBy(unquote("manufacturer").alias("manufacturer"))
        .agg(F.count("*").alias("records"))
        .filter(F.col("manufacturer") != "")
    )
    tokens = F.regexp_extract_all(F.lower("manufacturer"), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    normalized_name = F.regexp_replace(
        F.array_join(tokens, " "), rf" ({'|'.join(LEGAL_SUFFIXES)})\z", ""
    )
    # A name with no tokens gets its own key; the leading space avoids colliding with other keys.
    company_key = F.when(
        normalized_name == "", F.concat(F.lit(" "), "manufacturer")
    ).otherwise(normalized_name)
    variants = variants.withColumn("company", evaluate_once(company_key))
    canonical_names = variants.groupBy("company").agg(
        value_at_max("manufacturer", "records").alias("usual_name")
    )
    return skew_join(variants, canonical_names, "company").select(
        "manufacturer", "usual_name", "records"
    )


def compute_key_match_gap(links: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Count each linked key's manufacturers matched by catalog part number and by normalized key.

    Catalog part numbers keep punctuation and keys do not, so ``LM358/N`` never matches ``LM358N``.
    """
    endpoints = links.select(
        F.explode(F.array(*map(normalize_part_key, PAIR_COLUMNS))).alias("part_key")
    )
    linked_keys = endpoints.filter(F.col("part_key") != "").distinct()
    manufacturer_counts = (
        clean_catalog(catalog_raw)
        .withColumn("part_key", evaluate_once(normalize_part_key("part_number")))
        .groupBy("part_key", "manufacturer")
        .agg(F.bool_or(F.col("part_number") == F.col("part_key")).alias("is_found"))
        .groupBy("part_key")
        .agg(
            F.count_if("is_found").alias("makers_found"),
            F.count("*").alias("makers_possible"),
        )
    )
    num_found = F.col("makers_found")
    num_possible = F.col("makers_possible")
    status = (
        F.when(num_possible == 0, "unlisted")
        .when(num_found == 0, "missed")
        .when(num_found < num_possible, "partial")
        .otherwise("complete")
    )
    return (
        linked_keys.join(manufacturer_counts, "part_key", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def category_conflicts(
    links: DataFrame, search_log: DataFrame, catalog_raw: DataFrame
) -> DataFrame:
    """Find part keys with more than one category across the links, search log and catalog."""
    link_endpoints = F.stack(F.lit(2), "part1", "category1", "part2", "category2")
    mentions = (
        search_log.select("part_number", "category")
        .union(links.select(link_endpoints))
        .union(catalog_raw.select(strip_tags("mfrpartnumber"), unquote("ihsclass")))
        .withColumn("part_key", evaluate_once(normalize_part_key("part_number")))
        .filter((F.col("part_key") != "") & (F.col("category") != ""))
    )
    category_counts = mentions.groupBy("part_key", "category").count()
    parts = category_counts.groupBy("part_key").agg(
        F.sort_array(F.collect_list("category")).alias("categories"),
        value_at_max("category", "count").alias("main_category"),
        F.sum("count").alias("mentions"),
        (F.sum("count") - F.max("count")).alias("stray_mentions"),
    )
    return parts.filter(F.col("stray_mentions") > 0)
