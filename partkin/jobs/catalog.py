"""Job that extracts the clean catalog from a wide export."""

from __future__ import annotations

from pyspark.sql import SparkSession

from partkin.plans.catalog import EXPORT_SCHEMA, clean_catalog
from partkin.sources.named import (
    read_validated_named_table,
    validate_format,
    write_result,
)
from partkin.sources.quarantine import (
    filter_valid_rows,
    materialize_validated,
    quarantine,
)
from partkin.sources.results import Report, finish, require_new_output


def extract_catalog(
    spark: SparkSession,
    export: str,
    output: str,
    *,
    file_format: str = "tsv",
    strict: bool = False,
) -> Report:
    """Extract part number, taxonomy and manufacturer from the shards of a catalog export.

    Columns are resolved by name from the export's header line. The output is either
    bzip2-compressed TSV with a header in every file, or Parquet. No shuffle is required.
    """
    validate_format(file_format)
    require_new_output(spark, output)
    validated, _ = materialize_validated(
        read_validated_named_table(spark, export, EXPORT_SCHEMA, shared_header=True)
    )
    codec = "bzip2" if file_format == "tsv" else None
    catalog = clean_catalog(filter_valid_rows(validated, strict))
    write_counters = write_result(
        catalog, output, "catalog_records", file_format, codec, strict
    )
    rejected_count = quarantine(validated, output, "export", strict)
    return finish(spark, output, **write_counters, rejected_export_lines=rejected_count)
