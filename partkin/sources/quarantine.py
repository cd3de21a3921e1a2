"""Filter and quarantine input rows that fail validation.

A *validated* DataFrame has a ``status`` column holding ``ok`` or the rejection reason. Rejected
rows are written to ``_quarantine`` under the job's output path, which readers of the output skip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partkin.sources.scratch import materialize_with_metrics, observe_metrics

STATUS_OK = "ok"


def filter_valid_rows(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid rows. In strict mode, an invalid row fails the action that reads it."""
    is_valid = F.col("status") == STATUS_OK
    if strict:
        row_text = (
            "raw_line"
            if "raw_line" in validated_df.columns
            else F.to_json(F.struct("*"))
        )
        error_message = F.concat(
            F.lit("invalid input ("), "status", F.lit("): "), row_text
        )
        # Raise from a filter because, unlike a projected column, it survives column pruning.
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    return validated_df.filter(is_valid).drop("status", "raw_line")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows, with ``status`` renamed to ``reason``."""
    return validated_df.filter(F.col("status") != STATUS_OK).withColumnRenamed(
        "status", "reason"
    )


def reject_where(validated_df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark currently valid rows that match ``condition`` as rejected with ``reason``."""
    status = F.when((F.col("status") == STATUS_OK) & condition, reason).otherwise(
        F.col("status")
    )
    return validated_df.withColumn("status", status)


def materialize_validated(
    validated_df: DataFrame, needed: Column | None = None, **counters: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a validated DataFrame for reuse and compute counts in the same pass.

    Each of ``counters`` is a predicate that counts the matching valid rows. Valid rows that do not
    match ``needed`` may be dropped. Typed input is already cheap to rescan, so it is returned
    unchanged unless counters are requested.
    """
    is_text = "raw_line" in validated_df.columns
    is_valid = F.col("status") == STATUS_OK
    if not is_text and not counters:
        return validated_df, {}
    if is_text:
        validated_df = validated_df.withColumn(
            "raw_line", F.when(~is_valid, F.col("raw_line"))
        )
    if needed is not None:
        validated_df = validated_df.filter(~is_valid | needed)
    metrics = {
        name: F.count_if(is_valid & condition) for name, condition in counters.items()
    }
    materialized_df, counts = materialize_with_metrics(
        validated_df, _invalid=F.count_if(~is_valid), **metrics
    )
    if not counts["_invalid"]:
        materialized_df = materialized_df.withColumn("status", F.lit(STATUS_OK))
    return materialized_df, {name: counts[name] for name in counters}


def quarantine(
    validated_df: DataFrame, output_path: str, input_name: str, strict: bool = False
) -> int:
    """Write the invalid rows to the quarantine for ``input_name`` and return their count.

    In strict mode, invalid rows raise an error here too, since the job itself may not have scanned
    the entire input. Nothing is read or written if the optimized plan proves all rows are valid.
    """
    max_rejected_rows = (
        rejected(validated_df)._jdf.queryExecution().optimizedPlan().maxRows()
    )
    if max_rejected_rows.isDefined() and max_rejected_rows.get() == 0:
        return 0
    if strict:
        filter_valid_rows(validated_df, strict).count()
        return 0
    rejected_df, observation = observe_metrics(
        rejected(validated_df), rejected=F.count("*")
    )
    rejected_df.write.parquet(f"{output_path}/_quarantine/{input_name}")
    return observation.get["rejected"]


def read_quarantine(
    spark: SparkSession, output_path: str, input_name: str
) -> DataFrame:
    return spark.read.parquet(f"{output_path}/_quarantine/{input_name}")


def read_with_rejects(
    spark: SparkSession, output_path: str, input_name: str
) -> DataFrame:
    """Rebuild the validated DataFrame from a job's Parquet output and its quarantined rows."""
    valid_df = spark.read.parquet(output_path).withColumn("status", F.lit(STATUS_OK))
    invalid_df = read_quarantine(spark, output_path, input_name).withColumnRenamed(
        "reason", "status"
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)
