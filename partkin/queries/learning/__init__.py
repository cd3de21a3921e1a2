"""Queries that train a model on the input tables and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partkin.graph.edges import build_undirected_edges
from partkin.jobs import models
from partkin.learning import demand, embeddings, families, segments
from partkin.sources.scratch import new_scratch_path
from partkin.sources.tables import InputTables, write_table


def predict_pair_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every related pair within a category by how likely it is to be equivalent."""
    tables = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "equivalence_model")
    input_paths = map(
        tables.path, ("equivalence_pairs", "related_parts", "catalog_raw")
    )
    models.train_equivalence_model(spark, *input_paths, output_path)
    return spark.read.parquet(f"{output_path}/scores")


def predict_missing_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class of parts with no catalog class and of a 20% holdout set."""
    output_path = new_scratch_path(spark, "predicted_classes")
    models.predict_missing_classes(
        spark, InputTables(spark, data_dir).path("catalog_raw"), output_path
    )
    return spark.read.parquet(output_path)


def recommend_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen parts per visitor, holding out the last 60 days from training."""
    output_path = new_scratch_path(spark, "recommendations")
    models.recommend_parts(
        spark, InputTables(spark, data_dir).path("search_log"), output_path
    )
    return spark.read.parquet(output_path)


def part_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return low-dimensional part embeddings in which related parts are close together."""
    vectors = embeddings.compute_part_embeddings(
        build_undirected_edges(InputTables(spark, data_dir).related_parts)
    )
    return write_table(vectors, new_scratch_path(spark, "embeddings"))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular visitors into eight segments by the mix of categories they search."""
    return segments.segment_visitors(InputTables(spark, data_dir).search_log)


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily search counts per category for the last four weeks."""
    return demand.forecast_category_demand(InputTables(spark, data_dir).search_log)


def infer_part_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each manufacturer's part numbers into family, variant and packaging suffix."""
    tables = InputTables(spark, data_dir)
    return families.infer_part_families(tables.catalog_raw, tables.equivalence_pairs)
