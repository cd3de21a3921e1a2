"""Cluster regular visitors into segments by the distribution of categories they search."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partkin.operators.joins import skew_join
from partkin.operators.sequences import global_rank
from partkin.plans.keyed import fill_null_strings, deduplicate_searches
from partkin.schemas import VISITOR_COLUMNS
from partkin.sources.scratch import materialize, materialize_with_count


def segment_visitors(
    search_log: DataFrame, num_segments: int = 8, min_searches: int = 10
) -> DataFrame:
    """Return each regular visitor's k-means ``segment`` and ``distance`` to its centroid."""
    shares = materialize(_category_shares(search_log, min_searches))
    clustered = materialize(
        skew_join(shares, _assign_clusters(shares, num_segments), VISITOR_COLUMNS)
    )
    return _distances_to_centroids(clustered)


def _category_shares(search_log: DataFrame, min_searches: int) -> DataFrame:
    searches = deduplicate_searches(
        fill_null_strings(search_log), *VISITOR_COLUMNS, "category"
    )
    counts = (
        searches.filter(F.col("category") != "")
        .groupBy(*VISITOR_COLUMNS, "category")
        .count()
    )
    totals = counts.groupBy(*VISITOR_COLUMNS).agg(F.sum("count").alias("searches"))
    regular_visitors = skew_join(
        counts, totals.filter(F.col("searches") >= min_searches), VISITOR_COLUMNS
    )
    return regular_visitors.withColumn(
        "share", F.col("count") / F.col("searches")
    ).drop("count")


def _assign_clusters(shares: DataFrame, num_segments: int) -> DataFrame:
    categories, category_count = materialize_with_count(
        shares.groupBy("category").count()
    )
    if not category_count:
        return shares.select(*VISITOR_COLUMNS, F.lit(0).alias("segment"))
    ranked = global_rank(categories, [F.desc("count"), "category"], "rank")
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("rank") - 1).alias("axis"), "share"))
    )
    profiles = (
        skew_join(shares, ranked, "category")
        .groupBy(*VISITOR_COLUMNS)
        .agg(entries.alias("profile"))
    )
    features = _sparse_vector(
        category_count, F.col("profile.axis"), F.col("profile.share")
    )
    vectors = materialize(profiles.select(*VISITOR_COLUMNS, features.alias("features")))
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=1e-3, seed=1
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no function to construct one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_json = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items()))
    )
    wrapped = F.concat(F.lit('{"vector":'), vector_json, F.lit("}"))
    return F.from_json(wrapped, StructType().add("vector", VectorUDT()))["vector"]


def _distances_to_centroids(clustered: DataFrame) -> DataFrame:
    """Compute distances over all categories from non-zero shares only: |p|^2 - 2 p.m + |m|^2."""
    segment_sizes = clustered.groupBy("segment").agg(
        F.count_distinct(*VISITOR_COLUMNS).alias("members")
    )
    totals = clustered.groupBy("segment", "category").agg(F.sum("share").alias("total"))
    centroids = skew_join(totals, segment_sizes, "segment").select(
        "segment", "category", (F.col("total") / F.col("members")).alias("mean")
    )
    share, mean = F.col("share"), F.col("mean")
    squared_norms = centroids.groupBy("segment").agg(F.sum(mean * mean).alias("norm"))
    visitors = (
        skew_join(clustered, centroids, ["segment", "category"])
        .groupBy(*VISITOR_COLUMNS, "searches", "segment")
        .agg(F.sum(share * (share - 2 * mean)).alias("offset"))
    )
    distance = F.sqrt(F.greatest(F.col("offset") + F.col("norm"), F.lit(0.0))).alias(
        "distance"
    )
    return skew_join(visitors, squared_norms, "segment").select(
        *VISITOR_COLUMNS, "searches", "segment", distance
    )
