"""A classifier that predicts which related parts are equivalents."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.functions.parts import common_prefix_length
from partkin.functions.text import unquote
from partkin.graph.edges import compute_degrees, build_undirected_edges
from partkin.learning.holdout import is_held_out
from partkin.operators.joins import add_lookup_column, exists_join, plain_join
from partkin.operators.pairs import (
    canonicalize_pairs,
    symmetrize_pairs,
    find_shared_groups,
    drop_self_pairs,
)
from partkin.plans.keyed import keyed_catalog, to_valid_key_pairs
from partkin.schemas import PAIR_COLUMNS
from partkin.sources.results import Report
from partkin.sources.scratch import materialize

# Catalog columns compared between the two parts of a pair.
_ATTRIBUTES = (
    "manufacturer",
    "ihscategory",
    "subcategory",
    "package_style",
    "lifecycle",
)
_TRAITS = ("neighbour", "listed", *_ATTRIBUTES)

FEATURES = (
    "link_rows",
    "directions",
    "weight",
    "lower_degree",
    "higher_degree",
    "common_start",
    "common_end",
    "edit_distance",
    "length_difference",
    *_TRAITS,
)


def _extract_traits(edges: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Return each part's attributes and neighbours as distinct (key, ``trait``, ``value``) rows."""
    attribute_cols = [unquote(name).alias(name) for name in _ATTRIBUTES]
    records = keyed_catalog(catalog_raw).select(
        "part_key", F.lit("yes").alias("listed"), *attribute_cols
    )
    attributes = records.unpivot("part_key", None, "trait", "value").filter(
        F.trim("value") != ""
    )
    neighbours = symmetrize_pairs(edges).select("part1", F.lit("neighbour"), "part2")
    return attributes.distinct().union(neighbours)


def build_pair_features(links: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each pair linked within a category, without using any labels."""
    category = F.col("category1")
    same_category_links = to_valid_key_pairs(
        links.filter((category != "") & (category == F.col("category2")))
    )
    directed_links = drop_self_pairs(same_category_links).withColumn(
        "rises", F.col("part1") < F.col("part2")
    )
    pairs = materialize(
        canonicalize_pairs(directed_links)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.count("*").alias("link_rows"),
            (1 + (F.min("rises") != F.max("rises")).cast("int")).alias("directions"),
            F.max("weight").alias("weight"),
        )
    )
    edges = materialize(build_undirected_edges(links))
    shared_trait_counts = (
        find_shared_groups(
            pairs.select(*PAIR_COLUMNS),
            materialize(_extract_traits(edges, catalog_raw)),
            "part_key",
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(*[F.count_if(F.col("trait") == trait).alias(trait) for trait in _TRAITS])
    )
    degrees = compute_degrees(edges)
    pairs = add_lookup_column(
        add_lookup_column(pairs, degrees, "part1", "degree1"),
        degrees,
        "part2",
        "degree2",
    )
    derived_features = {
        "lower_degree": F.least("degree1", "degree2"),
        "higher_degree": F.greatest("degree1", "degree2"),
        "common_start": common_prefix_length(*PAIR_COLUMNS),
        "common_end": common_prefix_length(*map(F.reverse, PAIR_COLUMNS)),
        "edit_distance": F.levenshtein(*PAIR_COLUMNS),
        "length_difference": F.abs(F.length("part1") - F.length("part2")),
    }
    features = pairs.join(shared_trait_counts, list(PAIR_COLUMNS), "left").withColumns(
        derived_features
    )
    return features.select(*PAIR_COLUMNS, *FEATURES).fillna(0)


def build_labeled_examples(features: DataFrame, equivalences: DataFrame) -> DataFrame:
    """Add the ``is_equivalent`` label and a ``held_out`` flag for pairs excluded from training."""
    labeled = exists_join(
        features,
        build_undirected_edges(equivalences),
        PAIR_COLUMNS,
        "is_equivalent",
        plain_join,
    )
    return labeled.withColumn("held_out", is_held_out(F.concat_ws(" ", *PAIR_COLUMNS)))


def train(
    examples: DataFrame, num_trees: int = 24, max_depth: int = 8
) -> PipelineModel | None:
    """Fit a random forest on the examples that are not held out, or return None if there are none.

    The forest regresses on 0/1 labels, so its prediction is a probability.
    """
    train_df = examples.filter(~F.col("held_out"))
    if train_df.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestRegressor(
        predictionCol="score",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=5,
        seed=1,
    )
    label = F.col("is_equivalent").cast("double")
    return Pipeline(stages=[assembler, forest]).fit(train_df.withColumn("label", label))


def score(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Replace the features with ``score``, the probability of equivalence (0.5 without a model)."""
    scored = (
        model.transform(features) if model else features.withColumn("score", F.lit(0.5))
    )
    return scored.drop("features", *FEATURES)


def evaluate_holdout(scored: DataFrame) -> Report:
    """Report holdout pair and equivalent counts, plus ROC AUC if both classes are present."""
    holdout_df = scored.filter("held_out").withColumn(
        "label", F.col("is_equivalent").cast("double")
    )
    num_pairs, num_equivalents = holdout_df.agg(
        F.count("*"), F.count_if("is_equivalent")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(holdout_df) if 0 < num_equivalents < num_pairs else None
    return {
        "held_out_pairs": num_pairs,
        "held_out_equivalents": num_equivalents,
        "area_under_roc": auc,
    }
