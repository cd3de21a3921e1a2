"""A classifier that imputes missing part classes in the catalog."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.functions.aggregates import value_at_max
from partkin.functions.text import or_empty, unquote
from partkin.learning.holdout import is_held_out
from partkin.operators.joins import add_lookup_column
from partkin.plans.keyed import (
    count_records_by_class,
    keyed_catalog,
    most_frequent_classes,
)

# The first two to four characters of a part number identify its series.
_SERIES_LENGTHS = (2, 3, 4)


def _tokens() -> Column:
    """Tokenize a record into part number prefixes and segments, manufacturer and description words."""
    prefixes = [
        F.concat(F.lit("^"), F.left("part_key", F.lit(n))) for n in _SERIES_LENGTHS
    ]
    manufacturer = F.concat(F.lit("@"), F.lower(unquote("manufacturer")))
    segments = F.regexp_extract_all("part_key", F.lit("[A-Z]{2,}|[0-9]{4,}"), 0)
    words = F.regexp_extract_all(
        F.lower(or_empty("description")), F.lit(r"[\p{L}\p{Nd}]+"), 0
    )
    return F.concat(F.array(*prefixes, manufacturer), segments, words)


def build_class_examples(catalog_raw: DataFrame) -> DataFrame:
    """Return each key's distinct records as ``tokens``, with ``known_class`` and ``for_training``.

    Unlabeled keys and a 20% holdout of the labeled keys are excluded from training.
    """
    records = (
        keyed_catalog(catalog_raw)
        .select("part_key", "manufacturer", "description")
        .distinct()
    )
    known_classes = most_frequent_classes(count_records_by_class(catalog_raw))
    examples = add_lookup_column(
        records, known_classes, "part_key", "known_class", "left"
    )
    for_training = F.col("known_class").isNotNull() & ~is_held_out(F.col("part_key"))
    return examples.select(
        "part_key",
        "known_class",
        _tokens().alias("tokens"),
        for_training.alias("for_training"),
    )


def train(examples: DataFrame, num_features: int = 1 << 15) -> PipelineModel | None:
    """Fit Naive Bayes on hashed tokens, or return None if the training set is empty.

    Training takes one pass, and the model size does not grow with the catalog.
    """
    train_df = examples.filter("for_training")
    if train_df.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="known_class", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(smoothing=0.05),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Predict the class of each non-training key, averaging probabilities over its records."""
    inference_df = examples.filter(~F.col("for_training"))
    key_cols = ["part_key", "known_class"]
    if model is None:
        null = F.lit(None)
        null_predictions = {
            "predicted_class": null.cast("string"),
            "confidence": null.cast("double"),
        }
        return inference_df.select(*key_cols).distinct().withColumns(null_predictions)
    indexer, hashing_tf, classifier = model.stages
    probabilities = F.posexplode(vector_to_array("probability")).alias(
        "label", "chance"
    )
    return (
        classifier.transform(hashing_tf.transform(inference_df))
        .select(*key_cols, probabilities)
        .groupBy(*key_cols, "label")
        .agg(F.avg("chance").alias("chance"))
        .groupBy(*key_cols)
        .agg(
            F.lit(indexer.labels)[value_at_max("label", "chance")].alias(
                "predicted_class"
            ),
            F.max("chance").alias("confidence"),
        )
    )
