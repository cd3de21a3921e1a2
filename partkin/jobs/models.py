"""Jobs that train a model, write its predictions, and evaluate it on held-out data."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from partkin import schemas
from partkin.arguments import require_positive
from partkin.learning import classes, equivalence, recommendations
from partkin.sources.named import read_named_table, write_named_table
from partkin.sources.results import Report, finish, require_new_output
from partkin.sources.scratch import materialize, observe_metrics
from partkin.sources.tables import write_table
from partkin.sources.text import read_tsv


def train_equivalence_model(
    spark: SparkSession, equivalences: str, links: str, catalog_raw: str, output: str
) -> Report:
    """Train the part equivalence classifier; write the ``model`` and all pairs' ``scores``."""
    require_new_output(spark, output)
    equivalence_pairs = read_tsv(spark, equivalences, schemas.EQUIVALENCE_PAIRS)
    features = equivalence.build_pair_features(
        read_tsv(spark, links, schemas.RELATED_PARTS),
        read_named_table(spark, catalog_raw, schemas.CATALOG_RAW),
    )
    examples = materialize(
        equivalence.build_labeled_examples(features, equivalence_pairs)
    )
    model = equivalence.train(examples)
    if model is not None:
        model.save(f"{output}/model")
    scores = write_table(equivalence.score(model, examples), f"{output}/scores")
    return finish(spark, output, **equivalence.evaluate_holdout(scores))


def score_pairs(
    spark: SparkSession, model: str, links: str, catalog_raw: str, output: str
) -> Report:
    """Score the related pairs of new links with a saved equivalence model."""
    require_new_output(spark, output)
    pipeline_model = PipelineModel.load(model)
    features = equivalence.build_pair_features(
        read_tsv(spark, links, schemas.RELATED_PARTS),
        read_named_table(spark, catalog_raw, schemas.CATALOG_RAW),
    )
    pair_count = write_named_table(equivalence.score(pipeline_model, features), output)
    return finish(spark, output, pairs=pair_count)


def predict_missing_classes(
    spark: SparkSession, catalog_raw: str, output: str
) -> Report:
    """Predict classes for unlabeled parts, and for a 20% holdout set to measure accuracy."""
    require_new_output(spark, output)
    records = read_named_table(spark, catalog_raw, schemas.CATALOG_RAW)
    examples = materialize(classes.build_class_examples(records))
    is_correct = F.col("predicted_class") == F.col("known_class")
    predictions, observation = observe_metrics(
        classes.predict(classes.train(examples), examples),
        keys_without_class=F.count_if(F.col("known_class").isNull()),
        held_out_keys=F.count("known_class"),
        held_out_accuracy=F.avg(is_correct.cast("double")),
    )
    predictions.write.parquet(output)
    return finish(spark, output, **observation.get)


def recommend_parts(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    limit: int = 10,
    held_out_days: int = 60,
) -> Report:
    """Recommend new parts to each visitor and count hits in the log's last ``held_out_days``.

    The report also includes the hits of a popularity baseline for comparison. For serving, set
    ``held_out_days`` to 0 to train on the whole log.
    """
    require_positive(limit=limit)
    require_new_output(spark, output)
    searches = read_named_table(spark, log, schemas.SEARCH_LOG)
    history, holdout = recommendations.split_histories(searches, held_out_days)
    encoder = recommendations.IdEncoder.of(history)
    history = materialize(encoder.encode(history))
    popular_recs = materialize(recommendations.recommend_most_popular(history, limit))
    recs = recommendations.recommend(history, popular_recs, limit, numbering=encoder)
    saved_recs = write_table(recs, output)
    return finish(
        spark,
        output,
        hits=recommendations.count_hits(saved_recs, holdout),
        most_popular_hits=recommendations.count_hits(
            popular_recs, encoder.encode(holdout)
        ),
    )
