"""Quality classifier that rejects documents with high perplexity under a model of trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from partkin.llm.documents import doc_id, filter_selected_rows, text_bytes, text_digest
from partkin.llm.kneser_ney import KneserNey
from partkin.llm.steps import save
from partkin.operators.joins import exists_join, skew_join
from partkin.sources.scratch import drop_materialized

# Perplexities are binned on a log scale; quantiles are exact to within one bin (about 0.25%).
_BINS_PER_DECADE = 1000


def classify_quality(
    documents: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    max_training_documents: int | None = 5_000,
    quantile: float = 0.99,
    tolerance: float = 1.25,
    allowance: float = 4.0,
    min_calibration: int = 5,
) -> DataFrame:
    """Classify each document by ``text`` and ``lang``, using the ids in ``trusted`` as reference.

    A Kneser-Ney model is fitted on a hash-based sample of half the distinct trusted texts, capped
    at ``max_training_documents`` (None for no limit). The remaining trusted documents are held out
    to calibrate each language's perplexity ``quantile``. A language with fewer than
    ``min_calibration`` held-out documents falls back to its median perplexity times the
    quantile-to-median ratio of trusted documents pooled across languages. This avoids rejecting an
    unfamiliar language wholesale and stops a low-quality minority from setting its threshold. To
    guard against a low-quality majority, the median is capped at that ratio times the perplexity
    of the language's worst held-out trusted document, if it has one.

    A document's ``threshold`` is ``tolerance`` times that quantile, relaxed by ``allowance`` in
    log10 probability spread over its tokens, so that one rare word cannot reject a very short
    text. Returns ``doc_id``, ``digest``, ``lang``, ``role`` (training, calibration or unlabeled),
    ``n_tokens``, ``perplexity``, ``quantile``, ``threshold`` and ``kept``. The threshold is
    inclusive.

    Null text is treated as empty and scored on its end marker alone; long texts are not truncated.
    A null ``lang`` is treated as a separate language. Duplicate rows are counted and returned once.
    Rows with the same id, or a null id, get one perplexity for all their texts. If there is no
    training text, every document is kept. Empty input produces an empty result.
    """
    if not 0 < quantile <= 1 or tolerance < 1 or allowance < 0:
        raise ValueError("need 0 < quantile <= 1, tolerance >= 1 and allowance >= 0")
    rows = documents.select(
        doc_id(), text_digest(), F.col("lang").cast("string")
    ).distinct()
    rows = save(exists_join(rows, trusted.select(doc_id()), "doc_id", "trusted"))
    in_sample = _in_training_sample(rows.filter("trusted"), max_training_documents)
    training_digests = (
        rows.filter(F.col("trusted") & in_sample).select("digest").distinct()
    )
    texts = documents.select(text_digest(), text_bytes()).filter(in_sample)
    texts = texts.dropDuplicates(["digest"]).join(
        training_digests, "digest", "left_semi"
    )
    model = KneserNey.fit(texts, order)

    scores = model.score(documents).withColumnRenamed("doc_id", "scored_id")
    role = F.when(~F.col("trusted"), "unlabeled").when(in_sample, "training")
    scored = save(
        rows.join(scores, F.col("doc_id").eqNullSafe(F.col("scored_id")))
        .withColumn("role", role.otherwise("calibration"))
        .select("doc_id", "digest", "lang", "role", "n_tokens", "perplexity")
    ).withColumn("language", F.to_json(F.array("lang")))
    drop_materialized(rows, model.weights)

    language_quantiles = _compute_language_quantiles(scored, quantile, min_calibration)
    threshold = (
        F.col("quantile") * tolerance * F.pow(10.0, allowance / F.col("n_tokens"))
    )
    return (
        skew_join(scored, language_quantiles, "language")
        .withColumns({"threshold": threshold, "kept": F.col("perplexity") <= threshold})
        .drop("language")
    )


def drop_low_quality(documents: DataFrame, trusted: DataFrame, **kwargs) -> DataFrame:
    """Return the deduplicated rows that pass ``classify_quality``, with all their columns."""
    return filter_selected_rows(
        documents, classify_quality(documents, trusted, **kwargs).filter("kept")
    )


def _in_training_sample(trusted: DataFrame, max_documents: int | None) -> Column:
    """Match negative ``digest`` values up to the ``max_documents``-th smallest trusted digest."""
    max_digest = -1
    if max_documents is not None:
        smallest_digests = (
            trusted.select("digest").distinct().orderBy("digest").limit(max_documents)
        )
        max_digest = smallest_digests.agg(
            F.least(F.max("digest"), F.lit(max_digest))
        ).first()[0]
    return F.col("digest") <= max_digest


def _compute_language_quantiles(
    scored: DataFrame, quantile: float, min_calibration: int
) -> DataFrame:
    """Compute each ``language``'s ``quantile`` from a histogram, so no task sorts all its rows."""
    perplexity_bin = F.ceil(F.log10("perplexity") * _BINS_PER_DECADE).alias("bin")
    histogram = scored.groupBy("language", perplexity_bin).agg(
        F.count_if(F.col("role") == "calibration").alias("calibrating"),
        F.count_if(F.col("role") != "training").alias("unseen"),
        F.count("*").alias("all"),
    )
    language_window = Window.partitionBy("language")
    is_calibrated = F.sum("calibrating").over(language_window) >= max(
        min_calibration, 1
    )
    # Training texts have much lower perplexity than similar unseen texts, so they are a last resort.
    weight = (
        F.when(is_calibrated, F.col("calibrating"))
        .when(F.sum("unseen").over(language_window) > 0, F.col("unseen"))
        .otherwise(F.col("all"))
    )
    histogram = save(
        histogram.withColumns({"calibrated": is_calibrated, "weight": weight})
        .withColumn("median", _quantile_bin("weight", 0.5, language_window))
        .withColumn("own", _quantile_bin("calibrating", quantile, language_window))
    )
    pooled = histogram.groupBy((F.col("bin") - F.col("median")).alias("bin")).agg(
        F.sum("calibrating").alias("calibrating")
    )
    pooled_quantile = pooled.select(
        _quantile_bin("calibrating", quantile, Window.partitionBy()).alias("bin")
    )
    spread = pooled_quantile.agg(F.greatest(F.max("bin"), F.lit(0))).first()[0]
    fallback_bin = F.least("median", F.col("own") + spread) + spread
    selected_bin = F.when(F.col("calibrated"), F.col("own")).otherwise(fallback_bin)
    quantile_col = F.pow(10.0, F.min(selected_bin) / _BINS_PER_DECADE).alias("quantile")
    language_quantiles = save(histogram.groupBy("language").agg(quantile_col))
    drop_materialized(histogram)
    return language_quantiles


def _quantile_bin(weight_col: str, quantile: float, window_spec: WindowSpec) -> Column:
    """Return each partition's weighted ``quantile`` of ``bin``, or null if its weight is zero."""
    cumulative_fraction = F.try_divide(
        F.sum(weight_col).over(window_spec.orderBy("bin")),
        F.sum(weight_col).over(window_spec),
    )
    return F.min(F.when(cumulative_fraction >= quantile, F.col("bin"))).over(
        window_spec
    )
