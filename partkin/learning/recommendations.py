"""Recommend parts to visitors based on the searches of visitors with overlapping histories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partkin.functions.utc import MICROS_PER_MINUTE, time_bucket, utc_day_number
from partkin.functions.visitors import visitor_digest
from partkin.learning.contenders import find_top_k_candidates
from partkin.learning.holdout import first_held_out_day
from partkin.operators.activity import split_by_activity
from partkin.operators.joins import add_lookup_column, skew_join
from partkin.operators.pairs import canonicalize_pairs, symmetrize_pairs, tiled_join
from partkin.operators.sequences import (
    global_rank,
    repeat_rows,
    top_k,
    with_surrogate_ids,
)
from partkin.plans.keyed import keyed_searches
from partkin.schemas import PAIR_COLUMNS, VISITOR_COLUMNS
from partkin.sources.scratch import materialize

_VISIT_COLUMNS = ["visitor", "part_key"]

# Smoothing term added to each key's visitor count, so a rule seen once is not treated as certain.
PRIOR_VISITORS = 3


@dataclass(frozen=True)
class IdEncoder:
    """Maps the part keys and visitors of a history to surrogate ids to reduce shuffle size."""

    keys: DataFrame
    visitors: DataFrame

    @classmethod
    def of(cls, history: DataFrame) -> IdEncoder:
        keys = history.select("part_key")
        visitors = history.select("visitor", *VISITOR_COLUMNS)
        return cls(
            with_surrogate_ids(keys.distinct(), "part_key"),
            with_surrogate_ids(visitors.distinct(), "visitor"),
        )

    def encode(self, history: DataFrame) -> DataFrame:
        """Replace ``visitor`` and ``part_key`` with their ids, dropping rows that lack either id."""
        encoded = add_lookup_column(history, self.keys, "part_key", "key_id")
        encoded = add_lookup_column(
            encoded, self.visitors.select("visitor", "id"), "visitor", "visitor_id"
        )
        return encoded.select("visitor_id", "key_id", "first_searched").toDF(
            *_VISIT_COLUMNS, "first_searched"
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Restore the string ``part_key`` of encoded rows and add the two visitor columns."""
        rows = skew_join(
            rows.withColumnRenamed("part_key", "id"), self.keys, "id"
        ).drop("id")
        return rows.join(
            self.visitors.select(F.col("id").alias("visitor"), *VISITOR_COLUMNS),
            "visitor",
        )


def split_histories(
    search_log: DataFrame, held_out_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split each visitor's part keys into training and holdout sets by ``first_searched`` time.

    Rows include the two visitor columns and their digest, ``visitor``.
    """
    searches = keyed_searches(search_log)
    first_searched = F.min("search_ts").alias("first_searched")
    histories = searches.groupBy(*VISITOR_COLUMNS, "part_key").agg(first_searched)
    histories = materialize(histories.select("*", visitor_digest()))
    is_training = utc_day_number("first_searched") < first_held_out_day(
        searches, held_out_days
    )
    return histories.filter(is_training), histories.filter(~is_training)


def association_rules(history: DataFrame, session_minutes: int) -> DataFrame:
    """Mine association rules ``part_key`` -> ``next``, with ``confidence`` in parts per million.

    Two keys co-occur if a visitor first searched them within one session, adjacent or not, or
    consecutively, regardless of the time gap. Long sessions are paired with a tiled join.
    Confidence is an integer so that sums are order-independent and ties break deterministically.
    """
    session_micros = session_minutes * MICROS_PER_MINUTE
    events = history.select(
        "visitor", F.unix_micros("first_searched").alias("time"), "part_key"
    )
    low_activity, high_activity = split_by_activity(
        events, time_bucket(F.col("time"), session_micros)
    )
    pairs = _related_pairs_windowed(low_activity, session_micros)
    if high_activity is not None:
        pairs = pairs.union(_related_pairs_tiled(high_activity, session_micros))
    cooccurrences = symmetrize_pairs(
        canonicalize_pairs(pairs).groupBy(*PAIR_COLUMNS).count()
    )
    confidence = F.col("count") / (F.col("users") + PRIOR_VISITORS)
    return (
        add_lookup_column(
            cooccurrences, history.groupBy("part_key").count(), "part1", "users"
        )
        .select(*PAIR_COLUMNS, F.floor(1e6 * confidence))
        .toDF("part_key", "next", "confidence")
    )


def _related_pairs_windowed(events: DataFrame, session_micros: int) -> DataFrame:
    """Find co-occurring key pairs for low-activity visitors using per-visitor windows."""
    search = F.struct("time", "part_key")
    window = Window.partitionBy("visitor")
    with_successor = events.withColumn(
        "successor", F.lead(search).over(window.orderBy("time", "part_key"))
    )
    session = F.collect_list(search).over(
        window.orderBy("time").rangeBetween(0, session_micros)
    )
    related = F.explode(F.array_union("sitting", F.array("successor")))
    pairs = with_successor.withColumn("sitting", session).withColumn("other", related)
    return (
        pairs.filter(F.col("other") > search)
        .select("part_key", "other.part_key")
        .toDF(*PAIR_COLUMNS)
    )


def _related_pairs_tiled(events: DataFrame, session_micros: int) -> DataFrame:
    """Find co-occurring key pairs for high-activity visitors, spreading each over many tasks."""
    ranked = materialize(global_rank(events, ["visitor", "time", "part_key"], "step"))
    left = ranked.toDF("visitor", "time1", "part1", "step").withColumn(
        "step", F.col("step") + 1
    )
    right = ranked.toDF("visitor", "time2", "part2", "step")
    consecutive = left.join(right, ["visitor", "step"])
    bucket = time_bucket(F.col("time1"), session_micros)
    in_session = tiled_join(
        left.withColumn("slot", F.explode(F.array(bucket, bucket + 1))),
        right.withColumn(
            "slot", time_bucket(F.col("time2"), session_micros)
        ).withColumnRenamed("step", "to"),
        ["visitor", "slot"],
    ).filter(
        (F.col("to") > F.col("step"))
        & (F.col("time2") - F.col("time1") <= session_micros)
    )
    return consecutive.select(*PAIR_COLUMNS).union(in_session.select(*PAIR_COLUMNS))


def recommend_most_popular(history: DataFrame, limit: int) -> DataFrame:
    """Return each visitor's top ``limit`` unsearched keys, ranked by number of visitors.

    For a visitor who has searched n keys, these are among the top n + ``limit``, so the cost is
    linear in the history size and no visitor is joined with the full ranking.
    """
    visitor_counts = history.groupBy("part_key").count()
    ranking = global_rank(visitor_counts, [F.desc("count"), "part_key"], "rank").drop(
        "count"
    )
    depths = history.groupBy("visitor").agg((F.count("*") + limit).alias("depth"))
    candidates = skew_join(repeat_rows(depths, "depth", "rank"), ranking, "rank")
    unseen = candidates.join(history, _VISIT_COLUMNS, "left_anti")
    return top_k(unseen, "visitor", ["rank"], limit).select(*_VISIT_COLUMNS, "place")


def recommend(
    history: DataFrame,
    popular: DataFrame,
    limit: int,
    session_minutes: int = 30,
    numbering: IdEncoder | None = None,
) -> DataFrame:
    """Recommend ``limit`` new keys per visitor from association rules, padded from ``popular``.

    If both tables are id-encoded, ``numbering`` must be the encoder that produced them.
    """
    rules = materialize(association_rules(history, session_minutes))
    candidates = (
        find_top_k_candidates(history.select(*_VISIT_COLUMNS), rules, limit)
        .unionByName(popular, allowMissingColumns=True)
        .groupBy(*_VISIT_COLUMNS)
        .agg(
            F.sum("confidence").alias("confidence"), F.min("place").alias("popularity")
        )
        .join(history, _VISIT_COLUMNS, "left_anti")
    )
    order = [
        F.desc_nulls_last("confidence"),
        F.asc_nulls_last("popularity"),
        "part_key",
    ]
    top_candidates = top_k(candidates, "visitor", order, limit)
    if numbering is None:
        recommendations = top_candidates.join(
            history.select("visitor", *VISITOR_COLUMNS).distinct(), "visitor"
        )
    else:
        recommendations = numbering.decode(top_candidates)
    return recommendations.select(*VISITOR_COLUMNS, "place", "part_key")


def count_hits(recommendations: DataFrame, holdout: DataFrame) -> int:
    """Count the recommended keys that their visitors searched in the holdout period."""
    join_keys = [name for name in recommendations.columns if name != "place"]
    return recommendations.join(holdout, join_keys, "left_semi").count()
