"""Mining and matching of association rules that map URL tokens to a verdict.

A URL's *basket* is the set of its frequent tokens. FP-growth generates candidate rule bodies
(antecedents), which are then counted over all baskets. It enumerates every subset of a frequent
basket, so it is intractable for a site whose URLs share fifty tokens. Such wide baskets are mined
level-wise instead, and a body is no longer extended once another token cannot improve it. A
globally frequent body must reach the local support threshold in either the narrow or the wide
partition (Savasere et al., 1995), so no rule is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.llm.steps import save, save_with_metrics
from partkin.operators.joins import add_lookup_column, skew_join
from partkin.sources.scratch import drop_materialized, union_materialized

ALLOW, BLOCK = "allow", "block"

# A rule index up to this size is broadcast; a larger one uses a shuffle join.
BROADCAST_BYTES = 16 << 20
# Baskets with more tokens are wide. This selects the mining algorithm and never affects the result.
NARROW_TOKENS = 12


def mine(
    examples: DataFrame,
    min_support: float = 0.002,
    min_examples: int = 10,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine rules (``body``, ``entry``, ``verdict``, ``support``, ``confidence``) from labeled URLs.

    ``examples`` has ``url``, ``tokens`` and ``verdict`` columns. Duplicate rows count once, and
    empty input yields no rules. A rule must correctly classify at least a ``min_support`` fraction
    of all examples, at least ``min_examples`` examples, and at least a ``min_confidence`` fraction
    of those it matches. It is pruned if a proper subset of its body is at least as confident.
    ``entry`` is the body's least frequent token and serves as the rule's index key.
    """
    if not (0 < min_support <= 1 and 0.5 < min_confidence <= 1):
        raise ValueError("need 0 < min_support <= 1 and 0.5 < min_confidence <= 1")
    examples, example_metrics = save_with_metrics(
        examples.distinct(), urls=F.count("*")
    )
    min_count = max(math.ceil(min_support * example_metrics["urls"]), min_examples, 1)
    url_count = F.count("*").alias("urls")
    url_tokens = examples.select("url", "verdict", F.explode("tokens").alias("token"))
    frequent_tokens = save(
        url_tokens.groupBy("token").agg(url_count).filter(F.col("urls") >= min_count)
    )

    sorted_tokens = F.sort_array(F.collect_list("token")).alias("tokens")
    is_wide = F.size("tokens") > NARROW_TOKENS
    baskets, basket_counts = save_with_metrics(
        skew_join(url_tokens, frequent_tokens, "token")
        .groupBy("url", "verdict")
        .agg(sorted_tokens)
        .drop("url"),
        narrow=F.count_if(~is_wide),
        wide=F.count_if(is_wide),
    )
    block_count = F.count_if(F.col("verdict") == BLOCK).alias("blocks")
    stats = _BasketStats(
        save(baskets.groupBy("tokens").agg(url_count, block_count)),
        frequent_tokens,
        min_count,
    )

    # A body below both local support thresholds cannot reach the global one.
    min_wide_count = min(basket_counts["wide"] + 1, (min_count + 1) // 2)
    min_narrow_count = min_count - min_wide_count + 1
    rule_dfs = [
        stats.rules(
            _mine_fp_growth(
                baskets.filter(~is_wide), basket_counts["narrow"], min_narrow_count
            )
        )
    ]
    if basket_counts["wide"] >= min_wide_count:
        rule_dfs += _mine_levelwise(
            stats.baskets.filter(is_wide), min_wide_count, stats
        )

    confident_rules = union_materialized(rule_dfs).filter(
        F.col("confidence") >= min_confidence
    )
    distinct_rules = save(confident_rules.drop("matched").distinct())
    rules = save(_prune_redundant_rules(distinct_rules))
    drop_materialized(
        examples, frequent_tokens, baskets, stats.baskets, distinct_rules, *rule_dfs
    )
    return rules


def matches(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``body`` is a subset of the row's ``tokens``.

    The materialized rules act as an inverted index on ``entry``: a row is compared only with the
    rules indexed under one of its tokens, and with each of them only once.
    """
    index_bytes = (
        rules.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    index = F.broadcast(rules) if index_bytes <= BROADCAST_BYTES else rules
    candidates = skew_join(
        rows.withColumn("entry", F.explode("tokens")), index, "entry"
    )
    return candidates.filter(F.size(F.array_except("body", "tokens")) == 0)


@dataclass(frozen=True)
class _BasketStats:
    """URL counts (``urls``) per distinct basket and per frequent token."""

    baskets: DataFrame
    tokens: DataFrame
    needed: int

    def rules(self, bodies: DataFrame) -> DataFrame:
        """Materialize a rule and its ``matched`` URL count per distinct body with enough support."""
        indexed_bodies = save(
            skew_join(
                bodies.withColumn("token", F.explode("body")), self.tokens, "token"
            )
            .groupBy("body")
            .agg(F.min(F.struct("urls", "token"))["token"].alias("entry"))
        )
        block_count = F.sum("blocks")
        match_count = F.sum("urls")
        support = F.greatest(block_count, match_count - block_count)
        rules = save(
            matches(self.baskets, indexed_bodies)
            .groupBy("body", "entry")
            .agg(
                F.when(2 * block_count > match_count, BLOCK)
                .otherwise(ALLOW)
                .alias("verdict"),
                support.alias("support"),
                (support / match_count).alias("confidence"),
                match_count.alias("matched"),
            )
            .filter(F.col("support") >= self.needed)
        )
        drop_materialized(indexed_bodies)
        return rules


def _mine_fp_growth(baskets: DataFrame, total: int, needed: int) -> DataFrame:
    """Return each ``body`` seen with the same verdict in at least ``needed`` of ``total`` baskets."""
    verdicts = F.array(F.lit(ALLOW), F.lit(BLOCK))
    return (
        FPGrowth(minSupport=(needed - 0.5) / max(total, needed))
        .fit(baskets.select(F.array_append("tokens", F.col("verdict")).alias("items")))
        .freqItemsets.filter(F.arrays_overlap("items", verdicts))
        .select(F.array_sort(F.array_except("items", verdicts)).alias("body"))
    )


def _mine_levelwise(
    baskets: DataFrame, needed: int, stats: _BasketStats
) -> list[DataFrame]:
    """Mine rules by increasing body length, for bodies in at least ``needed`` URLs of ``baskets``.

    A body is not extended if its confidence is 1 or it matches as many URLs as one of its proper
    subsets, because every longer rule would be pruned.
    """

    def find_frequent_bodies(occurrences: DataFrame, body: Column) -> DataFrame:
        body_counts = occurrences.groupBy(body.alias("body")).agg(
            F.sum("urls").alias("urls")
        )
        return body_counts.filter(F.col("urls") >= needed).select("body")

    body, token = F.col("body"), F.col("token")
    subsets = F.explode(F.transform(body, lambda item: F.array_remove(body, item)))
    singletons = find_frequent_bodies(
        baskets.withColumn("token", F.explode("tokens")), F.array(token)
    )
    levels, stale_dfs = [stats.rules(singletons)], []
    productive_rules = levels[0]
    while True:
        frontier, metrics = save_with_metrics(
            productive_rules.filter(F.col("confidence") < 1), bodies=F.count("*")
        )
        drop_materialized(*stale_dfs)
        if not metrics["bodies"]:
            drop_materialized(frontier)
            return levels
        occurrences = matches(baskets, frontier).withColumn(
            "token", F.explode("tokens")
        )
        candidates = find_frequent_bodies(
            occurrences.filter(token > F.array_max(body)), F.array_append(body, token)
        )
        bodies = save(
            add_lookup_column(
                candidates.withColumn("part", subsets),
                frontier.select(body, "matched"),
                "part",
                "n",
            )
            .groupBy(body)
            .agg(F.count("*").alias("growing_parts"), F.min("n").alias("by_a_part"))
            .filter(F.col("growing_parts") == F.size(body))
        )
        levels.append(stats.rules(bodies.select(body)))
        productive_rules = (
            levels[-1]
            .join(bodies, "body")
            .filter(F.col("matched") < F.col("by_a_part"))
        )
        stale_dfs = [frontier, bodies]


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    supersets = rules.select(
        F.col("body").alias("tokens"), F.struct("*").alias("longer")
    )
    redundant_rules = matches(supersets, rules).filter(
        (F.size("body") < F.size("tokens"))
        & (F.col("verdict") == F.col("longer.verdict"))
        & (F.col("confidence") >= F.col("longer.confidence"))
    )
    return rules.join(redundant_rules.select("longer.body"), "body", "left_anti")
