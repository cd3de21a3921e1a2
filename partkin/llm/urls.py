"""URL classification using a host and path allow/block list, falling back to mined rules."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.functions.text import evaluate_once
from partkin.llm import url_rules
from partkin.llm.steps import save_with_metrics
from partkin.llm.url_rules import ALLOW, BLOCK
from partkin.operators.joins import skew_join

_URL_COMPONENTS = ("host", "path", "query")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def mine_url_rules(labeled_urls: DataFrame, **options) -> DataFrame:
    """Run ``url_rules.mine`` on ``url`` and boolean ``blocked`` columns, skipping rows with nulls."""
    examples = labeled_urls.select("url", "blocked").dropna()
    verdict = F.when(F.col("blocked"), BLOCK).otherwise(ALLOW).alias("verdict")
    return url_rules.mine(
        examples.select("url", _tokens(F.col("url")), verdict), **options
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and the best mined rule.

    ``listed_rules`` has ``host``, ``path`` and ``verdict`` columns. A listed rule matches URLs on
    its host or any subdomain whose path starts with the rule's path. The longest match sets the
    verdict and is reported in ``rule``. Otherwise the most confident match in ``mined_rules``
    applies, reported in ``mined_rule`` and ``confidence``. URLs with no match are allowed, and all
    ties resolve to blocking.

    A URL that is null or lacks ``://`` has an empty host and path. Long URLs are not truncated.
    Duplicate rows and rows with a null id are preserved, and empty input returns an empty result.
    """
    page_urls = pages.select(
        "page_id", "url", F.coalesce("url", F.lit("")).alias("address")
    )
    addresses = page_urls.select("address").distinct()
    address = F.col("address")
    best_rule = F.max(F.struct("confidence", "verdict", "support", "body")).alias(
        "mined"
    )
    tokenized = addresses.select(
        "address", evaluate_once(_tokens(address)).alias("tokens")
    )
    mined_matches = (
        url_rules.matches(tokenized, mined_rules).groupBy("address").agg(best_rule)
    )
    with_listed_rule = skew_join(
        page_urls,
        _match_longest_listed_rule(addresses, listed_rules),
        "address",
        "left",
    )
    return skew_join(with_listed_rule, mined_matches, "address", "left").select(
        "page_id",
        "url",
        _extract_host(address).alias("host"),
        _extract_url_component(address, "path").alias("path"),
        "listed.rule",
        F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("mined.body", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _extract_url_component(url: Column, component: str) -> Column:
    return F.regexp_extract(url, _URL_PATTERN, _URL_COMPONENTS.index(component) + 1)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host(url: Column) -> Column:
    return _ascii_lower(_extract_url_component(url, "host"))


def _tokens(url: Column) -> Column:
    """Return the distinct tokens of a URL, prefixed with their component, e.g. ``host:casino``."""

    def tokenize_component(component: str) -> Column:
        words = F.regexp_extract_all(
            _ascii_lower(_extract_url_component(url, component)),
            F.lit(r"\p{L}[\p{L}\p{N}]*"),
            0,
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_component, _URL_COMPONENTS))).alias(
        "tokens"
    )


def _match_longest_listed_rule(
    addresses: DataFrame, listed_rules: DataFrame
) -> DataFrame:
    """Return the longest matching rule, if any, for each address by joining on host suffixes."""
    normalized_rules, metrics = save_with_metrics(
        listed_rules.dropna(subset=["host", "verdict"]).select(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("prefix"),
            "verdict",
        ),
        labels=F.max(F.size(F.split("host", r"\."))),
    )
    address = F.col("address")
    depths = range(1, max(metrics["labels"], 1) + 1)
    host_suffixes = F.array(
        *(F.substring_index(_extract_host(address), ".", -depth) for depth in depths)
    )
    probes = addresses.select(
        "address", F.explode(F.array_distinct(host_suffixes)).alias("host")
    )
    rule = F.concat("host", "prefix")
    return (
        skew_join(probes, normalized_rules, "host")
        .filter(_extract_url_component(address, "path").startswith(F.col("prefix")))
        .groupBy("address")
        .agg(
            F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias(
                "listed"
            )
        )
    )
