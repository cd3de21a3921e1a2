"""Tests for URL rule mining and classification. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from partkin.llm import url_rules
from partkin.llm.queries import LISTED_URLS
from partkin.llm.urls import classify_urls, mine_url_rules
from tests.llm.corpora import table
from tests.support import assert_same_rows


def labeled_url(seed):
    """Return (url, blocked), blocking host "casino" and host "free" combined with path "pills"."""
    rng = random.Random(seed)
    host = rng.choice(["free", "news", "shop", "wiki", "casino"])
    path = rng.choice(["pills", "books", "music", "maps"])
    blocked = host == "casino" or (host, path) == ("free", "pills")
    return f"https://{host}.site{seed}.test/{path}/{seed}?ref=x", blocked


def judge(spark, urls, mined_rules_df, listed_rules=LISTED_URLS):
    pages_df = table(spark, list(enumerate(urls)), "page_id long, url string")
    listed_rules_df = table(
        spark, listed_rules, "host string, path string, verdict string"
    )
    return classify_urls(pages_df, listed_rules_df, mined_rules_df).orderBy("page_id")


@pytest.fixture(scope="module")
def mined(spark):
    long_path = "/".join(f"word{n}" for n in range(60))
    rows = [labeled_url(seed) for seed in range(1000)]
    rows += [(f"http://wide.test/{long_path}/{n}", False) for n in range(30)]
    rows += [("http://news.test/maps", True)] * 500 + [
        (None, True),
        ("http://x.test/", None),
    ]
    return mine_url_rules(table(spark, rows, "url string, blocked boolean"))


def test_mines_only_minimal_high_confidence_block_rules(mined):
    block_rules_df = mined.filter("verdict = 'block'").select(
        "body", "support", "confidence"
    )
    urls = [labeled_url(seed)[0] for seed in range(1000)]
    expected = [
        (["host:casino"], sum("casino" in url for url in urls), 1.0),
        (
            ["host:free", "path:pills"],
            sum("free" in url and "pills" in url for url in urls),
            1.0,
        ),
    ]
    assert_same_rows(block_rules_df, expected)


def nonempty_subsets(tokens):
    return [
        subset
        for size in range(len(tokens))
        for subset in combinations(sorted(tokens), size + 1)
    ]


def brute_force_rules(examples, min_support, min_confidence):
    verdict_counts = defaultdict(Counter)
    candidates = {}
    for _, tokens, verdict in examples:
        for body in nonempty_subsets(tokens):
            verdict_counts[body][verdict] += 1
    for body, counts in verdict_counts.items():
        [(verdict, support)] = counts.most_common(1)
        if support >= min_support and support / counts.total() >= min_confidence:
            candidates[body] = verdict, support, support / counts.total()
    return [
        (list(body), verdict, support, confidence)
        for body, (verdict, support, confidence) in candidates.items()
        if not any(
            subset in candidates
            and candidates[subset][0] == verdict
            and candidates[subset][2] >= confidence
            for subset in nonempty_subsets(body)[:-1]
        )
    ]


@pytest.mark.parametrize("narrow_tokens", [3, 12])
def test_mined_rules_match_brute_force(spark, monkeypatch, narrow_tokens):
    monkeypatch.setattr(url_rules, "NARROW_TOKENS", narrow_tokens)
    rng, examples = random.Random(3), []
    for i in range(300):
        tokens = [token for token in "abcde" if rng.random() < 0.45]
        tokens += ["twin"] * ("a" in tokens)
        blocked = ({"a", "b"} <= set(tokens) or {*"cde"} <= set(tokens)) != (
            rng.random() < 0.1
        )
        examples.append((str(i), tokens, "block" if blocked else "allow"))
    examples_df = table(
        spark, examples, "url string, tokens array<string>, verdict string"
    )
    rules_df = url_rules.mine(examples_df, min_examples=15, min_confidence=0.7)
    expected = brute_force_rules(examples, 15, 0.7)
    assert {len(body) for body, *_ in expected} >= {2, 3}
    assert_same_rows(
        rules_df.select("body", "verdict", "support", "confidence"), expected
    )


def test_finds_interaction_rule_among_more_informative_tokens(spark):
    """The label depends on the combination of colour and shape; neither is predictive alone."""
    shared_path = "/".join(f"word{n}" for n in range(40))
    rows = [(f"http://plain.example/{n}", False) for n in range(50)]
    for colour, shape in [
        ("red", "box"),
        ("red", "orb"),
        ("tan", "box"),
        ("tan", "orb"),
    ]:
        blocked = (colour == "red") == (shape == "box")
        rows += [
            (f"http://wide.test/{shared_path}/{colour}/{shape}/{n}", blocked)
            for n in range(12)
        ]
    rules_df = mine_url_rules(table(spark, rows, "url string, blocked boolean"))
    expected = [(["path:box", "path:red"], 12), (["path:orb", "path:tan"], 12)]
    assert_same_rows(
        rules_df.filter("verdict = 'block'").select("body", "support"), expected
    )


def test_classifies_held_out_urls_correctly(spark, mined):
    urls, labels = zip(*map(labeled_url, range(5000, 5300)))
    assert (
        tuple(row.verdict == "block" for row in judge(spark, urls, mined).collect())
        == labels
    )


def test_longest_matching_listed_rule_takes_precedence(spark, mined):
    long_host = "a." * 50_000 + "net"
    cases = [
        (
            "http://A.Example.NET/en/x?q=/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "ftp://example.com/de/#x://y",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/", "allow"),
        ("http://casino.org/fr", "casino.org", "/fr", None, "block"),
        ("://É.org?/fr/", "É.org", "", None, "allow"),
        (f"http://{long_host}/\n", long_host, "/\n", "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = judge(spark, [case[0] for case in cases], mined)
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == cases
    )


def test_blocks_on_tied_rules_and_allows_when_rule_tables_are_empty(spark):
    empty_rules_df = mine_url_rules(table(spark, [], "url string, blocked boolean"))
    tied_rules = [
        ("a.test", None, "allow"),
        ("A.test", "", "block"),
        (None, "/", "allow"),
    ]
    assert (
        judge(spark, ["http://a.test/"], empty_rules_df, tied_rules).first().verdict
        == "block"
    )
    assert (
        judge(spark, ["http://a.test/"], empty_rules_df, []).first().verdict == "allow"
    )
    assert judge(spark, [], empty_rules_df).collect() == []
