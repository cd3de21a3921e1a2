"""Test that analyses running Python code on executors ship the package to them first."""

from partkin.learning.contenders import find_top_k_candidates
from partkin.learning.embeddings import compute_part_embeddings
from partkin.sources import workers


def test_embeddings_and_recommendations_ship_package_to_executors(spark, monkeypatch):
    ship_calls = []
    original_ship = workers._ship_package
    monkeypatch.setattr(
        workers,
        "_ship_package",
        lambda session: ship_calls.append(original_ship(session)),
    )
    compute_part_embeddings(spark.sql("SELECT 'A' part1, 'B' part2"))
    assert len(ship_calls) == 1
    rules_df = spark.sql("SELECT 'A' part_key, 'B' next, 1L confidence")
    find_top_k_candidates(spark.sql("SELECT 1 visitor, 'A' part_key"), rules_df, 1)
    assert len(ship_calls) == 2
