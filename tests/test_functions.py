from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from partkin.functions import parts, text, utc
from partkin.functions.aggregates import value_at_max
from partkin.functions.visitors import visitor_digest, visitor_key
from tests.support import settings, to_tuples


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(
        zip(values, (row[0] for row in to_tuples(df.select(function(F.col("value"))))))
    )


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            parts.normalize_part_key,
            {
                "lm-358/n": "LM358N",
                "LM358N": "LM358N",
                "straße": "STRAE",
                "--": "",
                None: "",
            },
        ),
        (
            parts.catalog_key,
            {'<a x="1">lm-3</a>': "LM3", "a<b": "AB", "<>c": "C", None: ""},
        ),
        (
            parts.clean_catalog_part_number,
            {
                '"<b>lm-358/n</b>"': "LM358/N",
                "\x01a\vb\x02c\x03": "AB\x02C",
                "<->x": "<>X",
                '<">x': "X",
                "straße\xa0": "STRASSE\xa0",
                None: "",
            },
        ),
        (
            text.unquote_or_default,
            {'"a b"': "a b", '""': "#####", " ": " ", None: "#####"},
        ),
    ],
)
def test_text_is_normalized(spark, function, expected):
    assert evaluate(spark, function, list(expected)) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_weight_accepts_only_32_bit_integers(spark, ansi):
    valid = {"007": 7, "+7": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    invalid = dict.fromkeys(
        ["", " 7", "7\n", "7.0", "7:5", "+", "2147483648", "٧", None]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, text.parse_weight, [*valid, *invalid]) == valid | invalid


def test_format_weight_pair_renders_null_as_empty_string(spark):
    df = spark.createDataFrame([(3, -4), (None, 4), (None, None)], "a int, b int")
    pairs_df = df.select(text.format_weight_pair(F.col("a"), F.col("b")))
    assert to_tuples(pairs_df) == [("3:-4",), (":4",), (":",)]


def test_common_prefix_length(spark):
    cases = [("ABC", "ABD", 2), ("AB", "ABC", 2), ("AB", "AB", 2), ("XB", "AB", 0)]
    df = spark.createDataFrame(cases, "a string, b string, n int")
    assert to_tuples(df.select("a", "b", parts.common_prefix_length("a", "b"))) == cases


def test_visitor_keys_avoid_concatenation_collisions_and_treat_null_as_empty(spark):
    visitors = [
        ("1.1", "1x"),
        ("1.11", "x"),
        ("a\t", "b"),
        ("a", "\tb"),
        (None, "x"),
        ("", "x"),
    ]
    log_df = spark.createDataFrame(
        visitors, "ct_remote_address string, ct_user_agent string"
    )
    for key_col in (visitor_key(), visitor_digest()):
        assert log_df.select(key_col).distinct().count() == 5


def test_truncates_to_utc_hour_and_date_before_and_after_epoch(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, timezone.utc)
        for year in (1969, 2025)
    ]
    dates = evaluate(spark, utc.utc_date, timestamps, "timestamp").values()
    hours = evaluate(spark, utc.utc_hour, timestamps, "timestamp").values()
    assert list(dates) == [date(1969, 12, 31), date(2025, 12, 31)]
    assert list(hours) == [datetime(1969, 12, 31, 23), datetime(2025, 12, 31, 23)]


def test_value_at_max_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame([("c", 2), ("b", 2), ("a", 1)], "name string, n long")
    assert df.agg(value_at_max("name", "n")).first()[0] == "b"
