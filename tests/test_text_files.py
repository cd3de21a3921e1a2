"""Tests for reading and writing text formats. All malformed lines are synthetic."""

from datetime import datetime, timezone

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from partkin.schemas import EQUIVALENCE_PAIRS, RELATED_PARTS, SEARCH_LOG, SLIM_PAIRS
from partkin.sources import named, replay, text
from tests.support import (
    assert_same_rows,
    read_lines_by_file,
    read_sorted_lines,
    to_tuples,
    write_parquet,
    write_text,
)

FIELD = st.text(
    alphabet='a "\\#,\t\n\r\x00\x85é\N{ZERO WIDTH NO-BREAK SPACE}', max_size=3
)
WEIGHT = st.none() | st.integers(-(2**31), 2**31 - 1)


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(st.tuples(FIELD, FIELD, WEIGHT, FIELD), max_size=30),
    codec=st.sampled_from([None, "gzip", "bzip2"]),
    header=st.booleans(),
)
def test_tsv_round_trip_preserves_arbitrary_rows(
    spark, tmp_path_factory, rows, codec, header
):
    output_dir = str(tmp_path_factory.mktemp("text") / "rows")
    write_counts = text.write_tsv(
        spark.createDataFrame(rows, SLIM_PAIRS), output_dir, codec, header
    )
    reader = named.read_named_table if header else text.read_tsv
    assert write_counts.total == len(rows)
    assert_same_rows(reader(spark, output_dir, SLIM_PAIRS), rows)


def test_writes_fields_unquoted_and_nulls_as_empty_strings(spark, tmp_path):
    df = spark.createDataFrame([(' "a" ', None, None, "\\")], SLIM_PAIRS)
    text.write_tsv(df, f"{tmp_path}/out")
    assert read_sorted_lines(tmp_path / "out") == [' "a" \t\t\t\\']


def test_task_retry_does_not_duplicate_rows_or_counts(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("made-up loss of a task after it produced its rows")

    df = spark.range(0, 100, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    assert text.write_tsv(df, f"{tmp_path}/out") == (100, 0)
    assert read_sorted_lines(tmp_path / "out") == sorted(map(str, range(100)))


def test_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = [("\N{ZERO WIDTH NO-BREAK SPACE}a",)] * 3
    text.write_lines(
        spark.createDataFrame(lines, "raw_line string").coalesce(1), f"{tmp_path}/out"
    )
    assert to_tuples(text.read_lines(spark, f"{tmp_path}/out")) == lines


def test_round_trip_preserves_microsecond_precision(spark, tmp_path):
    timestamp = datetime(2025, 3, 30, 1, 2, 3, 456789, timezone.utc)
    rows = [(2**62, timestamp, timestamp, "", " ", '"', "x" * 100_000)]
    named.write_named_table(
        spark.createDataFrame(rows, SEARCH_LOG), f"{tmp_path}/out", "tsv"
    )
    assert_same_rows(named.read_named_table(spark, f"{tmp_path}/out", SEARCH_LOG), rows)


def test_assigns_validation_status_to_each_line(spark, tmp_path):
    lines = [
        "a\tb\t007\t\t",
        "a\tb\t1\tc\td\tsurplus",
        "a\tb\t\tc\td",
        "a\tb\t3:5\tc\td",
    ]
    input_dir = write_text(tmp_path / "links.txt", [*lines, "a\tb", ""])
    lenient_df = text.read_validated_tsv(spark, input_dir, RELATED_PARTS).select(
        "status", "weight"
    )
    assert to_tuples(lenient_df) == [
        ("ok", 7),
        ("ok", 1),
        ("ok", None),
        ("bad_weight", None),
        ("short_row", None),
        ("short_row", None),
    ]
    strict_df = text.read_validated_tsv(
        spark, input_dir, RELATED_PARTS, blank_is_null=False
    )
    assert strict_df.filter("status = 'bad_weight'").count() == 2


@pytest.mark.parametrize(
    "use",
    [
        lambda df: df.count(),
        lambda df: df.select("part1").collect(),
        lambda df: df.filter(F.col("category1") == "other").collect(),
    ],
)
def test_short_row_raises_regardless_of_column_pruning(spark, tmp_path, use):
    input_dir = write_text(tmp_path / "links.txt", ["a\tb\t1\tc\td", "a\tb\t1\tc"])
    with pytest.raises(PySparkException, match="short_row"):
        use(text.read_tsv(spark, input_dir, RELATED_PARTS))


def test_reads_glob_with_mixed_compression(spark, tmp_path):
    for relative_path in ("week1/a.txt", "week1/b.gz", "week2/c.bz2", "other/d.txt"):
        write_text(tmp_path / relative_path, [(relative_path, "x")])
    assert text.read_tsv(spark, f"{tmp_path}/week*", EQUIVALENCE_PAIRS).count() == 3


def test_sorted_shards_are_in_byte_order_and_colocate_duplicates(spark, tmp_path):
    rows = [("a", "b", n % 12, "N") for n in range(60)]
    rows += [("a\x01", "b", 1, "N"), ("é", "", 1, "Y")]
    text.write_sorted_shards(
        spark.createDataFrame(rows, SLIM_PAIRS), f"{tmp_path}/out", 3
    )
    shards = list(read_lines_by_file(tmp_path / "out").values())
    assert len(shards) == 3
    assert all(shard == sorted(shard, key=str.encode) for shard in shards)
    assert sum(len(set(shard)) for shard in shards) == 14
    assert_same_rows(text.read_tsv(spark, f"{tmp_path}/out", SLIM_PAIRS), rows)


def test_writes_header_per_file_and_keeps_rows_matching_header(spark, tmp_path):
    rows = [("part1", "part2"), ("part2", "part1"), *[(str(n), "x") for n in range(9)]]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), EQUIVALENCE_PAIRS
    )
    named.write_named_table(df, f"{tmp_path}/out", "tsv", "bzip2")
    assert [lines[0] for lines in read_lines_by_file(tmp_path / "out").values()] == [
        "part1\tpart2"
    ] * 3
    assert_same_rows(
        named.read_named_table(spark, f"{tmp_path}/out", EQUIVALENCE_PAIRS), rows
    )


def test_shards_share_first_header_and_use_last_duplicate_column(spark, tmp_path):
    header = "part1\tpart2\tnote\tpart1"
    write_text(tmp_path / "0.gz", [])
    write_text(tmp_path / "1.gz", [header, "decoy\tb\t\ta"])
    write_text(tmp_path / "2.gz", ["decoy\td\t\tc"] * 50)
    write_text(tmp_path / "3.gz", [header])
    df = named.read_named_table(
        spark, str(tmp_path), EQUIVALENCE_PAIRS, shared_header=True
    )
    assert_same_rows(df, [("a", "b")] + [("c", "d")] * 50)


def test_missing_column_raises_before_scan(spark, tmp_path):
    text_path = write_text(tmp_path / "text" / "0.txt", ["part1\tPART2"])
    parquet_path = write_parquet(tmp_path / "log.parquet", SEARCH_LOG, [])
    for path in (text_path, parquet_path):
        with pytest.raises(ValueError, match="lacks the fields .*part2"):
            named.read_named_table(spark, path, EQUIVALENCE_PAIRS)


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    write_text(
        tmp_path / "0.txt", ["\N{ZERO WIDTH NO-BREAK SPACE}part1\tpart2", "a\tb"]
    )
    write_text(tmp_path / "1[x].gz", ["part2\tpart1", "d\tc"])
    write_text(tmp_path / "2.bz2", ["note\tpart2\tpart1", "x\tf\te"])
    df = named.read_named_table(spark, str(tmp_path), EQUIVALENCE_PAIRS)
    assert_same_rows(df, [("a", "b"), ("c", "d"), ("e", "f")])
    write_text(tmp_path / "3.txt", ["part1\tnote", "g\th"])
    with pytest.raises(ValueError, match="3.txt lacks the fields part2"):
        named.read_named_table(spark, str(tmp_path), EQUIVALENCE_PAIRS)


def test_glob_read_includes_sidecar_rows_or_raises(spark, tmp_path):
    rows = [("a", "b"), ("c\t", "d"), ("e", "f"), ("g", "h")]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), EQUIVALENCE_PAIRS
    )
    assert text.write_tsv(df, f"{tmp_path}/out") == (3, 1)
    for pattern in ("o*", "out/part-*", "*/*.txt"):
        assert_same_rows(
            text.read_tsv(spark, f"{tmp_path}/{pattern}", EQUIVALENCE_PAIRS), rows
        )
    with pytest.raises(ValueError, match="whole folder"):
        text.read_tsv(spark, f"{tmp_path}/out/part-00000*", EQUIVALENCE_PAIRS)
    with pytest.raises(ValueError, match="beside its text"):
        text.read_lines(spark, f"{tmp_path}/out")


def test_stages_lines_as_text_despite_embedded_newline(spark):
    lines_df = spark.createDataFrame([("a\tb",), ("c\n\td",)], "raw_line string")
    staging_dir = replay.stage_text_files(lines_df)
    assert to_tuples(spark.read.text(staging_dir)) == [("a\tb",)]
    assert_same_rows(
        text.read_tsv(spark, staging_dir, EQUIVALENCE_PAIRS), [("a", "b"), ("c\n", "d")]
    )


def test_detects_parquet_or_text_from_file_content(spark, tmp_path):
    write_parquet(tmp_path / "typed" / "000000_0", EQUIVALENCE_PAIRS, [("PAR1", "b")])
    write_text(tmp_path / "text" / "0.parquet", [("PAR1", "b")])
    for subdir in ("typed", "text"):
        df = text.read_tsv(spark, f"{tmp_path}/{subdir}", EQUIVALENCE_PAIRS)
        assert to_tuples(df) == [("PAR1", "b")]
