"""Check the queries and pipeline against brute-force results on the smallest sample corpus."""

from __future__ import annotations

import os
import re
import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from partkin.llm import queries
from partkin.llm.tables import load_vocabulary
from tests.llm import test_decontamination, test_pii, test_simhash, test_substrings
from tests.llm.corpora import table, split_words
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def read(folder, table_name, *columns):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


@pytest.fixture(scope="module")
def rows(folder):
    return read(folder, "documents", "doc_id", "text")


def digest(text):
    return sha256(text.encode()).hexdigest()


def base_spans(text):
    matches = [
        (match.start(), pattern_index, f"{pii_type}:{match.start()}:{match.end()}")
        for pattern_index, (pii_type, pattern) in enumerate(test_pii.PATTERNS.items())
        for match in re.finditer(pattern, text)
        if test_pii.is_valid_pii(pii_type, match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_simhash_components(spark, folder, rows):
    expected = [
        (n, f"{bits % 2**64:016x}", component)
        for n, bits, component in test_simhash.brute_force_duplicates(rows)
    ]
    assert_same_rows(queries.simhash_components(spark, folder), expected)


def test_language_model_outperforms_baseline_on_held_out_text(spark, folder, rows):
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_tokens = sum(
        len(split_words(text)) + 1
        for doc_id, text in rows
        if doc_id not in held_out_ids
    )
    scores = queries.language_model_scores(spark, folder).filter("held_out").collect()
    assert {(row.doc_id, row.train_tokens) for row in scores} == {
        (n, train_tokens) for n in held_out_ids
    }
    assert sum(row.score - row.base_score for row in scores) > 0


def test_repeats_removed(spark, folder, rows):
    deduplicated = test_substrings.brute_force_deduplicate(rows, 20)
    expected = [
        (doc_id, *counts, digest(" ".join(words)))
        for doc_id, words, *counts in deduplicated
    ]
    assert_same_rows(queries.repeats_removed(spark, folder), expected)


def test_personal_data_spans(spark, folder, rows):
    actual_by_id = {
        row.doc_id: row for row in queries.personal_data_spans(spark, folder).collect()
    }
    for doc_id, text in rows:
        spans, row = base_spans(text), actual_by_id[doc_id]
        counts = [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in test_pii.PATTERNS
        ]
        assert list(row[1:6]) == [*counts, digest(",".join(spans))]
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_token_round_trip(spark, folder, rows):
    encoded = (
        load_vocabulary().encode(pa.array([text for _, text in rows]))[0].to_pylist()
    )
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for (doc_id, text), ids in zip(rows, encoded)
    ]
    assert_same_rows(queries.token_round_trip(spark, folder), expected)


def test_benchmark_overlap(spark, folder, rows):
    overlaps = test_decontamination.brute_force_contamination(
        rows, read(folder, "benchmark", "item_id", "text"), 10
    )
    expected = [
        (*counts, len(ids), digest(",".join(ids)), contaminated)
        for *counts, ids, contaminated in overlaps
    ]
    assert_same_rows(queries.benchmark_overlap(spark, folder).drop("n_near"), expected)


def test_pipeline_applies_every_stage(spark, folder, rows):
    result = corpus_pipeline.run(spark, folder).collect()
    quality_by_id = dict(read(folder, "labels", "doc_id", "quality"))
    text_by_id = dict(rows)
    retained = [(row.doc_id, text_by_id[row.doc_id]) for row in result]
    benchmark = read(folder, "benchmark", "item_id", "text")
    assert 0.6 * len(rows) < len(retained) < len(rows)
    assert (
        sum(quality_by_id.get(doc_id) == 0 for doc_id, _ in retained)
        < list(quality_by_id.values()).count(0) / 2
    )
    assert all(
        doc_id == component
        for doc_id, _, component in test_simhash.brute_force_duplicates(retained)
    )
    assert not any(
        row[-1]
        for row in test_decontamination.brute_force_contamination(
            retained, benchmark, 10
        )
    )
    assert any(base_spans(text) for _, text in retained)
    decoded = (
        load_vocabulary()
        .decode(pa.array([row.token_ids for row in result]))
        .to_pylist()
    )
    for row, text_bytes in zip(result, decoded):
        assert text_bytes.decode() == row.text and row.n_chars == len(row.text)
        assert not base_spans(row.text)


@pytest.mark.parametrize(
    "given", [[], [(None,) * 5, (-1, "a@b.org", None, None, None)] * 2]
)
def test_stages_preserve_schema_on_edge_case_and_empty_input(spark, folder, given):
    docs_df = table(spark, given, DOCUMENT_SCHEMA)
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = spark.createDataFrame(stage(spark, docs_df, folder).toArrow())
    expected = [(None, None, None), (-1, "[EMAIL]", 7)] if given else []
    assert_same_rows(docs_df.select("doc_id", "text", "n_chars"), expected)
