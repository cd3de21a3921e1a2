from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from partkin.llm import documents
from tests.llm.corpora import table
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string"


def drop_bad_rows(df):
    valid_df = df.filter(~F.col("text").eqNullSafe("bad"))
    return documents.filter_selected_rows(
        df, valid_df.select("doc_id", documents.text_digest())
    )


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_selected_rows_are_deduplicated_with_and_without_broadcast(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(documents, "BROADCAST_IDS", broadcast_ids)
    valid_rows = [(1, "a"), (2, None), (3, "a"), (3, "b"), (4, "c"), (None, "d")]
    invalid_rows = [
        (0, "bad"),
        (3, "bad"),
        (5, "bad"),
        (6, "bad"),
        (6, "bad"),
        (None, "bad"),
    ]
    input_df = table(spark, valid_rows + invalid_rows + [(4, "c")] * 50, SCHEMA)
    result_df = drop_bad_rows(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert_same_rows(result_df, table(spark, valid_rows, SCHEMA).collect())
    assert drop_bad_rows(table(spark, [], SCHEMA)).collect() == []


def test_documents_with_unique_ids_are_not_shuffled(spark):
    text_col = F.when(F.col("id") % 3 == 0, "bad").otherwise("good").alias("text")
    result_df = drop_bad_rows(
        spark.range(30).select(F.col("id").alias("doc_id"), text_col)
    )
    assert (
        "Exchange hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        result_df, [(doc_id, "good") for doc_id in range(30) if doc_id % 3]
    )
