"""PII detection and redaction using weak supervision.

Patterns generate candidate spans. Regex, gazetteer and context labelers vote on them, and each
labeler's accuracy is estimated from their agreement across the corpus. The weighted votes are soft
labels for a span classifier, which makes the final decision on all but *base* spans: email
addresses, IPv4 addresses, card numbers and international phone numbers that pass validation are
always treated as PII.

The corpus is scanned once for training and once for inference, and its text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.llm.pii import candidates
from partkin.llm.pii.model import SpanModel
from partkin.llm.tasks import make_struct_udf


def fit(documents: DataFrame, max_examples: int = 20_000) -> SpanModel:
    """Fit a model on all candidates in ``text``, sampling ``max_examples`` for the classifier."""
    spans = documents.select(F.explode_outer(_candidate_spans(documents)).alias("span"))
    return SpanModel.fit(spans.filter(F.col("span").isNotNull()), max_examples)


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = 0.6
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``base`` of each PII span.

    Spans are sorted by start and kind. Offsets are in code points, and ends are exclusive. A
    non-base span needs a probability of at least ``threshold`` from ``model``, which is fitted on
    ``documents`` if not given.

    Every row, including duplicates, is scanned independently and in full. Other columns are
    preserved, but an existing ``spans`` column is overwritten. A null or empty text has no spans.
    Empty input gives an empty result.
    """
    fields = ("kind", "start", "end", "base")
    spans = F.transform(
        _accepted_spans(documents, model, threshold),
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )
    return documents.withColumn("spans", spans)


def redact(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = 0.6
) -> DataFrame:
    """Replace each span found by ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named for the first span's kind. Everything
    else, including null text, is unchanged.
    """
    text = _valid_utf8_text().cast("binary").alias("text")
    marked = F.struct(text, _accepted_spans(documents, model, threshold).alias("spans"))
    redacted = F.get(F.transform(F.array(marked), _replace_spans), 0)
    return documents.withColumn("text", redacted)


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _candidate_spans(documents: DataFrame) -> Column:
    candidates_udf = make_struct_udf(
        documents.sparkSession, candidates.find_candidates, candidates.SCHEMA
    )
    return candidates_udf(_valid_utf8_text())["candidates"]


def _accepted_spans(
    documents: DataFrame, model: SpanModel | None, threshold: float
) -> Column:
    model = model or fit(documents)
    return F.filter(
        _candidate_spans(documents),
        lambda span: span["base"] | (model.probability(span) >= threshold),
    )


def _replace_spans(marked: Column) -> Column:
    """Return the struct's ``text`` with its ``spans`` replaced by placeholders.

    The text is sliced by byte offset to avoid rescanning it for each span.
    """
    text, spans = marked["text"], marked["spans"]

    def merge(acc: Column, span: Column) -> Column:
        gap = span["start_byte"] - acc["reached"]
        prefix = F.substring(text, acc["reached"] + 1, gap).cast("string")
        part = F.concat(prefix, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        parts = F.when(gap < 0, acc["parts"]).otherwise(
            F.array_append(acc["parts"], part)
        )
        end_byte = F.greatest(
            acc["reached"], span["start_byte"] + F.octet_length(span["value"])
        )
        return F.struct(parts.alias("parts"), end_byte.alias("reached"))

    def finish(acc: Column) -> Column:
        suffix = F.substr(text, acc["reached"] + 1).cast("string")
        return F.concat(F.array_join(acc["parts"], ""), suffix)

    initial = F.struct(
        F.array().cast("array<string>").alias("parts"), F.lit(0).alias("reached")
    )
    return F.aggregate(spans, initial, merge, finish)
