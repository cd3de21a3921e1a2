"""Extraction of candidate PII spans. Every search runs in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa

from partkin.llm.tasks import ColumnBatch

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret", "name", "address")

SCHEMA = (
    "candidates array<struct<kind: string, start: int, end: int, base: boolean, valid: boolean, "
    "value: string, before: string, after: string, start_byte: int>>"
)

_CONTEXT_CHARS = 32

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")

# Base patterns, along with plain email addresses: a match that passes validation is always PII.
_BASE_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Looser patterns whose matches are left to the classifier, as (kind, prefilter, pattern).
# Each pattern only runs on texts that match its prefilter.
_LOOSE_PATTERNS = (
    (
        "email",
        r"at[\])]",
        r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+",
    ),
    ("ip", r":[0-9a-f]", r"\b[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){2,6}:[0-9a-f]{1,4}\b"),
    (
        "phone",
        _DIGIT,
        r"(?:\([0-9]{2,5}\) ?|\b[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}\b",
    ),
    ("iban", _DIGIT, r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    ("ssn", _DIGIT, r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    (
        "secret",
        _DIGIT,
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[\w+/-]{20,}=?=?",
    ),
    ("address", _DIGIT, r"\b[0-9]{1,5}(?: [A-Z][a-z]+){2,3}\b"),
)
_CAPITALIZED_WORD_PAIR = re.compile(
    r"([A-Z](?<!\w.)[a-z]+)(?= (?!\1\b)([A-Z][a-z]+)\b)"
)


def find_candidates(texts: pa.Array) -> ColumnBatch:
    return {
        "candidates": [_extract_candidates(text or "") for text in texts.to_pylist()]
    }


def _extract_candidates(text: str) -> list[dict]:
    """Return base spans and the candidates that don't overlap them, sorted by start, then kind."""
    matches = list(_base_matches(text))
    base_spans = {
        (kind, start, end)
        for kind, start, end in matches
        if _is_valid(kind, text[start:end])
    }
    base_mask = bytearray(len(text))
    for _, start, end in base_spans:
        base_mask[start:end] = b"\1" * (end - start)
    plausible_matches = (
        span for span in matches if span[0] != "card" or 12 <= span[2] - span[1] <= 37
    )
    other_spans = {*plausible_matches, *_loose_matches(text)}
    spans = base_spans | {
        span for span in other_spans if base_mask.find(1, span[1], span[2]) < 0
    }
    spans = sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))
    start_pairs = pairwise([0, *(start for _, start, _ in spans)])
    start_bytes = accumulate(
        len(text[previous:start].encode()) for previous, start in start_pairs
    )
    return [
        {
            "kind": kind,
            "start": start,
            "end": end,
            "base": (kind, start, end) in base_spans,
            "valid": _is_valid(kind, text[start:end]),
            "value": text[start:end],
            "before": text[max(start - _CONTEXT_CHARS, 0) : start],
            "after": text[end : end + _CONTEXT_CHARS],
            "start_byte": start_byte,
        }
        for (kind, start, end), start_byte in zip(spans, start_bytes)
    ]


def _base_matches(text: str) -> Iterator[tuple[str, int, int]]:
    # Anchor email matching on the @, since a left-to-right search would rescan every long word.
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, domain.end()
    if _DIGIT.search(text):
        for kind, pattern in _BASE_PATTERNS.items():
            yield from ((kind, *match.span()) for match in pattern.finditer(text))


def _loose_matches(text: str) -> Iterator[tuple[str, int, int]]:
    matched = {
        prefilter
        for prefilter in {prefilter for _, prefilter, _ in _LOOSE_PATTERNS}
        if re.search(prefilter, text)
    }
    for kind, prefilter, pattern in _LOOSE_PATTERNS:
        if prefilter in matched:
            yield from (
                (kind, *match.span()) for match in re.finditer(pattern, text, re.ASCII)
            )
    yield from (
        ("name", match.start(), match.end(2))
        for match in _CAPITALIZED_WORD_PAIR.finditer(text)
    )


def _is_valid(kind: str, value: str) -> bool | None:
    """Validate a value's range, length or checksum by kind. Return None if inconclusive."""
    digits = _DIGIT.findall(value)
    if kind == "email" and "@" in value:
        return True
    if kind == "ip" and "." in value:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15 and (value.startswith("+") or None)
    if kind == "iban":
        rotated = (value[4:] + value[:4]).replace(" ", "")
        return int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
    return None


def _passes_luhn(digits: list[str]) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
