"""Weak labeling functions. Each votes 1 (PII), -1 (not PII) or 0 (abstain) on a candidate span."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typical formats of real PII values, followed by those of common false positives.
_FORMAT_PATTERNS = {
    "email": r"(\.|dot[\])] ?)[A-Za-z]{2,12}$",
    "ip": r"^((0|[1-9]\d{0,2})(\.|$)){4}$|::|^(\w+:){7}",
    "card": r"^\d{4}([ -])(\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})$",
    "phone": r"^(\+[1-9]|\(\d+\) ?\d+[ .-]\d+$|[2-9]\d\d([.-])\d{3}\2\d{4}$|0[1-9]\d* \d+ \d+$)",
    "ssn": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
    "secret": r"^(?=.*[a-z]\d)(?=.*\d[A-Z])(?=.*[A-Z][a-z])",
}
_FALSE_POSITIVE_PATTERNS = {
    "email": r"\.(\d+|png|jpg|gif|js|css)$",
    "ip": r"^\d\.\d\d?\.\d\d?\.\d\d?$|^\d\d(:\d\d)+$",
    "card": r"^(\d)(\1| |-)+$|^(\d\d? ){4}|^(19|20)\d\d-\d\d-\d\d",
    "phone": r"^\W?(\d)(\1|\W){1,30}$|^\d{2,3}[ .]\d{3}[ .]\d{3}$",
    "ssn": r"^(000|666|9)|-00-|-0000",
    "secret": r"(.)\1{5}|[a-z]{3}[_/-][a-z]+[_/-][a-z]{3}",
}

# Prefix gazetteers: card issuer numbers, country codes, API key prefixes and given names.
_KNOWN_PREFIXES = {
    "card": "34 35 36 37 38 4 51 52 53 54 55 6011 62 65",
    "phone": "+1 +20 +27 +3 +4 +5 +6 +7 +8 +9",
    "iban": "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE",
    "secret": "AIza AKIA ASIA ghp_ github_pat_ glpat- sk_live_ xoxb- xoxp-",
}
_FIRST_WORDS = {
    "name": """ahmed alice andrea anna anne barbara carlos carmen charles daniel david elizabeth
        emily emma fatima francisco george hans james jane jean jennifer john jose joseph juan julia
        karen klaus laura linda luis maria marie mary michael mohammed olivia patricia paul peter
        pierre priya richard robert sarah sophie stefan susan thomas william wolfgang""",
}
# Suffix gazetteers: top-level domains, surnames and street types, then non-personal name endings.
_LAST_WORDS = {
    "email": "au br ca ch cn com de edu es eu fr gov in info io it jp net nl org ru uk us",
    "name": """anderson bernard brown chen davis doe dubois fernandez fischer garcia gonzalez
        johnson jones khan kim lee lopez martin martinez meyer miller moreau nguyen patel rodriguez
        rossi schmidt schneider singh smith taylor wang weber williams wilson zhang""",
    "address": "ave avenue blvd boulevard court drive lane place rd road square street terrace way",
}
_NON_PERSONAL_LAST_WORDS = {
    "name": """airport avenue bank bridge college company corporation foundation hospital inc
        institute island license ltd museum park river road school square street university""",
}

# Context keywords that typically precede PII, followed by those that precede non-PII values.
_CONTEXT_CUES = {
    "email": "contact|courriel|correo|e-?mail|write to",
    "ip": "address|client|host|ip|logged in from",
    "card": "amex|card|carte|kreditkarte|mastercard|tarjeta|visa",
    "phone": "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone|telephone",
    "iban": "account|iban|konto|transfer",
    "ssn": "social security|ssn",
    "secret": "bearer|credential|key|passwd|password|secret|token",
    "name": "dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name is|prof|regards|señora?|signed",
    "address": "address|deliver to|lives? at|ship to",
}
_NEGATIVE_CUES = (
    "build|checksum|commit|digest|invoice|isbn|md5|order|release|serial|sha\\d*|version"
)


def _test_by_kind(
    span: Column, lookup: Mapping[str, str], predicate: Callable[[str], Column]
) -> Column:
    """Apply ``predicate`` to the ``lookup`` entry for the span's kind; null if there is none."""
    return F.coalesce(
        *(
            F.when(span["kind"] == kind, predicate(entry))
            for kind, entry in lookup.items()
        )
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _label_by_checksum(span: Column) -> Column:
    return _vote(span["valid"], ~span["valid"])


def _label_by_format(span: Column) -> Column:
    matches = span["value"].rlike
    return _vote(
        _test_by_kind(span, _FORMAT_PATTERNS, matches),
        _test_by_kind(span, _FALSE_POSITIVE_PATTERNS, matches),
    )


def _label_by_prefix(span: Column) -> Column:
    def starts_with_any(prefixes: str) -> Column:
        return F.exists(
            F.lit(prefixes.split()), lambda prefix: span["value"].startswith(prefix)
        )

    first_word = F.lower(F.substring_index(span["value"], " ", 1))
    has_given_name = _test_by_kind(
        span, _FIRST_WORDS, lambda words: first_word.isin(words.split())
    )
    has_known_prefix = _test_by_kind(span, _KNOWN_PREFIXES, starts_with_any)
    # Only the card issuer list is complete enough to treat an unknown prefix as a negative vote.
    return _vote(
        has_known_prefix | has_given_name, ~has_known_prefix & (span["kind"] == "card")
    )


def _label_by_suffix(span: Column) -> Column:
    last_word = F.lower(
        F.substring_index(F.translate(span["value"], ".])", "   "), " ", -1)
    )
    is_personal, is_non_personal = (
        _test_by_kind(span, gazetteer, lambda words: last_word.isin(words.split()))
        for gazetteer in (_LAST_WORDS, _NON_PERSONAL_LAST_WORDS)
    )
    return _vote(is_personal, is_non_personal)


def _label_by_context(span: Column) -> Column:
    def is_preceded_by(cues: str, max_words_between: int = 2) -> Column:
        gap = rf"(\P{{L}}+\p{{L}}+){{0,{max_words_between}}}\P{{L}}*$"
        return F.lower(span["before"]).rlike(rf"(?<!\p{{L}})({cues}){gap}")

    return _vote(
        _test_by_kind(span, _CONTEXT_CUES, is_preceded_by),
        is_preceded_by(_NEGATIVE_CUES, 1),
    )


def _label_by_boundary(span: Column) -> Column:
    """Vote against a span that is part of a longer number, path or currency amount."""
    extends_left = span["before"].rlike(r"(\d[.,-]|\w/|[$€£])\z")
    return _vote(F.lit(False), extends_left | span["after"].rlike(r"^([.,-]\d|/\w)"))


LABELERS: dict[str, Callable[[Column], Column]] = {
    "checksum": _label_by_checksum,
    "format": _label_by_format,
    "known_beginning": _label_by_prefix,
    "known_ending": _label_by_suffix,
    "cue": _label_by_context,
    "stands_alone": _label_by_boundary,
}


def votes(span: Column) -> Column:
    """Return an array with each labeler's vote on a candidate span."""
    return F.array(*(labeler(span) for labeler in LABELERS.values()))
