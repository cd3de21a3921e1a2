"""Detect the conversation layout of a JSON record and parse it into canonical turns.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. Records
with the same fingerprint share a layout, so it is resolved once per fingerprint. Layouts are
declarative and compile to Spark expressions.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType
from xxhash import xxh64_hexdigest

from partkin.llm.tasks import ColumnBatch

_ARRAY_MARKER = "[]"
_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class TurnSpec:
    """A single turn, built by joining the non-empty fields in ``text`` with blank lines.

    The role is either fixed or read from ``role_at``. A fixed-role turn is emitted only if at least
    one of its fields is present. An array path such as ``content[].text`` resolves to its values
    joined by newlines, or to the field's plain text if the field is not such an array.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str | None = None

    def paths(self) -> list[str]:
        return [
            path.partition(_ARRAY_MARKER)[0]
            for path in filter(None, [*self.text, self.role_at])
        ]

    def read(self, record: Column) -> Column:
        texts = F.array_compact(
            F.array(*(_extract_text(record, _split_path(path)) for path in self.text))
        )
        text = F.array_join(F.array_remove(texts, ""), "\n\n").alias("text")
        if self.role_at:
            role = F.coalesce(
                _extract_text(record, _split_path(self.role_at)), F.lit(self.role)
            )
            return F.array(F.struct(role.alias("role"), text))
        return F.when(
            F.size(texts) > 0, F.array(F.struct(F.lit(self.role).alias("role"), text))
        )


@dataclass(frozen=True)
class ForEach:
    """Produces turns by applying ``parts`` to each element of the array field ``name``."""

    name: str
    parts: tuple[TurnSpec | ForEach, ...]

    def paths(self) -> list[str]:
        return [
            f"{self.name}{_ARRAY_MARKER}.{path}"
            for part in self.parts
            for path in part.paths()
        ]

    def read(self, record: Column) -> Column:
        return F.flatten(
            F.transform(record[self.name], lambda item: _read_turns(self.parts, item))
        )


@dataclass(frozen=True)
class Layout:
    """A record-to-turns mapping that applies to records containing every path in ``needs``."""

    name: str
    needs: tuple[str, ...]
    parts: tuple[TurnSpec | ForEach, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        """Parse a JSON record into an array of turns with ``role`` and ``text`` fields."""
        schema = _schema_from_paths(
            [_split_path(path) for part in self.parts for path in part.paths()]
        )
        parsed = F.array(F.from_json(record, schema))
        turns = F.flatten(
            F.transform(parsed, lambda value: _read_turns(self.parts, value))
        )

        def normalize_role(turn: Column) -> Column:
            mapped_roles = (
                F.when(turn["role"] == old, new) for old, new in self.roles.items()
            )
            return turn.withField("role", F.coalesce(*mapped_roles, turn["role"]))

        return F.transform(turns, normalize_role)


def _messages_layout(
    array_field: str,
    role_path: str,
    text_path: str,
    name: str,
    roles: Mapping[str, str],
) -> Layout:
    required_paths = (
        f"{array_field}{_ARRAY_MARKER}.{role_path}",
        f"{array_field}{_ARRAY_MARKER}.{text_path}",
    )
    return Layout(
        name,
        required_paths,
        (
            _SYSTEM_TURN,
            ForEach(array_field, (TurnSpec((text_path,), role_at=role_path),)),
        ),
        roles,
    )


def _exchange_turns(
    prompt_fields: tuple[str, ...], response_field: str
) -> tuple[TurnSpec, TurnSpec]:
    return TurnSpec(prompt_fields, "user"), TurnSpec((response_field,), "assistant")


def _single_turn_layout(prompt_fields: tuple[str, ...], response_field: str) -> Layout:
    history = ForEach("history", _exchange_turns(prompt_fields, response_field))
    parts = (_SYSTEM_TURN, history, *_exchange_turns(prompt_fields, response_field))
    return Layout(
        f"{prompt_fields[0]}_{response_field}",
        (prompt_fields[0], response_field),
        parts,
    )


_SYSTEM_TURN = TurnSpec(("system", "system_prompt"), "system")

# The most common layouts in public instruction and chat datasets. The first match is used.
LAYOUTS = (
    _messages_layout("messages", "role", "content[].text", "message_parts", {}),
    _messages_layout("messages", "role", "content", "messages", {}),
    _messages_layout(
        "conversations",
        "from",
        "value",
        "speakers",
        {"human": "user", "gpt": "assistant"},
    ),
    _messages_layout(
        "contents", "role", "parts[].text", "content_parts", {"model": "assistant"}
    ),
    _single_turn_layout(("instruction", "input"), "output"),
    _single_turn_layout(("instruction", "context"), "response"),
    _single_turn_layout(("prompt",), "completion"),
    _single_turn_layout(("prompt",), "response"),
    _single_turn_layout(("question",), "answer"),
)


def recognize(records: pa.Array, layouts: Sequence[Layout]) -> ColumnBatch:
    """Return each record's ``fingerprint`` and ``layout`` name, which is null if none matches."""
    layout_cache, fingerprints = {}, []
    for record in records.to_pylist():
        try:
            paths = set(_field_paths(json.loads(record or "null"), ""))
        except (ValueError, RecursionError):
            paths = set()
        fingerprint = xxh64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            matches = (
                layout.name for layout in layouts if paths.issuperset(layout.needs)
            )
            layout_cache[fingerprint] = next(matches, None)
        fingerprints.append(fingerprint)
    return {
        "fingerprint": fingerprints,
        "layout": [layout_cache[value] for value in fingerprints],
    }


def _field_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from _field_paths(child, path + _ARRAY_MARKER)
    elif value is not None:
        yield path


def _split_path(path: str) -> list[str]:
    return path.replace(_ARRAY_MARKER, f".{_ARRAY_MARKER}").split(".")


def _schema_from_paths(paths: list[list[str]]) -> DataType:
    children = defaultdict(list)
    for first, *rest in filter(None, paths):
        children[first].append(rest)
    if not children:
        return StringType()
    if _ARRAY_MARKER in children:
        return ArrayType(_schema_from_paths(children[_ARRAY_MARKER]))
    return StructType(
        [StructField(name, _schema_from_paths(rest)) for name, rest in children.items()]
    )


def _extract_text(value: Column, segments: list[str]) -> Column:
    if not segments:
        return value
    if segments[0] == _ARRAY_MARKER:
        items = F.from_json(value, _schema_from_paths([segments]))
        lines = F.array_join(
            F.transform(items, lambda item: _extract_text(item, segments[1:])), "\n"
        )
        return F.coalesce(F.when(value.rlike(r"^\[\s*\{"), lines), value)
    return _extract_text(value[segments[0]], segments[1:])


def _read_turns(parts: Sequence[TurnSpec | ForEach], record: Column) -> Column:
    return F.concat(
        *(
            F.coalesce(part.read(record), F.array().cast(_TURNS_SCHEMA))
            for part in parts
        )
    )
