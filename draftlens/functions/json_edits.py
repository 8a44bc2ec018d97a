"""Targeted edits to valid JSON text that preserve all other values verbatim.

A round trip through a schema would drop unknown fields and lose numeric precision, so edits are spliced into the text.
"""

import json
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from draftlens.session import runs_in_tasks

# Participant fields that identify the player.
PLAYER_KEYS = ("puuid", "summonerId", "summonerName")

_SEPARATORS = re.compile(r"[ \t\n\r,:]*")


class _JsonItem(NamedTuple):
    """An object member or array element (`key` is None), with its character offsets in the source text."""

    key: str | None
    value: object
    start: int
    value_start: int
    end: int


def rename_info_fields(payload: Column | str, renames: Mapping[str, str]) -> Column:
    """Restore the canonical names of `info` fields. `renames` maps canonical names to the new upstream names.

    A field is renamed only if the canonical field is missing or null.
    """
    return _make_edit_udf(lambda text, _: _rename_fields(text, renames))(
        payload, lit("")
    )


def redact_players(payload: Column | str, puuids: Column | str) -> Column:
    """Drop `PLAYER_KEYS` from participants in the `puuids` array and null their `metadata.participants` entries."""
    return _make_edit_udf(_redact_text)(payload, puuids)


@runs_in_tasks
def _make_edit_udf(edit: Callable[[str, object], str]) -> Callable[..., Column]:
    def edit_batch(texts: pa.Array, arguments: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), arguments.to_pylist(), strict=True)
        return pa.array(
            (text and edit(text, argument) for text, argument in pairs), pa.string()
        )

    return arrow_udf(edit_batch, "string")


def _rename_fields(text: str, renames: Mapping[str, str]) -> str:
    edits = []
    for info in _find_at_path(text, "info"):
        fields = _parse_children(text, info)
        keys, non_null_keys = {field.key for field in fields}, {
            field.key for field in fields if field.value is not None
        }
        if canonical := {
            new: old
            for old, new in renames.items()
            if new in keys and old not in non_null_keys
        }:
            retained = (
                field for field in fields if field.key not in canonical.values()
            )
            edits.append(
                (
                    info,
                    _serialize_object(
                        text,
                        (
                            field._replace(key=canonical.get(field.key, field.key))
                            for field in retained
                        ),
                    ),
                )
            )
    return _apply_edits(text, edits)


def _redact_text(text: str, puuids: Collection[str]) -> str:
    id_entries = (
        entry
        for array in _find_at_path(text, "metadata", "participants")
        for entry in _parse_children(text, array)
    )
    edits = [
        (entry, "null")
        for entry in id_entries
        if entry.key is None and entry.value in puuids
    ]
    for participant in (
        entry
        for array in _find_at_path(text, "info", "participants")
        for entry in _parse_children(text, array)
    ):
        if (
            isinstance(participant.value, dict)
            and participant.value.get("puuid") in puuids
        ):
            retained = (
                field
                for field in _parse_children(text, participant)
                if field.key not in PLAYER_KEYS
            )
            edits.append((participant, _serialize_object(text, retained)))
    return _apply_edits(text, edits)


def _find_at_path(text: str, *keys: str) -> list[_JsonItem]:
    """Return all items at the given key path. Duplicate keys can produce multiple matches."""
    items = [_JsonItem(None, None, 0, _SEPARATORS.match(text).end(), len(text))]
    for key in keys:
        items = [
            child
            for parent in items
            for child in _parse_children(text, parent)
            if child.key == key
        ]
    return items


def _parse_children(text: str, parent: _JsonItem) -> list[_JsonItem]:
    """Return the direct children of an object or array, or an empty list for a scalar."""
    opening = text[parent.value_start]
    items = []
    decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
    end = parent.value_start + 1
    while (
        opening in "{["
        and text[start := _SEPARATORS.match(text, end).end()] not in "}]"
    ):
        key, end = decode(text, start) if opening == "{" else (None, start)
        value, end = decode(text, value_start := _SEPARATORS.match(text, end).end())
        items.append(_JsonItem(key, value, start, value_start, end))
    return items


def _serialize_object(text: str, fields: Iterable[_JsonItem]) -> str:
    return (
        "{"
        + ",".join(
            f"{json.dumps(field.key)}:{text[field.value_start : field.end]}"
            for field in fields
        )
        + "}"
    )


def _apply_edits(text: str, edits: Iterable[tuple[_JsonItem, str]]) -> str:
    parts, offset = [], 0
    for item, replacement in sorted(edits, key=lambda edit: edit[0].start):
        parts += [text[offset : item.value_start], replacement]
        offset = item.end
    return "".join(parts) + text[offset:]
