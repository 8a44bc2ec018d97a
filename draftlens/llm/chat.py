"""Format conversations as training text with a loss mask and attachment references."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from draftlens.llm.batches import Batches
from draftlens.llm.chat_template import (
    Flattener,
    ContentPart,
    Template,
    parse,
    unescape,
)

DEFAULT_TEMPLATE = Template()

_ROWS_PER_STEP = 256
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_ATTACHMENT_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "uri": pa.string(),
        "offset": pa.int64(),
        "tokens": pa.int64(),
    }
)
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
        "attachments": pa.list_(_ATTACHMENT_TYPE),
        "attachment_tokens": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    parts_column: str | None = None,
    template: Template = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, text, loss_spans, attachments, attachment_tokens).

    `parts_column` names a column to use instead of `text`: an array of structs with any subset of the `ContentPart`
    fields. Rows are sorted by turn (nulls first), then by role and content. The turn is used only for ordering, and
    duplicate rows are kept. A null role or text is treated as empty, null parts are skipped, and rows with a null
    conv_id form one conversation. Extra columns are ignored, and empty input produces empty output.

    The turns are shuffled once. Conversations are never split, so each formatted text must fit in a task's memory.
    """
    content = col(parts_column) if parts_column else array(struct("text"))
    rows = turns.select(
        col("conv_id").cast("bigint"), "turn", "role", content.alias("parts")
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions(*rows.columns)
    return ordered.mapInArrow(
        partial(_format_batches, template), from_arrow_schema(_FORMATTED_SCHEMA)
    )


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute digests for validating the output against its source, using only the formatted text and loss mask.

    `turns_sha256` hashes each turn's role and content, each followed by a newline. `loss_sha256` and `loss_chars` are
    the hash and length of the unescaped text in the loss spans.
    """
    return formatted.select("conv_id", "text", "loss_spans").mapInArrow(
        _digest_batches, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _format_batches(template: Template, batches: Batches) -> Batches:
    conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
    return _rows_to_batches(
        (
            {"conv_id": conv_id, **_flatten_turns(template, turns)}
            for conv_id, turns in conversations
        ),
        _FORMATTED_SCHEMA,
    )


def _flatten_turns(template: Template, turns: Iterable[dict]) -> dict:
    flattener = Flattener(template)
    for turn in turns:
        parts = (
            ContentPart(*map(part.get, ContentPart._fields))
            for part in turn["parts"] or ()
            if part is not None
        )
        flattener.add_turn(turn["role"] or "", parts)
    return {
        "text": flattener.text,
        "loss_spans": flattener.loss_spans,
        "attachments": flattener.attachments,
        "attachment_tokens": sum(
            attachment["tokens"] for attachment in flattener.attachments
        ),
    }


def _digest_batches(batches: Batches) -> Batches:
    return _rows_to_batches(
        (_digest_conversation(**row) for row in _iter_rows(batches)), _DIGEST_SCHEMA
    )


def _digest_conversation(
    conv_id: int | None, text: str, loss_spans: list[dict]
) -> dict:
    turns = parse(text)
    turns_text = "".join(f"{role}\n{content}\n" for role, content in turns)
    loss_text = "".join(
        unescape(text[span["start"] : span["end"]]) for span in loss_spans
    )
    turns_digest, loss_digest = (
        hashlib.sha256(part.encode()).hexdigest() for part in (turns_text, loss_text)
    )
    values = conv_id, len(turns), turns_digest, len(loss_text), loss_digest, len(text)
    return dict(zip(_DIGEST_SCHEMA.names, values, strict=True))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_STEP):
            yield from batch.slice(start, _ROWS_PER_STEP).to_pylist()


def _rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, _ROWS_PER_STEP)
    )
