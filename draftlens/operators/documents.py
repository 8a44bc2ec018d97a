"""Parse JSON match documents into typed matches and participant rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    posexplode,
    try_divide,
    when,
)

from draftlens.functions import json_values
from draftlens.functions.ids import present
from draftlens.functions.patches import patch_of
from draftlens.settings import DEFAULTS, Settings


class _Field(NamedTuple):
    column: str
    key: str
    type: str


_MATCH_FIELDS = (
    _Field("game_duration", "gameDuration", "bigint"),
    _Field("game_version", "gameVersion", "string"),
    _Field("game_start_ms", "gameStartTimestamp", "bigint"),
    _Field("game_end_ms", "gameEndTimestamp", "bigint"),
)
_PARTICIPANT_FIELDS = (
    _Field("champion_name", "championName", "string"),
    _Field("team_position", "teamPosition", "string"),
    _Field("win", "win", "boolean"),
    _Field("kills", "kills", "bigint"),
    _Field("deaths", "deaths", "bigint"),
    _Field("assists", "assists", "bigint"),
)
_DETAIL_FIELDS = (
    _Field("puuid", "puuid", "string"),
    _Field("team_id", "teamId", "bigint"),
    _Field("minions", "totalMinionsKilled", "bigint"),
    _Field("gold", "goldEarned", "bigint"),
)
DETAIL_COLUMNS = tuple(field.column for field in _DETAIL_FIELDS)
MALFORMED_SCHEMA = "file_path string, run_folder string, reason string, payload string"
# The participant columns required for champion statistics, plus lineage columns.
FLAT_SCHEMA = (
    "file_path string, slot int, match_id string, champion_name string, team_position string, win boolean, "
    "kills bigint, deaths bigint, assists bigint, game_duration bigint, patch string"
)
FLAT_COLUMNS = tuple(definition.split()[0] for definition in FLAT_SCHEMA.split(","))

# The reason a document is malformed. Only the first failed check is reported.
_MALFORMED_REASON_SQL = """
    CASE WHEN document IS NULL THEN 'not_object'
         WHEN document.info IS NULL THEN 'no_info'
         WHEN document.metadata.matchId IS NULL THEN 'no_match_id'
         WHEN document.info.gameDuration IS NULL THEN 'bad_duration'
         WHEN document.info.participants IS NULL THEN 'no_participants'
         WHEN exists(document.info.participants, p -> p.championName IS NULL OR p.win IS NULL
                     OR p.kills IS NULL OR p.deaths IS NULL OR p.assists IS NULL) THEN 'bad_participant'
    END"""


def parse_documents(documents: DataFrame, detail_cols: Sequence[str] = ()) -> DataFrame:
    """Parse each row's `payload` once and add the extracted fields as columns.

    Adds `match_id`, `game_duration`, `game_version`, `patch`, `game_start_ms`, `game_end_ms`, the `participants` array
    and `reason`, which is null for a well-formed document. `detail_cols` selects the optional participant fields
    (`DETAIL_COLUMNS`) to include; the others are skipped by the parser and never shuffled.
    """
    fields = _PARTICIPANT_FIELDS + tuple(
        field for field in _DETAIL_FIELDS if field.column in detail_cols
    )
    participant_schema = ", ".join(f"{field.column} {field.type}" for field in fields)
    parsed = documents.withColumn(
        "document", json_values.once(_parse_payload_sql(fields))
    )
    return parsed.selectExpr(
        *documents.columns,
        "document.metadata.matchId AS match_id",
        *(f"document.info.{field.key} AS {field.column}" for field in _MATCH_FIELDS),
        f"CAST(document.info.participants AS array<struct<{participant_schema}>>) AS participants",
        f"{_MALFORMED_REASON_SQL} AS reason",
    ).withColumn("patch", patch_of(col("game_version")))


def parse_well_formed_matches(
    documents: DataFrame, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse the documents and return the well-formed ones without their raw payloads."""
    return (
        parse_documents(documents, detail_cols)
        .filter("reason IS NULL")
        .drop("reason", "payload")
    )


def clear_well_formed_payloads(parsed: DataFrame) -> DataFrame:
    """Set `payload` to null for well-formed documents, since only malformed ones still need it."""
    return parsed.withColumn("payload", when(isnotnull("reason"), col("payload")))


def malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed match files to quarantine, with their failure reason and raw payload."""
    return parsed.filter("reason IS NOT NULL").select(
        "file_path", "run_folder", "reason", "payload"
    )


def flatten(matches: DataFrame) -> DataFrame:
    """Explode matches into one row per participant, with the match columns and the array index as `slot`."""
    df = matches.select("*", posexplode("participants").alias("slot", "participant"))
    df = (
        df.select("*", "participant.*")
        .drop("participants", "participant")
        .fillna("", "team_position")
    )
    return df.withColumn("puuid", present("puuid")) if "puuid" in df.columns else df


def filter_valid_rows(
    participants: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop participant rows that come from remakes or have no role, as they would distort statistics."""
    return participants.filter(
        f"game_duration >= {settings.min_duration} AND team_position != ''"
    )


def valid_rows(
    documents: DataFrame, detail_cols: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the participant rows that count toward statistics. Documents are not deduplicated."""
    return filter_valid_rows(
        flatten(parse_well_formed_matches(documents, detail_cols)), settings
    )


def check_malformed_ratio(
    parsed: DataFrame,
    by: Sequence[str] = (),
    settings: Settings = DEFAULTS,
    *extra_aggs: str,
) -> DataFrame:
    """Count total and malformed documents per group. `passed` is true unless the malformed ratio exceeds the threshold.

    `extra_aggs` are additional SQL aggregates to compute in the same pass.
    """
    counts = parsed.groupBy(*by).agg(
        *map(expr, ("count(*) AS files", "count(reason) AS malformed", *extra_aggs))
    )
    malformed_ratio = try_divide("malformed", "files")
    passed = coalesce(malformed_ratio <= settings.max_malformed, lit(True))
    return counts.withColumns({"malformed_ratio": malformed_ratio, "passed": passed})


def _parse_payload_sql(participant_fields: Sequence[_Field]) -> str:
    """Build SQL that parses the payload into a typed struct, or null if it is not a single JSON object.

    Nearly every document matches the schema and is parsed in one pass. A document with a quoted number, a fractional
    value or a structural mismatch falls back to a lenient parse that reads every scalar as a string.
    """
    strict_schema = _document_type(
        _keys(_MATCH_FIELDS), f"struct<{_keys(participant_fields)}>"
    )
    outline_sql = json_values.parse_lenient(
        "payload", _document_type(_keys(_MATCH_FIELDS, "string"), "string")
    )
    objects_sql = json_values.parse_objects(
        "outline.info.participants", f"struct<{_keys(participant_fields, 'string')}>"
    )
    participants_sql = f"transform({objects_sql}, p -> named_struct({_cast_fields_sql('p', participant_fields)}))"
    info_sql = f"named_struct({_cast_fields_sql('outline.info', _MATCH_FIELDS)}, 'participants', {participants_sql})"
    document_sql = f"named_struct('metadata', outline.metadata, 'info', if(outline.info IS NULL, NULL, {info_sql}))"
    lenient_sql = json_values.bind(
        "outline", outline_sql, f"if(outline IS NULL, NULL, {document_sql})"
    )
    return (
        f"coalesce({json_values.parse_strict('payload', strict_schema)}, {lenient_sql})"
    )


def _cast_fields_sql(struct_path: str, fields: Sequence[_Field]) -> str:
    converters = {
        "bigint": json_values.whole_part,
        "boolean": json_values.truth_value,
        "string": str,
    }
    return ", ".join(
        f"'{field.key}', {converters[field.type](f'{struct_path}.{field.key}')}"
        for field in fields
    )


def _keys(fields: Sequence[_Field], as_type: str | None = None) -> str:
    return ", ".join(f"{field.key} {as_type or field.type}" for field in fields)


def _document_type(match_fields_ddl: str, participant_type: str) -> str:
    return f"struct<metadata struct<matchId string>, info struct<{match_fields_ddl}, participants array<{participant_type}>>>"
