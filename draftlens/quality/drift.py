"""Schema drift detection: profile each run's JSON fields and types to help diagnose quality gate failures.

Objects are parsed as string maps, which accept arbitrary keys, including duplicates. That would make quoted and
unquoted numbers indistinguishable, so every string in the document is first prefixed with a tilde. A value's JSON type
can then be inferred from its first character.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from draftlens.functions.json_values import STRING_TOKEN, once, parse_strict

_MARKED_PAYLOAD_SQL = f"""regexp_replace(payload, r'"({STRING_TOKEN[1:]})', '"~$1')"""
_PARTICIPANT_FIELDS_SQL = """
    CASE WHEN startswith(info['~participants'], '[') THEN flatten(transform(
        filter(from_json(info['~participants'], 'array<string>'), element -> startswith(element, '{')),
        participant -> map_entries(transform_values(from_json(participant, 'map<string, string>'), (k, v) -> ascii(v)))
    )) ELSE array() END"""
_JSON_TYPE_SQL = """
    CASE WHEN e.value IS NULL THEN 'null'
         ELSE decode(chr(e.value), '~', 'string', '{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean', 'number')
    END"""


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return one row per run folder, field and JSON type, with the `share` of files containing it and an `is_new` flag.

    Covers the keys of `info` and its participants in every document with an `info` object, even a malformed document.
    """
    info_sql = (
        f"{parse_strict('marked', 'struct<`~info` map<string, string>>')}.`~info`"
    )
    parsed = files.select(
        "run_folder", once(_MARKED_PAYLOAD_SQL).alias("marked")
    ).select("run_folder", once(info_sql).alias("info"))
    # Emit one sentinel field per document at the `document` level to get the total file count.
    fields_by_level = parsed.filter("info IS NOT NULL").selectExpr(
        "run_folder",
        f"""explode(map(
            'document', array(named_struct('field', '', 'json_type', '')),
            'info', {_distinct_field_types_sql("map_entries(transform_values(info, (k, v) -> ascii(v)))")},
            'participant', {_distinct_field_types_sql(_PARTICIPANT_FIELDS_SQL)}
        )) AS (level, fields)""",
    )
    occurrences = fields_by_level.select("run_folder", "level", inline("fields"))
    counts = occurrences.groupBy(*occurrences.columns).agg(count("*").alias("files"))
    total_files = F.max("files").over(Window.partitionBy("run_folder"))
    first_folder = F.min("run_folder").over(
        Window.partitionBy("level", "field", "json_type")
    )
    profile = counts.withColumns(
        {
            "share": col("files") / total_files,
            "is_new": col("run_folder") == first_folder,
        }
    )
    return profile.filter("level != 'document'")


def _distinct_field_types_sql(entries_sql: str) -> str:
    """Build SQL for the distinct (field, json_type) pairs in an array of map entries.

    Each entry maps a tilde-prefixed key to the code of its value's first character. Pairs are deduplicated as strings
    because Spark hashes strings but compares structs pairwise.
    """
    labels_sql = (
        f"array_distinct(transform({entries_sql}, e -> {_JSON_TYPE_SQL} || e.key))"
    )
    field_sql = "substring(label, instr(label, '~') + 1)"
    json_type_sql = "substring_index(label, '~', 1)"
    return f"transform({labels_sql}, label -> named_struct('field', {field_sql}, 'json_type', {json_type_sql}))"
