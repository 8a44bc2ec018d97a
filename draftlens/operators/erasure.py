"""Find the documents that reference given players and erase those players' data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnull, lit, transform, when

from draftlens.functions import json_edits
from draftlens.functions.json_values import bind
from draftlens.operators import documents, stats
from draftlens.operators.skew import skew_aware_join, prefilter_by_keys
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.storage import materialize

_METADATA_PARTICIPANTS_SQL = "from_json(payload, 'metadata struct<participants array<string>>').metadata.participants"


@dataclass(frozen=True)
class Players:
    """An arbitrarily large set of `puuids`, with their few distinct byte `lengths` and character set (`alphabet`)."""

    puuids: DataFrame
    count: int
    lengths: tuple[int, ...]
    alphabet: str

    @classmethod
    def of(cls, puuids: DataFrame) -> "Players":
        """Build the player set from the `puuid` column, ignoring null and empty values."""
        distinct_ids = materialize(
            puuids.filter("puuid != ''").select("puuid").distinct()
        )
        chars = distinct_ids.selectExpr(
            "puuid",
            "posexplode(regexp_extract_all(puuid, '(?s).', 0)) AS (place, letter)",
        )
        agg_exprs = (
            "count_if(place = 0)",
            "collect_set(octet_length(puuid))",
            "collect_set(letter)",
        )
        count, lengths, alphabet = chars.selectExpr(*agg_exprs).first()
        return cls(
            distinct_ids, count, tuple(sorted(lengths)), "".join(sorted(alphabet))
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Semi-join `rows` to these players on `puuid`, prefiltering to avoid shuffling unrelated rows."""
        candidates = materialize(
            prefilter_by_keys(rows, self.puuids, "puuid", self.count)
        )
        return skew_aware_join(candidates, self.puuids, ["puuid"], "left_semi")

    def lookalikes(self, text: str) -> str:
        """Build SQL that extracts candidate puuids: all substrings of `text` that fit `lengths` and `alphabet`."""
        if not self.count:
            return "array()"
        char_class = "".join(f"\\x{{{ord(char):x}}}" for char in self.alphabet)
        tokens_sql = f"transform(regexp_extract_all({text}, r'[{char_class}]+', 0), word -> binary(word))"
        lengths_sql = f"filter(array({', '.join(map(str, self.lengths))}), size -> size <= length(word))"
        substrings_sql = "transform(sequence(1, length(word) - size + 1), start -> string(substring(word, start, size)))"
        return f"flatten(transform({tokens_sql}, word -> flatten(transform({lengths_sql}, size -> {substrings_sql}))))"


def inspect_documents(
    files: DataFrame, players: Players, key_cols: Sequence[str]
) -> DataFrame:
    """Return each document's `key_cols` and the columns needed by `find_affected_documents` and `diff_statistics`.

    The raw payload is dropped. `mentioned` holds the puuids of a well-formed document. For a malformed one, it holds
    every substring that could be the puuid of one of the players.
    """
    puuids_sql = (
        f"concat(participants.puuid, coalesce({_METADATA_PARTICIPANTS_SQL}, array()))"
    )
    mentioned_sql = f"array_distinct(if(reason IS NULL, {puuids_sql}, {players.lookalikes('payload')})) AS mentioned"
    anonymized = transform(
        "participants", lambda participant: participant.dropFields("puuid")
    ).alias("participants")
    parsed = documents.parse_documents(files.select(*key_cols, "payload"), ["puuid"])
    return parsed.select(
        *key_cols,
        "reason",
        "match_id",
        "game_duration",
        "patch",
        F.expr(mentioned_sql),
        anonymized,
    )


def find_affected_documents(
    inspected: DataFrame, players: Players, key_cols: Sequence[str]
) -> DataFrame:
    """Return `key_cols`, the matched `puuids` and the erasure `action` for each document that references the players.

    A well-formed document that lists any of them as participants is marked `redacted`. A malformed one can't be edited
    safely, so it is marked `emptied` if it contains one of their puuids anywhere. Both cases use an equi-join,
    regardless of the number of players.
    """
    action_sql = "if(reason IS NULL, 'redacted', 'emptied') AS action"
    mentions = inspected.selectExpr(
        *key_cols, action_sql, "explode(mentioned) AS puuid"
    )
    return (
        players.among(mentions)
        .groupBy(*key_cols, "action")
        .agg(collect_list("puuid").alias("puuids"))
    )


def erased_payload() -> Column:
    """Apply the `action` from `find_affected_documents` to `payload`. A null action leaves the payload unchanged."""
    redacted = json_edits.redact_players(
        F.expr("if(action = 'redacted', payload, NULL)"), "puuids"
    )
    return when(isnull("action"), col("payload")).otherwise(redacted)


def diff_statistics(
    before: DataFrame, after: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the symmetric difference of the aggregated statistics of two sets of documents.

    `before` must be the output of `inspect_documents`.
    """
    before_rows = documents.filter_valid_rows(
        documents.flatten(before.filter("reason IS NULL")), settings
    )
    after_rows = documents.valid_rows(
        after.selectExpr("payload", "'after' AS side"), settings=settings
    )
    combined = before_rows.withColumn("side", lit("before")).unionByName(
        after_rows, allowMissingColumns=True
    )
    stats_by_side = stats.tally(combined, ["side"])
    return (
        stats_by_side.groupBy(*stats_by_side.drop("side").columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def audit_player_identifiers(files: DataFrame) -> DataFrame:
    """Count the player identifiers and fields remaining in each file. Counts are null for malformed files.

    `players` and `listed_players` count the puuids in `info` and `metadata` respectively. `fields` sums the distinct
    key counts of `info` and of every participant.
    """
    info_sql = "from_json(payload, 'info map<string, string>').info"
    participants_sql = "from_json(payload, 'info struct<participants array<map<string, string>>>').info.participants"
    key_count_sql = "aggregate(objects, 0, (total, one) -> total + size(array_distinct(map_keys(one))))"
    count_exprs = {
        "players": "size(filter(participants.puuid, puuid -> puuid != ''))",
        "listed_players": f"size(filter(coalesce({_METADATA_PARTICIPANTS_SQL}, array()), puuid -> puuid != ''))",
        "fields": bind(
            "objects", f"array_append({participants_sql}, {info_sql})", key_count_sql
        ),
    }
    audit_exprs = (
        f"if(reason IS NULL, {expr}, NULL) AS {name}"
        for name, expr in count_exprs.items()
    )
    parsed = documents.parse_documents(files.select("file_path", "payload"), ["puuid"])
    return parsed.selectExpr("file_path", *audit_exprs)
