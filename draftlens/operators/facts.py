"""The participant fact table, deduplicated by match, with player, team, time and economy fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, collect_set, desc, expr, sort_array

from draftlens.functions.clock import from_epoch_millis
from draftlens.operators import documents
from draftlens.settings import DEFAULTS, Settings

# All hidden accounts share one puuid, so it can appear several times in a match. `first_seat` is true for the lowest
# slot of each puuid in a match, and false for later slots and for rows without a puuid.
FACTS_SCHEMA = (
    "match_id string, slot int, puuid string, team_id bigint, champion_name string, team_position string, "
    "win boolean, kills bigint, deaths bigint, assists bigint, minions bigint, gold bigint, game_duration bigint, "
    "game_start timestamp, patch string, first_seat boolean"
)
_FACT_COLUMNS = [definition.split()[0] for definition in FACTS_SCHEMA.split(",")]


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row per key by `order_by`. Tasks deduplicate before the shuffle, so duplicates cause no skew."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_copies(matches: DataFrame) -> DataFrame:
    """Deduplicate parsed matches, keeping the most recently landed record for each."""
    return deduplicate_by_key(
        matches, ["match_id"], desc("landed_at"), desc("file_path")
    )


def fact_rows(
    matches: DataFrame, settings: Settings = DEFAULTS, keep_missing_roles: bool = False
) -> DataFrame:
    """Build participant fact rows from the most recently landed record of each parsed match, excluding remakes.

    Matches are shuffled before flattening, so the output is partitioned by `match_id` and grouping within a match
    needs no further shuffle. Columns whose fields were not parsed are omitted.
    """
    valid_matches = latest_copies(matches).filter(
        col("game_duration") >= settings.min_duration
    )
    valid_matches = valid_matches.withColumn(
        "game_start", from_epoch_millis(col("game_start_ms"))
    )
    if "puuid" in valid_matches.schema["participants"].dataType.elementType.names:
        puuids_by_slot = expr(
            "transform(participants, p -> CASE WHEN p.team_position != '' THEN p.puuid END)"
        )
        participants = documents.flatten(
            valid_matches.withColumn("seats", puuids_by_slot)
        )
        participants = participants.withColumn(
            "first_seat", expr("array_position(seats, puuid) <=> slot + 1")
        )
    else:
        participants = documents.flatten(valid_matches)
    if not keep_missing_roles:
        participants = documents.filter_valid_rows(participants, settings)
    available_cols = set(participants.columns)
    return participants.selectExpr(
        *(name for name in _FACT_COLUMNS if name in available_cols)
    )


def from_files(
    files: DataFrame,
    detail_cols: Sequence[str] = documents.DETAIL_COLUMNS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build fact rows directly from match files, including the optional columns in `detail_cols`."""
    return fact_rows(documents.parse_well_formed_matches(files, detail_cols), settings)


def player_games(facts: DataFrame) -> DataFrame:
    """Return one fact row per player and match."""
    return facts.filter("first_seat")


def teams(facts: DataFrame) -> DataFrame:
    """Return one row per match and team, with its sorted distinct `champions` and whether all its members `won`."""
    by_team = facts.filter("team_id IS NOT NULL").groupBy("match_id", "team_id")
    return by_team.agg(
        sort_array(collect_set("champion_name")).alias("champions"),
        bool_and("win").alias("won"),
    )
