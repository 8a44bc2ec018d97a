"""Integrity, consistency and freshness audits for match documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    size,
    sort_array,
    try_subtract,
    unix_millis,
    when,
    xxhash64,
)

from draftlens.functions.clock import SECONDS_PER_DAY
from draftlens.functions.rounding import floor_div
from draftlens.operators.distributions import cumulative_counts
from draftlens.settings import ROLES, TEAM_IDS


def find_integrity_issues(
    matches: DataFrame, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Return one row per well-formed file and failed integrity check.

    A match must have two full teams with each role filled once, one winner, and no duplicate champions or players.
    `matches` must be parsed with the `puuid` and `team_id` detail fields. Each file is validated within its own row.
    """
    teams = {
        f"team_{team_id}": expr(f"filter(participants, p -> p.team_id = {team_id})")
        for team_id in TEAM_IDS
    }
    team_a, team_b = map(col, teams)
    outcomes = [array_distinct(team["win"]) for team in (team_a, team_b)]
    has_one_winner = (
        (size(outcomes[0]) == 1)
        & (size(outcomes[1]) == 1)
        & (outcomes[0] != outcomes[1])
    )
    checks = {
        "participant_count": size("participants") != 2 * len(roles),
        "team_sizes": (size(team_a) != len(roles)) | (size(team_b) != len(roles)),
        "roles": ~(
            _has_each_once(team_a["team_position"], roles)
            & _has_each_once(team_b["team_position"], roles)
        ),
        "winner": ~has_one_winner,
        "mirror_pick": _has_duplicates(col("participants.champion_name")),
        "repeated_player": _has_duplicates(
            expr("filter(participants.puuid, puuid -> puuid != '')")
        ),
    }
    issues = array(*(when(condition, issue) for issue, condition in checks.items()))
    flagged = matches.withColumns(teams).select(
        "file_path", explode(issues).alias("issue"), "match_id"
    )
    return flagged.filter("issue IS NOT NULL")


def _has_each_once(values: Column, expected: Sequence[str]) -> Column:
    return sort_array(F.filter(values, lambda value: value.isin(*expected))) == lit(
        sorted(expected)
    )


def _has_duplicates(values: Column) -> Column:
    return size(array_distinct(values)) < size(values)


def find_conflicting_duplicates(matches: DataFrame) -> DataFrame:
    """Find parsed matches whose duplicates differ in a field used by the statistics.

    Reports count every duplicate while the fact table keeps only the latest, so the two can disagree on these
    matches. Duplicates are compared by hash to reduce shuffle size.
    """
    participant_stats_sql = """transform(participants, p ->
        struct(p.champion_name, coalesce(p.team_position, ''), p.win, p.kills, p.deaths, p.assists))"""
    content_hash = xxhash64("patch", "game_duration", expr(participant_stats_sql))
    version_counts = matches.groupBy("match_id").agg(
        count("*").alias("files"),
        count_distinct(content_hash).alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return version_counts.filter("versions > 1")


def landing_freshness(
    matches: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute exact percentiles of the latency from match end to landing, in whole seconds, per run folder."""
    latency = floor_div(try_subtract(unix_millis("landed_at"), "game_end_ms"), 1000)
    latency_counts = cumulative_counts(
        matches.withColumn("delay", latency), ["run_folder"], "delay"
    )
    return latency_counts.groupBy("run_folder").agg(
        F.sum("rows").alias("files"),
        *(
            expr(
                f"min(delay) FILTER (WHERE 100 * at_or_below >= {percentile} * total) AS p{percentile}_seconds"
            )
            for percentile in (50, 95)
        ),
        F.max("delay").alias("max_seconds"),
        expr(f"sum(if(delay > {late_after_seconds}, rows, 0)) AS late_files"),
    )
