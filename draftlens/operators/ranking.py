"""Champion leaderboards. The input statistics have at most one row per role, champion and patch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from draftlens.functions.patches import release_order
from draftlens.functions.rounding import round_exact
from draftlens.settings import DEFAULTS, Settings

# Decimal places of the ratios in published reports.
_REPORT_DECIMALS = {"win_rate": 3, "pick_rate": 3, "avg_kda": 2}
_PUBLIC_COLUMN_NAMES = {"champion_name": "champion", "games_played": "games"}


def eligible(
    champion_stats: DataFrame,
    patch: Column | str | None = None,
    by: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter the statistics to one patch, keeping rows that have a known role and meet the minimum game count.

    Unless `patch` or the settings specify one, the latest patch in each `by` group is used. It is selected before the
    minimum game count is applied, so a new patch's first matches produce empty leaderboards rather than stale ones.
    """
    patch = settings.patch if patch is None else patch
    latest_patch = F.max(release_order(col("patch"))).over(Window.partitionBy(*by))[
        "patch"
    ]
    with_target_patch = champion_stats.withColumn(
        "_listed_patch", latest_patch if patch is None else lit(patch)
    )
    is_eligible = col("team_position").isin(*settings.roles) & (
        col("games_played") >= settings.min_games
    )
    return (
        with_target_patch.filter("patch = _listed_patch")
        .filter(is_eligible)
        .drop("_listed_patch")
    )


def rank_by_win_rate(champion_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each champion's `rank` within its role by descending unrounded win rate, breaking ties by name."""
    role_window = Window.partitionBy(*by, "team_position").orderBy(
        desc("win_rate"), "champion_name"
    )
    return champion_stats.withColumn("rank", row_number().over(role_window))


def leaderboard(
    champion_stats: DataFrame,
    patch: Column | str | None = None,
    by: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank the `eligible` champions within each role."""
    return rank_by_win_rate(eligible(champion_stats, patch, by, settings), by)


def as_records(champion_stats: DataFrame) -> DataFrame:
    """Round the ratios and rename columns to their public names. Other columns pass through."""
    rounded = {
        name: round_exact(col(name), decimals)
        for name, decimals in _REPORT_DECIMALS.items()
    }
    return champion_stats.withColumns(rounded).withColumnsRenamed(_PUBLIC_COLUMN_NAMES)
