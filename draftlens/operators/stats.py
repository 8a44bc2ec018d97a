"""Champion statistics: win rate, pick rate and KDA per champion, role and patch.

All statistics derive from the small aggregate table built by `tally`. It has one row per champion, role and patch, plus
a subtotal row (null role) per patch with that patch's totals and its number of distinct `matches`. Its size depends on
the number of champions and patches, not on how many matches were played.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    size,
    when,
)

from draftlens.functions import rates
from draftlens.functions.patches import release_order
from draftlens.settings import DEFAULTS, Settings

PICK_KEY = ("champion_name", "team_position")
STATS_KEY = (*PICK_KEY, "patch")
TOTAL_COLUMNS = ("games_played", "wins", "total_kills", "total_deaths", "total_assists")
STATS_SCHEMA = (
    "champion_name string, team_position string, patch string, games_played bigint, wins bigint, "
    "win_rate double, pick_rate double, avg_kda double"
)
TOTALS_SCHEMA = (
    "champion_name string, team_position string, patch string, games_played bigint, wins bigint, "
    "total_kills bigint, total_deaths bigint, total_assists bigint"
)
AGGREGATES_SCHEMA = f"{TOTALS_SCHEMA}, matches bigint"


def totals() -> list[Column]:
    """Return the aggregate expressions that compute `TOTAL_COLUMNS` from participant rows."""
    agg_exprs = (
        "count(*)",
        "count_if(win)",
        "sum(kills)",
        "sum(deaths)",
        "sum(assists)",
    )
    return [
        expr(f"{agg_expr} AS {name}")
        for agg_expr, name in zip(agg_exprs, TOTAL_COLUMNS, strict=True)
    ]


def sums(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def total_kda() -> Column:
    """Compute KDA from `TOTAL_COLUMNS` as a ratio of sums, so one game with no deaths can't dominate it."""
    return rates.kda("total_kills", "total_deaths", "total_assists")


def tally(
    participants: DataFrame,
    by: Sequence[str] = (),
    period: str = "patch",
    overall: bool = False,
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Aggregate participant rows into champion totals and per-period subtotals.

    Grouping sets compute champion totals and match counts in a single pass. Partial aggregation before the shuffle
    prevents skew from popular champions, and match ids are evenly distributed.

    Args:
        participants: Participant rows, all of which must have a role.
        by: Additional grouping columns; each group is aggregated separately.
        period: The column to count matches by instead of the patch, such as a day.
        overall: Add a grand total row (null period) that counts distinct matches across all periods.
        also_sum: Additional columns to sum.
    """
    grouping_sets = [[*by, period, *PICK_KEY], [*by, period, "match_id"]]
    if overall:
        grouping_sets.append([*by, "match_id"])
    partial_totals = participants.groupingSets(
        grouping_sets, *by, *PICK_KEY, period, "match_id"
    ).agg(*totals(), *sums(*also_sum))
    return partial_totals.groupBy(*by, *PICK_KEY, period).agg(
        *sums(*TOTAL_COLUMNS, *also_sum), count("match_id").alias("matches")
    )


def merge_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Merge aggregate tables that cover disjoint sets of matches, dropping groups left with zero games."""
    combined = reduce(DataFrame.unionByName, aggregate_dfs)
    return (
        combined.groupBy(*STATS_KEY)
        .agg(*sums(*TOTAL_COLUMNS, "matches"))
        .filter("games_played != 0")
    )


def scale(aggregates: DataFrame, factor_column: str) -> DataFrame:
    """Multiply the aggregates by `factor_column`. Merging aggregates scaled by -1 retracts them."""
    return aggregates.withColumns(
        {name: col(name) * col(factor_column) for name in (*TOTAL_COLUMNS, "matches")}
    ).drop(factor_column)


def attach_match_counts(
    aggregates: DataFrame, by: Sequence[str] = (), period: str = "patch"
) -> DataFrame:
    """Return the champion rows of `aggregates`, each with the `matches` count of its period (the patch by default)."""
    with_matches = aggregates.withColumn(
        "matches", F.max("matches").over(Window.partitionBy(*by, period))
    )
    return with_matches.filter("team_position IS NOT NULL")


def champion_stats(
    aggregates: DataFrame, by: Sequence[str] = (), teams: int = 1
) -> DataFrame:
    """Compute unrounded statistics from `aggregates`. Pick rate is per match, or per team if `teams` is 2."""
    return attach_match_counts(aggregates, by).select(
        *by,
        *STATS_KEY,
        "games_played",
        "wins",
        rates.win_rate("wins", "games_played").alias("win_rate"),
        rates.pick_rate("games_played", "matches", teams).alias("pick_rate"),
        total_kda().alias("avg_kda"),
    )


def patch_counts(participants: DataFrame) -> DataFrame:
    """Count rows and distinct matches per patch, and flag the latest numeric major.minor patch as current."""
    counts = participants.groupBy("patch").agg(
        count("*").alias("valid_rows"), count_distinct("match_id").alias("matches")
    )
    sort_key = release_order(col("patch"))
    global_window = Window.partitionBy()
    return counts.select(
        "patch",
        sort_key["major"].alias("major"),
        sort_key["minor"].alias("minor"),
        "valid_rows",
        "matches",
        col("patch")
        .eqNullSafe(F.max(sort_key).over(global_window)["patch"])
        .alias("is_current"),
    )


def build_patch_overviews(
    picks: DataFrame,
    by: Sequence[str] = (),
    settings: Settings = DEFAULTS,
    *extra_aggs: str,
) -> DataFrame:
    """Compute each patch's champion count, `empty_roles` and any `extra_aggs` from aggregates or statistics."""
    eligible_roles = collect_set(
        when(col("games_played") >= settings.min_games, col("team_position"))
    )
    return picks.groupBy(*by, "patch").agg(
        size(collect_set("champion_name"))
        .cast("bigint")
        .alias("total_champions_tracked"),
        array_except(lit(list(settings.roles)), eligible_roles).alias("empty_roles"),
        *map(expr, extra_aggs),
    )


def build_overview(
    aggregates: DataFrame, by: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per `by` group with the reported patch (null if there is none) and the summary counts.

    `aggregates` must be built with `overall=True`. The reported patch is the one in the settings, or else the latest.
    `total_matches` and `valid_rows` cover all patches. `total_champions_tracked` and `empty_roles` (roles in which no
    champion has enough games) cover only the reported patch.
    """
    per_patch = build_patch_overviews(
        aggregates,
        by,
        settings,
        "max(matches) AS matches",
        "max(games_played) AS games",
    )
    patch = col("patch")
    is_grand_total = col("patch").isNull()
    sort_key = (
        release_order(patch)
        if settings.patch is None
        else when(patch == settings.patch, 1)
    )
    return per_patch.groupBy(*by).agg(
        max_by("patch", sort_key).alias("patch"),
        F.max(when(is_grand_total, col("matches"))).alias("total_matches"),
        max_by("total_champions_tracked", sort_key).alias("total_champions_tracked"),
        max_by("empty_roles", sort_key).alias("empty_roles"),
        F.max(when(is_grand_total, col("games"))).alias("valid_rows"),
    )
