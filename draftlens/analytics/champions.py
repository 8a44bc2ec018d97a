"""Champion statistics broken down by additional dimensions and adjusted for uncertainty."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    zeroifnull,
)

from draftlens.functions import rates
from draftlens.operators import stats
from draftlens.operators.ladder import UNTRACKED
from draftlens.operators.skew import is_broadcastable
from draftlens.operators.stats import PICK_KEY
from draftlens.sources.storage import materialize

_CUBE_DIMENSIONS = ("patch", "team_position", "champion_name")
_PATCH_ROLE_KEYS = ("patch", "team_position")


def confidence_leaderboard(leaderboard: DataFrame, z: float = 1.96) -> DataFrame:
    """Re-rank a leaderboard by the Wilson lower bound of the win rate to penalize small samples."""
    lower, upper = rates.wilson_interval("wins", "games", z)
    with_bounds = leaderboard.selectExpr(
        "team_position",
        "champion_name AS champion",
        "games_played AS games",
        "wins",
        "rank AS raw_rank",
    ).withColumns({"lower_bound": lower, "upper_bound": upper})
    rank = row_number().over(
        Window.partitionBy("team_position").orderBy(desc("lower_bound"), "champion")
    )
    return with_bounds.select(
        "team_position",
        "champion",
        "games",
        "wins",
        "lower_bound",
        "upper_bound",
        rank.alias("rank"),
        "raw_rank",
    )


def shrunk_win_rates(champion_totals: DataFrame) -> DataFrame:
    """Shrink each win rate toward its role and patch mean (empirical Bayes); smaller samples shrink more.

    Between-champion variance is estimated as the observed win rate variance in excess of sampling variance.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(_PATCH_ROLE_KEYS)})"
    with_mean = champion_totals.selectExpr(
        "*",
        "wins / games_played AS win_rate",
        f"sum(wins) {over_clause} / sum(games_played) {over_clause} AS prior_mean",
    ).selectExpr("*", "prior_mean * (1 - prior_mean) AS noise")
    excess_variance = f"sum(games_played * pow(win_rate - prior_mean, 2) - noise) {over_clause} / sum(games_played) {over_clause}"
    return with_mean.selectExpr(
        "*", f"games_played * greatest({excess_variance}, 0) AS signal"
    ).selectExpr(
        *stats.STATS_KEY,
        "games_played",
        "win_rate",
        "prior_mean",
        "prior_mean + if(signal = 0, 0, signal / (signal + noise)) * (win_rate - prior_mean) AS shrunk_win_rate",
    )


def stats_cube(facts: DataFrame) -> DataFrame:
    """Build a statistics cube over patch, role and champion, with exact distinct match and player counts.

    Rolled-up dimensions hold `*`, and `level` is a bitmask of those dimensions. Distinct counts are not additive
    across cells, so a standard cube would shuffle every id once per cell. Instead, rows are repartitioned by id once
    and deduplicated within each partition, after which only the per-cell counts are shuffled.
    """
    levels, levels_by_patch = range(8), range(4)
    totals = _expand_grouping_sets(
        facts.groupBy(*_CUBE_DIMENSIONS).agg(*stats.totals()), levels
    )
    # Each match belongs to one patch, so match counts are additive across patches.
    match_counts = _count_distinct_ids(
        facts, "match_id", levels_by_patch
    ).withColumnRenamed("ids", "matches")
    match_counts = match_counts.selectExpr(
        *PICK_KEY, "matches", "stack(2, level, patch, level + 4, '*') AS (level, patch)"
    )
    player_picks = (
        facts.filter("puuid IS NOT NULL").select("puuid", *_CUBE_DIMENSIONS).distinct()
    )
    player_counts = _count_distinct_ids(
        player_picks, "puuid", levels
    ).withColumnRenamed("ids", "players")
    measures = totals.unionByName(match_counts, allowMissingColumns=True).unionByName(
        player_counts, allowMissingColumns=True
    )
    cube = measures.groupBy("level", *_CUBE_DIMENSIONS).agg(
        *stats.sums(*stats.TOTAL_COLUMNS, "matches", "players")
    )
    return cube.select(
        "level",
        *_CUBE_DIMENSIONS,
        col("games_played").alias("games"),
        "wins",
        "matches",
        zeroifnull("players").alias("players"),
        rates.win_rate("wins", "games_played").alias("win_rate"),
        stats.total_kda().alias("avg_kda"),
    )


def _expand_grouping_sets(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Emit each row once per cube `level`, with `*` in that level's rolled-up dimensions."""
    bits = dict(zip(_CUBE_DIMENSIONS, (4, 2, 1), strict=True))
    cell_exprs = (
        ", ".join(
            [
                str(level),
                *("'*'" if level & bits[name] else name for name in _CUBE_DIMENSIONS),
            ]
        )
        for level in levels
    )
    other_cols = (name for name in df.columns if name not in _CUBE_DIMENSIONS)
    return df.selectExpr(
        *other_cols,
        f"stack({len(levels)}, {', '.join(cell_exprs)}) AS (level, {', '.join(_CUBE_DIMENSIONS)})",
    )


def _count_distinct_ids(df: DataFrame, id_col: str, levels: Sequence[int]) -> DataFrame:
    """Count distinct `ids` per cube cell at the given levels. Each id's rows must fit in a single task."""
    id_cells = _expand_grouping_sets(
        df.select(id_col, *_CUBE_DIMENSIONS).repartition(id_col), levels
    ).distinct()
    return id_cells.groupBy("level", *_CUBE_DIMENSIONS).agg(count("*").alias("ids"))


def stats_by_tier(facts: DataFrame, player_tiers: DataFrame) -> DataFrame:
    """Compute champion statistics per ladder tier, using `UNTRACKED` for players missing from `player_tiers`.

    A small tier table is broadcast. Otherwise, facts are pre-aggregated by player and pick, which limits join skew to
    one row per pick for each player.
    """
    tiers = materialize(player_tiers)
    if is_broadcastable(tiers):
        per_tier = (
            facts.join(broadcast(tiers), "puuid", "left")
            .groupBy("tier", *_CUBE_DIMENSIONS)
            .agg(*stats.totals())
        )
    else:
        per_player = facts.groupBy("puuid", *_CUBE_DIMENSIONS).agg(*stats.totals())
        per_tier = (
            per_player.join(tiers, "puuid", "left")
            .groupBy("tier", *_CUBE_DIMENSIONS)
            .agg(*stats.sums(*stats.TOTAL_COLUMNS))
        )
    role_games = F.sum("games_played").over(
        Window.partitionBy("tier", *_PATCH_ROLE_KEYS)
    )
    return per_tier.fillna(UNTRACKED, "tier").select(
        "tier",
        *_CUBE_DIMENSIONS,
        col("games_played").alias("games"),
        rates.win_rate("wins", "games_played").alias("win_rate"),
        (col("games_played") / role_games).alias("pick_share"),
        stats.total_kda().alias("avg_kda"),
    )


def win_rate_by_length(
    facts: DataFrame, step_minutes: int = 5, last_minute: int = 45
) -> DataFrame:
    """Compute each pick's win rate per `step_minutes` duration bucket; the bucket at `last_minute` is open-ended."""
    from_minute = f"int(least(game_duration DIV {60 * step_minutes} * {step_minutes}, {last_minute})) AS from_minute"
    buckets = facts.groupBy(*PICK_KEY, expr(from_minute)).agg(
        count("*").alias("games"), count_if("win").alias("wins")
    )
    total_games, total_wins = (
        F.sum(name).over(Window.partitionBy(*PICK_KEY)) for name in ("games", "wins")
    )
    return buckets.withColumns(
        {
            "win_rate": rates.win_rate("wins", "games"),
            "share_of_games": col("games") / total_games,
            "overall_win_rate": rates.win_rate(total_wins, total_games),
        }
    )


def diversity(facts: DataFrame) -> DataFrame:
    """Measure champion pick concentration per role and patch."""
    role_window = Window.partitionBy(*_PATCH_ROLE_KEYS)
    popularity_window = role_window.orderBy(desc("picks"), "champion_name")
    champions = (
        facts.groupBy(*_CUBE_DIMENSIONS)
        .agg(count("*").alias("picks"))
        .withColumns(
            {
                "place": row_number().over(popularity_window),
                "running": F.sum("picks").over(popularity_window),
                "total": F.sum("picks").over(role_window),
            }
        )
    )
    return champions.groupBy(*_PATCH_ROLE_KEYS).agg(
        F.sum("picks").alias("games"),
        count("*").alias("champions"),
        expr("sum(picks) FILTER (WHERE place <= 5) / sum(picks) AS top5_share"),
        expr("pow(sum(picks), 2) / sum(pow(picks, 2)) AS effective_champions"),
        expr("int(count_if(2 * (running - picks) < total)) AS champions_for_half"),
    )
