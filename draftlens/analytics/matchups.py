"""Champion matchup and synergy statistics.

Pairs are generated only among the distinct champions of one lane or team in a match, within the task that holds the
match, and are partially aggregated by champion pair before being shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    struct,
    try_divide,
    when,
)

from draftlens.functions import rates
from draftlens.operators import stats
from draftlens.operators.skew import broadcast_if_small
from draftlens.settings import TEAM_IDS
from draftlens.sources.storage import materialize


def lane_matchups(facts: DataFrame) -> DataFrame:
    """Build the counter-pick table: each champion's results against each lane opponent, per role and patch."""
    agg_exprs = (
        "count(*) AS rows",
        "count_if(win) AS wins",
        "count(gold) AS with_gold",
        "sum(gold) AS gold",
    )
    pairs = _pair_lane_opponents(
        facts.filter("team_id IS NOT NULL"),
        ["team_id", "champion_name"],
        *map(expr, agg_exprs),
    )
    matchups = (
        pairs.filter("own.team_id != rival.team_id")
        .groupBy(
            "patch",
            "team_position",
            "own.champion_name",
            col("rival.champion_name").alias("opponent"),
        )
        .agg(
            expr("sum(own.rows * rival.rows) AS games"),
            expr("sum(own.wins * rival.rows) AS wins"),
            expr(
                "sum(own.gold * rival.with_gold - rival.gold * own.with_gold) AS gold_lead"
            ),
            expr("sum(own.with_gold * rival.with_gold) AS with_gold"),
        )
    )
    ratios = {
        "win_rate": rates.win_rate("wins", "games"),
        "avg_gold_lead": try_divide("gold_lead", "with_gold"),
    }
    return matchups.withColumns(ratios).drop("gold_lead", "with_gold")


def duels(facts: DataFrame) -> DataFrame:
    """Count head-to-head wins (`duels`) for each role and (`winner`, `loser`) pair of different champions."""
    agg_exprs = ("count_if(win) AS wins", "count_if(NOT win) AS losses")
    pairs = _pair_lane_opponents(facts, ["champion_name"], *map(expr, agg_exprs))
    win_loss_pairs = pairs.filter(
        "own.champion_name != rival.champion_name AND own.wins > 0 AND rival.losses > 0"
    )
    pair_cols = col("own.champion_name").alias("winner"), col(
        "rival.champion_name"
    ).alias("loser")
    return win_loss_pairs.groupBy("team_position", *pair_cols).agg(
        expr("sum(own.wins * rival.losses) AS duels")
    )


def _pair_lane_opponents(
    facts: DataFrame, entry_keys: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate each lane (a role in a match) into entries, normally two, and emit all (`own`, `rival`) pairs."""
    lane_keys = ["match_id", "patch", "team_position"]
    entries = facts.groupBy(*lane_keys, *entry_keys).agg(*agg_exprs)
    lanes = entries.groupBy(*lane_keys).agg(
        collect_list(struct(*entries.columns[len(lane_keys) :])).alias("entries")
    )
    return lanes.withColumn("own", explode("entries")).withColumn(
        "rival", explode("entries")
    )


def side_advantage(facts: DataFrame) -> DataFrame:
    """Compute team 100's win rate per patch, with 95% Wilson bounds, over matches with both teams and one winner.

    Use it as the baseline for the win rate of a champion that one side gets to pick more often.
    """
    first_side_won = col("win") == (col("team_id") == TEAM_IDS[0])
    has_valid_outcome = (F.min("team_id") != F.max("team_id")) & (
        bool_and(first_side_won) == bool_or(first_side_won)
    )
    matches = facts.filter(col("team_id").isin(*TEAM_IDS)).groupBy("match_id", "patch")
    outcomes = matches.agg(
        bool_and(first_side_won).alias("won"), has_valid_outcome.alias("decided")
    ).filter("decided")
    patch_totals = outcomes.groupBy("patch").agg(
        count("*").alias("matches"), count_if("won").alias("team_100_wins")
    )
    lower, upper = rates.wilson_interval("team_100_wins", "matches")
    return patch_totals.withColumns(
        {
            "win_rate": rates.win_rate("team_100_wins", "matches"),
            "lower_bound": lower,
            "upper_bound": upper,
        }
    )


def compute_synergy(teams: DataFrame, min_teams: int = 10) -> DataFrame:
    """Compute each champion pair's win rate as teammates and its lift over the mean of their individual win rates."""
    # Self-pairs provide each champion's overall totals in the same pass.
    pairs = (
        teams.selectExpr(
            "won", "champions", "posexplode(champions) AS (place, champion_a)"
        )
        .selectExpr(
            "won",
            "champion_a",
            "explode(slice(champions, place + 1, size(champions))) AS champion_b",
        )
        .groupBy("champion_a", "champion_b")
        .agg(
            count("*").alias("teams"),
            rates.win_rate(count_if("won"), count("*")).alias("win_rate"),
        )
    )
    base_rate = F.max(when(col("champion_a") == col("champion_b"), col("win_rate")))
    expected = (
        base_rate.over(Window.partitionBy("champion_a"))
        + base_rate.over(Window.partitionBy("champion_b"))
    ) / 2
    return (
        pairs.withColumn("expected_win_rate", expected)
        .filter(f"champion_a != champion_b AND teams >= {min_teams}")
        .withColumn("lift", try_divide("win_rate", "expected_win_rate"))
    )


def find_frequent_champion_sets(
    teams: DataFrame, min_teams: int = 10, inverse_support: int = 500, max_size: int = 5
) -> DataFrame:
    """Find sets of 2 to `max_size` champions in at least `min_teams` teams and 1 / `inverse_support` of all teams.

    Itemsets grow one champion at a time and only frequent ones are extended (Apriori), which avoids generating the
    many rare sets of four and five. Identical lineups are aggregated first.
    """
    lineups = materialize(
        teams.groupBy("champions").agg(
            count("*").alias("teams"), count_if("won").alias("wins")
        )
    )
    total_teams = lineups.agg(F.sum("teams")).first()[0] or 0
    min_count = max(min_teams, -(-total_teams // inverse_support))
    candidates = lineups.selectExpr(
        "CAST(array() AS array<string>) AS core", "champions AS rest", "teams", "wins"
    )
    itemsets = []
    for size in range(1, max_size + 1):
        candidates = candidates.selectExpr(
            "*", "posexplode(rest) AS (place, added)"
        ).selectExpr(
            "array_append(core, added) AS core",
            "slice(rest, place + 2, size(rest)) AS rest",
            "teams",
            "wins",
        )
        if size == 1:
            continue
        itemsets.append(
            materialize(
                candidates.groupBy("core")
                .agg(*stats.sums("teams", "wins"))
                .filter(f"teams >= {min_count}")
            )
        )
        num_frequent = itemsets[-1].count()
        if num_frequent <= size:
            break
        candidates = candidates.join(
            broadcast_if_small(itemsets[-1].select("core"), num_frequent),
            "core",
            "left_semi",
        )
    return reduce(DataFrame.union, itemsets).selectExpr(
        "array_join(core, '|') AS core",
        "size(core) AS core_size",
        "teams",
        f"try_divide(teams, {total_teams}) AS support",
        "wins / teams AS win_rate",
    )
