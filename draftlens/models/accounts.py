"""Detect accounts that distort champion statistics: shared, boosted, or far too strong for their tier."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    sqrt,
    stddev_pop,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from draftlens.functions.clock import utc_week
from draftlens.functions.rounding import floor_div
from draftlens.operators.ladder import UNTRACKED
from draftlens.operators.skew import broadcast_if_small
from draftlens.operators.stats import PICK_KEY, sums
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.storage import materialize


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging an account as suspicious.

    Attributes:
        min_clashes: Minimum occurrences of concurrent play to flag an account as shared.
        clash_share: Minimum share of its games with concurrent play; clock errors cause a few false positives.
        start_slot_seconds: Time bucket size. Matches that start in the same bucket count as concurrent.
        min_games: Minimum games needed to evaluate an account's strength.
        min_burst_games: Minimum games needed both within a week and outside it to compare the two.
        strong_form: Minimum lead over others on the same picks, in per-game standard deviations, to flag as too strong.
        burst: Minimum lead of one week over the account's other weeks, in the same unit, to flag as boosted.
        confidence: Number of standard errors by which either lead must exceed zero.
    """

    min_clashes: int = 3
    clash_share: float = 0.10
    start_slot_seconds: int = 300
    min_games: int = 10
    min_burst_games: int = 5
    strong_form: float = 1.0
    burst: float = 1.0
    confidence: float = 4.0


def find_suspicious_accounts(
    facts: DataFrame,
    player_tiers: DataFrame,
    history: DataFrame,
    thresholds: Thresholds = Thresholds(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per flagged account and `reason`, with the `evidence` and the account's tier and results.

    - `shared`: the account often plays concurrently, appearing twice in a match or in matches that start together.
      The evidence is the share of such games.
    - `too_strong`: it wins most games with a form far above others on the same picks, but is not in the top tier.
      The evidence is its mean form.
    - `boosted`: its form in the week from `week_start` was far above its other weeks, suggesting a different player.
      The evidence is the difference in mean form.

    Form is a game's log KDA, standardized per pick. `excess_wins` is the account's wins minus the wins expected from
    its picks, which measures how much it distorts their statistics. Games are pre-aggregated by account and week before
    any window or join by account, so the id shared by hidden accounts doesn't cause data skew.
    """
    accounts = (
        _summarize_accounts(_aggregate_weekly_performance(facts), thresholds)
        .join(_find_concurrent_starts(history, thresholds), "puuid", "left")
        .join(player_tiers, "puuid", "left")
        .fillna(UNTRACKED, "tier")
    )
    duplicate_share = when(
        col("second_seats") >= thresholds.min_clashes,
        col("second_seats") / col("games"),
    )
    concurrent_share = greatest(duplicate_share, "start_clash_share")
    mean_form = col("form") / col("games")
    is_too_strong = (
        (col("games") >= thresholds.min_games)
        & (col("win_rate") > 0.5)
        & (mean_form >= thresholds.strong_form)
        & (mean_form * sqrt("games") >= thresholds.confidence)
        & (col("tier") != settings.tiers[0])
    )
    findings = array(
        _build_finding(
            "shared", concurrent_share >= thresholds.clash_share, concurrent_share
        ),
        _build_finding("too_strong", is_too_strong, mean_form),
        _build_finding(
            "boosted", col("burst") >= thresholds.burst, col("burst"), col("burst_week")
        ),
    )
    return accounts.select(
        "puuid",
        inline(array_compact(findings)),
        "tier",
        "games",
        "win_rate",
        "excess_wins",
    )


def _build_finding(
    reason: str, condition: Column, evidence: Column, week_start: Column | None = None
) -> Column:
    week = lit(week_start).cast("date").alias("week_start")
    return when(
        condition, struct(lit(reason).alias("reason"), evidence.alias("evidence"), week)
    )


def _aggregate_weekly_performance(facts: DataFrame) -> DataFrame:
    """Sum games, wins, duplicate appearances, form and excess wins by account and week (null for undated games)."""
    log_kda = expr(
        "log1p(greatest(kills + assists, 0)) - log1p(greatest(deaths, 0)) AS log_kda"
    )
    week = utc_week("game_start").alias("week")
    games = materialize(
        facts.filter("puuid IS NOT NULL").select(
            "puuid", *PICK_KEY, "win", "first_seat", week, log_kda
        )
    )
    pick_baselines = games.groupBy(*PICK_KEY).agg(
        avg("log_kda").alias("usual"),
        stddev_pop("log_kda").alias("spread"),
        expr("avg(int(win)) AS chance"),
    )
    return (
        games.join(broadcast_if_small(materialize(pick_baselines)), list(PICK_KEY))
        .groupBy("puuid", "week")
        .agg(
            count("*").alias("games"),
            count_if("win").alias("wins"),
            expr("count_if(NOT first_seat) AS second_seats"),
            expr("sum(coalesce(try_divide(log_kda - usual, spread), 0)) AS form"),
            expr("sum(int(win) - chance) AS excess_wins"),
        )
    )


def _summarize_accounts(weekly: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return each account's totals and `burst`, the largest significant lead of one week's mean form over the rest."""
    account_window = Window.partitionBy("puuid")
    other_week_totals = {
        f"other_{name}": F.sum(name).over(account_window) - col(name)
        for name in ("games", "form")
    }
    is_comparable = isnotnull("week") & (
        least("games", "other_games") >= thresholds.min_burst_games
    )
    diff = expr("form / games - other_form / other_games")
    std_error = expr("sqrt(1 / games + 1 / other_games)")
    significant_diff = when(
        is_comparable, when(diff >= thresholds.confidence * std_error, diff)
    )
    return (
        weekly.withColumns(other_week_totals)
        .groupBy("puuid")
        .agg(
            *sums("games", "second_seats", "form", "excess_wins"),
            expr("sum(wins) / sum(games) AS win_rate"),
            F.max(significant_diff).alias("burst"),
            max_by("week", significant_diff).alias("burst_week"),
        )
    )


def _find_concurrent_starts(history: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return accounts that repeatedly start different matches in one time bucket, with the share of such buckets."""
    time_bucket = floor_div(unix_seconds("game_start"), thresholds.start_slot_seconds)
    match_hash = xxhash64("match_id")
    has_multiple_matches = (F.min(match_hash) != F.max(match_hash)).alias("clash")
    buckets = (
        history.filter("game_start IS NOT NULL")
        .groupBy("puuid", time_bucket)
        .agg(has_multiple_matches)
    )
    accounts = buckets.groupBy("puuid").agg(
        count_if("clash").alias("clashes"), count("*").alias("slots")
    )
    flagged_accounts = accounts.filter(col("clashes") >= thresholds.min_clashes)
    return flagged_accounts.selectExpr("puuid", "clashes / slots AS start_clash_share")
