"""Detect change points: sustained shifts in a champion's pick rate or win rate.

Each day is tested by comparing the two weeks before it with the two weeks starting on it, and a change point is placed
where the difference peaks (the moving-sum method; Eichinger and Kirch, 2018). Whole weeks cancel out day-of-week
seasonality. The facts are pre-aggregated by pick and day, so each window processes one row per day.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    isnotnull,
    isnull,
    least,
    max_by,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from draftlens.functions import rates
from draftlens.functions.clock import utc_day
from draftlens.operators.stats import PICK_KEY, sums
from draftlens.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class ShiftThresholds:
    """Thresholds for detecting a sustained shift.

    Attributes:
        span_days: Length of each of the four spans: two before the tested day and two from that day onward.
        min_z: Minimum absolute z-score of the difference between the rates before and after.
        min_games: Minimum games for the pick on at least one side of the tested day.
        min_relative_change: Minimum shift to report, as a fraction of the larger rate.
    """

    span_days: int = 7
    min_z: float = 3.5
    min_games: int = 30
    min_relative_change: float = 0.02


def change_points(
    facts: DataFrame,
    sensitivity: ShiftThresholds = ShiftThresholds(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per pick, `metric` and first `day` of a level shift, with the rates before and after.

    The pick rate is the pick's share of its role's games. `patch` is the most played patch on that day, and `at_patch`
    indicates whether the most played patch changed within a day of it. Each level must hold for two spans, so a shift
    needs at least two observed days before it and more than one span of days after it.
    """
    dated = facts.filter(
        isnotnull("game_start") & col("team_position").isin(*settings.roles)
    )
    shifts = _detect_sustained_shifts(
        _aggregate_spans(_daily_counts(dated), sensitivity.span_days), sensitivity
    )
    radius_days = sensitivity.span_days - 1
    peak_window = (
        Window.partitionBy(*PICK_KEY, "metric")
        .orderBy("day")
        .rangeBetween(-radius_days, radius_days)
    )
    sort_key = struct(F.abs("z_score"), "day")
    return (
        shifts.withColumn("peak_day", max_by("day", sort_key).over(peak_window))
        .filter("day = peak_day")
        .withColumn("day", date_from_unix_date("day"))
        .select(
            *PICK_KEY,
            "metric",
            "day",
            "rate_before",
            "rate_after",
            "z_score",
            "patch",
            "at_patch",
        )
    )


def _daily_counts(facts: DataFrame) -> DataFrame:
    """Count daily games and wins per pick and per role. Role rows have a null champion and the most played patch."""
    dated = facts.withColumn("day", unix_date(utc_day("game_start")))
    counts = dated.groupingSets(
        [[*PICK_KEY, "day"], ["team_position", "patch", "day"]],
        *PICK_KEY,
        "patch",
        "day",
    ).agg(count("*").alias("games"), count_if("win").alias("wins"))
    # A pick that stops being played has no games on the day of its shift, so add a zero-count row for each next day.
    padded = counts.selectExpr(
        *PICK_KEY,
        "patch",
        "stack(2, day, games, wins, day + 1, 0L, 0L) AS (day, games, wins)",
    )
    most_played_patch = max_by("patch", struct("games", "patch")).alias("patch")
    return padded.groupBy(*PICK_KEY, "day").agg(
        *sums("games", "wins"), most_played_patch
    )


def _aggregate_spans(daily: DataFrame, span_days: int) -> DataFrame:
    """Sum `hits` and `trials` over each of the four spans around a day, per pick, metric and day.

    When a role's history is too short to reach the first span, its first observed day is used as that span.
    """
    pick_window = Window.partitionBy(*PICK_KEY).orderBy("day")
    spans = [
        pick_window.rangeBetween(start * span_days, (start + 1) * span_days - 1)
        for start in (-2, -1, 0, 1)
    ]
    patch_window = pick_window.rangeBetween(-2, 1)

    def sum_over_spans(name: str) -> Column:
        first, second, *later = (zeroifnull(F.sum(name).over(span)) for span in spans)
        first_day_total = zeroifnull(
            F.sum(when(col("opening_day"), col(name))).over(spans[1])
        )
        return array(first + first_day_total, second - first_day_total, *later).alias(
            name
        )

    is_first_day = col("day") == F.min("day").over(Window.partitionBy("team_position"))
    span_totals = daily.withColumn("opening_day", is_first_day).select(
        *PICK_KEY,
        "day",
        "patch",
        (F.min("patch").over(patch_window) != F.max("patch").over(patch_window)).alias(
            "at_patch"
        ),
        *map(sum_over_spans, ("games", "wins")),
    )
    role_row = when(isnull("champion_name"), struct("games", "patch", "at_patch"))
    with_role = span_totals.withColumn(
        "role", F.max(role_row).over(Window.partitionBy("team_position", "day"))
    )
    return with_role.filter("champion_name IS NOT NULL").selectExpr(
        *PICK_KEY,
        "day",
        "role.patch",
        "role.at_patch",
        "greatest(games[0] + games[1], games[2] + games[3]) AS side_games",
        "stack(2, 'pick_rate', games, role.games, 'win_rate', wins, games) AS (metric, hits, trials)",
    )


def _detect_sustained_shifts(
    span_totals: DataFrame, sensitivity: ShiftThresholds
) -> DataFrame:
    """Return the days with a significant, sustained change in rate.

    To exclude transient spikes, both later spans must be above (or below) both earlier ones by a third of the shift.
    """
    hits, trials = (
        [col(name)[span] for span in range(4)] for name in ("hits", "trials")
    )
    before = (hits[0] + hits[1], trials[0] + trials[1])
    after = (hits[2] + hits[3], trials[2] + trials[3])
    with_rates = span_totals.withColumns(
        {
            "rate_before": try_divide(*before),
            "rate_after": try_divide(*after),
            "z_score": rates.two_proportion_z_score(*after, *before),
        }
    )
    span_rates = list(map(try_divide, hits, trials))
    earlier, later = span_rates[:2], span_rates[2:]
    margin = greatest(
        least(*later) - greatest(*earlier), least(*earlier) - greatest(*later)
    )
    shift = F.abs(col("rate_after") - col("rate_before"))
    return with_rates.filter(
        (F.abs("z_score") >= sensitivity.min_z)
        & (col("side_games") >= sensitivity.min_games)
        & (
            shift
            >= sensitivity.min_relative_change * greatest("rate_before", "rate_after")
        )
        & (least(*trials) > 0)
        & (3 * margin >= shift)
    )
