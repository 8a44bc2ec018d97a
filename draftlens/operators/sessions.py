"""Sessionization: group each player's matches into sessions based on the gap between consecutive start times.

Time is bucketed into slots the length of the session gap, so all starts within a slot belong to one session. The
per-player window then runs over slots instead of matches, and stays small even for the id shared by hidden accounts.

A match can be listed more than once, even with a different start time. To deduplicate, each slot's listings are counted
by `listed_before`, the slot of the match's previous listing. A repeated listing counts toward a session only if that
slot precedes the session.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_micros, unix_micros, when

from draftlens.functions.clock import to_micros
from draftlens.functions.rounding import floor_div

SLOTS_SCHEMA = "puuid string, slot bigint, listed_before bigint, first_start bigint, last_start bigint, listings bigint"
SESSION_GAP = timedelta(hours=2)


def assign_time_slots(history: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return (puuid, match_id, start, slot) for history rows with a start time. `start` is in epoch microseconds."""
    start_micros = unix_micros("game_start")
    timestamped = history.filter("game_start IS NOT NULL")
    return timestamped.select(
        "puuid",
        "match_id",
        start_micros.alias("start"),
        floor_div(start_micros, to_micros(gap)).alias("slot"),
    )


def merge_slots(slots: DataFrame) -> DataFrame:
    """Merge partial `SLOTS_SCHEMA` rows, which may hold only a slot's start times or only a delta to its listings."""
    return slots.groupBy("puuid", "slot", "listed_before").agg(
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("listings").alias("listings"),
    )


def sessionize(slots: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count distinct `matches` per player and session. More than `gap` between start times ends a session."""
    player_window = Window.partitionBy("puuid").orderBy("slot")
    previous_start = F.max("last_start").over(
        player_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_start.isNull() | (
        col("first_start") - previous_start > to_micros(gap)
    )
    with_boundaries = slots.withColumn(
        "opening_slot", when(is_new_session, col("slot"))
    )
    by_session = with_boundaries.withColumn(
        "opening_slot", F.max("opening_slot").over(player_window)
    ).groupBy("puuid", "opening_slot")
    return by_session.agg(
        timestamp_micros(F.min("first_start")).alias("first_start"),
        timestamp_micros(F.max("last_start")).alias("last_start"),
        expr(
            "sum(listings) FILTER (WHERE listed_before IS NULL OR listed_before < opening_slot) AS matches"
        ),
    ).drop("opening_slot")
