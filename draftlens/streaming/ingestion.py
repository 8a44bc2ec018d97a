"""Streaming ingestion jobs for fetched documents and player match history."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    unix_micros,
    window,
)

from draftlens.functions import clock
from draftlens.functions.json_values import bind
from draftlens.functions.rounding import floor_div
from draftlens.operators import documents, history, sessions
from draftlens.operators.sessions import SESSION_GAP
from draftlens.plans import ingest
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.storage import Location
from draftlens.sources.versioned import LogTable
from draftlens.streaming import novelty
from draftlens.streaming.job import StreamJob

_MICROS_PER_SECOND = 1_000_000


def new_matches(
    responses: DataFrame,
    folder: Location,
    workspace: Workspace,
    now: Callable[[], datetime],
) -> StreamJob:
    """Write each new match to the workspace's raw store once, under the date `now` returns for its batch.

    Deduplication uses the workspace's ledger rather than streaming state, so streaming and batch runs can alternate on
    one workspace, and retried fetches of a match are deduplicated before the shuffle. A batch reads no stored payloads
    and only the ledger pages that may contain its IDs. Both stores compact small appends incrementally, so the cost
    per batch stays constant over the life of the stream.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest.record(workspace)
        fetched_df = batch_df.filter("payload IS NOT NULL")
        new_ids_df = workspace.ledger.lacking(fetched_df)
        if new_count := new_ids_df.count():
            payloads_df = history.get_earliest_payloads(
                fetched_df, new_ids_df, new_count
            )
            workspace.raw_store.add_new(
                payloads_df.withColumn("landed_at", lit(clock.to_utc(now())))
            )
            workspace.ledger.add_new(new_ids_df)
            workspace.raw_store.mark_recorded()

    return StreamJob(folder, responses, write_batch, workspace.raw_store.read)


def malformed_monitor(
    responses: DataFrame, folder: Location, settings: Settings = DEFAULTS
) -> StreamJob:
    """Count failed and malformed responses per fetch hour, setting `alert` if the malformed ratio exceeds the limit."""
    parsed_df = documents.parse_documents(
        responses.select("fetched_at", "payload", isnull("payload").alias("failed"))
    )
    hourly_df = parsed_df.groupBy(window("fetched_at", "1 hour")).agg(
        count("*").alias("responses"),
        count_if("failed").alias("failed"),
        expr("count_if(reason IS NOT NULL AND NOT failed) AS malformed"),
    )
    ratio_sql = "try_divide(malformed, responses - failed)"
    updates_df = hourly_df.selectExpr(
        "window.start AS hour_start",
        "responses",
        "failed",
        "malformed",
        f"{ratio_sql} AS malformed_ratio",
        f"coalesce({ratio_sql} > {settings.max_malformed}D, false) AS alert",
    )
    return StreamJob.upserting(folder, updates_df, ["hour_start"])


def fetch_backlog(
    played: DataFrame,
    responses: DataFrame,
    folder: Location,
    run_time: datetime,
    on_time_seconds: int = 6 * 3600,
    settings: Settings = DEFAULTS,
) -> StreamJob:
    """Track the fetch status (on time, late or waiting) of ranked matches since the lookback cutoff for `run_time`.

    The streams are unioned and aggregated by match instead of joined. This limits state to two timestamps per match
    regardless of duplicates, and either side may arrive first.
    """
    expected_df = history.recent_ranked(played, run_time, settings).select(
        "match_id", "game_start"
    )
    fetched_df = responses.filter("payload IS NOT NULL").select(
        "match_id", "fetched_at"
    )
    matches_df = (
        expected_df.unionByName(fetched_df, allowMissingColumns=True)
        .groupBy("match_id")
        .agg(
            F.min("game_start").alias("game_start"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .filter("game_start IS NOT NULL")
    )
    wait_seconds = floor_div(
        unix_micros("first_fetched_at") - unix_micros("game_start"), _MICROS_PER_SECOND
    )
    updates_df = matches_df.withColumn("wait_seconds", wait_seconds).selectExpr(
        "*",
        f"""CASE WHEN wait_seconds IS NULL THEN 'waiting'
                 WHEN wait_seconds <= {on_time_seconds} THEN 'on_time'
                 ELSE 'late' END AS status""",
    )
    return StreamJob.upserting(folder, updates_df, ["match_id"])


def recent_matches(
    played: DataFrame, folder: Location, settings: Settings = DEFAULTS
) -> StreamJob:
    """Maintain each player's latest ranked matches.

    The overall top N is a subset of the per-batch top N rows, so each batch writes its own without reading the others.
    """
    get_latest = partial(history.newest_per_player, limit=settings.matches_per_player)
    table = LogTable(
        folder / "result",
        "puuid string, match_id string, game_start timestamp, recency int",
        get_latest,
    )
    ranked_df = history.filter_ranked(played, settings).filter("game_start IS NOT NULL")
    return StreamJob(
        folder,
        ranked_df,
        lambda df, batch_id: table.write(get_latest(df), batch_id),
        table.read,
    )


def player_sessions(
    played: DataFrame, folder: Location, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Sessionize each player's matches, ending a session when no match starts for longer than `gap`.

    A late match can extend any session or merge two. Spark's session window would require a watermark and send all of
    a player's matches to one task. Instead, the state store tracks the first and last start time per time slot, and the
    slots in which each match was listed. Each batch writes only its state changes and reads nothing else; adjacent
    slots are merged into sessions on read.
    """
    aggregates_df = (
        novelty.with_batch_time(sessions.assign_time_slots(played, gap))
        .groupingSets(
            [["puuid", "slot"], ["puuid", "match_id"]], "puuid", "slot", "match_id"
        )
        .agg(
            F.min("start").alias("earliest"),
            F.max("start").alias("latest"),
            collect_set(struct(novelty.BATCH_TIME, "slot")).alias("sightings"),
        )
    )
    previous_sql = f"filter(sightings, seen -> seen.{novelty.BATCH_TIME} < array_max(sightings.{novelty.BATCH_TIME}))"
    count_deltas_sql = f"concat({_slot_listings_sql('sightings', 1)}, {_slot_listings_sql(previous_sql, -1)})"
    zero_delta_sql = "array(named_struct('slot', own_slot, 'listed_before', bigint(NULL), 'listings', 0L))"
    changes_df = aggregates_df.withColumnRenamed("slot", "own_slot").selectExpr(
        "puuid",
        f"inline(if(own_slot IS NULL, {count_deltas_sql}, {zero_delta_sql}))",
        "if(own_slot IS NULL, NULL, earliest) AS first_start",
        "if(own_slot IS NULL, NULL, latest) AS last_start",
    )
    slots_table = LogTable(
        folder / "slots", sessions.SLOTS_SCHEMA, sessions.merge_slots
    )
    return StreamJob(
        folder,
        changes_df,
        slots_table.write,
        lambda: sessions.sessionize(slots_table.read(), gap),
    )


def _slot_listings_sql(occurrences_sql: str, delta: int) -> str:
    """Build SQL that emits a listing count `delta` for each slot a match occurs in, along with its previous slot."""
    listing_sql = f"named_struct('slot', own, 'listed_before', get(slots, place - 1), 'listings', {delta}L)"
    slots_sql = f"sort_array(array_distinct({occurrences_sql}.slot))"
    return bind("slots", slots_sql, f"transform(slots, (own, place) -> {listing_sql})")
