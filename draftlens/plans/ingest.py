"""Incremental ingestion: land the tracked players' recent matches that no earlier run has saved.

A run has two phases, `land_matches` and `record`. Payloads are stored before their ids are added to the ledger, and
both phases are idempotent, so a run interrupted at any point is safe to rerun.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2

from draftlens.functions import clock
from draftlens.operators import history, ladder, metrics
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.storage import materialize
from draftlens.sources.tables import Feeds


@dataclass(frozen=True)
class Selection:
    """A run's tracked players and candidate matches, captured before the run modifies any state.

    Attributes:
        entries: The assembled ladder.
        identities: One row per player key, resolved where possible.
        candidates: The tracked players' recent matches, with a `processed` flag for those already ingested.
    """

    entries: DataFrame
    identities: DataFrame
    candidates: DataFrame

    def statuses(self, available_matches: DataFrame) -> DataFrame:
        """Return each candidate's status, given one row per match that has a payload."""
        return history.with_status(self.candidates, available_matches)


def preview_selection(
    feeds: Feeds,
    cache: DataFrame,
    ledger: DataFrame,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> Selection:
    """Compute a run's players and candidate matches from cache and ledger DataFrames."""
    return _build_selection(
        feeds, cache, partial(history.mark_processed, ledger=ledger), run_time, settings
    )


def land_matches(
    feeds: Feeds,
    workspace: Workspace,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> Selection:
    """Cache the looked-up ids and store a payload for each new match that has one (phase one).

    Any run from another date that was interrupted between phases is completed first, to avoid re-ingesting its matches.
    """
    record(workspace, leaving=[clock.run_date(run_time)])
    selection = _build_selection(
        feeds,
        workspace.identity_cache.resolved(),
        workspace.ledger.mark,
        run_time,
        settings,
    )
    workspace.identity_cache.add_looked_up(
        ladder.get_pairs_to_cache(selection.identities), run_time
    )
    unprocessed = selection.candidates.filter("NOT processed")
    workspace.raw_store.add(
        history.get_earliest_payloads(feeds.match_documents, unprocessed), run_time
    )
    return selection


def record(workspace: Workspace, leaving: Collection[date] = ()) -> None:
    """Add landed but unrecorded matches to the ledger, excluding the run dates in `leaving` (phase two).

    Skipped ids remain eligible for retry. No data is read if there are no pending appends.
    """
    store = workspace.raw_store
    excluded_partitions = set(map(str, leaving))
    if pending_appends := [
        append
        for append in store.unrecorded()
        if append.partition not in excluded_partitions
    ]:
        workspace.ledger.add(store.table.scan(pending_appends))
        store.mark_recorded(pending_appends)


def run(
    feeds: Feeds,
    workspace: Workspace,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> Selection:
    """Run both ingestion phases."""
    selection = land_matches(feeds, workspace, run_time, settings)
    record(workspace)
    return selection


def get_candidate_statuses(
    selection: Selection, workspace: Workspace, run_time: datetime
) -> DataFrame:
    """Return each candidate's status after a run, with its payload's run date and hash read back from the store."""
    stored = workspace.raw_store.read(clock.run_date(run_time))
    return selection.statuses(
        stored.select(
            "match_id", "run_date", sha2("payload", 256).alias("payload_sha256")
        )
    )


def finalize_run(
    selection: Selection,
    feeds: Feeds,
    workspace: Workspace,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> dict[str, int]:
    """Write a completed run's dead-letter records and return its metrics."""
    run_date = clock.run_date(run_time)
    statuses = materialize(
        selection.statuses(workspace.raw_store.read(run_date).select("match_id"))
    )
    dead_letters = metrics.dead_letters(
        selection.entries, selection.identities, feeds.match_history, statuses
    )
    workspace.dead_letters(run_date).write(dead_letters)
    return dict(
        sorted(
            metrics.ingest_metrics(
                selection.entries, selection.identities, statuses, settings
            ).collect()
        )
    )


def _build_selection(
    feeds: Feeds,
    cache: DataFrame,
    mark_processed: Callable[[DataFrame], DataFrame],
    run_time: datetime,
    settings: Settings,
) -> Selection:
    entries = ladder.assemble_pages(feeds.ladder_pages, settings)
    identities = materialize(
        ladder.resolve_identities(entries, cache, feeds.player_directory, settings)
    )
    recent = history.recent_matches(
        feeds.match_history, ladder.tracked_players(identities), run_time, settings
    )
    return Selection(
        entries,
        identities,
        materialize(mark_processed(history.distinct_matches(recent))),
    )
