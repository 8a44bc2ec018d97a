"""Backfill the daily ingestion runs missed during an outage, each as of its scheduled time.

The result is the same as running them sequentially, but the feeds and the ledger are read once for all days. This works
because saved match ids are the only state carried between runs: a match is saved by the first run that has it as a
candidate and is scheduled after its first payload was fetched.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, sha2, struct

from draftlens.functions import clock
from draftlens.operators import history, ladder
from draftlens.plans import ingest
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.storage import materialize
from draftlens.sources.tables import Feeds

DAILY_RUN_TIME = time(6)

_STATUS_SQL = """
    CASE WHEN processed OR stored.run_date < run_date THEN 'already_processed'
         WHEN stored.run_date = run_date THEN 'saved'
         ELSE 'skipped' END AS status"""


def run(
    feeds: Feeds,
    workspace: Workspace,
    start_date: date,
    end_date: date,
    time_of_day: time = DAILY_RUN_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the runs from `start_date` through `end_date`, each as of `time_of_day` in UTC.

    Each run ignores anything played or fetched after its run time. Payloads are written under the date of the run that
    saves them, and only then recorded in the ledger. An interrupted backfill is safe to rerun.

    Returns (run_date, match_id, status, payload_sha256) for every run's candidates, based on the stored payloads.
    """
    if end_date < start_date:
        raise ValueError(
            f"The last run date, {end_date}, is before the first, {start_date}."
        )
    run_dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    ingest.record(workspace, leaving=run_dates)
    candidates = _select_candidates(
        feeds,
        workspace,
        datetime.combine(start_date, time_of_day, UTC),
        len(run_dates),
        settings,
    )
    stored_payloads = workspace.raw_store.read(*run_dates)
    pending = materialize(
        candidates.filter("NOT processed").join(
            stored_payloads, "match_id", "left_anti"
        )
    )
    responses = history.get_earliest_responses(
        feeds.match_documents, pending.select("match_id", "run_times")
    )
    with_landed_at = responses.withColumn(
        "landed_at", expr("array_min(filter(run_times, time -> time > fetched_at))")
    )
    workspace.raw_store.add_new(with_landed_at.filter("landed_at IS NOT NULL"))
    ingest.record(workspace)
    return _get_candidate_statuses(candidates, workspace.raw_store.read(*run_dates))


def _select_candidates(
    feeds: Feeds,
    workspace: Workspace,
    first_run: datetime,
    num_days: int,
    settings: Settings,
) -> DataFrame:
    """Each match that any run wants, with those `run_times` and whether it was `processed` before the first."""
    entries = ladder.assemble_pages(feeds.ladder_pages, settings)
    cache = workspace.identity_cache
    identities = materialize(
        ladder.resolve_identities(
            entries, cache.resolved(), feeds.player_directory, settings
        )
    )
    cache.add_looked_up(ladder.get_pairs_to_cache(identities), first_run)
    recent_matches = history.get_recent_matches_by_day(
        feeds.match_history,
        ladder.tracked_players(identities),
        first_run,
        num_days,
        settings,
    )
    candidates = recent_matches.groupBy("match_id").agg(
        collect_set("run_time").alias("run_times")
    )
    return materialize(workspace.ledger.mark(candidates))


def _get_candidate_statuses(
    candidates: DataFrame, stored_payloads: DataFrame
) -> DataFrame:
    digests = stored_payloads.select(
        "match_id",
        struct("run_date", sha2("payload", 256).alias("digest")).alias("stored"),
    )
    joined = candidates.join(
        digests.groupBy("match_id").agg(F.min("stored").alias("stored")),
        "match_id",
        "left",
    )
    by_run = joined.withColumn("run_time", explode("run_times")).withColumn(
        "run_date", clock.utc_day("run_time")
    )
    digest_expr = "if(status = 'saved', stored.digest, NULL) AS payload_sha256"
    return by_run.selectExpr("run_date", "match_id", _STATUS_SQL, digest_expr)
