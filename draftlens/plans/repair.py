"""Restore matches whose stored files are all malformed or missing. Ingestion never refetches a processed match."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, when

from draftlens.functions import clock, json_values
from draftlens.operators import documents
from draftlens.operators.skew import broadcast_if_small, prefilter_by_keys
from draftlens.plans import ingest
from draftlens.plans.workspace import Workspace
from draftlens.quality.ingestion import find_ledger_issues
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources import match_files
from draftlens.sources.storage import materialize, materialize_table

_REBUILT_PAYLOAD_SQL = """concat('{"metadata":', to_json(named_struct('matchId', match_id)), ',"info":', info, '}')"""


def run(
    responses: DataFrame,
    raw_matches: DataFrame,
    workspace: Workspace,
    run_time: datetime,
    archive: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a well-formed replacement under the run date for each damaged match; record unrecoverable ones as lost.

    Existing files are not modified, and the ledger is updated after the documents are written. An interrupted repair
    is safe to rerun. Returns (match_id, issue, source, source_time, source_sha256, valid_rows) for every damaged match.

    Args:
        responses: The `match_documents` table, the preferred source of replacements.
        raw_matches: The warehouse's raw table, whose `info` objects are the fallback source.
        workspace: The workspace whose raw store and ledger are repaired.
        run_time: Determines the date under which replacements are stored.
        archive: A `match_files` table of documents that were landed outside the workspace.
        settings: Determines which participant rows are valid.
    """
    run_date = clock.run_date(run_time)
    damaged = materialize(find_damaged_matches(workspace, archive))
    replacements = materialize_table(find_replacements(damaged, responses, raw_matches))
    # Use a separate folder to avoid a path collision with a malformed file from the same date.
    folder = when(col("last_folder") >= str(run_date), "repairs").otherwise("matches")
    file_metadata = {
        "file_path": concat(
            lit(f"raw/{run_date}/"), folder, lit("/"), "match_id", lit(".json")
        ),
        "run_folder": lit(str(run_date)),
        "landed_at": lit(clock.to_utc(run_time)),
    }
    workspace.raw_store.add_files(
        replacements.withColumns(file_metadata), run_date, unrecorded=True
    )
    ingest.record(workspace)
    workspace.lost_matches.write(
        damaged.join(replacements, "match_id", "left_anti").select("match_id", "issue")
    )
    sources = replacements.select("match_id", "source", "source_time", "source_sha256")
    repaired = sources.join(
        _count_valid_rows(workspace.raw_store.as_files(run_date), sources, settings),
        "match_id",
    )
    return (
        damaged.select("match_id", "issue")
        .join(repaired, "match_id", "left")
        .fillna("lost", "source")
    )


def find_damaged_matches(
    workspace: Workspace, archive: DataFrame | None = None
) -> DataFrame:
    """Return (match_id, issue, last_folder) for matches with no well-formed dated file.

    Matches already moved to `workspace.archive` don't need one and are excluded.
    """
    files = workspace.stored_documents(archive).filter(match_files.is_dated())
    issues = find_ledger_issues(
        documents.parse_documents(files), workspace.ledger.read()
    )
    archived_ids = (
        workspace.archive.read()
        .filter("slot = 0")
        .select(match_files.match_id_from_path().alias("match_id"))
    )
    damaged = issues.filter("issue IN ('only_malformed', 'no_file')").join(
        archived_ids, "match_id", "left_anti"
    )
    return damaged.select("match_id", "issue", "last_folder")


def find_replacements(
    damaged: DataFrame, responses: DataFrame, raw_matches: DataFrame
) -> DataFrame:
    """Return the recoverable `damaged` matches with `payload`, `source`, `source_time` and `source_sha256`.

    A replacement must be well-formed and contain the expected match id. Service responses take precedence over
    warehouse rows; ties are broken by latest timestamp, then lexicographically greatest text. Only the damaged
    matches' payloads are parsed or shuffled. `damaged` should already be materialized.
    """
    damaged_count = damaged.count()
    service_candidates = prefilter_by_keys(
        responses, damaged, "match_id", damaged_count
    ).selectExpr(
        "match_id AS wanted_id",
        "true AS is_original",
        "fetched_at AS time",
        "string(NULL) AS info",
        "payload",
    )
    warehouse_candidates = prefilter_by_keys(
        raw_matches, damaged, "match_id", damaged_count
    ).selectExpr(
        "match_id",
        "false",
        "loaded_at",
        "info",
        f"if({json_values.is_object('info')}, {_REBUILT_PAYLOAD_SQL}, NULL)",
    )
    candidates = documents.parse_documents(
        service_candidates.union(warehouse_candidates)
    )
    valid = candidates.filter("reason IS NULL AND match_id = wanted_id")
    best = valid.groupBy("match_id").agg(
        F.max(struct("is_original", "time", "info", "payload")).alias("best")
    )
    return best.join(broadcast_if_small(damaged, damaged_count), "match_id").selectExpr(
        *damaged.columns,
        "best.payload",
        "if(best.is_original, 'service', 'warehouse') AS source",
        "best.time AS source_time",
        "sha2(coalesce(best.info, best.payload), 256) AS source_sha256",
    )


def _count_valid_rows(
    files: DataFrame, repaired: DataFrame, settings: Settings
) -> DataFrame:
    """Count the valid participant rows in each repaired match's well-formed file."""
    repaired_files = prefilter_by_keys(
        files, repaired.select(col("match_id").alias("stored_id")), "stored_id"
    )
    count_with_role_sql = (
        "size(filter(participants, player -> player.team_position != ''))"
    )
    valid_rows_sql = f"bigint(if(game_duration >= {settings.min_duration}, {count_with_role_sql}, 0)) AS valid_rows"
    return documents.parse_well_formed_matches(repaired_files).selectExpr(
        "stored_id AS match_id", valid_rows_sql
    )
