"""CLI command handlers. Each resolves its inputs, runs one job and returns a summary."""

import argparse
import inspect
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from draftlens import catalog
from draftlens.plans import (
    analyses,
    catch_up,
    daily,
    erasure,
    maintenance,
    migration,
    patch_reports,
    recovery,
    refresh,
    repair,
    season,
    warehouse,
    weekly,
)
from draftlens.plans.mart_history import MartHistory
from draftlens.plans.workspace import Workspace
from draftlens.sources import match_files, state_files
from draftlens.sources.storage import Location, empty_frame
from draftlens.sources.tables import (
    SCHEMAS,
    Feeds,
    read_for_parsing,
    read_stream,
    read_table,
)
from draftlens.streaming import ingestion, statistics

# Source tables for each streaming job, in argument order.
STREAM_INPUTS = {
    "new-matches": ["match_documents"],
    "malformed-monitor": ["match_documents"],
    "fetch-backlog": ["match_history", "match_documents"],
    "recent-matches": ["match_history"],
    "player-sessions": ["match_history"],
    "champion-stats": ["match_files"],
    "leaderboard": ["match_files"],
    "sliding-picks": ["match_files"],
    "mart": ["raw_matches"],
}


class Commands:
    """One method per CLI command. Each method's docstring is its help text, and its return value is printed."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        self.run_time = options.run_time or datetime.now(UTC)
        self.settings = replace(
            options.settings, patch=options.patch or options.settings.patch
        )
        self.workspace = (
            Workspace(spark, options.workspace) if options.workspace else None
        )

    def weekly(self) -> dict:
        """Ingest the new matches and publish the three reports on them."""
        feeds = (
            None
            if self.options.dry_run
            else Feeds.read(self.spark, self.options.tables)
        )
        archive = self._table("match_files")
        return weekly.run(
            feeds,
            self.workspace,
            self.run_time,
            archive,
            self.options.dry_run,
            self.settings,
        ).counts

    def daily(self) -> dict:
        """Run one task of the daily refresh, which reports on the whole raw store."""
        if self.options.task == "ingest":
            feeds = Feeds.read(self.spark, self.options.tables)
            return daily.ingest_task(
                feeds, self.workspace, self.run_time, self.settings
            )
        if self.options.task == "transform":
            return daily.transform_task(
                self.workspace, self.run_time, self._table("match_files"), self.settings
            )
        return {
            "published": daily.output_task(self.workspace, self.run_time, self.settings)
        }

    def replay(self) -> dict:
        """Republish the reports from the latest dated folder of a collector's match files."""
        root = Location(self.spark, self.options.files)
        return refresh.replay_latest_folder(
            root, self.workspace, self.run_time, self.settings
        ).counts

    def backfill(self) -> dict:
        """Rebuild the reports of every past run."""
        published = refresh.backfill(
            self._documents(), self.workspace, self.run_time, self.settings
        )
        return {
            "reports": len(published),
            "failed_runs": dict(self.workspace.failed_runs.read().collect()),
        }

    def patches(self) -> dict:
        """Publish the three reports to one folder per patch in --only (default: all numeric patches)."""
        documents = self._documents()
        selected_patches = self.options.only
        return patch_reports.run(
            documents, selected_patches, self.workspace, self.run_time, self.settings
        ).counts

    def catch_up(self) -> dict:
        """Backfill missed daily ingestion runs from --first through --last, each as of its scheduled time."""
        options = self.options
        feeds = Feeds.read(self.spark, self.options.tables)
        results = catch_up.run(
            feeds,
            self.workspace,
            options.first,
            options.last,
            options.at,
            self.settings,
        )
        return _count_by(results, "status")

    def repair(self) -> dict:
        """Restore matches whose files are all malformed or missing, using fetched documents or the raw table."""
        responses = self._table("match_documents")
        archive = self._table("match_files")
        loads = self._table("raw_matches").unionByName(self.workspace.raw_table.read())
        return _count_by(
            repair.run(
                responses, loads, self.workspace, self.run_time, archive, self.settings
            ),
            "source",
        )

    def replay_quarantine(self) -> dict:
        """Repair documents quarantined after an upstream field rename, and republish the affected runs' reports."""
        renames = dict(self.options.renamed)
        archive = self._table("match_files")
        replayed = recovery.replay_quarantine(
            renames, self.workspace, self.run_time, archive, self.settings
        )
        return {
            "runs": [
                run.asDict() for run in replayed.runs.orderBy("run_folder").collect()
            ]
        }

    def maintain(self) -> dict:
        """Archive runs before --cutoff, compact all appends, and list the folders eligible for expiry."""
        return maintenance.run(
            self.workspace, self.options.cutoff and str(self.options.cutoff)
        )

    def migrate(self) -> dict:
        """Migrate the raw store, ledger and cache to the current layout."""
        return {"merged_appends": maintenance.compact_appends(self.workspace)}

    def erase(self) -> dict:
        """Erase the players listed in the --puuids text file from the stored documents and the identity cache."""
        puuids = self.spark.read.text(self.options.puuids).toDF("puuid")
        return erasure.run(puuids, self.workspace, self.settings).counts

    def season(self) -> dict:
        """Merge runs dated on or after --since into the season totals."""
        totals = season.SeasonTotals(self.workspace, self.settings)
        documents = self._documents()
        totals.merge(documents.filter(documents["run_folder"] >= self.options.since))
        return {"groups": totals.read().count()}

    def warehouse(self) -> dict:
        """Build the staging view and the mart from --source (default: a raw table loaded from all documents)."""
        source = self.options.source
        if source is None:
            warehouse.bootstrap_raw_table(self._table("raw_matches"), self.workspace)
            warehouse.load_raw_table(self._documents(), self.workspace, self.run_time)
            self.workspace.raw_table.read().createOrReplaceTempView(
                source := warehouse.RAW_TABLE
            )
        mart = warehouse.build_models(
            self.workspace, source, self.settings, self.options.database
        )
        return {"mart_rows": mart.count()}

    def history(self) -> dict:
        """Merge the raw table's new load dates into the mart history."""
        history = MartHistory(self.workspace, self.settings)
        history.merge(read_for_parsing(self.spark, self.options.tables, "raw_matches"))
        return (
            history.read()
            .selectExpr("count(*) AS versions", "count(valid_to) AS closed")
            .first()
            .asDict()
        )

    def facts(self) -> dict:
        """Rebuild the participant fact table."""
        return {
            "fact_rows": warehouse.build_facts(
                self._documents(), self.workspace, self.settings
            ).count()
        }

    def analyze(self) -> dict:
        """Run analyses and models over the fact table, and store each result as Parquet."""
        return analyses.run(
            self.workspace,
            self.options.only or analyses.get_available_analyses(),
            self.settings,
        )

    def import_tables(self) -> dict:
        """Merge existing cache, ledger and state file tables into the workspace's state."""
        migration.seed_state(
            self.workspace,
            self._table("identity_cache"),
            self._table("processed_ledger"),
        )
        return self._import(self._table("state_files"))

    def import_files(self) -> dict:
        """Merge a collector's JSON cache and ledger files into the workspace's state."""
        return self._import(
            state_files.read_folder(Location(self.spark, self.options.files))
        )

    def compact(self) -> dict:
        """Compact a collector's small match files by copying them into the match_files table."""
        root = Location(self.spark, self.options.files)
        table = Location(self.spark, self.options.tables) / "match_files.parquet"
        return {
            "documents": migration.compact_files(root, table, self.options.runs).count()
        }

    def export(self) -> dict:
        """Write the workspace's match files, cache and ledger in the collectors' formats to a new folder."""
        root = Location(self.spark, self.options.files)
        if root.exists():
            raise FileExistsError(f"{root} exists already")
        state_files.export_cache(self.workspace.identity_cache.read(), root)
        state_files.export_ledger(self.workspace.ledger.read(), root)
        match_files.write_files(self.workspace.raw_store.as_files(), root)
        return {"exported": root}

    def stream(self) -> dict:
        """Run a streaming job over table folders until all available data is processed, or indefinitely with --every."""
        options, settings = self.options, self.settings
        build_job = {
            "new-matches": partial(
                ingestion.new_matches,
                workspace=self.workspace,
                now=lambda: options.run_time or datetime.now(UTC),
            ),
            "malformed-monitor": partial(
                ingestion.malformed_monitor, settings=settings
            ),
            "fetch-backlog": partial(
                ingestion.fetch_backlog, run_time=self.run_time, settings=settings
            ),
            "recent-matches": partial(ingestion.recent_matches, settings=settings),
            "player-sessions": ingestion.player_sessions,
            "champion-stats": partial(statistics.champion_stats, settings=settings),
            "leaderboard": partial(statistics.leaderboard, settings=settings),
            "sliding-picks": partial(statistics.sliding_picks, settings=settings),
            "mart": partial(statistics.mart, settings=settings),
        }[options.job]
        streams = (
            read_stream(
                self.spark,
                f"{options.tables}/{name}.parquet",
                name,
                options.max_batch_bytes,
            )
            for name in STREAM_INPUTS[options.job]
        )
        job = build_job(*streams, self.workspace.root / f"streams/{options.job}")
        trigger = (
            {"processingTime": options.every}
            if options.every
            else {"availableNow": True}
        )
        job.start(**trigger).awaitTermination()
        return {"rows": job.result().count()}

    def query(self) -> dict:
        """Run a named query and write the result to a new Parquet folder (--output), or show the first 20 rows."""
        query = catalog.discover_queries()[self.options.name]
        pass_run_time = (
            self.options.run_time and "run_time" in inspect.signature(query).parameters
        )
        df = query(
            self.spark,
            self.options.tables,
            **({"run_time": self.run_time} if pass_run_time else {}),
        )
        if self.options.output is None:
            return {"first_rows": [row.asDict() for row in df.take(20)]}
        df.write.parquet(self.options.output)
        return {"written": self.options.output}

    def _import(self, files: DataFrame) -> dict:
        cache = migration.import_caches(files, self.workspace)
        ledger = migration.import_ledgers(files, self.workspace)
        return {"cached_ids": cache.count(), "processed_ids": ledger.count()}

    def _table(self, name: str) -> DataFrame:
        """Read a landed table, or return an empty DataFrame with its schema if it does not exist."""
        if (Location(self.spark, self.options.tables) / f"{name}.parquet").exists():
            return read_table(self.spark, self.options.tables, name)
        return empty_frame(self.spark, SCHEMAS[name])

    def _documents(self) -> DataFrame:
        return self.workspace.all_documents(self._table("match_files"))


def _count_by(df: DataFrame, column: str) -> dict[str, int]:
    return dict(sorted(df.groupBy(column).count().collect()))
