"""Directory layout for pipeline state and published outputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from draftlens.operators.documents import FLAT_SCHEMA, MALFORMED_SCHEMA
from draftlens.operators.facts import FACTS_SCHEMA
from draftlens.operators.warehouse import MART_SCHEMA
from draftlens.quality.reports import ROLE_WARNINGS_SCHEMA
from draftlens.sources.appends import RunTable
from draftlens.sources.state import IdentityCache, Ledger, RawStore
from draftlens.sources.storage import Location, scratch_folder
from draftlens.sources.tables import SCHEMAS, spread
from draftlens.sources.versioned import SnapshotTable, UpsertTable


class Workspace:
    """Catalog of the tables stored under one root. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.raw_store = RawStore(self.root / "raw")
        self.identity_cache = IdentityCache(self.root / "state/identity_cache")
        self.ledger = Ledger(self.root / "state/processed_ledger")
        self.quarantine = SnapshotTable(
            self.root / "quarantine/documents", MALFORMED_SCHEMA
        )
        self.recovered = RunTable(
            self.root / "recovered",
            "file_path string, payload string, run_folder string",
        )
        self.archive = RunTable(
            self.root / "archive/participants", f"{FLAT_SCHEMA}, run_folder string"
        )
        self.retired_malformed = RunTable(
            self.root / "archive/malformed", MALFORMED_SCHEMA
        )
        self.lost_matches = SnapshotTable(
            self.root / "repair/lost_matches", "match_id string, issue string"
        )
        self.facts = SnapshotTable(
            self.root / "warehouse/match_player_facts", FACTS_SCHEMA
        )
        self.raw_table = UpsertTable(
            self.root / "warehouse/raw_matches", SCHEMAS["raw_matches"], ["match_id"]
        )
        self.mart = SnapshotTable(
            self.root / "warehouse/fct_champion_stats", MART_SCHEMA
        )
        self.analyses = self.root / "analyses"
        self.reports = self.root / "reports"
        self.patch_reports = self.root / "patch_reports"
        self.past_reports = self.root / "backfill/reports"
        self.failed_runs = SnapshotTable(
            self.root / "backfill/failed_runs", "run_folder string, failure string"
        )
        self.role_warnings = SnapshotTable(
            self.root / "backfill/role_warnings", ROLE_WARNINGS_SCHEMA
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "workspace").path)

    def all_documents(self, archive: DataFrame | None = None) -> DataFrame:
        """Union the raw store with `archive`, an optional `match_files` table of externally landed documents."""
        return self.stored_documents(archive).drop("stored_id")

    def stored_documents(self, archive: DataFrame | None = None) -> DataFrame:
        """Return the same rows as `all_documents`, including the raw store's `stored_id` column."""
        documents = self.raw_store.as_files()
        if archive is not None:
            documents = documents.unionByName(spread(archive), allowMissingColumns=True)
        return self.as_mended(documents)

    def as_mended(self, files: DataFrame) -> DataFrame:
        """Replace original payloads with recovered ones. Only runs with recovered payloads are joined."""
        if not (run_folders := self.recovered.partitions()):
            return files
        in_recovered_run = col("run_folder").isin(run_folders)
        recovered_payloads = self.recovered.read().withColumnRenamed(
            "payload", "mended"
        )
        joined = files.filter(in_recovered_run).join(
            recovered_payloads, ["run_folder", "file_path"], "left"
        )
        updated_files = joined.withColumn(
            "payload", coalesce("mended", "payload")
        ).drop("mended")
        return files.filter(~in_recovered_run).unionByName(updated_files)

    def dead_letters(self, run_date: date) -> SnapshotTable:
        """Return the dead-letter table of items skipped during ingestion on `run_date`."""
        return SnapshotTable(
            self.root / f"dead_letters/{run_date}",
            "kind string, item string, occurrences bigint",
        )

    def unreadable_state(self, kind: str) -> SnapshotTable:
        """Return the table of state files of the given kind that the last import quarantined."""
        return SnapshotTable(
            self.root / f"quarantine/{kind}_files", SCHEMAS["state_files"]
        )
