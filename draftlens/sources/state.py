"""Ingestion state persisted between runs. Adding rows is idempotent.

Each store compacts its smallest appends on write, so the number of files per read doesn't grow with the number of runs.
"""

from collections.abc import Collection
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from draftlens.functions import clock
from draftlens.operators import history
from draftlens.sources import bucketed, match_files
from draftlens.sources.appends import (
    MAX_APPENDS,
    Append,
    AppendTable,
    Manifest,
    select_appends_to_compact,
)
from draftlens.sources.storage import Location, materialize
from draftlens.sources.tables import spread

# Target number of ids per ledger bucket, and the average bucket size above which the ledger is rebucketed.
BUCKET_IDS = 4_000_000
MAX_BUCKET_BYTES = 256 << 20

# Even a small ledger gets one bucket per core, up to this limit, because the bucket count sets the join parallelism.
_INITIAL_BUCKETS = 64


class IdentityCache:
    """Cache mapping summoner ids to permanent player ids (puuids). Entries never expire, and each id is stored once.

    Imported entries with a blank puuid have their own partition, so superseding one rewrites only that partition.
    """

    SCHEMA = "summoner_id string, puuid string, added_at timestamp"

    def __init__(self, location: Location):
        self.table = AppendTable(location, self.SCHEMA, "kind")

    def read(self) -> DataFrame:
        """Return one row per summoner id. `added_at` is the time of the run that looked it up, or null if imported."""
        entries = self.table.read()
        if not self._unsorted():
            return entries
        preferred = F.max(struct("puuid", "added_at"))
        return (
            entries.groupBy("summoner_id")
            .agg(preferred.alias("pair"))
            .select("summoner_id", "pair.*")
        )

    def resolved(self) -> DataFrame:
        """Return the entries with a non-empty puuid."""
        return self.table.read().filter("puuid != ''")

    def add_imported(self, entries: DataFrame) -> None:
        """Insert entries from another cache, one per summoner id, skipping ids that already exist."""
        self.compact(MAX_APPENDS - 1)
        self._add(self._fresh(entries, self.read(), None))

    def add_looked_up(self, entries: DataFrame, run_time: datetime) -> None:
        """Upsert a run's lookup results, one per summoner id. Only blank puuids are overwritten."""
        self.compact(MAX_APPENDS - 1)
        blank_appends = self.table.manifest().of(["blank"])
        still_blank = self.table.scan(blank_appends).join(
            entries, "summoner_id", "left_anti"
        )
        self._add(
            self._fresh(entries, self.resolved(), clock.to_utc(run_time)).union(
                still_blank
            ),
            blank_appends,
        )

    def compact(self, max_appends: int = MAX_APPENDS) -> int:
        """Merge appends until at most `max_appends` of each kind are left, and return how many were merged."""
        if legacy_appends := self._unsorted():
            self._add(self.read(), self.table.manifest().appends)
            return len(legacy_appends)
        if to_compact := select_appends_to_compact(
            self.table.manifest().appends, max_appends
        ):
            self._add(self.table.scan(to_compact).hint("rebalance"), to_compact)
        return len(to_compact)

    def _unsorted(self) -> list[Append]:
        """Return legacy appends that predate the manifest. They may hold both a blank and a resolved puuid per id."""
        return self.table.manifest().of([""])

    def _add(self, entries: DataFrame, to_replace: Collection[Append] = ()) -> None:
        self.table.add(
            entries.withColumn("kind", expr("if(puuid != '', 'resolved', 'blank')")),
            to_replace,
        )

    @staticmethod
    def _fresh(
        entries: DataFrame, existing: DataFrame, added_at: datetime | None
    ) -> DataFrame:
        new_entries = entries.select("summoner_id", "puuid").join(
            existing, "summoner_id", "left_anti"
        )
        return new_entries.withColumn("added_at", lit(added_at).cast("timestamp"))


class Ledger:
    """The ids of the matches whose documents have been saved, bucketed by id so that joins never shuffle them."""

    SCHEMA = "match_id string"

    def __init__(self, location: Location):
        self.table = AppendTable(location, self.SCHEMA)

    def read(self) -> DataFrame:
        """Return a snapshot of the stored ids. Ids added later are not included."""
        return self._scan(self.table.manifest())

    def mark(self, matches: DataFrame) -> DataFrame:
        """Add a `processed` flag for matches in the ledger. Only `matches` is shuffled, to align with the buckets."""
        return history.mark_processed(*self._aligned(matches))

    def unprocessed(self, matches: DataFrame) -> DataFrame:
        """Return the rows of `matches` not in the ledger. Only `matches` is shuffled, to align with the buckets."""
        matches, ledger_ids = self._aligned(matches)
        return matches.join(ledger_ids, "match_id", "left_anti")

    def lacking(self, matches: DataFrame) -> DataFrame:
        """Return a batch's distinct ids that are not in the ledger, as a materialized DataFrame.

        Only Parquet pages that may contain those ids are read, so the cost scales with the batch, not the ledger.
        """
        ids = materialize(matches.select("match_id").distinct())
        batch_ids, ledger_ids = self._aligned(ids)
        return materialize(
            batch_ids.join(
                ledger_ids.filter(bucketed.near(ids, "match_id")),
                "match_id",
                "left_anti",
            )
        )

    def add(self, matches: DataFrame) -> None:
        """Add the ids of `matches` that are not stored yet."""
        self.add_new(self.unprocessed(matches.select("match_id")))

    def add_new(self, matches: DataFrame) -> None:
        """Append ids that are known to be new, without checking the ledger for them."""
        self.compact(MAX_APPENDS - 1)
        ids = matches.select("match_id")
        self._add(ids, self.table.manifest().buckets or self._buckets_for(ids))

    def compact(self, max_appends: int = MAX_APPENDS) -> int:
        """Merge appends until at most `max_appends` are left, and return how many were merged.

        A ledger that is unbucketed, or has too few buckets for its size, is fully rewritten into new buckets.
        """
        manifest = self.table.manifest()
        if (
            sum(append.size for append in manifest.appends)
            > (manifest.buckets or 0) * MAX_BUCKET_BYTES
        ):
            ids = self.table.read()
            self._add(
                ids,
                max(self._buckets_for(ids), 2 * (manifest.buckets or 0)),
                manifest.appends,
            )
            return len(manifest.appends)
        if to_compact := select_appends_to_compact(manifest.appends, max_appends):
            self._add(
                self._scan(Manifest(tuple(to_compact), manifest.buckets)),
                manifest.buckets,
                to_compact,
            )
        return len(to_compact)

    def _scan(self, manifest: Manifest) -> DataFrame:
        if manifest.buckets is None:
            return self.table.scan(manifest.appends)
        folders = [append.path for append in manifest.appends]
        return bucketed.scan(
            self.table.location, folders, self.SCHEMA, "match_id", manifest.buckets
        )

    def _aligned(self, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Co-partition both sides of a bucketed join. Otherwise Spark would shuffle the side with fewer partitions."""
        manifest = self.table.manifest()
        if manifest.buckets is None:
            return matches, self._scan(manifest)
        return matches.repartition(manifest.buckets, "match_id"), self._scan(
            manifest
        ).hint("merge")

    def _add(
        self, ids: DataFrame, buckets: int, to_replace: Collection[Append] = ()
    ) -> None:
        deduped = ids.repartition(buckets, "match_id").distinct()
        folder = self.table.location
        self.table.commit(
            lambda: [bucketed.append(deduped, folder, "match_id", buckets)],
            to_replace,
            buckets=buckets,
        )

    @staticmethod
    def _buckets_for(ids: DataFrame) -> int:
        num_cores = ids.sparkSession.sparkContext.defaultParallelism
        return max(min(num_cores, _INITIAL_BUCKETS), ids.count() // BUCKET_IDS + 1)


class RawStore:
    """Raw match documents, stored exactly as fetched and partitioned by run.

    A run is named after its date or, for imported files, their folder. Landed data stays `unrecorded` until its ids
    are in the ledger, so the next job can recover a run that was interrupted between the two writes.
    """

    SCHEMA = "match_id string, payload string, landed_at timestamp, file_path string, run_date string"

    def __init__(self, location: Location):
        self.table = AppendTable(location, self.SCHEMA, "run_date")

    def run_folders(self) -> list[str]:
        """Return the names of all non-empty runs, in ascending order."""
        return self.table.partitions()

    def run_dates(self) -> list[date]:
        """Return the dates on which data was landed, oldest first."""
        dates = []
        for name in filter(match_files.is_dated_name, self.run_folders()):
            with suppress(ValueError):
                dates.append(date.fromisoformat(name))
        return dates

    def read(self, *runs: date | str) -> DataFrame:
        """Read (match_id, payload, landed_at, run_date) for `runs`, or all runs. Undated runs get a null `run_date`."""
        run_date = when(
            match_files.is_dated("run_date"), col("run_date").try_cast("date")
        )
        return self._stored(runs).select(
            "match_id", "payload", "landed_at", run_date.alias("run_date")
        )

    def as_files(self, *runs: date | str) -> DataFrame:
        """Read `runs`, or all runs, with the `match_files` schema plus `stored_id`, ready for parsing."""
        return self._as_files(spread(self._stored(runs)))

    def add(self, payloads: DataFrame, run_time: datetime) -> None:
        """Append `payloads`, one row per match, to the run date's partition, skipping matches it already contains."""
        existing = self.read(clock.run_date(run_time))
        new_payloads = payloads.select("match_id", "payload").join(
            existing, "match_id", "left_anti"
        )
        self.add_new(new_payloads.withColumn("landed_at", lit(clock.to_utc(run_time))))

    def add_new(self, payloads: DataFrame) -> None:
        """Append matches that are known to be new, partitioned by their `landed_at` date, in a single commit."""
        run_date = clock.utc_day("landed_at").cast("string").alias("run_date")
        self._add(
            payloads.select("match_id", "payload", "landed_at", run_date),
            unrecorded=True,
        )

    def add_files(
        self, files: DataFrame, *runs: date | str, unrecorded: bool = False
    ) -> None:
        """Append new `match_files` rows, keeping their paths and run folders. `runs` limits the scan for duplicates."""
        join_keys = ["run_folder", "file_path"]
        new_files = files.join(
            self._as_files(self._stored(runs)).select(join_keys), join_keys, "left_anti"
        )
        match_id = (
            col("match_id")
            if "match_id" in files.columns
            else match_files.match_id_from_path().alias("match_id")
        )
        rows = new_files.select(
            match_id,
            "payload",
            "landed_at",
            "file_path",
            col("run_folder").alias("run_date"),
        )
        self._add(rows.hint("rebalance", "run_date"), unrecorded)

    def unrecorded(self) -> list[Append]:
        """Return the pending appends, whose ids may not be in the ledger yet."""
        return [append for append in self.table.manifest().appends if append.pending]

    def mark_recorded(self, appends: Collection[Append] | None = None) -> None:
        """Mark `appends` as recorded in the ledger. Defaults to all pending appends."""
        self.table.settle(self.unrecorded() if appends is None else appends)

    def compact(self, max_appends: int = MAX_APPENDS) -> int:
        """Merge appends until no run has more than `max_appends`, and return how many were merged."""
        return self.table.compact(max_appends)

    def _add(self, rows: DataFrame, unrecorded: bool) -> None:
        self.compact(MAX_APPENDS - 1)
        self.table.add(rows, pending=unrecorded)

    def _stored(self, runs: Collection[date | str]) -> DataFrame:
        return self.table.read(set(map(str, runs)) or None)

    @staticmethod
    def _as_files(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "coalesce(file_path, concat('raw/', run_date, '/matches/', match_id, '.json')) AS file_path",
            "run_date AS run_folder",
            "landed_at",
            "payload",
            "match_id AS stored_id",
        )
