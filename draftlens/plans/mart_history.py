"""SCD Type 2 history of the warehouse mart, with validity intervals based on load days."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from draftlens.functions.clock import utc_day
from draftlens.operators import stats, warehouse
from draftlens.operators.stats import STATS_KEY, TOTAL_COLUMNS
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources.storage import materialize
from draftlens.sources.versioned import LogTable, SnapshotTable

HISTORY_VIEW = "fct_champion_stats_history"
AS_OF_FUNCTION = "fct_champion_stats_as_of"

_METRIC_COLUMNS = ("games_played", "wins", "win_rate", "pick_rate", "avg_kda")
_SCHEMA = (
    "champion_name string, team_position string, patch string, version int, valid_from date, valid_to date, "
    "games_played bigint, wins bigint, win_rate double, pick_rate double, avg_kda double"
)


class MartHistory:
    """The mart's version history. Stores daily aggregates and each patch's counted matches to avoid reparsing days."""

    def __init__(self, workspace: Workspace, settings: Settings = DEFAULTS):
        folder = workspace.root / "warehouse/history"
        self._versions = SnapshotTable(folder / "versions", _SCHEMA)
        self._daily_sums = SnapshotTable(
            folder / "daily_sums", f"load_day date, {stats.AGGREGATES_SCHEMA}"
        )
        self._counted = LogTable(
            folder / "counted_matches", "patch string, match_id string, load_day date"
        )
        self._settings = settings

    def read(self) -> DataFrame:
        """Return one row per version. `valid_to` is the next version's start date, or null for the current version."""
        return self._versions.read()

    def merge(self, raw_matches: DataFrame) -> None:
        """Merge the complete load days in `raw_matches`, closing the versions they change and inserting new ones.

        The last merged day may be reprocessed, with or without new rows. Earlier days are final and are not read. The
        versions table is written last and commits the aggregates, so an interrupted merge has no visible effect.
        """
        next_version = self._versions.next_version()
        existing_sums = self._daily_sums.read(before=next_version)
        if (last_day := existing_sums.agg(F.max("load_day")).first()[0]) is not None:
            raw_matches = raw_matches.filter(
                col("loaded_at") >= datetime.combine(last_day, time(), UTC)
            )
        if (
            start_day := raw_matches.agg(utc_day(F.min("loaded_at"))).first()[0]
        ) is None:
            return
        staged = warehouse.stage_participants(raw_matches, self._settings).filter(
            "patch IS NOT NULL"
        )
        pick_sums, matches = _aggregate_daily_loads(
            staged.withColumn("load_day", utc_day("loaded_at"))
        )
        is_finalized = col("load_day") < start_day
        counted_matches = self._counted.read(before=next_version).filter(is_finalized)
        new_matches = materialize(
            matches.join(counted_matches, ["patch", "match_id"], "left_anti")
        )
        match_counts = new_matches.groupBy("load_day", "patch").agg(
            count("*").alias("matches")
        )
        new_sums = pick_sums.unionByName(match_counts, allowMissingColumns=True)
        self._counted.write(new_matches, next_version)
        self._daily_sums.write(
            existing_sums.filter(is_finalized).unionByName(new_sums), next_version
        )
        daily_marts = warehouse.build_mart_from_aggregates(
            _compute_running_totals(self._daily_sums.read(), start_day),
            self._settings,
            ["load_day"],
        )
        self._versions.write(
            _build_scd2_versions(
                self.read().filter(col("valid_from") < start_day), daily_marts
            ),
            next_version,
        )

    def register(self) -> None:
        """Register the temporary view `HISTORY_VIEW` and the point-in-time SQL function `AS_OF_FUNCTION(DATE '...')`."""
        versions = self.read()
        versions.createOrReplaceTempView(HISTORY_VIEW)
        versions.sparkSession.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {AS_OF_FUNCTION}(as_of DATE) RETURNS TABLE ({stats.STATS_SCHEMA})
            RETURN SELECT {", ".join((*STATS_KEY, *_METRIC_COLUMNS))} FROM {HISTORY_VIEW}
            WHERE valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)
        """)


def _aggregate_daily_loads(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return daily sums per pick and patch, and the first load day of each patch's matches, in a single pass."""
    grouping_sets = [["load_day", *STATS_KEY], ["patch", "match_id"]]
    grouped = staged.withColumn("day", col("load_day")).groupingSets(
        grouping_sets, "load_day", *STATS_KEY, "match_id"
    )
    aggregates = materialize(
        grouped.agg(*stats.totals(), F.min("day").alias("first_day"))
    )
    matches = aggregates.filter("team_position IS NULL").selectExpr(
        "patch", "match_id", "first_day AS load_day"
    )
    return (
        aggregates.filter("team_position IS NOT NULL").select(
            "load_day", *STATS_KEY, *TOTAL_COLUMNS
        ),
        matches,
    )


def _compute_running_totals(daily_sums: DataFrame, start_day: date) -> DataFrame:
    """Return running totals for every key in a patch on each of the patch's load days from `start_day` onward.

    Every key gets a row on each of those days because a new match changes all pick rates in its patch.
    """
    sums = daily_sums.withColumn("load_day", greatest("load_day", lit(start_day)))
    sum_columns = (*TOTAL_COLUMNS, "matches")
    days = collect_set("load_day").over(Window.partitionBy("patch"))
    days_by_key = sums.select(*STATS_KEY, days.alias("days")).dropDuplicates(STATS_KEY)
    gap_filled = sums.unionByName(
        days_by_key.selectExpr(*STATS_KEY, "explode(days) AS load_day"),
        allowMissingColumns=True,
    )
    cumulative_window = Window.partitionBy(*STATS_KEY).orderBy("load_day")
    daily_totals = gap_filled.groupBy("load_day", *STATS_KEY).agg(
        *stats.sums(*sum_columns)
    )
    return daily_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in sum_columns}
    )


def _build_scd2_versions(
    existing_versions: DataFrame, daily_marts: DataFrame
) -> DataFrame:
    """Extend `existing_versions` with a version for each mart row whose metrics differ from its key's previous row."""
    window = Window.partitionBy(*STATS_KEY).orderBy("valid_from")
    metrics = struct(*_METRIC_COLUMNS)
    snapshots = existing_versions.drop("version", "valid_to").unionByName(
        daily_marts.withColumnRenamed("load_day", "valid_from")
    )
    changes = snapshots.withColumn(
        "same", metrics.eqNullSafe(lag(metrics).over(window))
    ).filter("NOT same")
    version = row_number().over(window)
    valid_to = lead("valid_from").over(window)
    return changes.select(
        *STATS_KEY,
        version.alias("version"),
        "valid_from",
        valid_to.alias("valid_to"),
        *_METRIC_COLUMNS,
    )
