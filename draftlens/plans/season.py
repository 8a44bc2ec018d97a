"""Season totals per champion, role and patch, updated incrementally one run at a time."""

from pyspark.sql import DataFrame

from draftlens.operators import documents, facts, stats
from draftlens.plans.workspace import Workspace
from draftlens.settings import DEFAULTS, Settings
from draftlens.sources import match_files
from draftlens.sources.storage import materialize
from draftlens.sources.versioned import LogTable, SnapshotTable


class SeasonTotals:
    """Stored season totals and the ids of the matches already included in them."""

    def __init__(self, workspace: Workspace, settings: Settings = DEFAULTS):
        self._totals = SnapshotTable(
            workspace.root / "season/totals", stats.TOTALS_SCHEMA
        )
        self._counted = LogTable(
            workspace.root / "season/counted_matches", "match_id string"
        )
        self._settings = settings

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read()

    def merge(self, files: DataFrame) -> None:
        """Merge new matches from the dated folders of `files`, deduplicated to the earliest well-formed copy of each.

        The totals are written last, and their version determines which match ids are committed. Uncommitted ids from
        an interrupted merge are therefore ignored and superseded by the next merge.
        """
        version = self._totals.next_version()
        matches = documents.parse_well_formed_matches(
            files.filter(match_files.is_dated())
        )
        deduplicated = facts.deduplicate_by_key(
            matches, ["match_id"], "run_folder", "file_path"
        )
        unprocessed = deduplicated.join(
            self._counted.read(before=version), "match_id", "left_anti"
        )
        new_matches = materialize(
            unprocessed.select("match_id", "patch", "game_duration", "participants")
        )
        if new_matches.isEmpty():
            return
        valid_rows = documents.filter_valid_rows(
            documents.flatten(new_matches), self._settings
        )
        batch_totals = valid_rows.groupBy(*stats.STATS_KEY).agg(*stats.totals())
        merged = (
            self.read()
            .unionByName(batch_totals)
            .groupBy(*stats.STATS_KEY)
            .agg(*stats.sums(*stats.TOTAL_COLUMNS))
        )
        self._counted.write(new_matches.select("match_id"), version)
        self._totals.write(merged, version)


def diff_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the `after` totals with each row's `added_games` and change type (`action`) relative to `before`."""
    previous_games = before.selectExpr(
        *stats.STATS_KEY, "games_played AS earlier_games"
    )
    return after.join(previous_games, list(stats.STATS_KEY), "left").selectExpr(
        *after.columns,
        "games_played - coalesce(earlier_games, 0) AS added_games",
        """CASE WHEN earlier_games IS NULL THEN 'inserted'
                WHEN earlier_games = games_played THEN 'unchanged'
                ELSE 'updated' END AS action""",
    )
