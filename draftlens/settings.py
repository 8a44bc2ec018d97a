"""Pipeline settings that determine which players, matches and champions are included."""

from dataclasses import dataclass
from datetime import UTC, datetime

# The game's roles in report order, and the IDs of the two teams in a match.
ROLES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")
TEAM_IDS = (100, 200)

# Default run time for the named queries. Jobs never read the system clock.
DEFAULT_RUN_TIME = datetime(2026, 3, 2, 6, 0, tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Scope and thresholds of a run.

    Attributes:
        region: Label of the tracked region, shown in the summary report.
        tiers: Ladder tiers whose players are tracked, highest first.
        roles: Roles that get a leaderboard, in report order.
        page_size: Number of entries on a full ladder page; a shorter page is the last of its tier.
        queue_id: Queue to collect matches from (420 is ranked solo).
        matches_per_player: Maximum number of latest matches to collect per tracked player.
        lookback_days: Lookback window for match collection, in days.
        max_malformed: Maximum fraction of malformed documents allowed in a batch.
        min_duration: Minimum match duration in seconds; shorter matches are excluded as remakes.
        min_games: Minimum games for a champion to appear in a report.
        mart_min_games: Minimum games for a champion to appear in the warehouse mart.
        top_n: Number of champions per role in the top champions report.
        patch: Patch to report on. Defaults to the latest.
        indent_reports: Pretty-print the reports so they are easier to diff.
    """

    region: str = "EUW"
    tiers: tuple[str, ...] = ("CHALLENGER", "GRANDMASTER")
    roles: tuple[str, ...] = ROLES
    page_size: int = 205
    queue_id: int = 420
    matches_per_player: int = 5
    lookback_days: int = 7
    max_malformed: float = 0.10
    min_duration: int = 900
    min_games: int = 10
    mart_min_games: int = 20
    top_n: int = 2
    patch: str | None = None
    indent_reports: bool = False


DEFAULTS = Settings()
