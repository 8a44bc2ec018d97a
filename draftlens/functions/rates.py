"""Champion rate metrics, confidence intervals and significance tests."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, sqrt, try_divide, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def win_rate(wins: Column | str, games: Column | str) -> Column:
    """Compute the fraction of games won."""
    return try_divide(wins, games)


def pick_rate(games: Column | str, matches: Column | str, teams: int = 1) -> Column:
    """Compute picks per match, or per team if `teams` is 2. The per-match rate can exceed 1 due to mirror picks."""
    return try_divide(games, _to_column(matches) * teams)


def kda(kills: Column | str, deaths: Column | str, assists: Column | str) -> Column:
    """Compute (kills + assists) / max(deaths, 1). Pass sums to get the aggregate KDA of multiple games."""
    deaths = _to_column(deaths)
    return (_to_column(kills) + _to_column(assists)) / when(deaths < 1, 1).otherwise(
        deaths
    )


def per_minute(amount: Column | str, seconds: Column | str) -> Column:
    """Convert an amount accumulated over `seconds` to a per-minute rate."""
    return try_divide(_to_column(amount) * 60.0, seconds)


def wilson_interval(
    wins: Column | str, games: Column | str, z: float = 1.96
) -> tuple[Column, Column]:
    """Return a win rate's Wilson score bounds. The lower is exactly 0 with no wins, the upper 1 with no losses."""
    wins, games = _to_column(wins), _to_column(games)
    centre = wins + z * z / 2
    margin = z * sqrt(wins * ((games - wins) / games) + z * z / 4)
    denominator = games + z * z
    return (
        when(wins == 0, 0.0).otherwise((centre - margin) / denominator),
        when(wins == games, 1.0).otherwise((centre + margin) / denominator),
    )


def two_proportion_z_score(
    wins: Column, games: Column, other_wins: Column, other_games: Column
) -> Column:
    """Compute the pooled z-score of one win rate minus another; null if the games are all wins or all losses."""
    pooled_rate = try_divide(wins + other_wins, games + other_games)
    one = lit(1)
    std_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(one, games) + try_divide(one, other_games))
    )
    return try_divide(
        win_rate(wins, games) - win_rate(other_wins, other_games), std_error
    )
