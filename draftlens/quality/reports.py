"""Data quality audits for published reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnull,
    last,
    lit,
    when,
    zeroifnull,
)

from draftlens.settings import DEFAULTS, Settings

ROLE_WARNINGS_SCHEMA = (
    "run_folder string, team_position string, publishes boolean, patch string, rows_removed bigint, games bigint, "
    "listed bigint, previous_listed bigint, warning string"
)


def role_warnings(
    champion_stats: DataFrame,
    validation_results: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count games and `listed` champions per run and role, and flag empty leaderboards.

    A run that publishes an empty leaderboard gets a `warning`: `emptied` if the previously published one had entries
    (e.g. at the start of a new patch), otherwise `empty`. The window processes only one row per run and role.
    """
    run_roles = validation_results.select(
        "run_folder",
        explode(lit(list(settings.roles))).alias("team_position"),
        isnull("failure").alias("publishes"),
        "patch",
        col("removed_rows").alias("rows_removed"),
    )
    role_counts = (
        run_roles.join(champion_stats, ["run_folder", "team_position", "patch"], "left")
        .groupBy(*run_roles.columns)
        .agg(
            zeroifnull(F.sum("games_played")).alias("games"),
            count_if(col("games_played") >= settings.min_games).alias("listed"),
        )
    )
    prior_runs_window = (
        Window.partitionBy("team_position")
        .orderBy("run_folder")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_listed = last(
        when(col("publishes"), col("listed")), ignorenulls=True
    ).over(prior_runs_window)
    warning_sql = "CASE WHEN publishes AND listed = 0 THEN if(previous_listed > 0, 'emptied', 'empty') END AS warning"
    return role_counts.withColumn("previous_listed", previous_listed).selectExpr(
        "*", warning_sql
    )
