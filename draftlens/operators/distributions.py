"""Exact ranks of values within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, log1p, signum

from draftlens.sources.storage import materialize

# Values within about 0.4% of each other share a band, which limits any group to several thousand bands.
_BANDS_PER_LOG_UNIT = 256


def cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return cumulative counts, with one row per group and distinct non-null value.

    `rows` is the value's frequency, `at_or_below` its cumulative count and `total` the group's non-null count.

    Equal values are pre-aggregated before the shuffle. The running sum is then computed at two levels, within narrow
    value bands and across band totals, so that no task sorts an entire group.
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("rows"))
    )
    band = floor(
        signum(value_col)
        * log1p(F.abs(col(value_col).cast("double")))
        * _BANDS_PER_LOG_UNIT
    )
    band_window = Window.partitionBy(*group_cols, "band").orderBy(value_col)
    banded_counts = materialize(
        counts.withColumn("band", band).withColumn(
            "running", F.sum("rows").over(band_window)
        )
    )
    group_window = Window.partitionBy(*group_cols)
    band_offsets = (
        banded_counts.groupBy(*group_cols, "band")
        .agg(F.sum("rows").alias("rows"))
        .select(
            *group_cols,
            "band",
            (F.sum("rows").over(group_window.orderBy("band")) - col("rows")).alias(
                "below"
            ),
            F.sum("rows").over(group_window).alias("total"),
        )
    )
    return banded_counts.join(band_offsets, [*group_cols, "band"]).selectExpr(
        *group_cols, value_col, "rows", "below + running AS at_or_below", "total"
    )
