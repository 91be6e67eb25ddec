"""Runs of consecutive rows with the same state (gaps and islands) over time-sliced data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthline.plans.running import Fold
from depthline.plans.timeline import SLICE_COLUMN, Timeline, cumulative_window


def collapse_runs(
    df: DataFrame,
    timeline: Timeline,
    state_col: str,
    ends: Sequence[str] = (),
    **folds: Fold
) -> DataFrame:
    """Collapse each maximal run of consecutive rows with the same ``state_col`` into one row.

    The output has the key, ``state_col``, ``row_count``, one column per fold, ``first`` and
    ``last`` structs with the sort columns and ``ends`` columns of the run's first and last rows,
    and ``next_time``, the timestamp of the row after the run, if any.

    Runs are first detected within each slice. Only those at a slice boundary can continue into
    another slice, so only they are grouped by key and merged; the rest stay partitioned by slice.
    """
    key, time = timeline.key, timeline.time
    slice_window = timeline.within_slice()
    continues_run = F.col(state_col).eqNullSafe(F.lag(state_col).over(slice_window)) | (
        F.row_number().over(slice_window) == 1
    )
    partial_runs = (
        timeline.sliced(df)
        .select(
            "*",
            continues_run.alias("_continues"),
            F.lead(time).over(slice_window).alias("next_time"),
        )
        .withColumn(
            "_piece",
            F.count_if(~F.col("_continues")).over(cumulative_window(slice_window)),
        )
        .groupBy(SLICE_COLUMN, key, "_piece", state_col)
        .agg(
            timeline.first(*ends).alias("first"),
            timeline.last(*ends).alias("last"),
            F.count("*").alias("row_count"),
            F.when(F.count("next_time") == F.count("*"), F.max("next_time")).alias(
                "next_time"
            ),
            *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items()),
        )
    )

    is_interior = (F.col("_piece") > 0) & F.col("next_time").isNotNull()
    merge_window = Window.partitionBy("_lane", key).orderBy(SLICE_COLUMN, "_piece")
    continues_run = (F.col("_piece") == 0) & F.col(state_col).eqNullSafe(
        F.lag(state_col).over(merge_window)
    )
    next_time = F.coalesce("next_time", F.lead(F.col("first")[time]).over(merge_window))
    return (
        partial_runs.withColumn("_lane", F.when(is_interior, F.col(SLICE_COLUMN)))
        .withColumns({"_continues": continues_run, "next_time": next_time})
        .withColumn(
            "_run",
            F.count_if(~F.col("_continues")).over(cumulative_window(merge_window)),
        )
        .groupBy("_lane", key, "_run", state_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("row_count").alias("row_count"),
            F.max_by("next_time", SLICE_COLUMN).alias("next_time"),
            *(fold.aggregate(F.col(name)).alias(name) for name, fold in folds.items()),
        )
        .drop("_lane", "_run")
    )
