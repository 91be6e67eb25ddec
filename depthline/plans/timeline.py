"""Skew-resistant window operations over per-key time series.

One symbol can hold a third of all ticks, so no window over ticks is partitioned by symbol alone.
Each key's rows are split into one-minute slices, or shorter ones for skewed minutes, which are
sorted and processed independently. Only one or two rows per slice then enter a window over the
whole key, to propagate results between slices. Results do not depend on the slice boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depthline.functions import ColumnOrName
from depthline.functions.times import MINUTE, bucket_offset_micros
from depthline.plans.shaping import estimate_size_bytes

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE_KEY = "spark.depthline.rowsPerSlice"

# The list of skewed minutes is broadcast, so its size is capped. A minute beyond the cap is not
# split, but it then holds less than 1/100,000 of the rows.
_MAX_SKEWED_MINUTES = 100_000
# Approximate stored row size, used to decide whether an input is large enough to check for skew.
_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class Timeline:
    """The key, timestamp and tie-breaker columns that define a per-key time series."""

    key: str
    time: str
    ties: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns: the timestamp followed by the tie-breakers."""
        return (self.time, *self.ties)

    def timed(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null key or timestamp."""
        return df.filter(F.col(self.key).isNotNull() & F.col(self.time).isNotNull())

    def sliced_by_minute(self, df: DataFrame) -> DataFrame:
        """Assign :meth:`timed` rows to one-minute slices, for input with no skewed minutes."""
        minute_start = F.unix_micros(self.time) - bucket_offset_micros(
            self.time, MINUTE
        )
        return self.timed(df).withColumn(SLICE_COLUMN, minute_start)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Assign :meth:`timed` rows to slices, identified by their start in epoch microseconds.

        A minute with more than ``spark.depthline.rowsPerSlice`` rows for a key is split into
        shorter, equal-width slices. Detecting these requires a count, which is skipped if the
        input is too small to contain one. Already sliced input is returned unchanged, so the count
        can run before an expensive step.
        """
        if SLICE_COLUMN in df.columns:
            return df
        rows_per_slice = int(df.sparkSession.conf.get(ROWS_PER_SLICE_KEY, "1000000"))
        by_minute = self.sliced_by_minute(df)
        if estimate_size_bytes(df) <= rows_per_slice * _BYTES_PER_ROW:
            return by_minute
        time_us = F.unix_micros(self.time)
        row_count = F.col("_rows")
        skewed_minutes = (
            by_minute.groupBy(SLICE_COLUMN, self.key)
            .agg(
                F.count("*").alias("_rows"),
                F.min(time_us).alias("_from"),
                (F.max(time_us) - F.min(time_us) + 1).alias("_span"),
            )
            .filter(row_count > rows_per_slice)
            .orderBy(row_count.desc(), SLICE_COLUMN, self.key)
            .limit(_MAX_SKEWED_MINUTES)
            .withColumn("_width", F.ceil(rows_per_slice / row_count * F.col("_span")))
        )
        subslice_start = time_us - (time_us - F.col("_from")) % F.col("_width")
        return by_minute.join(
            F.broadcast(skewed_minutes), [SLICE_COLUMN, self.key], "left"
        ).select(
            *df.columns, F.coalesce(subslice_start, SLICE_COLUMN).alias(SLICE_COLUMN)
        )

    def within_slice(self, backwards: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by slice and key."""
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(SLICE_COLUMN, self.key).orderBy(
            *map(direction, self.order)
        )

    def across_slices(
        self, *tie_breakers: ColumnOrName, backwards: bool = False
    ) -> WindowSpec:
        """A window along a whole key, for input that has only a few rows per slice."""
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(self.key).orderBy(
            direction(SLICE_COLUMN), *tie_breakers
        )

    def first(self, *columns: ColumnOrName) -> Column:
        """Aggregate a group to a struct of its first row's sort columns and ``columns``."""
        return F.min(F.struct(*self.order, *columns))

    def last(self, *columns: ColumnOrName) -> Column:
        """Aggregate a group to a struct of its last row's sort columns and ``columns``."""
        return F.max(F.struct(*self.order, *columns))


TICK_ORDER = Timeline("symbol", "ts", ("tick_id",))


def minute_order_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by minute, oldest first.

    Even the most active symbol has at most one row per minute, so unlike a window over ticks,
    this one needs no slicing.
    """
    return Window.partitionBy("symbol").orderBy("minute_bucket")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_previous(df: DataFrame, timeline: Timeline, *columns: str) -> DataFrame:
    """Add ``previous``, a struct of the previous row's ``columns``; null for a key's first row."""
    return _with_adjacent_row(
        df, timeline, F.struct(*columns), "previous", backwards=False
    )


def with_next(df: DataFrame, timeline: Timeline, *columns: str) -> DataFrame:
    """Add ``next``, a struct of the next row's ``columns``; null for a key's last row."""
    return _with_adjacent_row(df, timeline, F.struct(*columns), "next", backwards=True)


def _with_adjacent_row(
    df: DataFrame, timeline: Timeline, value: Column, output_col: str, backwards: bool
) -> DataFrame:
    """Add ``value`` from the previous row, or from the next row if ``backwards``.

    The input is read and shuffled once: both branches of the union reuse the same exchange.
    """
    slice_window = timeline.within_slice(backwards)
    key_window = timeline.across_slices("_closes", backwards=backwards)
    flagged = timeline.sliced(df).select(
        "*",
        F.lag(value).over(slice_window).alias(output_col),
        F.lead(timeline.time).over(slice_window).isNull().alias("_closes"),
    )
    is_slice_start = F.col(output_col).isNull()
    slice_starts = (
        flagged.filter(is_slice_start | F.col("_closes"))
        .withColumn("_carried", F.lag(value).over(key_window))
        .filter(is_slice_start)
        .select(*df.columns, F.col("_carried").alias(output_col))
    )
    return (
        flagged.filter(~is_slice_start)
        .select(*df.columns, output_col)
        .unionByName(slice_starts)
    )


def with_next_change(
    df: DataFrame, timeline: Timeline, column: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the next value of ``column`` that differs from the current row's.

    The result is null if the value never changes again. ``column`` must not contain nulls.
    """

    def lag_if_changed(window: WindowSpec) -> Column:
        return F.nullif(F.lag(column).over(window), F.col(column))

    def last_non_null(window: WindowSpec) -> Column:
        return F.last(output_col, ignorenulls=True).over(cumulative_window(window))

    slice_window = timeline.within_slice(backwards=True)
    flagged = (
        timeline.sliced(df)
        .select(
            "*",
            lag_if_changed(slice_window).alias(output_col),
            F.lag(column).over(slice_window).isNull().alias("_closes"),
            F.lead(column).over(slice_window).isNull().alias("_opens"),
        )
        .withColumn(output_col, last_non_null(slice_window))
    )
    key_window = timeline.across_slices("_opens", backwards=True)
    cross_slice_changes = (
        flagged.filter(F.col("_opens") | F.col("_closes"))
        .withColumn(
            output_col,
            F.when(F.col("_closes"), lag_if_changed(key_window)).otherwise(
                F.col(output_col)
            ),
        )
        .withColumn("_beyond", last_non_null(key_window))
        .filter("_closes")
        .select(SLICE_COLUMN, timeline.key, "_beyond")
    )
    return flagged.join(cross_slice_changes, [SLICE_COLUMN, timeline.key]).select(
        *df.columns, F.coalesce(output_col, "_beyond").alias(output_col)
    )
