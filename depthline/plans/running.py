"""Running aggregates and as-of lookups over time-sliced data.

Rows are shuffled by slice once, and each slice is reduced to one row of partial aggregates. A
window over those rows aggregates the preceding slices, and a window within each slice adds the
rest. All columns are shuffled, so callers should select only what they need first. A task sorts
all its slices together, so the task count scales with the input size.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import starmap
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions import ColumnOrName, as_column
from depthline.plans.shaping import repartition_for_reuse, estimate_task_count
from depthline.plans.timeline import SLICE_COLUMN, Timeline, cumulative_window


@dataclass(frozen=True)
class Fold:
    """An aggregate of ``value`` whose partial results can be combined. Nulls are skipped."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    reach: Literal["behind", "ahead", "overall"] = "behind"

    def only(self, condition: Column) -> "Fold":
        """Return a copy that aggregates only the rows matching ``condition``."""
        return replace(self, value=F.when(condition, self.value))

    def ahead(self) -> "Fold":
        """Return a copy that aggregates following rows instead of preceding rows."""
        return replace(self, reach="ahead")

    def overall(self) -> "Fold":
        """Return a copy that aggregates all rows of the key."""
        return replace(self, reach="overall")


def total(value: ColumnOrName) -> Fold:
    """Build a sum aggregate that yields 0 when there are no values."""
    return Fold(as_column(value), F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b))


def max_fold(value: ColumnOrName) -> Fold:
    """Build a max aggregate. For structs that start with the sort columns, it picks the latest."""
    return Fold(as_column(value), F.max, F.greatest)


def min_fold(value: ColumnOrName) -> Fold:
    """Build a min aggregate."""
    return Fold(as_column(value), F.min, F.least)


def with_running_aggregates(
    df: DataFrame, timeline: Timeline, **folds: Fold
) -> DataFrame:
    """Add a per-key running aggregate for each fold, including the current row and its ties."""
    return _compute_running_aggregates(
        df, timeline, folds, wanted=F.lit(True), with_ties=True
    )


def with_position(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``position``, the 1-based row number within each key in timeline order."""
    return _compute_running_aggregates(
        df, timeline, {"position": total(F.lit(1))}, wanted=F.lit(True)
    )


def as_of(
    probes: DataFrame,
    facts: DataFrame,
    timeline: Timeline,
    inclusive: bool = True,
    **folds: Fold
) -> DataFrame:
    """Add to each probe row the aggregates of its key's facts as of the probe's timestamp.

    Both inputs must have the timeline's key and time columns. A fact with the same timestamp as a
    probe sorts before it if ``inclusive``, and after it otherwise. The inputs are unioned and
    sorted rather than joined, so the cost scales with the sum of their sizes, not the product.
    """
    fact_values = facts.select(
        timeline.key,
        timeline.time,
        F.lit(0).alias("_turn"),
        *(fold.value.alias(name) for name, fold in folds.items()),
    )
    merged = probes.withColumn("_turn", F.lit(1 if inclusive else -1)).unionByName(
        fact_values, allowMissingColumns=True
    )
    merged_folds = {
        name: replace(fold, value=F.col(name)) for name, fold in folds.items()
    }
    merged_order = replace(timeline, ties=("_turn",))
    return _compute_running_aggregates(
        merged, merged_order, merged_folds, wanted=F.col("_turn") != 0
    ).drop("_turn")


def _compute_running_aggregates(
    df: DataFrame,
    timeline: Timeline,
    folds: dict[str, Fold],
    wanted: Column,
    with_ties: bool = False,
) -> DataFrame:
    """Return the rows matching ``wanted`` with their running aggregates.

    Slices with no matching rows are aggregated but not sorted.
    """
    # The slice is never null. Unless it is marked non-nullable, the join adds a null filter to one
    # branch, which prevents exchange reuse.
    sliced = timeline.sliced(df).withColumn(SLICE_COLUMN, F.zeroifnull(SLICE_COLUMN))
    sliced = repartition_for_reuse(
        sliced, SLICE_COLUMN, timeline.key, tasks=estimate_task_count(df)
    )
    partial_aggs = sliced.groupBy(SLICE_COLUMN, timeline.key).agg(
        F.bool_or(wanted).alias("_wanted"),
        *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items()),
    )

    def aggregate_across_slices(name: str, fold: Fold) -> Column:
        frame_end = Window.unboundedFollowing if fold.reach == "overall" else -1
        window = timeline.across_slices(backwards=fold.reach == "ahead")
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        aggregated = fold.aggregate(F.col(name)).over(frame)
        # Summing decimal sums widens the precision so much that a later addition would lose scale.
        return aggregated.cast(partial_aggs.schema[name].dataType).alias(name)

    def finalize_aggregate(name: str, fold: Fold) -> Column:
        if fold.reach == "overall":
            return F.col("_outside")[name]
        window = timeline.within_slice(backwards=fold.reach == "ahead")
        frame = (
            window.rangeBetween(Window.unboundedPreceding, 0)
            if with_ties
            else cumulative_window(window)
        )
        return fold.combine(
            F.col("_outside")[name], fold.aggregate(fold.value).over(frame)
        )

    cross_slice_aggs = (
        partial_aggs.withColumn(
            "_outside", F.struct(*starmap(aggregate_across_slices, folds.items()))
        )
        .filter("_wanted")
        .select(SLICE_COLUMN, timeline.key, "_outside")
    )
    return (
        sliced.join(cross_slice_aggs, [SLICE_COLUMN, timeline.key])
        .withColumns(
            {name: finalize_aggregate(name, fold) for name, fold in folds.items()}
        )
        .filter(wanted)
        .drop(SLICE_COLUMN, "_outside")
    )
