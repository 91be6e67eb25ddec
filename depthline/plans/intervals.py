"""Point-in-interval range joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.times import HOUR, to_micros
from depthline.plans.shaping import get_shuffle_partitions
from depthline.plans.timeline import SLICE_COLUMN, Timeline

# A key's slices are grouped into bins of this width, so non-overlapping bins can be pruned whole.
_RANGE_BIN_WIDTH = 6 * HOUR


def interval_join(
    events: DataFrame, intervals: DataFrame, timeline: Timeline, start: str, end: str
) -> DataFrame:
    """Join events to intervals with the same key where ``start <= time < end``.

    A null ``end`` means the interval is open-ended. Joining on the key alone would compare every
    event with every interval in one task. Instead, each interval is replicated to the slices whose
    events it overlaps, and the join uses key and slice. False matches occur only in an interval's
    two boundary slices, and an open-ended interval costs nothing while its key has no events.
    """
    key, time = timeline.key, timeline.time
    sliced = timeline.sliced(events)
    replicated = (
        replicate_to_slices(intervals, sliced, timeline, start, end)
        # The output is far larger than either input, so partitions must not be sized by the input.
        .repartition(
            get_shuffle_partitions(events.sparkSession), SLICE_COLUMN, key
        ).hint("merge")
    )
    return (
        replicated.join(sliced, [SLICE_COLUMN, key])
        .filter(_overlaps(start, end, time, time))
        .drop(SLICE_COLUMN)
    )


def replicate_to_slices(
    intervals: DataFrame, sliced: DataFrame, timeline: Timeline, start: str, end: str
) -> DataFrame:
    """Replicate each interval to every slice of its key whose event time range it overlaps.

    Intervals are salted across partitions before they are exploded. Each key's slice list is
    replicated to every salt bucket that contains one of its intervals.
    """
    key, time = timeline.key, timeline.time
    slice_bins = (
        sliced.groupBy(key, SLICE_COLUMN)
        .agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
        .groupBy(key, F.floor(F.col(SLICE_COLUMN) / to_micros(_RANGE_BIN_WIDTH)))
        .agg(
            F.collect_list(F.struct(SLICE_COLUMN, "_first", "_last")).alias("_slices"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
        )
    )
    num_partitions = get_shuffle_partitions(intervals.sparkSession)
    salted = intervals.withColumn(
        "_salt", F.pmod(F.xxhash64(*intervals.columns), F.lit(4 * num_partitions))
    )
    replicated_bins = salted.select(key, "_salt").distinct().join(slice_bins, key)
    overlaps = _overlaps(start, end, "_first", "_last")
    return (
        salted.repartition(num_partitions, key, "_salt")
        .join(replicated_bins.hint("merge"), [key, "_salt"])
        .filter(overlaps)
        .select(*intervals.columns, F.inline("_slices"))
        .filter(overlaps)
        .select(*intervals.columns, SLICE_COLUMN)
    )


def _overlaps(start: str, end: str, first: str, last: str) -> Column:
    return (F.col(start) <= F.col(last)) & (
        F.col(end).isNull() | (F.col(first) < F.col(end))
    )
