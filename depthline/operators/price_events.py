"""Detect price-move events: ticks whose mid-price has moved by a threshold since the last event.

Each event depends on the previous event's price (the *anchor*), but a symbol's history does not
have to be scanned sequentially in one task. For any anchor, the first event in a segment of ticks
is one of the segment's early running highs or lows, and it determines the rest of the event chain.
The algorithm has four steps:

1. Compute each chunk's state transitions (``Routes``), which map each candidate first event to
   the end of its chain.
2. Compose chunk transitions into hourly transitions, and hourly into daily.
3. Propagate each segment's entry state from a symbol's days back down to its chunks.
4. Emit each chunk's events, starting from its entry state.

Regardless of segment length, the number of transitions is bounded by the number of distinct prices
within twice the threshold.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from functools import partial, reduce
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.metrics import BASIS_POINTS, price_units
from depthline.functions.times import DAY, HOUR, to_micros
from depthline.operators.filters import filter_priced_ticks
from depthline.plans.timeline import SLICE_COLUMN, TICK_ORDER
from depthline.session import checkpoint_to_shared_storage

TICKS_PER_CHUNK = 65_536

_CHUNK_KEY = ["symbol", SLICE_COLUMN, "chunk"]
_CHUNK_KEY_SCHEMA = f"symbol string, {SLICE_COLUMN} long, chunk long"
_TRANSITIONS_SCHEMA = "price array<long>, last_price array<long>, events array<long>"
_ENTRY_STATE_SCHEMA = "anchor long, first_number long"


class Routes(NamedTuple):
    """A segment's transitions from candidate first event price to last event price and count."""

    price: np.ndarray
    last_price: np.ndarray
    events: np.ndarray

    @classmethod
    def of(cls, prices: np.ndarray, bps: int) -> "Routes":
        """Compute the transitions for a sequence of consecutive prices."""
        entries = _find_candidate_entries(prices, bps)
        last_indexes = np.arange(len(prices))
        event_counts = np.zeros(len(prices), dtype=np.int64)
        for entry in entries:
            # Chains converge quickly, so reuse the memoized result for a shared suffix.
            unvisited = []
            for index in _iter_event_indexes(prices, entry, bps):
                if event_counts[index]:
                    break
                unvisited.append(index)
            last_indexes[unvisited], event_counts[unvisited] = last_indexes[
                index
            ], event_counts[index] + np.arange(len(unvisited), 0, -1)
        return cls(
            prices[entries], prices[last_indexes[entries]], event_counts[entries]
        )._merged()

    def follow(self, anchor: int, bps: int) -> tuple[int, int]:
        """Return the last event price and the number of new events, starting from ``anchor``."""
        index = _find_first_move(self.price, 0, anchor, bps)
        return (
            (anchor, 0)
            if index is None
            else (self.last_price[index], self.events[index])
        )

    def then(self, other: "Routes", bps: int) -> "Routes":
        """Compose this segment's transitions with those of the next segment."""
        last_prices, added_counts = np.array(
            [other.follow(anchor, bps) for anchor in self.last_price]
        ).T
        combined = np.hstack(
            [(self.price, last_prices, self.events + added_counts), other]
        )
        return Routes(*combined[:, _find_candidate_entries(combined[0], bps)])._merged()

    def _merged(self) -> "Routes":
        """Drop transitions with the same direction and outcome as the next, more extreme one."""
        outcome = np.array(
            [np.sign(self.price - self.price[0]), self.last_price, self.events]
        )
        keep_mask = np.append(np.diff(outcome).any(axis=0), True)
        return Routes(*(values[keep_mask] for values in self))


def price_move_events(
    ticks: DataFrame, bps: int = 10, chunk_ticks: int = TICKS_PER_CHUNK
) -> DataFrame:
    """Return each symbol's first tick and every tick at least ``bps`` from the previous event."""

    @F.pandas_udf(_TRANSITIONS_SCHEMA)
    def compute_transitions(chunks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([Routes.of(prices, bps) for prices in chunks])

    @F.pandas_udf("array<int>")
    def find_event_indexes(chunks: pd.Series, anchors: pd.Series) -> pd.Series:
        entries = (
            _find_first_move(prices, 0, anchor, bps)
            for prices, anchor in zip(chunks, anchors)
        )
        return pd.Series(
            [list(_iter_event_indexes(*chunk, bps)) for chunk in zip(chunks, entries)]
        )

    def build_event(tick_index: Column, event_index: Column) -> Column:
        tick = F.get("ticks", tick_index)
        event_number = F.col("first_number") + event_index
        prev_price = F.coalesce(
            F.get("ticks", F.get("chain", event_index - 1))["units"], "anchor"
        )
        direction = F.when(tick["units"] > prev_price, "up").otherwise("down")
        return F.struct(
            event_number.alias("event_number"),
            *(tick[name].alias(name) for name in ("tick_id", "ts", "mid_price")),
            F.when(event_number > 0, direction).alias("direction"),
        )

    chunks = _chunk_ticks(ticks, chunk_ticks)
    transitions = chunks.withColumn(
        "routes", compute_transitions("ticks.units")
    ).select(*_CHUNK_KEY, "routes.*")
    return (
        chunks.join(_compute_entry_states(transitions, (HOUR, DAY), bps), _CHUNK_KEY)
        .withColumn("chain", find_event_indexes("ticks.units", "anchor"))
        .select("symbol", F.inline(F.transform("chain", build_event)))
    )


def _chunk_ticks(ticks: DataFrame, chunk_size: int) -> DataFrame:
    """Group ticks into sorted arrays of at most ``chunk_size`` elements.

    Consecutive duplicate prices cannot be events, so they are dropped.
    """
    slice_window = TICK_ORDER.within_slice()
    tick = F.struct(
        *TICK_ORDER.order, "mid_price", price_units("mid_price").alias("units")
    )
    return (
        TICK_ORDER.sliced(filter_priced_ticks(ticks))
        .withColumns(
            {
                "chunk": F.floor((F.row_number().over(slice_window) - 1) / chunk_size),
                "repeats": F.col("mid_price").eqNullSafe(
                    F.lag("mid_price").over(slice_window)
                ),
            }
        )
        .where(~F.col("repeats"))
        .groupBy(_CHUNK_KEY)
        .agg(F.sort_array(F.collect_list(tick)).alias("ticks"))
    )


def _compute_entry_states(
    segments: DataFrame, spans: tuple[timedelta, ...], bps: int
) -> DataFrame:
    """Compute each segment's anchor price and the sequence number of its first event."""
    if spans:
        parent_start = F.col(SLICE_COLUMN) - F.pmod(
            SLICE_COLUMN, F.lit(to_micros(spans[0]))
        )
        children = checkpoint_to_shared_storage(
            segments.withColumn("parent", parent_start)
        )
        parents = _compute_entry_states(
            _apply_per_parent(
                children, partial(_compose_transitions, bps=bps), _TRANSITIONS_SCHEMA
            ),
            spans[1:],
            bps,
        )
        parent_states = parents.drop("chunk").withColumnRenamed(SLICE_COLUMN, "parent")
        seeded_segments = children.join(parent_states, ["symbol", "parent"])
    else:
        # Every price meets the threshold for an anchor of 0, so the first tick is always an event.
        zero = F.lit(0).cast("long")
        seeded_segments = segments.withColumns(
            {"parent": zero, "anchor": zero, "first_number": zero}
        )
    return _apply_per_parent(
        seeded_segments, partial(_propagate_entry_states, bps=bps), _ENTRY_STATE_SCHEMA
    )


def _apply_per_parent(
    segments: DataFrame, func: Callable[[Iterator], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each (symbol, parent) group of segments through ``func`` in chronological order."""

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.to_dict("records"))
        groups = groupby(rows, lambda row: (row["symbol"], row["parent"]))
        results = (result for _, group in groups for result in func(group))
        return (
            pd.DataFrame(list(result_batch)) for result_batch in batched(results, 1000)
        )

    sorted_segments = segments.repartition("parent", "symbol").sortWithinPartitions(
        _CHUNK_KEY
    )
    return sorted_segments.mapInPandas(
        process_partition, f"{_CHUNK_KEY_SCHEMA}, {schema}"
    )


def _compose_transitions(parts: Iterator[dict], bps: int) -> Iterator[tuple]:
    first = next(parts)
    transitions = reduce(
        partial(Routes.then, bps=bps),
        map(_transitions_from_row, parts),
        _transitions_from_row(first),
    )
    yield first["symbol"], first["parent"], 0, *transitions


def _propagate_entry_states(parts: Iterator[dict], bps: int) -> Iterator[tuple]:
    state = None
    for part in parts:
        anchor, event_number = state or (part["anchor"], part["first_number"])
        yield *(part[name] for name in _CHUNK_KEY), anchor, event_number
        anchor, added_count = _transitions_from_row(part).follow(anchor, bps)
        state = anchor, event_number + added_count


def _transitions_from_row(row: dict) -> Routes:
    return Routes(*(row[name] for name in Routes._fields))


def _find_candidate_entries(prices: np.ndarray, bps: int) -> np.ndarray:
    """Return the indexes of the running highs and lows that could be a segment's first event.

    Candidates end once the range is too wide for any anchor to be within ``bps`` of both extremes.
    """
    high = np.maximum.accumulate(prices)
    low = np.minimum.accumulate(prices)
    # The epsilon allows for rounding error when large prices are converted to doubles.
    threshold = bps / BASIS_POINTS + 1e-12
    within_range = np.append(
        True, (high * (1 - threshold) < low * (1 + threshold))[:-1]
    )
    return np.flatnonzero((np.diff(high - low, prepend=-1) > 0) & within_range)


def _find_first_move(
    prices: np.ndarray, start: int, anchor: int, bps: int
) -> int | None:
    """Return the first index from ``start`` priced at least ``bps`` from ``anchor``, or None."""
    threshold = (int(anchor) * bps + BASIS_POINTS - 1) // BASIS_POINTS
    scan_size = 64
    while start < len(prices):
        offsets = np.flatnonzero(
            np.abs(prices[start : start + scan_size] - anchor) >= threshold
        )
        if offsets.size:
            return start + int(offsets[0])
        start = start + scan_size
        scan_size = 2 * scan_size
    return None


def _iter_event_indexes(
    prices: np.ndarray, index: int | None, bps: int
) -> Iterator[int]:
    """Yield the indexes of a chunk's events, starting with the event at ``index``."""
    while index is not None:
        yield index
        index = _find_first_move(prices, index + 1, prices[index], bps)
