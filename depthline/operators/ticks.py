"""Transform order books into ticks. All steps are shuffle-free and support batch and streaming."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline import schemas
from depthline.functions import metrics
from depthline.functions.levels import (
    MAX_STORED_LEVELS,
    SIDES,
    all_finite,
    depth_volume,
    first_levels,
    is_two_sided,
)
from depthline.plans.shaping import with_columns_no_inline
from depthline.schemas import METRICS

MAX_SYMBOL_LENGTH = 20
TOP_OF_BOOK = (
    "best_bid",
    "best_bid_size",
    "best_ask",
    "best_ask_size",
    "bid_volume",
    "ask_volume",
)


def drop_one_sided(books: DataFrame) -> DataFrame:
    """Keep only books that have both a bid and an ask."""
    return books.filter(is_two_sided())


def truncate_depth(books: DataFrame, levels: int = MAX_STORED_LEVELS) -> DataFrame:
    """Truncate both sides to their first ``levels`` price levels."""
    return books.withColumns({side: first_levels(side, levels) for side in SIDES})


def fill_missing_timestamps(
    books: DataFrame, ingest_time: datetime | None = None
) -> DataFrame:
    """Fill null exchange timestamps with the arrival time.

    Uses ``received_at``, which is stable across batch replays. If that column is absent, falls
    back to ``ingest_time`` and then to the current timestamp.
    """
    if "received_at" in books.columns:
        return books.withColumn("ts", F.coalesce("ts", "received_at"))
    return books.withColumn(
        "ts", F.coalesce("ts", F.lit(ingest_time), F.current_timestamp())
    )


def has_finite_depth(levels: int = MAX_STORED_LEVELS) -> Column:
    """Check whether every retained level on both sides has a finite price and size."""
    return all_finite("bids", levels) & all_finite("asks", levels)


def with_top_of_book(books: DataFrame, levels: int = MAX_STORED_LEVELS) -> DataFrame:
    """Add each side's first price and size, and its volume over the retained levels."""
    best_quotes = [
        F.get(side, 0)[field] for side in SIDES for field in ("price", "size")
    ]
    volumes = [depth_volume(side, levels) for side in SIDES]
    return books.withColumns(dict(zip(TOP_OF_BOOK, best_quotes + volumes)))


def filter_usable_books(books: DataFrame, levels: int = MAX_STORED_LEVELS) -> DataFrame:
    """Keep two-sided books with finite retained levels, as required to compute metrics."""
    return drop_one_sided(books).filter(has_finite_depth(levels))


def top_of_book(books: DataFrame, levels: int = MAX_STORED_LEVELS) -> DataFrame:
    """Return the best prices, best sizes and volumes of every usable book."""
    return with_top_of_book(
        fill_missing_timestamps(filter_usable_books(books, levels)), levels
    ).drop(*SIDES)


def with_metrics(books: DataFrame, levels: int = MAX_STORED_LEVELS) -> DataFrame:
    """Add the six tick metrics as unrounded doubles. Levels are used in feed order, not sorted."""
    bid, ask = F.col("best_bid"), F.col("best_ask")
    bid_size = F.col("best_bid_size")
    ask_size = F.col("best_ask_size")
    return (
        with_top_of_book(books, levels)
        .withColumns(
            {
                "spread": metrics.spread(bid, ask),
                "mid_price": metrics.mid_price(bid, ask),
                "micro_price": metrics.micro_price(bid, bid_size, ask, ask_size),
                "imbalance": metrics.imbalance(
                    F.col("bid_volume"), F.col("ask_volume")
                ),
            }
        )
        .drop("best_bid_size", "best_ask_size", "bid_volume", "ask_volume")
    )


def validate_books(books: DataFrame, levels: int = MAX_STORED_LEVELS) -> DataFrame:
    """Add the unrounded metrics and ``reason``, the first failed check (null for valid books).

    Crossed, locked and unsorted books are real market data and are not rejected.
    """
    is_malformed = F.col("malformed") if "malformed" in books.columns else F.lit(False)
    symbol = F.col("symbol")
    rejection_reason = (
        F.when(is_malformed, "malformed")
        .when(~is_two_sided(), "one_sided")
        .when(symbol.isNull() | (F.length(symbol) > MAX_SYMBOL_LENGTH), "bad_symbol")
        .when(~has_finite_depth(levels), "bad_level")
        .when(~reduce(and_, map(_fits_decimal_type, METRICS)), "out_of_range")
    )
    return with_columns_no_inline(with_metrics(books, levels), reason=rejection_reason)


def conform_ticks(
    books: DataFrame, levels: int = MAX_STORED_LEVELS
) -> tuple[DataFrame, DataFrame]:
    """Validate books and split them into ticks and rejected books.

    Ticks have a timestamp, truncated depth, and metrics rounded to the stored decimal types.
    Rejected books are returned unchanged, with their ``reason``.
    """
    return split_validated_books(validate_books(books, levels), levels)


def split_validated_books(
    validated: DataFrame, levels: int = MAX_STORED_LEVELS
) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`validate_books` as described in :func:`conform_ticks`."""
    valid_books = validated.filter(F.col("reason").isNull()).drop("reason")
    ticks = truncate_depth(fill_missing_timestamps(valid_books), levels).withColumns(
        {
            name: F.col(name).try_cast(schemas.TICKS_SCHEMA[name].dataType)
            for name in METRICS
        }
    )
    return ticks, validated.filter(F.col("reason").isNotNull()).drop(*METRICS)


def tick_metrics(books: DataFrame, levels: int = MAX_STORED_LEVELS) -> DataFrame:
    """Return the ticks for all valid books."""
    ticks, _ = conform_ticks(books, levels)
    return ticks


def summarize_ticks(ticks: DataFrame, id_name: str) -> DataFrame:
    """Return ingested ticks with a level count for each side in place of the depth JSON."""
    return ticks.select(
        F.col("source_id").alias(id_name),
        "ts",
        "symbol",
        *METRICS,
        F.json_array_length("bids").alias("bid_levels"),
        F.json_array_length("asks").alias("ask_levels"),
    )


def _fits_decimal_type(name: str) -> Column:
    """Check whether a double fits its target decimal type after rounding. False for NaN."""
    dtype = schemas.TICKS_SCHEMA[name].dataType
    return F.abs(name) < (2 * 10**dtype.precision - 1) / (2 * 10**dtype.scale)
