"""Column expressions for an order book side, an array of ``(price, size)`` levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthline.functions import ColumnOrName, as_column, let

MAX_STORED_LEVELS = 10
SIDES = ("bids", "asks")

_INFINITY = float("inf")


def level(price: Column, size: Column) -> Column:
    """Build a ``(price, size)`` level struct."""
    return F.struct(price.alias("price"), size.alias("size"))


def level_count(side: ColumnOrName) -> Column:
    """Return the number of levels in a side, or 0 if the side is null."""
    return F.coalesce(F.array_size(side), F.lit(0))


def level_counts() -> list[Column]:
    """Return the book depth as ``bid_levels`` and ``ask_levels`` columns."""
    return [
        level_count("bids").alias("bid_levels"),
        level_count("asks").alias("ask_levels"),
    ]


def first_levels(side: ColumnOrName, levels: int = MAX_STORED_LEVELS) -> Column:
    """Return the first ``levels`` levels of a side, in feed order and without padding."""
    return F.slice(side, 1, levels)


def is_two_sided() -> Column:
    """Check whether both sides of the book have at least one level."""
    return (level_count("bids") > 0) & (level_count("asks") > 0)


def all_finite(side: ColumnOrName, levels: int | None = None) -> Column:
    """Check that the first ``levels`` prices and sizes (default: all) are finite. Never null."""
    arrays = [as_column(side)["price"], as_column(side)["size"]]
    if levels is not None:
        arrays = [F.slice(values, 1, levels) for values in arrays]
    # arrays_overlap returns null given a null element and no match, so this also rejects nulls.
    non_finite = F.lit([float("nan"), _INFINITY, -_INFINITY])
    return F.arrays_overlap(F.concat(*arrays), non_finite).eqNullSafe(False)


def all_tradable(side: ColumnOrName) -> Column:
    """Check that a side is non-empty and all levels are finite, with price > 0 and size >= 0."""
    side = as_column(side)
    return (
        all_finite(side)
        & (F.array_min(side["price"]) > 0)
        & (F.array_min(side["size"]) >= 0)
    )


def depth_volume(side: ColumnOrName, levels: int | None = MAX_STORED_LEVELS) -> Column:
    """Sum the sizes of the first ``levels`` levels (all if None) in feed order.

    For a fixed depth the sum is unrolled, because higher-order functions would disable
    whole-stage code generation on the ingest path.
    """
    volume = zero = F.lit(0.0)
    if levels is None:
        return F.aggregate(
            as_column(side)["size"], zero, lambda total, size: total + size
        )
    for index in range(levels):
        volume += F.coalesce(F.get(side, index)["size"], zero)
    return volume


def is_sorted_by_price(side: ColumnOrName, falling: bool) -> Column:
    """Check whether prices are sorted descending (``falling``) or ascending, allowing ties."""
    prices = as_column(side)["price"]
    return prices == F.sort_array(prices, asc=not falling)


def ranked_levels(
    side: ColumnOrName, falling: bool, finite_only: bool = True
) -> Column:
    """Sort a side's levels by price, adding each level's 1-based ``feed_position``.

    ``finite_only`` drops non-finite levels. Equal prices keep their feed order. Most sides arrive
    already sorted and skip the sort.
    """
    side = as_column(side)
    positions = F.sequence(F.lit(1), F.array_size(side))
    indexed = F.arrays_zip(side["price"], positions, side["size"]).cast(
        "array<struct<price:double,feed_position:int,size:double>>"
    )
    finite = F.filter(
        indexed,
        lambda entry: (F.abs(entry["price"]) < _INFINITY)
        & (F.abs(entry["size"]) < _INFINITY),
    )

    def compare_prices(left: Column, right: Column) -> Column:
        a, b = left["price"], right["price"]
        order = (a > b).cast("int") - (a < b).cast("int")
        return -order if falling else order

    return (
        F.when(F.array_size(side) == 0, F.array())
        .when(all_finite(side) & is_sorted_by_price(side, falling), indexed)
        .otherwise(F.array_sort(finite if finite_only else indexed, compare_prices))
    )


def ranked_sides(finite_only: bool = True) -> dict[str, Column]:
    """Apply :func:`ranked_levels` to both sides, sorting bids descending and asks ascending."""
    return {side: ranked_levels(side, side == "bids", finite_only) for side in SIDES}


def running_sums(values: ColumnOrName) -> Column:
    """Return the cumulative sums of an array of doubles."""

    def append_sum(acc: Column, x: Column) -> Column:
        return F.array_append(acc, F.coalesce(F.try_element_at(acc, F.lit(-1)) + x, x))

    return F.aggregate(values, F.array().cast("array<double>"), append_sum)


def merge_equal_prices(side: ColumnOrName, number_type: str = "double") -> Column:
    """Merge levels with the same price by summing their sizes."""
    zero = F.lit(0).cast(number_type)

    def merge_levels(levels: Column) -> Column:
        def total_size_at(price: Column) -> Column:
            return F.aggregate(
                F.filter(levels, lambda entry: entry["price"] == price),
                zero,
                lambda total, entry: (total + entry["size"]).try_cast(number_type),
            )

        prices = _distinct_prices(levels, number_type)
        merged = F.transform(prices, lambda price: level(price, total_size_at(price)))
        # Hashing decimals is slow, so skip the merge if all prices are distinct as doubles.
        double_prices = _distinct_prices(levels, "double")
        return F.when(
            F.array_size(double_prices) == F.array_size(levels), levels
        ).otherwise(merged)

    return let(side, merge_levels)


def explode_sides(**columns: tuple[ColumnOrName, ColumnOrName]) -> Column:
    """Explode into ``bid`` and ``ask`` rows. Each keyword gives a column's (bid, ask) values."""
    rows = [
        F.struct(
            F.lit(label).alias("side"),
            *(as_column(pair[index]).alias(name) for name, pair in columns.items()),
        )
        for index, label in enumerate(("bid", "ask"))
    ]
    return F.inline(F.array(*rows))


def _distinct_prices(levels: Column, number_type: str) -> Column:
    prices = levels["price"].cast(f"array<{number_type}>")
    zero = F.lit(0).cast(number_type)
    # array_distinct treats -0.0 and 0.0 as distinct, but they are the same price.
    nonzero = F.array_distinct(F.array_remove(prices, zero))
    return F.when(
        F.array_contains(prices, zero), F.array_append(nonzero, zero)
    ).otherwise(nonzero)
