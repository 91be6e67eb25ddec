"""Depth curves, level changes, order flow and heatmaps from the JSON depth of stored ticks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from depthline.functions.json_text import (
    decode_side,
    parse_exact_pairs,
    parse_first_pair,
    is_pair_array,
    parse_pairs,
)
from depthline.functions.levels import (
    SIDES,
    explode_sides,
    level,
    merge_equal_prices,
    ranked_sides,
    running_sums,
)
from depthline.functions.times import minute_bucket
from depthline.plans.shaping import (
    with_columns_no_inline,
    repartition_for_reuse,
    estimate_task_count,
)
from depthline.plans.timeline import SLICE_COLUMN, TICK_ORDER, with_previous
from depthline.schemas import AMOUNT, ROLLUP_KEY, BOOK_SIDE

_AMOUNT_SQL_TYPE = AMOUNT.simpleString()


def filter_valid_depth(ticks: DataFrame) -> DataFrame:
    """Return ticks whose bids and asks are both non-empty JSON arrays of numeric pairs."""
    return ticks.filter(is_pair_array("bids") & is_pair_array("asks"))


def parse_depth(ticks: DataFrame) -> DataFrame:
    """Parse bids and asks into typed levels, dropping ticks with invalid depth."""
    return with_columns_no_inline(
        filter_valid_depth(ticks), **{side: parse_pairs(side) for side in SIDES}
    )


def decode_levels(df: DataFrame) -> DataFrame:
    """Normalize sides to typed levels from JSON strings, arrays of pairs or arrays of levels."""

    def normalize_side(side: str) -> Column:
        data_type = df.schema[side].dataType
        if isinstance(data_type, StringType):
            return decode_side(side)
        if isinstance(data_type.elementType, ArrayType):
            return F.transform(
                side, lambda pair: level(F.get(pair, 0), F.get(pair, 1))
            ).cast(BOOK_SIDE)
        return F.col(side)

    return df.withColumns({side: normalize_side(side) for side in SIDES})


def depth_profile(ticks: DataFrame) -> DataFrame:
    """Compute each tick's cumulative depth curve, one row per level, without a shuffle.

    ``level`` is the rank from the best price, and ``point`` is the rank by ascending price.
    """
    tick_cols = ("tick_id", "symbol", "ts")
    index = F.col("index")
    point = F.when(F.col("side") == "bid", F.array_size("levels") - index).otherwise(
        index + 1
    )
    return (
        parse_depth(ticks)
        .withColumns(ranked_sides(finite_only=False))
        .withColumns(
            {
                "bid_sums": running_sums("bids.size"),
                "ask_sums": running_sums("asks.size"),
            }
        )
        .select(*tick_cols, explode_sides(levels=SIDES, sums=("bid_sums", "ask_sums")))
        .select("*", F.posexplode("sums").alias("index", "cum_size"))
        .select(
            *tick_cols,
            "side",
            (index + 1).alias("level"),
            point.alias("point"),
            F.get("levels", index)["price"].alias("price"),
            F.get("levels", index)["size"].alias("size"),
            "cum_size",
        )
    )


def level_changes(ticks: DataFrame) -> DataFrame:
    """Return the price levels added, removed or resized between consecutive ticks.

    Prices that overflow the decimal type are dropped, and sizes that overflow become null.

    Parsed levels use about four times the memory of their JSON, so ticks are sorted and paired
    before parsing. The old and new versions of a side are parsed only if their strings differ.
    """

    def parse_levels(side: str) -> Column:
        priced_levels = F.filter(
            parse_exact_pairs(side, _AMOUNT_SQL_TYPE),
            lambda entry: entry["price"].isNotNull(),
        )
        return merge_equal_prices(priced_levels, _AMOUNT_SQL_TYPE)

    def index_by_price(side: str) -> Column:
        return F.map_from_arrays(f"{side}.price", side)

    def diff_level(_: Column, old: Column, new: Column) -> Column:
        kind = (
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .when(old != new, "resized")
        )
        return F.struct(
            old["size"].alias("old_size"),
            new["size"].alias("new_size"),
            kind.alias("change_kind"),
        )

    sliced_ticks = TICK_ORDER.sliced(ticks.select("symbol", *TICK_ORDER.order, *SIDES))
    books = repartition_for_reuse(
        filter_valid_depth(sliced_ticks),
        SLICE_COLUMN,
        "symbol",
        tasks=estimate_task_count(ticks),
    )
    changed_sides = (
        with_previous(books, TICK_ORDER, *SIDES)
        .select(
            "tick_id",
            "symbol",
            explode_sides(old=("previous.bids", "previous.asks"), new=SIDES),
        )
        .filter(F.col("old") != F.col("new"))
    )
    changes = F.map_zip_with(index_by_price("old"), index_by_price("new"), diff_level)
    return (
        with_columns_no_inline(
            changed_sides, old=parse_levels("old"), new=parse_levels("new")
        )
        .select(
            "tick_id", "side", "symbol", F.explode(changes).alias("price", "change")
        )
        .select("tick_id", "side", "price", "symbol", "change.*")
        .filter(F.col("change_kind").isNotNull())
    )


def order_flow_imbalance(ticks: DataFrame) -> DataFrame:
    """Compute size added minus size removed at the best bid and ask, per symbol and minute.

    Uses the measure from Cont, Kukanov and Stoikov, "The Price Impact of Order Book Events".
    """
    top_of_book = filter_valid_depth(TICK_ORDER.sliced(ticks)).select(
        SLICE_COLUMN,
        "symbol",
        *TICK_ORDER.order,
        "mid_price",
        parse_first_pair("bids", _AMOUNT_SQL_TYPE).alias("bid"),
        parse_first_pair("asks", _AMOUNT_SQL_TYPE).alias("ask"),
    )

    def sum_order_flow(side: str) -> Column:
        old, new = F.col(f"previous.{side}"), F.col(side)
        price_improved = (
            new["price"] > old["price"]
            if side == "bid"
            else new["price"] < old["price"]
        )
        return F.sum(
            F.when(new["price"] == old["price"], new["size"] - old["size"])
            .when(price_improved, new["size"])
            .otherwise(-old["size"])
        ).try_cast(AMOUNT)

    mid_change = F.col("mid_price") - F.col("previous.mid_price")
    return (
        with_previous(top_of_book, TICK_ORDER, "mid_price", "bid", "ask")
        .filter(F.col("previous").isNotNull())
        .groupBy("symbol", minute_bucket())
        .agg(
            F.count("*").alias("pair_count"),
            sum_order_flow("bid").alias("bid_flow"),
            sum_order_flow("ask").alias("ask_flow"),
            (sum_order_flow("bid") - sum_order_flow("ask"))
            .try_cast(AMOUNT)
            .alias("net_flow"),
            F.sum(mid_change).try_cast(AMOUNT).alias("mid_change"),
        )
    )


def depth_heatmap(ticks: DataFrame) -> DataFrame:
    """Aggregate the resting size at each price, per symbol, minute and side.

    Every tick has exactly one first bid. Counting those in the level aggregation gives the tick
    count per minute, so the depth is read and parsed only once.
    """
    is_first_bid = (F.col("side") == "bid") & (F.col("index") == 0)
    cells = (
        parse_depth(TICK_ORDER.timed(ticks))
        .select("symbol", minute_bucket(), explode_sides(levels=SIDES))
        .select("*", F.posexplode(merge_equal_prices("levels")).alias("index", "entry"))
        .groupBy(*ROLLUP_KEY, "side", F.col("entry.price").alias("price"))
        .agg(
            F.count("*").alias("present_count"),
            F.max("entry.size").alias("max_size"),
            F.sum("entry.size").alias("total_size"),
            F.count_if(is_first_bid).alias("first_bids"),
        )
    )
    tick_count = F.sum("first_bids").over(Window.partitionBy("minute_bucket", "symbol"))
    return cells.withColumn("mean_size", F.col("total_size") / tick_count).drop(
        "total_size", "first_bids"
    )
