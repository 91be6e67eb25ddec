"""Compute point-in-time responses for an entire request log in one batch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions.times import minute_bucket
from depthline.operators.history import extremes, compute_rolling_extremes
from depthline.operators.latest import DEFAULT_LIMIT, DEFAULT_SYMBOL, MAX_LIMIT
from depthline.plans.running import as_of, max_fold, total, with_position
from depthline.plans.timeline import TICK_ORDER, cumulative_window
from depthline.schemas import ROLLUP_KEY

OK, NOT_FOUND, INVALID = 200, 404, 422


def parse_request_limit(text: Column) -> Column:
    """Parse a request's limit, returning the default if it is missing and null if it is invalid."""
    limit = F.when(text.rlike(r"\A[0-9]+\z"), text).try_cast("int")
    return F.when(text.isNull(), DEFAULT_LIMIT).when(limit.between(1, MAX_LIMIT), limit)


def answer_latest_requests(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the status, tick count and newest and oldest tick IDs for each ``latest`` request.

    An as-of join gives the symbol's cumulative tick count at request time. The oldest tick in the
    response is then looked up by position, which avoids joining each request to all of its ticks.
    """
    ticks = ticks.select("symbol", *TICK_ORDER.order)
    parsed_requests = requests.filter(F.col("endpoint") == "latest").select(
        "request_id",
        F.coalesce("symbol", F.lit(DEFAULT_SYMBOL)).alias("symbol"),
        F.col("requested_at").alias("ts"),
        parse_request_limit(F.col("limit_text")).alias("limit"),
    )
    count = F.col("tick_count")
    responses = (
        as_of(
            parsed_requests,
            ticks,
            TICK_ORDER,
            known=total(F.lit(1)),
            newest=max_fold(F.struct(*TICK_ORDER.order)),
        )
        .withColumn("tick_count", F.least("known", F.zeroifnull("limit")).cast("int"))
        .withColumn("position", F.col("known") - count + 1)
    )
    tick_positions = with_position(ticks, TICK_ORDER).select(
        "symbol", "position", "tick_id"
    )
    status = (
        F.when(F.col("limit").isNull(), INVALID)
        .when(count > 0, OK)
        .otherwise(NOT_FOUND)
    )
    return responses.join(tick_positions, ["symbol", "position"], "left").select(
        "request_id",
        "symbol",
        status.alias("status"),
        count,
        F.when(count > 0, F.col("newest.tick_id")).alias("newest_tick_id"),
        F.when(count > 0, F.col("tick_id")).alias("oldest_tick_id"),
    )


def build_rollup_responses(requests: DataFrame, rollups: DataFrame) -> DataFrame:
    """Return the status, row count, time range and four extremes for each ``rollups`` request.

    Requests for the same symbol and minute share a response, which is computed only once.
    """
    rollup_requests = requests.filter(F.col("endpoint") == "rollups").select(
        "request_id", "symbol", minute_bucket("requested_at")
    )
    rolling_extremes = compute_rolling_extremes(rollups).select(
        *ROLLUP_KEY,
        F.struct(
            "row_count",
            "first_bucket",
            F.col("minute_bucket").alias("last_bucket"),
            *extremes(),
        ).alias("cards"),
    )
    is_request = F.col("cards").isNull()
    as_of_window = cumulative_window(
        Window.partitionBy("symbol").orderBy("minute_bucket", is_request)
    )
    responses = (
        rolling_extremes.unionByName(
            rollup_requests.select(*ROLLUP_KEY).distinct(), allowMissingColumns=True
        )
        .withColumn("answer", F.last("cards", ignorenulls=True).over(as_of_window))
        .filter(is_request)
    )
    return rollup_requests.join(responses, list(ROLLUP_KEY), "left").select(
        "request_id",
        F.when(F.col("symbol").isNull(), INVALID).otherwise(OK).alias("status"),
        F.zeroifnull("answer.row_count").alias("row_count"),
        *(f"answer.{name}" for name in ("first_bucket", "last_bucket", *extremes())),
    )
