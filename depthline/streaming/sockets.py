"""Streaming queries over the socket reports sent by browsers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthline.functions.times import minute_bucket
from depthline.operators.sockets import REPORT_ORDER, is_error, with_latency
from depthline.plans.timeline import TICK_ORDER
from depthline.schemas import (
    DOUBLE,
    LONG,
    PRICE,
    RATIO,
    ROLLUP_KEY,
    STRING,
    TIMESTAMP,
    select_fields,
    build_schema,
)
from depthline.session import concurrently
from depthline.sources.table import Layout, LoadId, Table
from depthline.streaming.runner import start_stream

LATENCY_MINUTES = Layout(
    build_schema(
        symbol=STRING,
        minute_bucket=TIMESTAMP,
        report_count=LONG,
        error_count=LONG,
        mean_latency_ms=DOUBLE,
        max_latency_ms=LONG,
        latency_count=LONG,
        latency_sum=DOUBLE,
    ),
    time="minute_bucket",
    key=ROLLUP_KEY,
)

_TIMED_REPORTS = Layout(
    build_schema(
        report_id=LONG,
        symbol=STRING,
        observed_at=TIMESTAMP,
        latency_ms=LONG,
        status=STRING,
    ),
    time="observed_at",
    key=("report_id",),
).by_minute()

MATCHES = Layout(
    build_schema(
        report_id=LONG,
        tick_id=LONG,
        subscriber_id=LONG,
        symbol=STRING,
        observed_at=TIMESTAMP,
        ts=TIMESTAMP,
        micro_price=PRICE,
        imbalance=RATIO,
    ),
    time="ts",
)

_RECEIPTS = Layout(
    build_schema(
        *select_fields(
            MATCHES.schema, "report_id", "subscriber_id", "symbol", "observed_at", "ts"
        )
    ),
    time="ts",
    key=("report_id",),
).by_minute()

_PRICES = Layout(
    build_schema(
        *select_fields(
            MATCHES.schema, "tick_id", "symbol", "ts", "micro_price", "imbalance"
        )
    ),
    time="ts",
).by_minute()


def stream_latency_monitor(
    reports: DataFrame,
    latency_table: Table,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain latency metrics and error counts per symbol and minute in a ``LATENCY_MINUTES`` table.

    Processed reports are stored under the checkpoint directory for deduplication.
    """
    seen_reports = Table(latency_table.spark, f"{checkpoint}/reports", _TIMED_REPORTS)

    def aggregate_metrics(partials: DataFrame) -> DataFrame:
        sum_columns = ("report_count", "error_count", "latency_count", "latency_sum")
        return partials.groupBy(*ROLLUP_KEY).agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("max_latency_ms").alias("max_latency_ms"),
            F.try_divide(F.sum("latency_sum"), F.sum("latency_count")).alias(
                "mean_latency_ms"
            ),
        )

    def upsert_batch(batch: DataFrame, load: LoadId) -> None:
        latency = F.col("latency_ms")
        partials = seen_reports.append_new(batch, load).rows.select(
            "symbol",
            minute_bucket("observed_at"),
            F.lit(1).alias("report_count"),
            is_error().cast("int").alias("error_count"),
            latency.isNotNull().cast("int").alias("latency_count"),
            latency.cast("double").alias("latency_sum"),
            latency.alias("max_latency_ms"),
        )
        latency_table.upsert(
            aggregate_metrics(partials),
            load,
            merge=lambda existing, updates: aggregate_metrics(
                existing.unionByName(updates)
            ),
        )

    latency_table.create()
    return start_stream(
        with_latency(REPORT_ORDER.timed(reports)), upsert_batch, checkpoint, every
    )


def stream_receipt_matches(
    reports: DataFrame,
    ticks: DataFrame,
    matches: Table,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Join message receipts to ticks on symbol and timestamp, appending to a ``MATCHES`` table.

    Either side may arrive arbitrarily late. Both are stored under the checkpoint directory,
    partitioned by the minute of the join timestamp. Each micro-batch joins new receipts to all
    ticks and earlier receipts to new ticks, so every pair is emitted exactly once.
    """
    receipts = Table(matches.spark, f"{checkpoint}/receipts", _RECEIPTS)
    prices = Table(matches.spark, f"{checkpoint}/prices", _PRICES)
    join_keys = ["symbol", "ts"]

    def join_batch(batch: DataFrame, load: LoadId) -> None:
        is_receipt = F.col("report_id").isNotNull()
        new_receipts, new_prices = concurrently(
            matches.spark,
            lambda: receipts.append_new(batch.filter(is_receipt), load),
            lambda: prices.append(batch.filter(~is_receipt), load),
        )
        earlier_receipts = receipts.read(periods=new_prices.periods).join(
            new_receipts.rows.select("report_id"), "report_id", "left_anti"
        )
        new_receipt_matches = new_receipts.rows.join(
            prices.read(periods=new_receipts.periods), join_keys
        )
        matches.append(
            new_receipt_matches.unionByName(
                earlier_receipts.join(new_prices.rows, join_keys)
            ),
            load,
        )

    receipts_and_ticks = (
        with_latency(reports)
        .withColumnRenamed("tick_ts", "ts")
        .select(_RECEIPTS.schema.names)
        .unionByName(ticks.select(_PRICES.schema.names), allowMissingColumns=True)
    )
    matches.create()
    return start_stream(
        TICK_ORDER.timed(receipts_and_ticks), join_batch, checkpoint, every
    )
