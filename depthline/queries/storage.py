"""Store lifecycle queries: initialization, rollups, retention and tracker runs."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.functions.times import HOUR
from depthline.jobs import ingest, upkeep
from depthline.operators import filters, rollups
from depthline.operators.filters import ROLLUP_RETENTION, TICK_RETENTION
from depthline.queries import sql_parts as sql
from depthline.queries.defaults import (
    LAST_MAINTENANCE,
    RECORDING_END,
    TRACKER_RESTART,
    open_store,
    open_store_with_history,
)
from depthline.schemas import MEASURES, METRICS, ROLLUP_KEY
from depthline.sources import store as stored
from depthline.sources.landed import DataDirectory
from depthline.streaming.tracker import run_tracker

_NO_GRACE_PERIOD = timedelta(0)


def _build_upsert_sql(ticks: str, since: str, kept_from: str = "-infinity") -> str:
    return f"""
WITH fresh AS {sql.compute_minute_rollups(ticks, f"ts >= '{since}'")}
SELECT symbol, minute_bucket, {sql.MEASURES} FROM fresh
UNION ALL
SELECT symbol, minute_bucket, {sql.MEASURES}
FROM stored_rollups ANTI JOIN fresh USING (symbol, minute_bucket)
WHERE minute_bucket >= '{kept_from}'
"""


def init_store(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Create, load and reopen a store, summarizing the tick and rollup tables at each stage."""
    data = DataDirectory(spark, data_dir)

    def summarize_tables(stage: str, store: stored.Store) -> list[DataFrame]:
        return [
            table.read().agg(
                F.lit(stage).alias("stage"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_distinct("symbol").alias("symbol_count"),
                F.min(table.layout.time).alias("first_time"),
                F.max(table.layout.time).alias("last_time"),
            )
            for name, table in (("ticks", store.ticks), ("rollups", store.rollups))
        ]

    store = open_store(spark, folder)
    summaries = [
        *summarize_tables("created", store.create()),
        *summarize_tables("loaded", store.import_history(data.ticks, data.rollups)),
        *summarize_tables("reopened", stored.Store(spark, store.root).create()),
    ]
    return reduce(DataFrame.unionByName, summaries)


INIT_STORE_SQL = """
WITH loaded AS (
    SELECT 'ticks' AS table_name, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
        min(ts) AS first_time, max(ts) AS last_time
    FROM stored_ticks
    UNION ALL
    SELECT 'rollups', count(*), count(DISTINCT symbol), min(minute_bucket), max(minute_bucket)
    FROM stored_rollups)
SELECT unnest(['loaded', 'reopened']) AS stage, * FROM loaded
UNION ALL
SELECT 'created', table_name, 0, 0, NULL, NULL FROM loaded
"""


def read_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load a store and read its tick table by path, as an external service would."""
    root = open_store_with_history(spark, data_dir, folder).root
    return stored.read_table(spark, root, "ticks").drop("source", "source_id")


READ_TABLE_SQL = "SELECT * FROM stored_ticks"


def append_ticks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append ticks from the snapshots to a populated store and return all ticks."""
    store = open_store_with_history(spark, data_dir, folder)
    ingest.ingest_snapshots(
        store, DataDirectory(spark, data_dir).path_of("book_snapshots")
    )
    source_id = F.coalesce("source_id", "tick_id").alias("source_id")
    return store.ticks.read().select("source", source_id, "ts", "symbol", *METRICS)


APPEND_TICKS_SQL = f"""
SELECT NULL AS source, tick_id AS source_id, ts, symbol, {sql.METRICS} FROM stored_ticks
UNION ALL
SELECT 'parquet', seq, ts, symbol, {sql.METRICS} FROM {sql.SNAPSHOT_TICKS}
"""


def upsert_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rollup table after recomputing and upserting every minute that still has ticks."""
    data = DataDirectory(spark, data_dir)
    upserted = rollups.upsert_rollups(data.rollups, rollups.minute_rollups(data.ticks))
    return upserted.select(*ROLLUP_KEY, *MEASURES)


UPSERT_ROLLUPS_SQL = _build_upsert_sql("stored_ticks", "-infinity")


def refresh_rollups(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LAST_MAINTENANCE,
    folder: str | None = None,
) -> DataFrame:
    """Recompute a store's rollups for the current and previous minute and return the rollup table."""
    store = open_store_with_history(spark, data_dir, folder)
    upkeep.refresh_rollups(store, as_of)
    return _read_rollup_table(store)


REFRESH_ROLLUPS_SQL = _build_upsert_sql("stored_ticks", "2024-03-05 00:29:00+00")


def backfill_rollups(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LAST_MAINTENANCE,
    lookback: timedelta = HOUR,
    folder: str | None = None,
) -> DataFrame:
    """Rebuild a store's rollups from ticks in the lookback window and return the rollup table."""
    store = open_store_with_history(spark, data_dir, folder)
    upkeep.backfill_rollups(store, as_of, lookback)
    return _read_rollup_table(store)


BACKFILL_ROLLUPS_SQL = _build_upsert_sql("stored_ticks", "2024-03-04 23:30:00+00")


def backfill_after_purge(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LAST_MAINTENANCE,
    folder: str | None = None,
) -> DataFrame:
    """Purge a store, then backfill its rollups. The partially purged minute is not recomputed."""
    store = open_store_with_history(spark, data_dir, folder)
    upkeep.purge_store(store, as_of, grace=_NO_GRACE_PERIOD)
    upkeep.backfill_rollups(store, as_of)
    return _read_rollup_table(store)


BACKFILL_AFTER_PURGE_SQL = _build_upsert_sql(
    "stored_ticks", "2024-03-04 23:31:00+00", kept_from="2024-03-04 00:30:30+00"
)


def purge_ticks(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_MAINTENANCE
) -> DataFrame:
    """Return the ticks that a purge at ``as_of`` would retain."""
    return filters.purge_ticks(DataDirectory(spark, data_dir).ticks, as_of)


PURGE_TICKS_SQL = (
    "SELECT * FROM stored_ticks WHERE ts IS NULL OR ts >= '2024-03-04 23:30:30+00'"
)


def purge_rollups(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_MAINTENANCE
) -> DataFrame:
    """Return the rollups that a purge at ``as_of`` would retain."""
    return filters.purge_rollups(DataDirectory(spark, data_dir).rollups, as_of)


PURGE_ROLLUPS_SQL = (
    "SELECT * FROM stored_rollups WHERE minute_bucket >= '2024-03-04 00:30:30+00'"
)


def retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LAST_MAINTENANCE,
    tick_retention: timedelta = TICK_RETENTION,
    rollup_retention: timedelta = ROLLUP_RETENTION,
    folder: str | None = None,
) -> DataFrame:
    """Purge a store and return the remaining rows in its tick and rollup tables."""
    store = open_store_with_history(spark, data_dir, folder)
    upkeep.purge_store(store, as_of, tick_retention, rollup_retention, _NO_GRACE_PERIOD)
    retained_ticks = store.ticks.read().select(
        F.lit("ticks"), "tick_id", "symbol", "ts", "micro_price"
    )
    retained_rollups = store.rollups.read().select(
        F.lit("rollups"), "rollup_id", "symbol", "minute_bucket", "avg_micro_price"
    )
    return retained_ticks.union(retained_rollups).toDF(
        "table_name", "row_id", "symbol", "row_time", "price"
    )


RETENTION_CLEANUP_SQL = f"""
SELECT 'ticks' AS table_name, tick_id AS row_id, symbol, ts AS row_time, micro_price AS price
FROM ({PURGE_TICKS_SQL})
UNION ALL
SELECT 'rollups', rollup_id, symbol, minute_bucket, avg_micro_price FROM ({PURGE_ROLLUPS_SQL})
"""


def tracker_run(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = TRACKER_RESTART,
    stopped_at: datetime = RECORDING_END,
    folder: str | None = None,
) -> DataFrame:
    """Run the tracker over all snapshots against an existing store and return the rollup table."""
    store = open_store_with_history(spark, data_dir, folder)
    source_path = DataDirectory(spark, data_dir).path_of("book_snapshots")
    run_tracker(source_path, store, clock=lambda: started_at, stopped_at=stopped_at)
    return _read_rollup_table(store)


TRACKER_RUN_SQL = _build_upsert_sql(
    f"""(SELECT symbol, ts, {sql.METRICS} FROM stored_ticks
         UNION ALL SELECT symbol, ts, {sql.METRICS} FROM {sql.SNAPSHOT_TICKS})""",
    "2024-03-04 23:30:00+00",
    kept_from="2024-03-04 02:10:30+00",
)


def _read_rollup_table(store: stored.Store) -> DataFrame:
    return store.rollups.read().select(*ROLLUP_KEY, *MEASURES)
