"""Ingestion queries that convert raw order books into ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.functions.levels import level_counts
from depthline.jobs import ingest
from depthline.operators import history, ticks
from depthline.operators.rollups import minute_rollups
from depthline.queries import sql_parts as sql
from depthline.queries.defaults import open_store
from depthline.sources import feeds
from depthline.sources.landed import DataDirectory


def ingest_snapshots(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest snapshots into the store's tick table and return a summary of each tick."""
    store = open_store(spark, folder)
    ingest.ingest_snapshots(
        store, DataDirectory(spark, data_dir).path_of("book_snapshots")
    )
    return ticks.summarize_ticks(store.ticks.read(), id_name="seq")


INGEST_SNAPSHOTS_SQL = f"""
SELECT seq, ts, symbol, {sql.METRICS}, bid_levels, ask_levels FROM {sql.SNAPSHOT_TICKS}
"""


def ingest_feed_messages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest raw JSON messages into the store's tick table and return a summary of each tick."""
    store = open_store(spark, folder)
    ingest.ingest_feed_messages(
        store, DataDirectory(spark, data_dir).path_of("feed_messages")
    )
    return ticks.summarize_ticks(store.ticks.read(), id_name="message_id")


INGEST_FEED_MESSAGES_SQL = f"""
SELECT message_id, ts, symbol, {sql.METRICS}, bid_levels, ask_levels
FROM {sql.screened(sql.MESSAGE_BOOKS)} WHERE reason IS NULL
"""


def rejected_snapshots(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest snapshots and return the quarantined records with their rejection reasons."""
    store = open_store(spark, folder)
    ingest.ingest_snapshots(
        store, DataDirectory(spark, data_dir).path_of("book_snapshots")
    )
    rejected = store.quarantine.read().filter(F.col("source") == "parquet")
    return rejected.select(
        F.col("source_id").alias("seq"), "symbol", "received_at", "reason"
    )


REJECTED_SNAPSHOTS_SQL = f"""
SELECT seq, symbol, received_at, reason
FROM {sql.screened("book_snapshots")} WHERE reason IS NOT NULL
"""


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the Parquet and JSON feeds, returning each book's timestamp and level counts."""
    data = DataDirectory(spark, data_dir)
    books = feeds.merge_feeds(
        feeds.read_books(spark, data.path_of("book_snapshots")),
        feeds.read_message_books(spark, data.path_of("feed_messages")),
    )
    return ticks.fill_missing_timestamps(books).select(
        "source", "source_id", "symbol", "ts", *level_counts()
    )


MERGE_FEEDS_SQL = f"""
SELECT source, source_id, symbol, coalesce(ts, received_at) AS ts,
    coalesce(len(bids), 0)::INT AS bid_levels, coalesce(len(asks), 0)::INT AS ask_levels
FROM (SELECT 'parquet' AS source, seq AS source_id, * FROM book_snapshots
      UNION ALL BY NAME
      SELECT 'json' AS source, message_id AS source_id, * FROM {sql.MESSAGE_BOOKS})
"""


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-of-book prices and sizes and ten-level volumes for each valid snapshot."""
    best_quotes = ticks.top_of_book(DataDirectory(spark, data_dir).snapshots)
    return best_quotes.select("seq", "symbol", "ts", *ticks.TOP_OF_BOOK)


TOP_OF_BOOK_SQL = f"""
SELECT seq, symbol, coalesce(ts, received_at) AS ts,
    bids[1].price AS best_bid, bids[1].size AS best_bid_size,
    asks[1].price AS best_ask, asks[1].size AS best_ask_size,
    {sql.volume("bids[:10]")} AS bid_volume, {sql.volume("asks[:10]")} AS ask_volume
FROM book_snapshots
WHERE len(bids) > 0 AND len(asks) > 0 AND {sql.has_finite_levels("bids[:10]")} AND {sql.has_finite_levels("asks[:10]")}
"""


def snapshots_to_recent_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rollups for each symbol's last 60 active minutes directly from raw snapshots."""
    snapshots = DataDirectory(spark, data_dir).snapshots
    return history.recent_rollups(minute_rollups(ticks.tick_metrics(snapshots)))


SNAPSHOTS_TO_RECENT_ROLLUPS_SQL = f"""
SELECT symbol, minute_bucket, {sql.MEASURES}, row_number() OVER {sql.MINUTE_ORDER_WINDOW} AS position
FROM {sql.last_sixty(sql.compute_minute_rollups(sql.SNAPSHOT_TICKS))}
"""
