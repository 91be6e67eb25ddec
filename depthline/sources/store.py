"""The tracker's store: ticks, minute rollups and quarantined order books."""

import threading

from pyspark.sql import DataFrame, SparkSession

from depthline import schemas
from depthline.schemas import AMOUNT, DOUBLE, LONG, STRING, select_fields, build_schema
from depthline.session import concurrently
from depthline.sources.table import Layout, LoadId, Table

TICK_TABLE = Layout(
    build_schema(*schemas.TICKS_SCHEMA, source=STRING, source_id=LONG),
    time="ts",
    serial="tick_id",
)

# The measures are followed by partial aggregates for incremental merges, and the highest tick ID
# they include. Imported rollups have neither.
ROLLUP_TABLE = Layout(
    build_schema(
        *(
            column
            for column in schemas.ROLLUPS_SCHEMA
            if column.name != "price_volatility"
        ),
        price_volatility=DOUBLE,
        tick_count=LONG,
        price_sum=AMOUNT,
        price_squares=DOUBLE,
        imbalance_sum=AMOUNT,
        last_tick_id=LONG,
    ),
    time="minute_bucket",
    key=schemas.ROLLUP_KEY,
)

QUARANTINE_TABLE = Layout(
    build_schema(
        *select_fields(
            schemas.SNAPSHOTS_SCHEMA, "symbol", "ts", "received_at", "bids", "asks"
        ),
        source=STRING,
        source_id=LONG,
        payload=STRING,
        reason=STRING,
    ),
    time="received_at",
)


class Store:
    """The tick, rollup and quarantine tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ticks = Table(spark, f"{self.root}/ticks", TICK_TABLE)
        self.rollups = Table(spark, f"{self.root}/rollups", ROLLUP_TABLE)
        self.quarantine = Table(spark, f"{self.root}/quarantine", QUARANTINE_TABLE)
        # Tables support one writer at a time, so this lock serializes writes across threads.
        self.writing = threading.RLock()

    @property
    def tables(self) -> dict[str, Table]:
        """The tables, keyed by name."""
        return {
            "ticks": self.ticks,
            "rollups": self.rollups,
            "quarantine": self.quarantine,
        }

    def create(self) -> "Store":
        """Create any missing tables, leaving existing ones unchanged."""
        for table in self.tables.values():
            table.create()
        return self

    def import_history(self, ticks: DataFrame, rollups: DataFrame) -> "Store":
        """Import ticks and rollups from an earlier deployment. Subsequent imports are no-ops."""
        load_id = LoadId("history")
        concurrently(
            self.spark,
            lambda: self.ticks.append(ticks, load_id),
            lambda: self.rollups.upsert(rollups, load_id),
        )
        return self


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table from the store at ``root``. An unwritten table has its schema but no rows."""
    return Store(spark, root).tables[name].read()
