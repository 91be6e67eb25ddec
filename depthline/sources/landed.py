"""Batch and streaming readers for landed files, always with an explicit schema."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depthline import schemas
from depthline.plans.shaping import ensure_min_parallelism
from depthline.sources.files import HadoopDirectory
from depthline.sources.store import Store

FILES_PER_BATCH_KEY = "spark.depthline.filesPerBatch"

INPUT_TABLES = {
    "book_snapshots": schemas.SNAPSHOTS_SCHEMA,
    "feed_messages": schemas.MESSAGES_SCHEMA,
    "stored_ticks": schemas.TICKS_SCHEMA,
    "stored_rollups": schemas.ROLLUPS_SCHEMA,
    "subscriptions": schemas.SUBSCRIPTIONS_SCHEMA,
    "socket_events": schemas.SOCKET_EVENTS_SCHEMA,
    "api_requests": schemas.REQUESTS_SCHEMA,
    "watchlist": schemas.WATCHLIST_SCHEMA,
}

_STORE_TABLES = {"stored_ticks": "ticks", "stored_rollups": "rollups"}


def read_landed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read a file or directory as a batch or streaming DataFrame.

    A stream reads at most ``spark.depthline.filesPerBatch`` files per micro-batch, 1,000 by
    default, so a backlog stays in the source and is processed incrementally.
    """
    if not streaming:
        return spark.read.load(path, fmt, schema, **options)
    parent, name = posixpath.split(path)
    if name and HadoopDirectory(spark, parent or ".").has_file(name):
        # The file stream source rejects a path to a single file, but accepts a glob matching it.
        path = posixpath.join(parent, f"{{{name}}}")
    files_per_batch = spark.conf.get(FILES_PER_BATCH_KEY, "1000")
    # The default maxFileAge would skip files more than a week older than the newest one.
    options |= {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.load(path, fmt, schema, **options)


@dataclass(frozen=True)
class DataDirectory:
    """A directory that holds each input table as a file or subdirectory named ``<name>.parquet``.

    If the directory is a tracker's store, batch queries read ticks and rollups from its tables.
    """

    spark: SparkSession
    root: str

    def path_of(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        store_table_name = _STORE_TABLES.get(name)
        if (
            store_table_name
            and (
                table := Store(self.spark, self.root).tables[store_table_name]
            ).exists()
        ):
            return table.read().to(INPUT_TABLES[name])
        return read_landed(self.spark, self.path_of(name), INPUT_TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return read_landed(
            self.spark, self.path_of(name), INPUT_TABLES[name], streaming=True
        )

    def follow_ticks(self) -> DataFrame:
        """Stream ticks from a store or from landed files. A store may yield duplicates."""
        table = Store(self.spark, self.root).ticks
        if not table.exists():
            return self.stream("stored_ticks")
        return read_landed(
            self.spark,
            table.data_files,
            schemas.TICKS_SCHEMA,
            streaming=True,
            ignoreMissingFiles="true",
        )

    @property
    def snapshots(self) -> DataFrame:
        """Full order book snapshots as received from the feed."""
        return self.read("book_snapshots")

    @property
    def ticks(self) -> DataFrame:
        """Stored order books with their metrics."""
        return self.read("stored_ticks")

    @property
    def ticks_to_parse(self) -> DataFrame:
        """Ticks partitioned across all cores, for jobs that parse their JSON depth."""
        return ensure_min_parallelism(self.ticks)

    @property
    def rollups(self) -> DataFrame:
        """Stored aggregates per symbol and minute."""
        return self.read("stored_rollups")

    @property
    def subscriptions(self) -> DataFrame:
        """The live-feed sockets and when they were open."""
        return self.read("subscriptions")

    @property
    def reports(self) -> DataFrame:
        """Socket events reported by browsers."""
        return self.read("socket_events")

    @property
    def requests(self) -> DataFrame:
        """The read service's request log."""
        return self.read("api_requests")

    @property
    def watchlist(self) -> DataFrame:
        """The symbols available on the dashboards."""
        return self.read("watchlist")
