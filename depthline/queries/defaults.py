"""Default timestamps and stores for queries.

The timestamps come from a single overnight recording, in which the tracker stopped while a purge
was overdue and restarted five seconds later.
"""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from depthline.session import make_scratch_path
from depthline.sources.landed import DataDirectory
from depthline.sources.store import Store

ROLLUP_TRAINING_END = datetime(2024, 3, 4, 22, tzinfo=UTC)
MIDNIGHT = datetime(2024, 3, 5, tzinfo=UTC)
LAST_MAINTENANCE = datetime(2024, 3, 5, 0, 30, 30, tzinfo=UTC)
TRACKER_STOP = datetime(2024, 3, 5, 0, 30, 40, tzinfo=UTC)
TRACKER_RESTART = datetime(2024, 3, 5, 0, 30, 45, tzinfo=UTC)
RECORDING_END = datetime(2024, 3, 5, 2, 10, 30, tzinfo=UTC)


def open_store(spark: SparkSession, folder: str | None) -> Store:
    """Open the store in ``folder``, defaulting to a new scratch directory."""
    return Store(spark, folder or make_scratch_path(spark, "store"))


def open_store_with_history(
    spark: SparkSession, data_dir: str, folder: str | None
) -> Store:
    """Create a store and import the historical ticks and rollups from ``data_dir``."""
    data = DataDirectory(spark, data_dir)
    return open_store(spark, folder).create().import_history(data.ticks, data.rollups)
