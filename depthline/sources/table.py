"""A versioned Parquet table that supports appends, upserts and expiry with concurrent readers.

Overwriting partitions in place is not atomic: a job that fails midway leaves a partition empty, and
a replayed micro-batch cannot tell whether it was committed. Every write therefore goes to a new
time-partitioned directory and is committed by creating a manifest of the active directories::

    data/<write>/period=<n>/*.parquet
    versions/<number>.json

A table supports one writer at a time and any number of readers.
"""

import json
import logging
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depthline.functions.times import EPOCH, HOUR, MINUTE, bucket_number
from depthline.plans.merging import upsert_rows
from depthline.session import cached
from depthline.sources.files import ManagedDirectory

_log = logging.getLogger(__name__)

READER_GRACE_PERIOD = timedelta(minutes=10)

PartitionId = int | None


@dataclass(frozen=True)
class Layout:
    """A table's schema, time partitioning column and optional key.

    ``serial`` names a column of IDs that must never be reused. A partition is compacted once it
    holds files from more than ``max_writes`` appends.
    """

    schema: StructType
    time: str | None = None
    key: tuple[str, ...] = ()
    period: timedelta = HOUR
    serial: str | None = None
    max_writes: int = 100

    def by_minute(self) -> "Layout":
        """Return a copy partitioned by minute, for tables with lookups in every micro-batch."""
        return replace(self, period=MINUTE, max_writes=8)

    def period_of(self, timestamp: datetime) -> int:
        """Return the partition ID for a timestamp."""
        return (timestamp - EPOCH) // self.period

    def period_column(self) -> Column:
        """Return the partition ID expression, which is null for rows with a null timestamp."""
        return bucket_number(self.time, self.period) if self.time else F.lit(0)


class LoadId(NamedTuple):
    """The idempotency key for a single write, such as a streaming micro-batch."""

    writer: str
    number: int = 0


class AppendResult(NamedTuple):
    """The rows that a load appended, read back from the table, and their partition IDs."""

    rows: DataFrame
    periods: set[PartitionId]


@dataclass(frozen=True)
class _Version:
    number: int = -1
    folders: list[str] = field(default_factory=list)
    last_loads: dict[str, tuple[int, str]] = field(default_factory=dict)
    complete_since: str | None = None
    next_serial: int = 1
    # Maps each directory that still contains expired rows to its retention cutoff.
    cutoffs: dict[str, str] = field(default_factory=dict)

    @property
    def file(self) -> str:
        return f"versions/{self.number:012d}.json"

    @property
    def periods(self) -> set[PartitionId]:
        return set(map(_parse_partition_id, self.folders))

    def folders_in(self, periods: Collection[PartitionId]) -> list[str]:
        return [
            folder for folder in self.folders if _parse_partition_id(folder) in periods
        ]

    def without(self, periods: Collection[PartitionId]) -> "_Version":
        folders = self.folders_in(self.periods - set(periods))
        cutoffs = {
            folder: self.cutoffs[folder] for folder in folders if folder in self.cutoffs
        }
        return replace(self, folders=folders, cutoffs=cutoffs)

    def has(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None
            and self.last_loads.get(load_id.writer, (-1,))[0] >= load_id.number
        )


class Table:
    """A time-partitioned Parquet table at ``path``. An unwritten table reads as empty."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self._files = ManagedDirectory(spark, path)
        self._unused_since: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self._files.names_in("versions"))

    def create(self) -> "Table":
        """Create the table if it does not exist. Safe to call on every service startup."""
        if not self.exists():
            with suppress(FileExistsError):
                self._publish(_Version())
        return self

    def read(
        self,
        since: datetime | None = None,
        periods: Collection[PartitionId] | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by inclusive start time and by partition."""
        version = self._current()
        candidate_periods = self._periods_since(version, since)
        df = self._scan(
            version,
            candidate_periods if periods is None else candidate_periods & set(periods),
        )
        return df.filter(F.col(self.layout.time) >= F.lit(since)) if since else df

    def periods(self) -> set[PartitionId]:
        """Return the IDs of the non-empty partitions."""
        return self._current().periods

    @property
    def data_files(self) -> str:
        """A glob matching all data files. Rewritten rows appear in more than one file."""
        return self._files.path_of("data/*/period=*/*.parquet")

    @property
    def next_serial(self) -> int:
        """An ID greater than any ever stored in the ``serial`` column."""
        return self._current().next_serial

    def last_load(self, writer: str) -> LoadId | None:
        """Return the ID of the writer's last committed load, if any."""
        last_commit = self._current().last_loads.get(writer)
        return last_commit and LoadId(writer, last_commit[0])

    def last_added(self, writer: str) -> AppendResult:
        """Return the rows and partitions appended by the writer's last load."""
        version = self._current()
        _, write_dir = version.last_loads[writer]
        return self._added(
            version, [name for name in version.folders if name.startswith(write_dir)]
        )

    @property
    def complete_since(self) -> datetime | None:
        """The timestamp before which rows may be missing, if one has been recorded."""
        iso_timestamp = self._current().complete_since
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def append(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        next_serial: int | None = None,
    ) -> AppendResult:
        """Append rows without a shuffle. A replayed load only returns its original result.

        ``next_serial`` must be greater than every ID in ``df``. If it is omitted, a table with a
        ``serial`` column reads the new rows back to compute it.
        """
        return self._append(lambda _: df, load_id, next_serial)

    def append_new(self, df: DataFrame, load_id: LoadId | None = None) -> AppendResult:
        """Append one row per key not yet in the table. Rows that share a key must be identical.

        Duplicates have the same timestamp, so only the keys in matching partitions are read.
        """
        key = list(self.layout.key)

        def get_new_rows(version: _Version) -> DataFrame:
            if not version.folders:
                return df.dropDuplicates(key)
            existing = self._scan(version, self._periods_of(df))
            return df.dropDuplicates(key).join(existing.select(key), key, "left_anti")

        return self._append(get_new_rows, load_id)

    def upsert(
        self,
        updates: DataFrame,
        load_id: LoadId | None = None,
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        periods: Collection[PartitionId] | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``updates`` with ``merge(existing, updates)``.

        By default, rows are replaced or inserted by key. ``periods`` must include every affected
        partition. If it is omitted, the updates are cached and scanned first to find them.
        """
        merge = merge or partial(upsert_rows, key=self.layout.key)
        version = self._current()
        if version.has(load_id):
            return
        if not version.folders:
            self.rewrite((), lambda empty_df: merge(empty_df, updates), load_id)
        elif periods is None:
            with cached(updates):
                if periods := self._periods_of(updates):
                    self.rewrite(
                        periods, lambda existing: merge(existing, updates), load_id
                    )
        elif periods:
            self.rewrite(periods, lambda existing: merge(existing, updates), load_id)

    def rewrite(
        self,
        periods: Collection[PartitionId],
        transform: Callable[[DataFrame], DataFrame],
        load_id: LoadId | None = None,
        next_serial: int | None = None,
    ) -> None:
        """Atomically replace the rows in the given partitions with ``transform(rows)``.

        See :meth:`append` for ``next_serial``.
        """
        version = self._current()
        if not version.has(load_id):
            transformed = transform(self._scan(version, periods))
            self._write(
                version.without(periods),
                transformed,
                load_id,
                next_serial,
                rebalance=True,
            )

    def expire(self, cutoff: datetime) -> None:
        """Remove rows older than ``cutoff``.

        The partition containing the cutoff is rewritten only if this instance can delete its old
        files. Otherwise a rewrite would just use more disk, so expired rows are filtered on read.
        """
        self.trust_from(cutoff)
        version = self._current()
        boundary_periods = [self.layout.period_of(cutoff)]
        if expired := version.periods - self._periods_since(version, cutoff) - {None}:
            self._publish(version.without(expired))
        is_retained = F.col(self.layout.time) >= F.lit(cutoff)
        folders = version.folders_in(boundary_periods)
        if (
            not folders
            or self.read(periods=boundary_periods).filter(~is_retained).isEmpty()
        ):
            return
        if self._files.made.issuperset(folders):
            self.rewrite(
                boundary_periods,
                lambda df: df.filter(is_retained),
                next_serial=version.next_serial,
            )
        else:
            version = self._current()
            cutoffs = dict.fromkeys(folders, cutoff.isoformat())
            self._publish(replace(version, cutoffs=version.cutoffs | cutoffs))

    def trust_from(self, timestamp: datetime) -> None:
        """Record that rows before ``timestamp`` may be missing. This bound never decreases."""
        current_bound = self.complete_since
        if current_bound is None or current_bound < timestamp:
            self._publish(
                replace(self._current(), complete_since=timestamp.isoformat())
            )

    def reclaim(self, grace_period: timedelta = READER_GRACE_PERIOD) -> None:
        """Delete files written by this instance and unreferenced for at least ``grace_period``."""
        deadline = time.monotonic() - grace_period.total_seconds()
        for name in [
            name for name, since in self._unused_since.items() if since <= deadline
        ]:
            self._files.remove(name)
            del self._unused_since[name]

    def leftovers(self) -> list[str]:
        """List unreferenced paths. Those from earlier runs are reported but never deleted."""
        version, files = self._current(), self._files
        parents = [
            "versions",
            *(f"data/{write_dir}" for write_dir in files.names_in("data")),
        ]
        names = {
            f"{parent}/{name}" for parent in parents for name in files.names_in(parent)
        }
        return sorted(map(files.path_of, names - {version.file, *version.folders}))

    def _current(self) -> _Version:
        names = self._files.names_in("versions")
        if not names:
            return _Version()
        return _Version(**json.loads(self._files.read_text(f"versions/{names[-1]}")))

    def _periods_since(
        self, version: _Version, since: datetime | None
    ) -> set[PartitionId]:
        if since is None:
            return version.periods
        first_period = self.layout.period_of(since)
        return {period for period in version.periods - {None} if period >= first_period}

    def _periods_of(self, df: DataFrame) -> set[PartitionId]:
        # Collects one ID per partition, so the result scales with time span, not row count.
        return {
            period
            for period, in df.select(self.layout.period_column()).distinct().collect()
        }

    def _scan(self, version: _Version, periods: Collection[PartitionId]) -> DataFrame:
        schema = self.layout.schema
        paths_by_cutoff = defaultdict(list)
        for folder in version.folders_in(periods):
            paths_by_cutoff[version.cutoffs.get(folder)].append(
                self._files.path_of(folder)
            )
        if not paths_by_cutoff:
            return (
                self.spark.range(1)
                .select(*_align_columns_to_schema(schema, present=()))
                .filter(F.lit(False))
            )

        def read_unexpired(cutoff: str | None) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(*paths_by_cutoff[cutoff])
            if cutoff is None:
                return df
            return df.filter(
                F.col(self.layout.time) >= F.lit(datetime.fromisoformat(cutoff))
            )

        return reduce(DataFrame.union, map(read_unexpired, paths_by_cutoff))

    def _added(self, version: _Version, folders: list[str]) -> AppendResult:
        subset = replace(version, folders=folders)
        return AppendResult(self._scan(subset, subset.periods), subset.periods)

    def _append(
        self,
        get_rows: Callable[[_Version], DataFrame],
        load_id: LoadId | None,
        next_serial: int | None = None,
    ) -> AppendResult:
        version = self._current()
        if version.has(load_id):
            return self.last_added(load_id.writer)
        version = self._compacted(version)
        return self._added(
            version, self._write(version, get_rows(version), load_id, next_serial)
        )

    def _compacted(self, version: _Version) -> _Version:
        """Compact partitions fragmented by many small appends, except the latest partition."""
        write_counts = Counter(map(_parse_partition_id, version.folders))
        write_counts.pop(max(version.periods - {None}, default=0), None)
        fragmented = [
            period
            for period, count in write_counts.items()
            if count > self.layout.max_writes
        ]
        if not fragmented:
            return version
        self.rewrite(
            fragmented, lambda existing: existing, next_serial=version.next_serial
        )
        return self._current()

    def _write(
        self,
        base: _Version,
        df: DataFrame,
        load_id: LoadId | None,
        next_serial: int | None = None,
        rebalance: bool = False,
    ) -> list[str]:
        """Write rows to a new directory and commit it together with the directories of ``base``."""
        layout = self.layout
        df = df.select(*_align_columns_to_schema(layout.schema, df.columns))
        df = df.withColumn("period", layout.period_column())
        if rebalance:
            df = df.hint("rebalance", "period")
        # Sorted files let filters on symbol and time skip row groups.
        sort_columns = [
            name for name in ("period", "symbol", layout.time) if name in df.columns
        ]
        write_dir = self._files.new_name("data")
        df.sortWithinPartitions(sort_columns).write.partitionBy("period").parquet(
            self._files.path_of(write_dir)
        )
        folders = self._files.written_in(write_dir)
        if layout.serial and folders:
            if next_serial is None:
                (max_serial,) = (
                    self._added(base, folders).rows.agg(F.max(layout.serial)).first()
                )
                next_serial = (max_serial or 0) + 1
            base = replace(base, next_serial=max(base.next_serial, next_serial))
        loads = {load_id.writer: (load_id.number, write_dir)} if load_id else {}
        self._publish(
            replace(
                base, folders=base.folders + folders, last_loads=base.last_loads | loads
            )
        )
        return folders

    def _publish(self, pending: _Version) -> None:
        """Commit ``pending`` as the next version. Fails if another writer has committed first."""
        version = replace(pending, number=pending.number + 1)
        if self._current().number != pending.number:
            raise FileExistsError(self._files.path_of(version.file))
        self._files.create_text(version.file, json.dumps(asdict(version)))
        _log.info("%s is now at version %d", self._files.path, version.number)
        write_dirs = (folder.rpartition("/")[0] for folder in version.folders)
        for name in self._files.made - {version.file, *version.folders, *write_dirs}:
            self._unused_since.setdefault(name, time.monotonic())
        self.reclaim()


def _parse_partition_id(folder: str) -> PartitionId:
    value = folder.rpartition("=")[2]
    return int(value) if value.lstrip("-").isdigit() else None


def _align_columns_to_schema(
    schema: StructType, present: Collection[str]
) -> list[Column]:
    """Return the schema's columns cast to their declared types, using null for missing columns."""
    return [
        (F.col(column.name) if column.name in present else F.lit(None))
        .cast(column.dataType)
        .alias(column.name)
        for column in schema
    ]
