"""Tests for stored tables: idempotent loads, upserts, expiry, write failures and file cleanup."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from depthline.schemas import LONG, STRING, TIMESTAMP, build_schema
from depthline.sources.files import ManagedDirectory
from depthline.sources.table import Layout, LoadId, Table
from tests.building import at
from tests.comparing import collect_sorted_values

LAYOUT = Layout(
    build_schema(id=LONG, ts=TIMESTAMP, note=STRING, extra=STRING),
    time="ts",
    key=("id",),
)
NO_GRACE_PERIOD = timedelta(0)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path), LAYOUT).create()


@pytest.fixture
def rows(spark):
    def make_df(*seconds, note="old"):
        values = [(second or 0, at(second), note, "kept") for second in seconds]
        return spark.createDataFrame(values, LAYOUT.schema)

    return make_df


def data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_listing_skips_hidden_files_and_preserves_special_characters(spark, tmp_path):
    directory = ManagedDirectory(spark, str(tmp_path))
    assert directory.names_in("inner") == []
    (tmp_path / "inner").mkdir()
    assert directory.names_in("inner") == []
    visible_names = ["a b", "c,d", "e%20f", "g\nh", "period=é"]
    for name in (*visible_names, "_draft", ".hidden"):
        (tmp_path / "inner" / name).touch()
    assert directory.names_in("inner") == visible_names


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = Table(spark, str(tmp_path / "absent"), LAYOUT).read()
    assert df.schema == LAYOUT.schema
    assert df.isEmpty()


def test_replayed_load_is_idempotent_and_returns_same_rows(
    spark, table, rows, tmp_path
):
    table.append(rows(1, 1), LoadId("feed", 0))
    table.append(rows(2), LoadId("feed", 1))
    reopened = Table(spark, str(tmp_path), LAYOUT).create()
    assert collect_sorted_values(
        reopened.append(rows(2), LoadId("feed", 1)).rows, "id"
    ) == [2]
    reopened.append(rows(3), LoadId("other", 0))
    assert collect_sorted_values(table.read(), "id") == [1, 1, 2, 3]


def test_new_keys_are_appended_once(table, rows):
    table.append_new(rows(1, 1, None))
    appended = table.append_new(rows(1, 2, 2, 9000, None))
    assert collect_sorted_values(appended.rows, "id") == [2, 9000]
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2, 9000]


def test_small_files_are_compacted_in_older_partitions(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), replace(LAYOUT, max_writes=2))
    for second in (1, 2, 3, 4, 4000):
        table.append(rows(second))
    assert len(table.read().inputFiles()) == 5
    table.append(rows(4001))
    assert len(table.read().inputFiles()) == 3
    assert collect_sorted_values(table.read(), "id") == [1, 2, 3, 4, 4000, 4001]


def test_upsert_preserves_other_rows_columns_and_partitions(table, rows):
    table.append(rows(1, 2, 4000))
    unaffected_files = table.read(since=at(3600)).inputFiles()
    table.upsert(rows(2, 3, note="new").drop("extra"))
    assert collect_sorted_values(table.read(), "id", "note", "extra") == [
        (1, "old", "kept"),
        (2, "new", "kept"),
        (3, "new", None),
        (4000, "old", "kept"),
    ]
    assert table.read(since=at(3600)).inputFiles() == unaffected_files


def test_expire_uses_exact_cutoff_and_is_idempotent(table, rows, tmp_path):
    table.append(rows(-4000, 29, 30, 4000, None))
    table.expire(at(30))
    assert collect_sorted_values(table.read(), "ts") == [None, at(30), at(4000)]
    paths_before = set(tmp_path.rglob("*"))
    table.expire(at(30))
    table.expire(at(0))
    assert set(tmp_path.rglob("*")) == paths_before
    assert table.complete_since == at(30)


def test_reader_snapshot_is_retained_until_grace_period_ends(
    spark, table, rows, tmp_path
):
    table.append(rows(-4000, 29, 30))
    snapshot_df = table.read()
    table.expire(at(30))
    table.reclaim()
    assert snapshot_df.count() == 3
    table.reclaim(NO_GRACE_PERIOD)
    on_disk_df = spark.read.parquet(*map(str, data_files(tmp_path)))
    assert collect_sorted_values(on_disk_df, "id") == [30]


def test_orphan_files_from_earlier_runs_are_listed_but_not_deleted(
    spark, table, rows, tmp_path
):
    table.append(rows(-4000, 29, 30))
    original_files = data_files(tmp_path)
    reopened = Table(spark, str(tmp_path), LAYOUT)
    reopened.expire(at(30))
    reopened.reclaim(NO_GRACE_PERIOD)
    assert original_files == data_files(tmp_path)
    assert collect_sorted_values(table.read(), "id") == [30]
    old_versions = sorted(tmp_path.glob("versions/*.json"))[:-1]
    orphan_paths = {*old_versions, min(original_files).parent}
    assert set(map(Path, reopened.leftovers())) == orphan_paths
    with pytest.raises(KeyError):
        ManagedDirectory(spark, str(tmp_path)).remove("data")


def test_partition_rewrite_does_not_restore_rows_expired_by_later_run(
    spark, table, rows, tmp_path
):
    table.append(rows(29, 30))
    reopened = Table(spark, str(tmp_path), LAYOUT)
    reopened.expire(at(30))
    reopened.append(rows(5))
    assert collect_sorted_values(reopened.read(), "id") == [5, 30]
    reopened.upsert(rows(31))
    assert collect_sorted_values(reopened.read(), "id") == [5, 30, 31]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.append(rows(1, 2))
    failing_df = rows(1, 4000).withColumn(
        "note", F.when(F.col("id") > 1, F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.rewrite(table.periods(), lambda _: failing_df, LoadId("job"))
    assert collect_sorted_values(table.read(), "id") == [1, 2]
    table.rewrite(table.periods(), lambda _: rows(5), LoadId("job"))
    assert collect_sorted_values(table.read(), "id") == [5]


def test_concurrent_write_conflict_fails_without_data_loss(
    spark, table, rows, tmp_path
):
    table.append(rows(1))

    def merge_with_concurrent_append(existing_df, updates_df):
        Table(spark, str(tmp_path), LAYOUT).append(rows(2))
        return existing_df.unionByName(updates_df)

    with pytest.raises(FileExistsError):
        table.upsert(rows(3), merge=merge_with_concurrent_append)
    assert collect_sorted_values(table.read(), "id") == [1, 2]
