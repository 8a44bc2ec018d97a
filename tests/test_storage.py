"""Tests that tables tolerate interrupted and retried writes, and that intermediate results use the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from draftlens.sources import storage
from draftlens.sources.versioned import LogTable, SnapshotTable, UpsertTable
from tests.builders import frame, rows_of

SCHEMA = "key string, value bigint"


@pytest.fixture
def folder(spark, tmp_path) -> storage.Location:
    return storage.Location(spark, str(tmp_path / "table"))


def test_failed_write_leaves_snapshot_unchanged(spark, folder):
    table = SnapshotTable(folder, SCHEMA)
    assert rows_of(table.read()) == []
    table.write(frame(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="executor lost"):
        table.write(
            table.read().withColumn(
                "value", raise_error("executor lost").cast("bigint")
            )
        )
    previous_df = table.read()
    table.write(frame(spark, SCHEMA, [("b", 2)]))
    assert (rows_of(previous_df), rows_of(table.read())) == ([("a", 1)], [("b", 2)])


def test_log_writes_are_idempotent_per_version_across_compactions(spark, folder):
    table = LogTable(
        folder,
        SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("value").alias("value")),
        fold_every=2,
    )
    for version in (0, 1, 1, 2, 2, 3, 4):
        version_location = table.write(
            frame(spark, SCHEMA, [("a", 10**version)]), version
        )
    assert rows_of(storage.read_parquet(version_location, SCHEMA)) == [("a", 10_000)]
    assert [rows_of(table.read(before)) for before in (2, 3, None)] == [
        [("a", 11)],
        [("a", 111)],
        [("a", 11_111)],
    ]


def test_compaction_rewrites_only_its_own_tier(spark, folder):
    table = LogTable(
        folder, SCHEMA, fold_every=2, shrink=lambda df: df.filter("key != 'outdated'")
    )
    for version in range(7):
        table.write(frame(spark, SCHEMA, [("kept", version), ("outdated", version)]))
    assert rows_of(SnapshotTable(folder / "folds-2", SCHEMA).read(), "value") == [
        (4,),
        (5,),
    ]
    assert rows_of(table.read()) == [
        *(("kept", version) for version in range(7)),
        ("outdated", 6),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_upsert_replaces_all_rows_with_matching_keys(spark, folder):
    table = UpsertTable(folder, SCHEMA, ["key"], fold_every=3)
    expected = []
    for rows in (
        [("a", 0), ("a", 1), ("b", 0)],
        [("a", 2)],
        [("c", 3)],
        [("c", 4), ("c", 5)],
        [],
        [("c", 6)],
    ):
        table.write(frame(spark, SCHEMA, rows))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert rows_of(table.read()) == sorted(expected)


def test_multi_file_append_uses_one_rename_per_partition(spark, folder, monkeypatch):
    move_calls, move_to = [], storage.Location.move_to
    monkeypatch.setattr(
        storage.Location,
        "move_to",
        lambda *args: move_calls.append(args) or move_to(*args),
    )
    df = spark.range(40, numPartitions=20).selectExpr(
        "if(id % 2 = 0, 'a', 'b') AS key", "id AS value"
    )
    for _ in range(2):
        storage.append_parquet(df, folder / "plain")
        storage.append_parquet(df, folder / "by key", "key")
    assert len(move_calls) == 6
    for name in ("plain", "by key"):
        stored_df = storage.read_parquet(
            folder / name, SCHEMA, partitioned=name == "by key"
        )
        assert sorted(stored_df.columns) == df.columns
        assert rows_of(stored_df, "key", "value") == rows_of(df.union(df))


def test_staging_removes_only_its_own_folder(folder):
    (folder / "kept").create()
    with pytest.raises(InterruptedError), folder.staging() as staging:
        (staging / "half done").create()
        raise InterruptedError
    assert [child.name for child in folder.glob("*")] == ["kept"]


def test_scratch_scope_removes_only_tables_materialized_inside_it(spark):
    outer_df = storage.materialize_table(spark.range(3))
    with storage.scratch_scope():
        file, *_ = storage.materialize_table(outer_df).inputFiles()
    assert not storage.Location(spark, file).exists()
    assert outer_df.count() == 3


def test_checkpoints_use_configured_checkpoint_dir(spark):
    checkpointed_df = storage.materialize(frame(spark, SCHEMA, [("a", 1)]))
    assert rows_of(checkpointed_df) == [("a", 1)]
    assert list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*/part-*"))


def test_checkpoint_dir_configured_after_context_start_is_used(spark, tmp_path):
    stub_session = SimpleNamespace(sparkContext=spark.sparkContext, _jvm=spark._jvm)
    stub_session.conf = {"spark.checkpoint.dir": f"{tmp_path}/"}
    folder = storage.shared_folder(stub_session)
    assert folder.parent.path == f"file:{tmp_path}"
    assert storage.shared_folder(stub_session).path == folder.path


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
