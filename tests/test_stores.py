"""Tests that the ledger, cache and raw store are crash-safe and keep costs constant as they grow. IDs are synthetic."""

import re
from datetime import date
from pathlib import Path

from pyspark.sql.functions import lit

from draftlens.plans import ingest, maintenance
from draftlens.plans.workspace import Workspace
from draftlens.sources import state
from draftlens.sources.appends import MAX_APPENDS, Append, select_appends_to_compact
from draftlens.sources.state import Ledger
from draftlens.sources.storage import Location, append_parquet, materialize
from tests.builders import RUN_TIME, feeds, file_rows, frame, rows_of

TODAY = date(2026, 3, 2)


def ids(spark, start: int, end: int):
    return spark.range(start, end).selectExpr("format_string('M%08d', id) AS match_id")


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def scan_metrics(df) -> tuple[int, int]:
    """Execute the query and return the row and file counts of its only Parquet scan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return (
        scan.metrics().apply("numOutputRows").value(),
        scan.metrics().apply("numFiles").value(),
    )


def test_scan_for_batch_with_one_old_id_stays_bounded_as_ledger_grows(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(state, "materialize", lambda df: df)
    metrics = {}
    for size in (60_000, 600_000):
        ledger = Ledger(Location(spark, str(tmp_path / str(size))))
        ledger.add_new(ids(spark, 0, size))
        for new_id_count in (100, 5_000):
            missing_df = ledger.lacking(
                materialize(
                    ids(spark, size - 3, size + new_id_count).union(ids(spark, 7, 8))
                )
            )
            assert missing_df.count() == new_id_count
            metrics[size, new_id_count] = scan_metrics(missing_df)
    # Each of the four buckets may need to read its first and last Parquet pages (256 IDs per page).
    assert all(
        0 < num_rows <= 4 * 2 * 256 and num_files <= 4
        for num_rows, num_files in metrics.values()
    ), metrics


def test_bloom_filters_skip_rows_for_unknown_ids_within_ledger_range(
    spark, workspace, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(state, "materialize", lambda df: df)
    workspace.ledger.add_new(ids(spark, 0, 20_000))
    unknown_df = frame(
        spark, "processed_ledger", [(f"M{i:08}x",) for i in (5, 9_000, 19_000)]
    )
    assert scan_metrics(workspace.ledger.lacking(unknown_df))[0] == 0


def test_ledger_lookup_matches_arbitrary_string_ids_exactly(spark, workspace):
    edge_cases = ["", "'", "\\", "${env:HOME}", "é", "Ｚ", "\U0001d419", "x" * 500]
    for suffixes in ([""], list(map(str, range(40)))):
        known, unknown = (
            [(f"{text}{suffix}{end}",) for text in edge_cases for suffix in suffixes]
            for end in ("", "!")
        )
        workspace.ledger.add(frame(spark, "processed_ledger", known + known))
        assert rows_of(
            workspace.ledger.lacking(frame(spark, "processed_ledger", known + unknown))
        ) == sorted(unknown)


def test_fetch_list_and_update_do_not_shuffle_ledger(spark, workspace, configure):
    workspace.ledger.add(ids(spark, 0, 1_000))
    workspace.ledger.add(ids(spark, 500, 2_000))
    configure({"spark.sql.shuffle.partitions": "13"})
    candidates = ids(spark, 1_990, 2_010).groupBy("match_id").count()
    for df in (
        workspace.ledger.mark(candidates).filter("NOT processed"),
        workspace.ledger.unprocessed(candidates),
    ):
        assert df.count() == 10
        ledger_plan = executed_plan(df).rpartition("Range (")[2]
        assert "Bucketed: true" in ledger_plan
        assert "Exchange" not in ledger_plan


def test_ledger_bucket_count_grows_with_size(spark, workspace, monkeypatch):
    workspace.ledger.add(ids(spark, 0, 1_000))
    monkeypatch.setattr(state, "MAX_BUCKET_BYTES", 100)
    monkeypatch.setattr(state, "BUCKET_IDS", 100)
    workspace.ledger.add(ids(spark, 900, 1_100))
    assert workspace.ledger.table.manifest().buckets == 11
    assert rows_of(workspace.ledger.read()) == rows_of(ids(spark, 0, 1_100))
    assert workspace.ledger.unprocessed(ids(spark, 0, 1_105)).count() == 5


def test_compaction_bounds_append_count_and_write_amplification():
    appends, rewritten_size = [], 0
    for i in range(20_000):
        appends.append(Append(f"append={i}", "", 1))
        if to_compact := select_appends_to_compact(appends, MAX_APPENDS):
            size = sum(append.size for append in to_compact)
            appends = [
                *(set(appends) - set(to_compact)),
                Append(f"append=merged{i}", "", size),
            ]
            rewritten_size += size
        assert len(appends) <= MAX_APPENDS
    assert rewritten_size / 20_000 < 25


def test_small_batches_keep_date_partition_and_ledger_folder_counts_bounded(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(state, "MAX_APPENDS", 3)
    for i in range(10):
        batch_df = ids(spark, i, i + 1).withColumns(
            {"payload": lit("x"), "landed_at": lit(RUN_TIME)}
        )
        workspace.raw_store.add_new(batch_df)
        workspace.ledger.add_new(batch_df)
    for store, folder_glob in (
        (workspace.raw_store, f"run_date={TODAY}/*"),
        (workspace.ledger, "append=*"),
    ):
        assert rows_of(store.read(), "match_id") == rows_of(ids(spark, 0, 10))
        assert len(store.table.manifest().appends) <= 3
        assert len(store.table.location.glob(folder_glob)) <= 6


def test_compaction_interrupted_before_manifest_commit_preserves_data_and_existing_files(
    spark, workspace, stopping_at
):
    for name in "AB":
        workspace.raw_store.add(
            frame(spark, "match_documents", [(name, name.lower())]), RUN_TIME
        )
    existing_files = set(Path(workspace.root.path).rglob("*.parquet"))
    store = Workspace(spark, workspace.root.path).raw_store
    with stopping_at(Location, "write_bytes"):
        store.compact(1)
    assert rows_of(store.read(), "payload") == [("a",), ("b",)]
    assert (store.compact(1), store.compact(1), len(store.table.superseded())) == (
        2,
        0,
        3,
    )
    assert rows_of(store.table.scan(store.unrecorded()), "payload") == [("a",), ("b",)]
    assert all(file.exists() for file in existing_files)


def test_lookup_replaces_empty_puuid_and_cache_read_needs_no_aggregation(
    spark, workspace
):
    cache = workspace.identity_cache
    cache.add_imported(
        frame(spark, "identity_cache", [("a", "kept"), ("b", ""), ("c", "")])
    )
    cache.add_looked_up(
        frame(spark, "identity_cache", [("a", "other"), ("b", "found"), ("d", "new")]),
        RUN_TIME,
    )
    for max_appends in (MAX_APPENDS, 1):
        cache.compact(max_appends)
        assert rows_of(cache.read(), "summoner_id", "puuid") == [
            ("a", "kept"),
            ("b", "found"),
            ("c", ""),
            ("d", "new"),
        ]
        assert not re.search("Aggregate|Exchange|Join", executed_plan(cache.read()))


def test_import_preserves_file_paths_and_non_date_folders(spark, workspace):
    folders = ["", "2026-02-25", "2026-02-30", "2026-2-27", "a/b {c}*%41", "debug"]
    files_df = frame(
        spark,
        "match_files",
        [row for folder in folders for row in file_rows(["x", None], folder)],
    )
    for _ in range(2):
        workspace.raw_store.add_files(files_df)
    assert rows_of(workspace.all_documents()) == rows_of(files_df)
    assert (workspace.raw_store.run_folders(), workspace.raw_store.run_dates()) == (
        folders,
        [date(2026, 2, 25)],
    )


def test_legacy_store_layouts_are_read_and_migrated(spark, workspace):
    raw_location, ledger_location, cache_location = (
        store.table.location
        for store in (workspace.raw_store, workspace.ledger, workspace.identity_cache)
    )
    legacy_df = frame(
        spark,
        "match_id string, payload string, run_date string",
        [("A", "a", "2026-02-25")],
    )
    legacy_df.write.partitionBy("run_date").parquet(raw_location.path)
    append_parquet(legacy_df.withColumn("match_id", lit("B")), raw_location, "run_date")
    legacy_df.select("match_id").write.parquet(ledger_location.path)
    for puuid in ("", "p-A"):
        append_parquet(frame(spark, "identity_cache", [("s-A", puuid)]), cache_location)

    def read_stores() -> list:
        return [
            rows_of(store.read())
            for store in (
                workspace.raw_store,
                workspace.ledger,
                workspace.identity_cache,
            )
        ]

    before = read_stores()
    assert list(map(len, before)) == [2, 1, 1]
    assert all(maintenance.compact_appends(workspace).values())
    assert read_stores() == before
    assert workspace.ledger.table.manifest().buckets
    assert not any(
        append.is_loose for append in workspace.raw_store.table.manifest().appends
    )

    ingest.run(
        feeds(spark, {"A": "again", "B": "again", "C": "c"}), workspace, RUN_TIME
    )
    assert (
        rows_of(workspace.raw_store.read(), "match_id")
        == rows_of(workspace.ledger.read())
        == list(zip("ABC"))
    )
