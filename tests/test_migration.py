"""Tests for lossless migration between collector files and a workspace. The malformed payloads are synthetic."""

import json
from pathlib import Path

import pytest

from draftlens.plans import migration
from draftlens.sources import match_files, state_files
from draftlens.sources.storage import Location
from tests.builders import MONDAY, document, file_rows, frame, rows_of


@pytest.fixture
def root(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "collector"))


def test_compaction_is_lossless_and_idempotent(spark, root, tmp_path):
    included_rows = file_rows(
        [document(), '\ufeff{\r\n\t"é✦\U0001d419": 1}\n\n', "<html>", " "]
    )
    included_rows.append(
        ("raw/2026-02-26/matches/a b+c%20é.json", "2026-02-26", MONDAY, "odd name")
    )
    excluded_rows = file_rows([None, ""], "2026-02-27") + file_rows(["stray"], "debug")
    match_files.write_files(
        frame(spark, "match_files", included_rows + excluded_rows), root
    )
    table = Location(spark, str(tmp_path / "match_files.parquet"))

    assert migration.compact_files(root, table, ["2026-02-26"]).count() == 1
    migration.compact_files(root, table)
    compacted_df = migration.compact_files(root, table)
    assert rows_of(compacted_df, "file_path", "run_folder", "payload") == [
        (*row[:2], row[3]) for row in included_rows
    ]
    assert len(table.glob("run_folder=*/append=*/part-*")) == 2


def test_compaction_without_files_returns_empty_table_with_schema(
    spark, root, tmp_path
):
    df = migration.compact_files(
        root, Location(spark, str(tmp_path / "match_files.parquet"))
    )
    assert (sorted(df.columns), df.count()) == (
        ["file_path", "landed_at", "payload", "run_folder"],
        0,
    )


def test_export_rejects_path_traversal(spark, root, tmp_path):
    with pytest.raises(Exception, match="outside the export folder"):
        match_files.write_files(
            frame(spark, "match_files", [("../escaped.json", "", MONDAY, "x")]), root
        )
    assert not (tmp_path / "escaped.json").exists()


def test_exported_state_is_sorted_and_round_trips(spark, root, workspace):
    ids = sorted(f"M{i * 37 % 101}" for i in range(101))
    cache_rows = [(f"s{match_id}", f"pé{match_id}") for match_id in ids]
    folder = state_files.export_ledger(
        frame(spark, "processed_ledger", zip(ids[::-1])), root, entries_per_file=20
    )
    state_files.export_cache(
        frame(spark, "identity_cache", cache_rows), root, entries_per_file=20
    )
    arrays = [
        json.loads(path.read_text())
        for path in sorted(Path(folder.path).glob("*/part-*"))
    ]
    assert [match_id for array in arrays for match_id in array] == ids
    assert max(map(len, arrays)) <= 20

    exported_df = state_files.read_folder(root)
    assert rows_of(
        migration.import_ledgers(exported_df, workspace), "match_id"
    ) == list(zip(ids))
    assert (
        rows_of(migration.import_caches(exported_df, workspace), "summoner_id", "puuid")
        == cache_rows
    )


def test_import_is_idempotent_and_preserves_existing_cache_entries(
    spark, root, workspace
):
    Path(root.path, "cache").mkdir(parents=True)
    Path(root.path, "cache/puuids.json").write_text(
        '{\n  "a": "from file",\n  "b": "from file"\n}'
    )
    Path(root.path, "cache/processed_matches.json").write_text(
        '{"M1": true, "M2": false}'
    )
    migration.seed_state(
        workspace, cache=frame(spark, "identity_cache", [("a", "stored")])
    )
    for _ in range(2):
        migration.import_caches(state_files.read_folder(root), workspace)
        migration.import_ledgers(state_files.read_folder(root), workspace)
    assert rows_of(workspace.identity_cache.resolved(), "summoner_id", "puuid") == [
        ("a", "stored"),
        ("b", "from file"),
    ]
    assert rows_of(workspace.ledger.read()) == [("M1",), ("M2",)]


@pytest.mark.parametrize(
    ("kind", "parse", "content"),
    [
        (state_files.CACHE, state_files.parse_caches, '{"a": "b"}'),
        (state_files.LEDGER, state_files.parse_ledgers, '{"a": true}'),
        (state_files.LEDGER, state_files.parse_ledgers, '["a"]'),
    ],
)
def test_state_file_with_trailing_content_is_unreadable(spark, kind, parse, content):
    """The malformed contents are synthetic."""
    malformed = [
        content + '],"x":[1',
        content + '],"closed":true} junk',
        f'{content}],"items":[{content},{content}',
    ]
    parsed_df = parse(
        frame(
            spark,
            "state_files",
            [("file", kind, text) for text in (content, *malformed)],
        )
    )
    assert rows_of(state_files.unreadable(parsed_df), "content") == sorted(
        zip(malformed)
    )
