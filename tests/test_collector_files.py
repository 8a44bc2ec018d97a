"""Test that collector folders and state files are read without loading them fully into memory.

All file names and contents, including the corrupted ones, are synthetic.
"""

import json
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException
from pyspark.sql.functions import collect_list, expr

from draftlens.plans import migration, refresh
from draftlens.sources import json_pieces, match_files, state_files
from draftlens.sources.storage import Location
from tests.builders import MONDAY, document, rows_of


@pytest.fixture
def root(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "collector"))


def write(root: Location, files: dict[str, str]) -> None:
    for name, content in files.items():
        Path(root.path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(root.path, name).write_text(content, encoding="utf-8")


def test_streamed_and_paginated_listings_include_hidden_and_empty_files(root):
    files = {
        "A.json": "a",
        "_B.json": "bb",
        ".C.json": "ccc",
        "empty.json": "",
        "notes.txt": "",
        "sub.json/D.json": "",
    }
    write(
        root,
        {f"raw/2026-02-25/matches/{name}": content for name, content in files.items()},
    )
    listing_df = match_files.list_files(root, ["2026-02-25", "missing"])
    assert rows_of(listing_df) == rows_of(
        match_files.list_files_paginated(
            root, ["2026-02-25", "missing"], files_per_page=3
        )
    )
    assert rows_of(match_files.read_files(root, listing_df), "payload") == [
        ("",),
        ("a",),
        ("bb",),
        ("ccc",),
    ]


def test_listing_peak_memory_does_not_scale_with_file_count(root):
    peak_bytes = []
    for n_files in (3_000, 15_000):
        write(root, {f"raw/{n_files}/matches/{i}.json": "" for i in range(n_files)})
        tracemalloc.start()
        batches = match_files._list_batches(
            root.path, [str(n_files)], iter([pa.record_batch({"id": [0]})])
        )
        assert sum(map(len, batches)) == n_files
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


def test_read_partition_count_scales_with_listed_bytes(root):
    write(root, {f"raw/2026-02-25/matches/{i}.json": "x" * 200_000 for i in range(50)})
    listing_df = match_files.list_files(root, ["2026-02-25"])
    partition_counts = [
        match_files.read_files(root, listing_df, size).rdd.getNumPartitions()
        for size in (10**9, 10**6, 500_000)
    ]
    assert partition_counts == [4, 11, 22]


def test_reader_flushes_batch_at_byte_limit(root, monkeypatch):
    monkeypatch.setattr(match_files, "_BATCH_BYTES", 100)
    files = {
        f"{i}.json": str(i) * size for i, size in enumerate([10, 0, 95, 500, 60, 60, 1])
    }
    write(root, files)
    batches = list(
        match_files._read_batches(
            root.path, False, iter([pa.record_batch({"file_path": list(files)})])
        )
    )
    assert list(map(len, batches)) == [3, 1, 2, 1]
    assert {
        row["file_path"]: row["payload"].decode()
        for row in pa.concat_batches(batches).to_pylist()
    } == files


@pytest.fixture
def one_file_gone(monkeypatch) -> None:
    """Patch the file listing to return a nonexistent file in place of `M0.json`."""
    original = match_files.list_files
    path_expr = "replace(file_path, 'M0.json', 'gone.json')"
    monkeypatch.setattr(
        match_files,
        "list_files",
        lambda *args: original(*args).withColumn("file_path", expr(path_expr)),
    )


@pytest.mark.usefixtures("one_file_gone")
def test_replay_counts_missing_file_as_malformed(root, workspace):
    write(
        root, {f"raw/2026-02-25/matches/M{i}.json": document(f"M{i}") for i in range(9)}
    )
    with pytest.raises(ValueError, match="failed to parse"):
        refresh.replay_latest_folder(root, workspace, MONDAY)
    write(root, {"raw/2026-02-25/matches/M9.json": document("M9")})
    assert refresh.replay_latest_folder(root, workspace, MONDAY).files
    unreadable_df = match_files.read_latest_folder(root).filter("payload IS NULL")
    assert rows_of(unreadable_df, "file_path") == [
        ("raw/2026-02-25/matches/gone.json",)
    ]


@pytest.mark.usefixtures("one_file_gone")
def test_compaction_fails_when_listed_file_is_missing(root):
    write(root, {f"raw/2026-02-25/matches/M{i}.json": "{}" for i in range(3)})
    with pytest.raises(PythonException, match="gone.json"):
        migration.compact_files(root, root / "table")
    assert (root / "table").glob("run_folder=*") == []


def test_lenient_read_raises_when_folder_is_missing(root):
    listing_batch = pa.record_batch({"file_path": ["raw/2026-02-25/matches/M0.json"]})
    with pytest.raises(FileNotFoundError):
        list(match_files._read_batches(root.path, True, iter([listing_batch])))


def test_listing_raises_when_mount_is_missing_on_executors(root, tmp_path):
    write(root, {"raw/2026-02-25/matches/M0.json": "{}"})
    listing_df = match_files.list_files(root, ["2026-02-25"])
    Path(root.path).rename(tmp_path / "mounted elsewhere")
    with pytest.raises(PythonException, match="2026-02-25/matches"):
        listing_df.count()


def test_permission_error_returns_null_only_in_lenient_mode(root):
    class PermissionDeniedFileSystem(LocalFileSystem):
        def open_input_file(self, path):
            raise PermissionError(path)

    write(root, {"M0.json": "{}"})
    assert (
        match_files._read_file_bytes(
            PermissionDeniedFileSystem(), f"{root.path}/M0.json", lenient=True
        )
        is None
    )
    with pytest.raises(PermissionError):
        match_files._read_file_bytes(
            PermissionDeniedFileSystem(), f"{root.path}/M0.json", lenient=False
        )


def random_value(rng: random.Random, depth: int) -> object:
    text = "".join(
        rng.choices(
            [
                '"',
                "\\",
                "\\" * 5,
                ",",
                "[",
                "]",
                "{",
                "}",
                ":",
                "é",
                "\U0001d419",
                "id",
            ],
            k=4,
        )
    )
    if depth == 0:
        return text
    members = [random_value(rng, rng.randrange(depth)) for _ in range(rng.randrange(6))]
    return (
        members
        if rng.random() < 0.5
        else {f"{text}{i}": value for i, value in enumerate(members)}
    )


def parsed(text: str | None) -> list | dict | None:
    try:
        return json.loads(text or "")
    except ValueError:
        return None


@pytest.mark.parametrize("block_bytes", [1, 7, 64])
def test_json_chunks_preserve_members_and_all_parse_only_if_file_is_valid(
    spark, root, block_bytes
):
    rng = random.Random(block_bytes)
    values = (random_value(rng, 3) for _ in range(40))
    texts = [
        json.dumps(value, indent=rng.choice((None, 2)), ensure_ascii=False)
        for value in values
    ]
    mutation_points = [(text, rng.randrange(len(text))) for text in texts]
    texts += [
        text[:pos] + rng.choice(("", ",", '"', "]", "\\")) + text[pos + 1 :]
        for text, pos in mutation_points
    ]
    texts += [
        '["a",]',
        '[,"a"]',
        '["a",,"b"]',
        '["a","b"}',
        '["a"],["b","c"]',
        '["a","b"] x',
        '{"a":1,"b"]',
    ]
    texts += [" " * 600 + '{"a":1,"b":2}\n', json.dumps(["\\" * 300, '\\",' * 9, "a"])]
    write(root, {f"{i}.json": text for i, text in enumerate(texts)})
    sizes = [(f"{i}.json", len(text.encode())) for i, text in enumerate(texts)]
    chunks_df = json_pieces.read_chunks(
        root, spark.createDataFrame(sizes, "file_path string, size long"), block_bytes
    )
    chunks_by_file = dict(
        chunks_df.fillna("").groupBy("file_path").agg(collect_list("content")).collect()
    )

    def get_members(*containers: list | dict) -> list[str]:
        return sorted(
            repr(member)
            for obj in containers
            for member in (obj.items() if isinstance(obj, dict) else obj)
        )

    assert max(map(len, chunks_by_file.values())) > 2
    for i, text in enumerate(texts):
        chunks = list(map(parsed, chunks_by_file[f"{i}.json"]))
        assert (
            (None in chunks)
            if parsed(text) is None
            else get_members(*chunks) == get_members(parsed(text))
        ), text


@pytest.mark.parametrize("legacy", [False, True])
def test_imports_ledger_file_larger_than_max_chunk_size(
    root, workspace, monkeypatch, legacy
):
    monkeypatch.setattr(json_pieces, "MAX_PIECE_BYTES", 20_000)
    ids = [f"M{i:06}" for i in range(50_000)]
    write(
        root,
        {
            "cache/processed_matches.json": json.dumps(
                {match_id: {"at": [1, 2]} for match_id in ids} if legacy else ids
            )
        },
    )
    chunks_df = state_files.read_folder(root, block_bytes=16_000)
    assert (
        chunks_df.inputFiles() == []
    ), "a columnar scan would hold many pieces at once"
    imported_df = migration.import_ledgers(chunks_df, workspace)
    assert rows_of(imported_df) == [(match_id, "file", 1) for match_id in ids]


def test_malformed_chunk_quarantines_entire_file(root, workspace, monkeypatch):
    monkeypatch.setattr(json_pieces, "MAX_PIECE_BYTES", 2_000)
    valid, to_corrupt = (
        json.dumps({f"{prefix}{n:04}": f"p{n}" for n in range(2_000)}, indent=2)
        for prefix in "so"
    )
    corrupted = {
        "cut off": to_corrupt[:-20],
        "lost quote": to_corrupt.replace('"p700"', '"p700'),
    }
    write(
        root,
        {
            f"cache/puuids/{name}.json": text
            for name, text in (corrupted | {"sound": valid}).items()
        },
    )
    imported_df = migration.import_caches(
        state_files.read_folder(root, block_bytes=1_000), workspace
    )
    assert dict(rows_of(imported_df, "summoner_id", "puuid")) == json.loads(valid)
    quarantined_df = (
        workspace.unreadable_state(state_files.CACHE)
        .read()
        .select("file_path")
        .distinct()
    )
    assert rows_of(quarantined_df) == [
        (f"cache/puuids/{name}.json",) for name in corrupted
    ]
