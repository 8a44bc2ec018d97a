"""Tests for the warehouse models, raw table load and season totals. All input, valid or malformed, is synthetic."""

import json
import os
from datetime import timedelta

import pytest

from draftlens.operators.warehouse import stage_participants
from draftlens.plans import queries, warehouse
from draftlens.plans.season import SeasonTotals
from draftlens.plans.workspace import Workspace
from draftlens.sources.versioned import SnapshotTable
from tests.builders import (
    MISSING,
    MONDAY,
    RUN_TIME,
    document,
    files,
    frame,
    info,
    participant,
    rows_of,
)


def raw_matches(spark, match_infos):
    return frame(
        spark,
        "raw_matches",
        [(f"M{i}", json.dumps(game), MONDAY) for i, game in enumerate(match_infos)],
    )


def test_staging_converts_invalid_values_to_null_without_dropping_rows(spark):
    players = [
        participant("A", win="true", kills="7"),
        participant("B", win="n/a", kills=7.75),
        participant(MISSING),
    ]
    staged_df = stage_participants(
        raw_matches(spark, [info(players, gameVersion="22")])
    )
    expected = [(None, True, 3, None), ("A", True, 7, None), ("B", None, None, None)]
    assert rows_of(staged_df, "champion_name", "win", "kills", "patch") == expected


def test_staging_parses_integers_in_any_format_and_rejects_invalid_json(spark):
    def make_payload(name, kills):
        return json.dumps(info([participant(name, kills=0)])).replace(
            '"kills": 0', f'"x": 1, "x": 2, "kills": {kills}'
        )

    valid = [
        make_payload("quoted", '"1"'),
        make_payload("exponent", "1e2"),
        make_payload("point", "7.0"),
    ]
    valid += [
        make_payload("near", "7.00000000000000000001"),
        json.dumps(info([5, participant("beside a number", kills="2")])),
    ]
    malformed = [
        make_payload("broken", 1) + suffix
        for suffix in ('],"x":[1', '],"closed":true} junk', " x")
    ]
    staged_df = stage_participants(
        frame(
            spark,
            "raw_matches",
            [("M", payload, MONDAY) for payload in valid + malformed],
        )
    )
    expected = [
        ("beside a number", 2),
        ("exponent", 100),
        ("near", None),
        ("point", 7),
        ("quoted", 1),
    ]
    assert rows_of(staged_df, "champion_name", "kills") == expected


def test_staging_skips_only_non_object_participants(spark):
    players = [
        5,
        "text",
        None,
        [participant("nested")],
        json.dumps(participant("quoted")),
        participant('{"kept"}'),
    ]
    payload = json.dumps(info(players)).replace('"kills"', '"x": 1, "x": 2, "kills"')
    staged_df = stage_participants(
        frame(spark, "raw_matches", [("M", payload, MONDAY)])
    )
    assert rows_of(staged_df, "champion_name", "kills") == [('{"kept"}', 3)]


def test_models_are_queryable_with_sql_and_rebuild_overwrites_mart(spark, workspace):
    def make_match_infos(champion, count):
        return [info([participant(champion, win=game == 0)]) for game in range(count)]

    raw_matches(
        spark, make_match_infos("Ash", 32) + make_match_infos("Birch", 19)
    ).write.saveAsTable("loaded_matches")
    warehouse.build_models(workspace, "loaded_matches")
    query = "SELECT champion_name, games_played, win_rate, sort_position FROM fct_champion_stats"
    assert rows_of(spark.sql(query)) == [("Ash", 32, 0.0313, 1)]

    raw_matches(spark, make_match_infos("Birch", 1)).write.insertInto("loaded_matches")
    warehouse.build_models(workspace, "loaded_matches")
    other_session = spark.newSession()
    assert rows_of(other_session.sql(query)) == [
        ("Ash", 32, 0.0313, 2),
        ("Birch", 20, 0.1, 1),
    ]
    assert rows_of(other_session.sql("SELECT count(*) FROM stg_matches")) == [(52,)]


def test_build_models_supports_relative_workspace_path(spark, tmp_path):
    raw_matches(spark, [info([participant()])] * 20).createOrReplaceTempView(
        "some_matches"
    )
    workspace = Workspace(spark, os.path.relpath(tmp_path / "it's here"))
    for _ in range(2):
        assert (
            warehouse.build_models(
                workspace, "some_matches", database="relative"
            ).count()
            == 1
        )


def test_live_mart_is_not_overwritten_by_named_query_or_other_workspace(
    spark, workspace, league_dir
):
    raw_matches(spark, [info([participant()])] * 20).write.saveAsTable("live_matches")
    live_df = warehouse.build_models(workspace, "live_matches")
    live_rows = rows_of(live_df)
    live_files = live_df.inputFiles()

    sandbox_rows = rows_of(queries.build_warehouse_models(spark, league_dir))
    assert queries.materialize_models(spark, league_dir).count() > 0
    with pytest.raises(FileExistsError, match="another workspace"):
        warehouse.build_models(Workspace.scratch(spark), "live_matches")

    assert (
        rows_of(spark.table("draftlens_rehearsal.fct_champion_stats"))
        == sandbox_rows
        != live_rows
    )
    assert rows_of(spark.table("fct_champion_stats")) == live_rows
    assert spark.table("fct_champion_stats").inputFiles() == live_files
    assert spark.table("stg_matches").count() == 20


def test_raw_load_upserts_only_new_and_changed_matches(spark, workspace):
    existing_rows = [
        ("stale", "{}", MONDAY - timedelta(days=1)),
        ("fresh", "{}", RUN_TIME),
    ]
    warehouse.bootstrap_raw_table(frame(spark, "raw_matches", existing_rows), workspace)
    files_df = files(
        spark,
        [
            document("stale"),
            document("fresh"),
            document("new", mode="é✦"),
            "not a document",
        ],
    )

    assert rows_of(warehouse.load_raw_table(files_df, workspace, RUN_TIME)) == [
        ("new", "inserted"),
        ("stale", "updated"),
    ]
    assert (
        rows_of(
            warehouse.load_raw_table(files_df, workspace, RUN_TIME + timedelta(days=1))
        )
        == []
    )
    stored = {
        match_id: json.loads(info_json)
        for match_id, info_json in rows_of(
            workspace.raw_table.read(), "match_id", "info"
        )
    }
    assert stored == {"fresh": {}, "new": info(mode="é✦"), "stale": info()}
    assert rows_of(workspace.quarantine.read(), "payload") == [("not a document",)]


def test_season_totals_merge_is_idempotent_after_interrupted_write(
    spark, workspace, monkeypatch
):
    totals = SeasonTotals(workspace)
    totals.merge(files(spark, [document("A", [participant(kills=1)])], "2026-02-01"))
    latest_df = files(
        spark,
        [document("A", [participant(kills=50)]), document("B", [participant(kills=2)])],
        "2026-02-02",
    )

    def fail_on_totals_write(table, *args, original_write=SnapshotTable.write):
        if table.location.name == "totals":
            raise InterruptedError
        return original_write(table, *args)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(SnapshotTable, "write", fail_on_totals_write)
        totals.merge(latest_df)
    assert rows_of(totals.read(), "games_played", "total_kills") == [(1, 1)]
    totals.merge(latest_df)
    totals.merge(latest_df)
    assert rows_of(totals.read(), "games_played", "total_kills") == [(2, 3)]
