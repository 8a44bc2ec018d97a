"""Tests for the data quality checks, with hand-computed expected results. The malformed payloads are synthetic."""

from datetime import timedelta

from draftlens.operators.documents import parse_well_formed_matches
from draftlens.quality import documents, drift
from tests.builders import (
    MONDAY,
    document,
    file_rows,
    files,
    frame,
    full_teams,
    epoch_millis,
    participant,
    rows_of,
)


def test_reports_each_integrity_issue(spark):
    def override_participant(slot, **fields):
        return [
            player | fields if i == slot else player
            for i, player in enumerate(full_teams())
        ]

    matches = {
        "regular": full_teams(),
        "nobody": [],
        "spectator": [*full_teams(), participant(role="", teamId=100)],
        "doubled role": override_participant(0, teamPosition="JUNGLE"),
        "split result": override_participant(0, win=False),
        "mirror": override_participant(5, championName="Top100"),
        "same player": override_participant(5, puuid="TOP-100"),
    }
    files_df = files(
        spark, [document(match_id, players) for match_id, players in matches.items()]
    )
    assert rows_of(
        documents.find_integrity_issues(
            parse_well_formed_matches(files_df, ["puuid", "team_id"])
        ),
        "match_id",
        "issue",
    ) == [
        ("doubled role", "roles"),
        ("mirror", "mirror_pick"),
        *(
            ("nobody", issue)
            for issue in ("participant_count", "roles", "team_sizes", "winner")
        ),
        ("same player", "repeated_player"),
        *(("spectator", issue) for issue in ("participant_count", "team_sizes")),
        ("split result", "winner"),
    ]


def test_schema_drift_detects_renamed_field_and_changed_type(spark):
    baseline = '{"info": {"participants": [{"kills": 1}, {"kills": 2.5}]}}'
    drifted = r'{"info": {"participants": [{"Kills": 1, "\ud800": {"deeper": 1}}, {"kills": "1"}, 7]}}'
    malformed = [None, '{"info": []}', '{"info": {"x": NaN}}', "[" * 100_000]
    rows = file_rows([baseline], "2026-02-01") + file_rows(
        [baseline, drifted, *malformed], "2026-02-02"
    )
    drift_df = drift.detect_schema_drift(frame(spark, "match_files", rows)).filter(
        "run_folder = '2026-02-02'"
    )
    assert rows_of(drift_df.drop("run_folder")) == [
        ("info", "participants", "array", 2, 1.0, False),
        ("participant", "?", "object", 1, 0.5, True),
        ("participant", "Kills", "number", 1, 0.5, True),
        ("participant", "kills", "number", 1, 0.5, False),
        ("participant", "kills", "string", 1, 0.5, True),
    ]


def test_schema_drift_infers_all_json_types_in_jvm_despite_duplicate_keys(spark):
    json_fields = r'"a": "[1]", "b": [], "c": {"x": 1, "x": 2}, "d": false, "e": null, "f": -1e999, "~\"": "true"'
    drift_df = drift.detect_schema_drift(
        files(spark, ['{"info": {' + json_fields + ', "participants": "[{}]"}}'])
    )
    types = [
        "string",
        "array",
        "object",
        "boolean",
        "null",
        "number",
        "string",
        "string",
    ]
    assert rows_of(drift_df, "field", "json_type") == list(
        zip([*"abcdef", "participants", '~"'], types, strict=True)
    )
    assert "Arrow" not in drift_df._jdf.queryExecution().executedPlan().toString()


def test_duplicates_conflict_only_when_stats_differ(spark):
    payloads = [
        document("same"),
        document("same", note="refetched"),
        *[document("changed")] * 2,
    ]
    files_df = files(
        spark, [*payloads, document("changed", gameDuration=1801), "not a document"]
    )
    conflicts_df = documents.find_conflicting_duplicates(
        parse_well_formed_matches(files_df)
    )
    assert rows_of(conflicts_df, "match_id", "files", "versions") == [("changed", 3, 2)]


def test_landing_freshness_floors_delays_and_uses_exact_percentiles(spark):
    payload = document(gameEndTimestamp=epoch_millis(MONDAY))
    delays = [-0.001, -0.001, 86_400.9, 86_401]
    rows = [
        (str(n), "run", MONDAY + timedelta(seconds=delay), payload)
        for n, delay in enumerate(delays)
    ]
    files_df = frame(
        spark, "match_files", [*rows, ("no end", "run", MONDAY, document())]
    )
    assert rows_of(
        documents.landing_freshness(parse_well_formed_matches(files_df))
    ) == [("run", 4, -1, 86_401, 86_401, 1)]
