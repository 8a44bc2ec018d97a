"""Test match document parsing and validation. The corrupted payloads are synthetic."""

import json
import random
import re
from decimal import Decimal

import pytest

from draftlens.operators import documents, facts
from tests.builders import (
    MISSING,
    document,
    file_rows,
    files,
    frame,
    full_teams,
    info,
    participant,
    rows_of,
)

CASES = {
    "sound": (document(), None),
    "indented": (json.dumps(json.loads(document()), indent=2) + "\n", None),
    "without participants": (document(participants=[]), None),
    "without role or version": (
        document(participants=[participant(role=MISSING)], gameVersion=MISSING),
        None,
    ),
    "quoted values": (
        document(
            participants=[participant(win="false", kills="7")], gameDuration="1800"
        ),
        None,
    ),
    "unreadable": (None, "not_object"),
    "blank": ("  ", "not_object"),
    "null": ("null", "not_object"),
    "array": (f"[{document()}]", "not_object"),
    "cut off": (document()[:-1], "not_object"),
    "trailing text": (document() + " x", "not_object"),
    "reopens an array": (document() + '],"x":[1', "not_object"),
    "closes an envelope": (document() + '],"closed":true} junk', "not_object"),
    "opens an envelope": ('{}],"items":[{},' + document(), "not_object"),
    "a number as key": (
        "{1.0000000000001: 2, " + document(gameDuration="900")[1:],
        "not_object",
    ),
    "two documents": (f"{document()},{document()}", "not_object"),
    "single quotes": (document().replace('"', "'"), "not_object"),
    "not a number": (document(gameDuration=float("nan")), "not_object"),
    "error body": ('{"status": {"status_code": 404}}', "no_info"),
    "info is an array": (
        '{"metadata": {"matchId": "M1"}, "info": [{"gameDuration": 1}]}',
        "no_info",
    ),
    "info in another case": (document().replace('"info"', '"Info"'), "no_info"),
    "without an id": (document(MISSING), "no_match_id"),
    "metadata is text": (json.dumps({"metadata": "M1", "info": info()}), "no_match_id"),
    "null duration": (
        document(gameDuration=None, participants=MISSING),
        "bad_duration",
    ),
    "duration is a flag": (document(gameDuration=True), "bad_duration"),
    "participants is an object": (
        document(participants=participant()),
        "no_participants",
    ),
    "null participant": (
        document(participants=[participant(), None]),
        "bad_participant",
    ),
    "last participant lacks kills": (
        document("M1", [*full_teams(), participant(kills=MISSING)]),
        "bad_participant",
    ),
    "kills is text": (
        document(participants=[participant(kills="n/a")]),
        "bad_participant",
    ),
    "win is a number": (document(participants=[participant(win=1)]), "bad_participant"),
}


@pytest.fixture(scope="module")
def reasons(spark):
    cases_df = frame(
        spark,
        "name string, payload string",
        [(name, case[0]) for name, case in CASES.items()],
    )
    return dict(rows_of(documents.parse_documents(cases_df), "name", "reason"))


@pytest.mark.parametrize("name", CASES)
def test_assigns_expected_malformed_reason(reasons, name):
    assert reasons[name] == CASES[name][1]


def test_quoted_and_unquoted_numbers_are_truncated_toward_zero(spark):
    players = [
        participant(kills=kills) for kills in (7, "7", 7.9, "-7.9", 1e2, 2**53 + 1)
    ]
    flat_df = documents.flatten(
        documents.parse_well_formed_matches(
            files(spark, [document(participants=players)])
        )
    )
    assert rows_of(flat_df, "slot", "kills") == list(
        enumerate([7, 7, 7, -7, 100, 2**53 + 1])
    )


def test_parses_duplicate_keys_and_high_precision_decimals_without_loss(spark):
    players = [
        participant("1.99999999999999999999, é", kills=kills)
        for kills in ("1", "<a>", "<b>", "-0.5", "12e-1")
    ]
    text = document(participants=players, gameDuration="<c>").replace(
        '"kills"', '"x": 1, "x": 2, "kills"'
    )
    for placeholder, literal in (
        ("a", "1e2"),
        ("b", '"0.99999999999999999999999e1"'),
        ("c", "899.99999999999999999999"),
    ):
        text = text.replace(f'"<{placeholder}>"', literal)
    flat_df = documents.flatten(
        documents.parse_well_formed_matches(files(spark, [text]))
    )
    assert rows_of(flat_df, "slot", "kills") == list(enumerate([1, 100, 9, 0, 1]))
    assert set(rows_of(flat_df, "champion_name", "game_duration")) == {
        ("1.99999999999999999999, é", 899)
    }


def test_non_object_participant_is_rejected_even_with_duplicate_keys(spark):
    non_objects = (7, "text", [participant()], json.dumps(participant()))
    texts = [document(participants=[participant(), value]) for value in non_objects]
    texts.append(texts[-1].replace('"{', r'"\u007b'))
    texts += [text.replace('"kills"', '"x": 1, "x": 2, "kills"', 1) for text in texts]
    assert (
        rows_of(documents.parse_documents(files(spark, texts)), "reason")
        == [("bad_participant",)] * 10
    )


def test_valid_rows_excludes_remakes_and_missing_roles(spark):
    players = [
        participant(role=role) for role in ("TOP", "", None, MISSING, " ", "OTHER")
    ]
    payloads = [
        document("remake", players, gameDuration=899),
        document("game", players, gameDuration=900),
    ]
    valid_df = documents.valid_rows(files(spark, payloads))
    assert rows_of(valid_df, "match_id", "team_position") == [
        ("game", " "),
        ("game", "OTHER"),
        ("game", "TOP"),
    ]


def test_malformed_ratio_check_allows_at_most_ten_percent(spark):
    rows = file_rows([document()] * 9 + [""], "one of ten") + file_rows(
        [document()] * 17 + [None, "x"], "two of 19"
    )
    result_df = documents.check_malformed_ratio(
        documents.parse_documents(frame(spark, "match_files", rows)), ["run_folder"]
    )
    assert rows_of(result_df) == [
        ("one of ten", 10, 1, 0.1, True),
        ("two of 19", 19, 2, 2 / 19, False),
    ]


def test_facts_use_latest_well_formed_document_per_match(spark):
    payloads = [
        document("kept", [participant("Early")]),
        document("kept", [participant("Late")]),
        document("kept", [participant("Broken", kills=None)]),
        document("remade"),
        document("remade", gameDuration=200),
    ]
    assert rows_of(
        facts.from_files(files(spark, payloads)), "match_id", "champion_name"
    ) == [("kept", "Late")]


def test_first_seat_flags_lowest_slot_with_role_per_player(spark):
    players = [
        ("a", ""),
        ("a", "TOP"),
        ("b", "TOP"),
        ("a", "TOP"),
        ("", "TOP"),
        (None, "TOP"),
    ]
    files_df = files(
        spark,
        [
            document(
                "M1", [participant(role=role, puuid=puuid) for puuid, role in players]
            )
        ],
    )
    expected = [(1, True), (2, True), (3, False), (4, False), (5, False)]
    assert rows_of(facts.from_files(files_df), "slot", "first_seat") == expected


def test_malformed_reasons_match_reference_parser(spark):
    rng = random.Random(3)
    payloads = [make_corrupted_document(rng) for _ in range(3_000)]
    results = rows_of(
        documents.parse_documents(files(spark, payloads)), "payload", "reason"
    )
    assert [
        row for row in results if row[1] != reference_malformed_reason(row[0])
    ] == []
    assert len({reason for _, reason in results}) == 7


def make_corrupted_document(rng: random.Random) -> str:
    """Return a match document with either a few values or a few characters randomly replaced."""
    match = json.loads(document("M1", [participant(), participant()]))
    objects = [match, match["metadata"], match["info"], *match["info"]["participants"]]
    values = [
        None,
        "",
        "x",
        "12",
        "1.5",
        "true",
        True,
        0,
        2.5,
        [],
        [1],
        [{}],
        {},
        {"kills": 1},
    ]
    if rng.random() < 0.7:
        for target in rng.sample(objects, rng.randint(1, 2)):
            target[rng.choice(list(target))] = rng.choice(values)
        return json.dumps(match)
    text = json.dumps(match)
    pos = rng.randrange(len(text))
    return (
        text[:pos]
        + rng.choice(["", *"{}[]\",:0\\\n'"])
        + text[pos + rng.randrange(3) :]
    )


def reference_malformed_reason(payload: str) -> str | None:
    def get_field(value, key):
        return value.get(key) if isinstance(value, dict) else None

    def is_number(value):
        return type(value) in (int, Decimal) or bool(
            isinstance(value, str) and re.fullmatch(r"-?\d+(\.\d+)?", value)
        )

    def is_complete(player):
        win = get_field(player, "win")
        scores = (get_field(player, key) for key in ("kills", "deaths", "assists"))
        has_result = isinstance(win, bool) or win in ("true", "false")
        return (
            get_field(player, "championName") is not None
            and has_result
            and all(map(is_number, scores))
        )

    try:
        match = json.loads(payload, parse_float=Decimal)
    except ValueError:
        return "not_object"
    match_info = get_field(match, "info")
    players = get_field(match_info, "participants")
    checks = {
        "not_object": isinstance(match, dict),
        "no_info": isinstance(match_info, dict),
        "no_match_id": get_field(get_field(match, "metadata"), "matchId") is not None,
        "bad_duration": is_number(get_field(match_info, "gameDuration")),
        "no_participants": isinstance(players, list),
        "bad_participant": isinstance(players, list) and all(map(is_complete, players)),
    }
    return next((reason for reason, passed in checks.items() if not passed), None)
