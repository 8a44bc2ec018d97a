"""A small league dataset covering every edge case that the jobs must handle.

All data is synthetic, including the deliberately corrupted documents and state files.
"""

import json
import random
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

from draftlens.settings import ROLES
from tests.builders import (
    MISSING,
    MONDAY,
    RUN_TIME,
    info,
    epoch_millis,
    participant,
    write_tables,
)

# The id shared by all hidden accounts. It fills about a third of the participant slots.
HIDDEN = "hidden"

_NUM_PLAYERS = 90
_NUM_MATCHES = 360
_LAST_RUN = RUN_TIME - timedelta(days=5)
# Names that differ only in case, whitespace or Unicode form, and two whose UTF-16 and code point orders differ.
_CONFUSABLE_NAMES = (
    "Zoé",
    "Zoe\u0301",
    "zoé",
    "Zoé ",
    "\uff3aed",
    "\U0001d419ed",
    "O'Rourke",
)

_EDGE_CASE_PARTICIPANTS = (
    *(
        {"teamPosition": role}
        for role in ("", None, MISSING, "top", " ", "OTHER", "JUNGLE")
    ),
    *({"kills": kills} for kills in ("7", 7.75, "-2.5", "n/a", None, MISSING)),
    *({"win": win} for win in ("true", "false", "n/a", None)),
    *({"puuid": puuid} for puuid in ("", None, MISSING)),
    *({"teamId": team} for team in (MISSING, "200", 300)),
    {"championName": MISSING},
    {"goldEarned": MISSING},
    {"totalMinionsKilled": "many"},
    {"extra": {"kills": [1, {"deaths": 2}]}},
)
_EDGE_CASE_MATCHES = (
    *(
        {"gameVersion": version}
        for version in (MISSING, None, "22", "22.beta.4", "9.24.118.407")
    ),
    *(
        {"gameDuration": duration}
        for duration in (899, 900, 899.9, "1500", "long", MISSING)
    ),
    *({"participants": players} for players in ([], MISSING, "none", [7])),
    {"gameStartTimestamp": MISSING},
    {"gameEndTimestamp": None},
)
_MALFORMED_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "[]",
    "<html></html>",
    "{'info': {}}",
    '{"status": 404}',
    '{"info": {"gameDu',
)


@dataclass(frozen=True)
class _Match:
    match_id: str
    start: datetime
    players: list[str]
    info: dict

    def text(self, indent: int | None = None, **overrides) -> str:
        document = {
            "metadata": {"matchId": self.match_id, "participants": self.players},
            "info": self.info | overrides,
        }
        return json.dumps(document, indent=indent, ensure_ascii=indent is None)


def write(data_dir: Path, seed: int = 7) -> str:
    """Write the league tables to `data_dir` and return its path."""
    rng = random.Random(seed)
    matches = [_generate_match(index, rng) for index in range(_NUM_MATCHES)]
    landed_matches = [match for match in matches if match.start < _LAST_RUN]
    return write_tables(
        data_dir,
        ladder_pages=_ladder_rows(rng),
        player_directory=_directory_rows(),
        identity_cache=[(f"s{n}", f"p{n}") for n in range(0, 40, 4)]
        + [("s1", ""), ("s3", "p77"), ("s45", "")],
        match_history=_history_rows(matches, rng),
        processed_ledger=[(match.match_id,) for match in landed_matches[3:]]
        + [("gone",)],
        match_documents=_response_rows(matches[-80:], rng),
        match_files=_files(landed_matches, rng),
        raw_matches=_raw_load_rows(landed_matches[20:-30], rng),
        state_files=_state_file_rows(),
    )


def _generate_match(index: int, rng: random.Random) -> _Match:
    start = MONDAY + timedelta(days=43 * index // _NUM_MATCHES, hours=rng.randrange(12))
    # Players queue in fixed pairs so that there are premade groups to detect.
    pair_starts = rng.sample(range(0, _NUM_PLAYERS, 2), 6)
    players = [
        f"p{pair_start + offset}" for pair_start in pair_starts for offset in (0, 1)
    ]
    players = [
        HIDDEN if rng.random() < 1 / 3 else player
        for player in players[:5] + players[6:11]
    ]
    winner = rng.choice((100, 200))
    duration = rng.randrange(1000, 3000)
    # The next run's batch is small and must pass the quality gate, so only `_response_rows` corrupts it.
    allow_edge_cases = start < _LAST_RUN
    edge_case_slot = rng.randrange(10) if allow_edge_cases and index % 5 == 0 else None
    participants = []
    for slot, player in enumerate(players):
        role = ROLES[slot % 5]
        team = 100 + slot // 5 * 100
        champion = rng.choices(
            [f"{role[:3]}-a", f"{role[:3]}-b", "Flex", rng.choice(_CONFUSABLE_NAMES)],
            [6, 3, 1, 2],
        )
        fields = {
            "puuid": player,
            "teamId": team,
            "goldEarned": rng.randrange(5_000, 20_000),
        }
        fields |= {name: rng.randrange(12) for name in ("kills", "deaths", "assists")}
        fields |= {
            "totalMinionsKilled": rng.randrange(50) + 50 * (4 - slot % 5),
            "win": team == winner,
        }
        if slot == edge_case_slot:
            fields |= _EDGE_CASE_PARTICIPANTS[index // 5 % len(_EDGE_CASE_PARTICIPANTS)]
        participants.append(participant(champion[0], role, **fields))
    if index % 37 == 0:
        participants = (
            participants[:9] if index % 2 else [*participants, participants[0]]
        )
    fields = {
        "participants": participants,
        "gameDuration": duration,
        "gameVersion": f"21.{min(8 + index // 100, 10)}.1.1",
        "gameStartTimestamp": epoch_millis(start),
        "gameEndTimestamp": epoch_millis(start) + 1000 * duration + 250,
    }
    if allow_edge_cases and index % 10 == 1:
        fields |= _EDGE_CASE_MATCHES[index // 10 % len(_EDGE_CASE_MATCHES)]
    return _Match(f"M{index:03}", start, players, info(**fields))


def _ladder_rows(rng: random.Random) -> list[tuple]:
    def make_entry(tier: str, page: int, pos: int, players: range) -> tuple:
        index = rng.choice(players)
        summoner_id = rng.choices([f"s{index}", "", None], [8, 1, 1])[0]
        puuid = f"p{index}" if index % 3 == 2 else rng.choice(["", None])
        return (
            tier,
            page,
            pos,
            rng.choice([tier, None]),
            summoner_id,
            puuid,
            f"Name {index} ✦",
            index,
        )

    # Two pages are stale: one follows a partial page, the other a missing page.
    pages = {
        ("CHALLENGER", 1): (205, range(20)),
        ("CHALLENGER", 2): (4, range(20)),
        ("CHALLENGER", 3): (5, range(80, 90)),
        ("GRANDMASTER", 0): (2, range(80, 90)),
        ("GRANDMASTER", 1): (205, range(15, 60)),
        ("GRANDMASTER", 3): (5, range(80, 90)),
        ("MASTER", 1): (10, range(60, 80)),
    }
    entries = [
        make_entry(*page, pos, players)
        for page, (size, players) in pages.items()
        for pos in range(size)
    ]
    return [
        *entries,
        ("CHALLENGER", 2, 4, None, None, HIDDEN),
        ("CHALLENGER", 2, 5, None, "s-idle", "p-idle"),
    ]


def _directory_rows() -> list[tuple]:
    mappings = [(f"s{n}", f"p{n}") for n in range(_NUM_PLAYERS) if n % 9]
    chained_mappings = [
        (f"old{n}", f"link{n + offset}") for n in range(12) for offset in (0, 1)
    ]
    return [
        *mappings,
        *mappings[:5],
        *chained_mappings,
        ("s9", None),
        ("s18", ""),
        ("s7", "p70"),
        ("p1", "s1"),
    ]


def _history_rows(matches: list[_Match], rng: random.Random) -> list[tuple]:
    rows = []
    for match in matches:
        queue = rng.choices([420, 440, None], [17, 2, 1])[0]
        rows += [
            (player, match.match_id, queue, match.start) for player in match.players
        ]
    duplicates = [
        (*row[:3], row[3] + timedelta(hours=rng.choice((1, 2, 30))))
        for row in rng.sample(rows, 60)
    ]
    undated = [(*row[:3], None) for row in rng.sample(rows, 20)]
    chained_rows = [
        (f"far{n + offset}", f"F{n}", 420, None) for n in range(3) for offset in (0, 1)
    ]
    return (
        rows
        + duplicates
        + undated
        + chained_rows
        + [("p70", "F0", 420, None), ("island", "I1", 420, MONDAY)]
    )


def _response_rows(matches: list[_Match], rng: random.Random) -> list[tuple]:
    rows = []
    for index, match in enumerate(matches[:-1]):
        fetched_at = match.start + timedelta(
            hours=rng.choice((1, 6, 9)), milliseconds=rng.choice((0, 1500))
        )
        first_payload = (
            match.text()[:-1]
            if index % 25 == 0
            else rng.choices([match.text(), None], [7, 1])[0]
        )
        rows.append((match.match_id, first_payload, fetched_at))
        if rng.random() < 0.2:
            rows.append(
                (
                    match.match_id,
                    match.text(gameDuration=1234),
                    fetched_at + timedelta(hours=rng.randrange(2)),
                )
            )
    return rows + rows[:4]


def _files(matches: list[_Match], rng: random.Random) -> list[tuple]:
    def make_row(
        name: str, folder: str, landed_at: datetime, payload: str | None
    ) -> tuple:
        return f"raw/{folder}/matches/{name}.json", folder, landed_at, payload

    rows = []
    for match in matches:
        landed_at = _LAST_RUN - (_LAST_RUN - match.start) // timedelta(
            days=8
        ) * timedelta(days=8)
        rows.append(
            make_row(
                match.match_id,
                str(landed_at.date()),
                landed_at,
                match.text(rng.choice((None, 2))),
            )
        )
        if rng.random() < 0.12:
            folder = rng.choice(("debug", "2026-2-27", "2026-02-27_copy", "2026-02-20"))
            duplicate = (
                match.text(gameDuration=rng.choice((600, 2000)))
                if rng.random() < 0.5
                else match.text()
            )
            rows.append(
                make_row(
                    match.match_id,
                    folder,
                    landed_at + timedelta(days=rng.randrange(-1, 2)),
                    duplicate,
                )
            )
    malformed = [
        *_MALFORMED_PAYLOADS,
        matches[0].text() + " trailing",
        json.dumps({"info": matches[0].info}),
    ]
    # Schema drift: a field was renamed upstream in two runs. Once it is repaired, only one passes the quality gate.
    for i, folder in enumerate(("2026-02-05", "2026-02-04")):
        rows.append(
            make_row(
                f"renamed{i}",
                folder,
                MONDAY,
                matches[2].text(gameDuration=None, gameLength=1500),
            )
        )
    return rows + [
        make_row(f"broken {i}+%41", "2026-02-04", MONDAY, text)
        for i, text in enumerate(malformed)
    ]


def _raw_load_rows(matches: list[_Match], rng: random.Random) -> list[tuple]:
    rows = [
        (match.match_id, json.dumps(match.info), match.start + timedelta(days=5))
        for match in matches
    ]
    reloaded_rows = [
        (
            match_id,
            text.replace('"deaths": 1,', '"deaths": 0,'),
            loaded_at + timedelta(hours=rng.randrange(2)),
        )
        for match_id, text, loaded_at in rng.sample(rows, 25)
    ]
    malformed = [*_MALFORMED_PAYLOADS, rows[0][1] + " trailing"]
    return (
        rows
        + reloaded_rows
        + [(f"broken{i}", text, MONDAY) for i, text in enumerate(malformed)]
    )


def _state_file_rows() -> list[tuple]:
    contents = {
        "identity_cache": [
            '{"s0": "p0", "s4": "other", "new": "b", "": "p1", "blank": "", "none": null}',
            '{\n  "new": "a",\n  "s\\u00e9": "p\\u00e9"\n}',
            *("{}", '["s1"]', '{"cut": "o', '{"s8": "x"} trailing', "", "null", None),
        ],
        "processed_ledger": [
            '["M010", "old1", "old1", null]',
            '{"old1": true, "old2": false, "old3": null, "old4": {"at": 1}}',
            *("[]", "{}", '"old5"', '["cut', "['old6']", "", "null", None),
        ],
    }
    return [
        (f"{kind}/{n}.json", kind, text)
        for kind, texts in contents.items()
        for n, text in enumerate(texts)
    ]
