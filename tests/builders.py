"""Builders for small test inputs. All names, ids and results are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from draftlens.operators.facts import FACTS_SCHEMA
from draftlens.settings import ROLES
from draftlens.sources.tables import SCHEMAS, Feeds

RUN_TIME = datetime(2026, 3, 2, 6, tzinfo=UTC)
MONDAY = datetime(2026, 1, 19, tzinfo=UTC)
# Sentinel value that omits the key from the JSON object.
MISSING = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema. Omitted values are null."""
    fields = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Build a DataFrame; `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables as Parquet, empty unless rows are given, and return the directory path."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(
            arrow_table(schema, tables.get(name, ())),
            data_dir / f"{name}.parquet/part-0.parquet",
        )
    return str(data_dir)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns, as sorted tuples with nulls first."""
    selected_df = result.select(*columns) if columns else result
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def participant(
    champion: str = "Ash", role: str = "TOP", win: bool = True, **fields
) -> dict:
    """Build a participant object; `fields` add or override JSON keys."""
    defaults = {
        "championName": champion,
        "teamPosition": role,
        "win": win,
        "kills": 3,
        "deaths": 2,
        "assists": 5,
    }
    return _without_missing(defaults | fields)


def full_teams() -> list[dict]:
    """Build ten participants, one per role on each of two teams. The first team wins."""
    return [
        participant(
            f"{role.title()}{team}",
            role,
            team == 100,
            teamId=team,
            puuid=f"{role}-{team}",
        )
        for team in (100, 200)
        for role in ROLES
    ]


def info(participants: object = None, **fields) -> dict:
    """Build the `info` object of a match; `fields` add or override JSON keys."""
    base = {
        "gameDuration": 1800,
        "gameVersion": "21.9.1.1",
        "gameStartTimestamp": epoch_millis(MONDAY),
    }
    return _without_missing(
        base
        | {"participants": full_teams() if participants is None else participants}
        | fields
    )


def document(match_id: object = "M1", participants: object = None, **fields) -> str:
    """Build a match document as a JSON string."""
    return json.dumps(
        {
            "metadata": _without_missing({"matchId": match_id}),
            "info": info(participants, **fields),
        }
    )


def champion_documents(
    champion: str, wins: int, games: int, role: str = "TOP", **fields
) -> list[str]:
    """Build one match document per game for a champion, who wins the first `wins` games."""
    prefix = f"{champion}-{role}-{fields.get('gameVersion')}"
    return [
        document(
            f"{prefix}-{game}", [participant(champion, role, game < wins)], **fields
        )
        for game in range(games)
    ]


def file_rows(
    payloads: Iterable[str | None], run_folder: str = "2026-02-25"
) -> list[tuple]:
    """Build `match_files` rows with landing timestamps one second apart."""
    return [
        (
            f"raw/{run_folder}/matches/{index:04}.json",
            run_folder,
            MONDAY + timedelta(seconds=index),
            payload,
        )
        for index, payload in enumerate(payloads)
    ]


def files(
    spark: SparkSession, payloads: Iterable[str | None], run_folder: str = "2026-02-25"
) -> DataFrame:
    """Build a `match_files` DataFrame for a single run folder."""
    return frame(spark, "match_files", file_rows(payloads, run_folder))


def fact_row(match_id: object, slot: int = 0, **columns) -> dict:
    """Build a fact table row; `columns` add or override values."""
    defaults = {
        "team_id": 100,
        "champion_name": "Ash",
        "team_position": "TOP",
        "win": True,
        "patch": "21.9",
    }
    metrics = {
        "kills": 3,
        "deaths": 2,
        "assists": 5,
        "minions": 180,
        "gold": 11_000,
        "game_duration": 1800,
    }
    identity = {
        "match_id": str(match_id),
        "slot": slot,
        "first_seat": columns.get("puuid") is not None,
    }
    return defaults | metrics | identity | {"game_start": MONDAY} | columns


def facts(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the fact table schema."""
    return frame(spark, FACTS_SCHEMA, rows)


def feed_rows(responses: dict[str, str | None]) -> dict[str, list[tuple]]:
    """Build feed rows from responses by match id. A tracked player played each match a day before `RUN_TIME`."""
    return {
        "ladder_pages": [
            ("CHALLENGER", 1, pos, None, f"s-{match}")
            for pos, match in enumerate(responses)
        ],
        "player_directory": [(f"s-{match}", f"p-{match}") for match in responses],
        "match_history": [
            (f"p-{match}", match, 420, RUN_TIME - timedelta(days=1))
            for match in responses
        ],
        "match_documents": [
            (match, payload, RUN_TIME) for match, payload in responses.items()
        ],
    }


def feeds(spark: SparkSession, responses: dict[str, str | None]) -> Feeds:
    """Build `Feeds` from the output of `feed_rows`."""
    return Feeds(
        **{
            name: frame(spark, name, rows)
            for name, rows in feed_rows(responses).items()
        }
    )


def epoch_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds."""
    return round(dt.timestamp() * 1000)


def _without_missing(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not MISSING}
