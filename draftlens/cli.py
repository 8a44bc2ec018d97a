"""Champion statistics from ranked match data. Each command prints its outcome as JSON, and exits with 1 if it fails."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from draftlens import catalog
from draftlens.commands import STREAM_INPUTS, Commands
from draftlens.plans import analyses
from draftlens.plans.catch_up import DAILY_RUN_TIME
from draftlens.plans.erasure import StatisticsChangedError
from draftlens.plans.refresh import BatchRejectedError
from draftlens.session import build_session
from draftlens.settings import DEFAULTS, Settings

logger = logging.getLogger("draftlens")

_FOLDER_HELP = {
    "tables": "folder of landed Parquet tables",
    "workspace": "folder for state and results",
    "files": "folder in the collectors' file layout",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the command that `arguments` name, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        outcome = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in catalog.discover_queries().items()
        }
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logger.setLevel(logging.INFO)
        try:
            outcome = options.action(
                Commands(
                    build_session(f"draftlens {options.command}", options.local),
                    options,
                )
            )
        except (
            BatchRejectedError,
            StatisticsChangedError,
            FileNotFoundError,
            FileExistsError,
        ) as error:
            logger.error("%s failed: %s", options.command, error)
            return 1
    print(json.dumps(outcome, indent=2, default=str))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="draftlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def command(action: Callable, *folders: str) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        sub.set_defaults(action=action, workspace=None, settings=DEFAULTS, patch=None)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, help=_FOLDER_HELP[folder])
        sub.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="ISO time of the run, UTC without a zone",
        )
        sub.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine and not through spark-submit",
        )
        if "workspace" in folders:
            sub.add_argument(
                "--settings",
                type=_settings,
                metavar="JSON",
                help='such as {"min_games": 25}',
            )
        return sub

    weekly = command(Commands.weekly, "tables", "workspace")
    weekly.add_argument(
        "--dry-run",
        action="store_true",
        help="ingest nothing and republish the newest run",
    )
    daily = command(Commands.daily, "tables", "workspace")
    daily.add_argument("task", choices=["ingest", "transform", "output"])
    replay = command(Commands.replay, "files", "workspace")
    backfill = command(Commands.backfill, "tables", "workspace")
    for publishing in (weekly, daily, replay, backfill):
        publishing.add_argument(
            "--patch",
            help="the patch to report on, such as 21.9; by default the newest",
        )
    patches = command(Commands.patches, "tables", "workspace")
    patches.add_argument("--only", nargs="+", metavar="PATCH", help="such as 21.8 21.9")
    catch_up = command(Commands.catch_up, "tables", "workspace")
    for end in ("first", "last"):
        catch_up.add_argument(
            f"--{end}",
            required=True,
            type=date.fromisoformat,
            help=f"date of the {end} missed run",
        )
    catch_up.add_argument(
        "--at",
        type=time.fromisoformat,
        default=DAILY_RUN_TIME,
        help="the runs' UTC time of day",
    )
    command(Commands.repair, "tables", "workspace")
    mending = command(Commands.replay_quarantine, "tables", "workspace")
    mending.add_argument(
        "--renamed", required=True, action="append", nargs=2, metavar=("USUAL", "NEW")
    )
    maintain = command(Commands.maintain, "workspace")
    maintain.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the first date to keep; by default all are kept",
    )
    command(Commands.migrate, "workspace")
    erase = command(Commands.erase, "workspace")
    erase.add_argument(
        "--puuids",
        required=True,
        help="a text file, or a folder of them, with one puuid per line",
    )
    season = command(Commands.season, "tables", "workspace")
    season.add_argument(
        "--since", default="", metavar="YYYY-MM-DD", help="the first run folder to read"
    )
    warehouse = command(Commands.warehouse, "tables", "workspace")
    warehouse.add_argument("--source", help="name of a raw table in the catalog")
    warehouse.add_argument(
        "--database", help="where to build the models; by default the current database"
    )
    command(Commands.history, "tables", "workspace")
    command(Commands.facts, "tables", "workspace")
    analyze = command(Commands.analyze, "workspace")
    analyze.add_argument(
        "--only",
        nargs="+",
        choices=analyses.get_available_analyses(),
        metavar="NAME",
        help="%(choices)s",
    )
    command(Commands.import_tables, "tables", "workspace")
    command(Commands.import_files, "files", "workspace")
    compact = command(Commands.compact, "files", "tables")
    compact.add_argument(
        "--runs",
        nargs="+",
        metavar="YYYY-MM-DD",
        help="the run folders to copy; by default all",
    )
    command(Commands.export, "workspace", "files")
    stream = command(Commands.stream, "tables", "workspace")
    stream.add_argument("job", choices=STREAM_INPUTS)
    stream.add_argument("--every", metavar="INTERVAL", help='such as "5 minutes"')
    stream.add_argument(
        "--max-batch-bytes",
        type=int,
        help="the most input that one micro-batch may read",
    )
    query = command(Commands.query, "tables")
    query.add_argument(
        "name",
        choices=catalog.discover_queries(),
        metavar="name",
        help="see the list command",
    )
    query.add_argument("--output", help="a new folder for the rows, as Parquet")
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _settings(overrides: str) -> Settings:
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in json.loads(overrides).items()
    }
    return dataclasses.replace(DEFAULTS, **values)
