"""Command-line interface. Run ``python -m daycast --help`` to list the jobs."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import get_args

from daycast.jobs import JOBS
from daycast.models.settings import DEFAULT_SETTINGS, BoostSettings
from daycast.recipes import SOLAR_VIEWS, UnknownLabelPolicy
from daycast.session import build_session
from daycast.sources.downloads import DOWNLOADED_TABLES, import_downloads
from daycast.store.maintenance import compact_store, list_models
from daycast.store.tables import OnFailure

# Commands that run only for their side effects and have no result to display.
ACTIONS = {"import_downloads": import_downloads, "compact_store": compact_store}
COMMANDS = {**JOBS, "list_models": list_models, **ACTIONS}


def version_or_alias(text: str) -> int | str:
    """Parse a string of digits as a version number and treat anything else as an alias."""
    return int(text) if text.isdigit() else text


def boost_settings(text: str) -> BoostSettings:
    """Apply overrides from a JSON object to the default boosting settings."""
    return replace(DEFAULT_SETTINGS, **json.loads(text))


# Maps each command parameter to its CLI flag and argparse keyword arguments.
OPTIONS = {
    "data_dir": (
        "--input",
        {"metavar": "FOLDER", "help": "folder of the input tables"},
    ),
    "store_dir": (
        "--store",
        {
            "metavar": "FOLDER",
            "help": "feature store; without one, a job gets a new, empty one",
        },
    ),
    "model_version": (
        "--model-version",
        {"type": version_or_alias, "help": "number or alias (default: the newest)"},
    ),
    "settings": (
        "--boosting",
        {
            "type": boost_settings,
            "metavar": "JSON",
            "help": 'for instance {"trees": 100}',
        },
    ),
    "table_version": (
        "--table-version",
        {"type": int, "help": "version of the stored tables (default: the newest)"},
    ),
    "open_future": (
        "--open-future",
        {
            "choices": get_args(UnknownLabelPolicy),
            "help": "what to do with unknown labels",
        },
    ),
    "solar_source": (
        "--solar-source",
        {"choices": list(SOLAR_VIEWS), "help": "solar product to train on"},
    ),
    "publish_dir": (
        "--publish",
        {
            "metavar": "FOLDER",
            "help": "for the documents (default: published/ in the store)",
        },
    ),
    "cutoff": (
        "--cutoff",
        {"type": datetime.date.fromisoformat, "help": "first day of the test set"},
    ),
    "day": ("--day", {"type": datetime.date.fromisoformat, "help": "day to look up"}),
    "save": (
        "--save",
        {"action": "store_true", "help": "also write the result to the store"},
    ),
    "start": (
        "--start",
        {"type": datetime.date.fromisoformat, "help": "first day to read"},
    ),
    "end": (
        "--end",
        {"type": datetime.date.fromisoformat, "help": "first day not to read"},
    ),
    "on_failure": (
        "--on-failure",
        {"choices": get_args(OnFailure), "help": "reaction to a bad row"},
    ),
    "folder": (
        "--downloads",
        {"metavar": "FOLDER", "help": "folder of the downloaded files"},
    ),
    "table": (
        "--table",
        {"choices": DOWNLOADED_TABLES, "help": "input table that the files belong in"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, using its docstring for help and its signature for options."""
    parser = argparse.ArgumentParser(
        "daycast", description="Space-weather features and storm forecasts on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, func in COMMANDS.items():
        description = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(func).parameters.values()
        for parameter in parameters:
            flag, kwargs = OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                dest=parameter.name,
                required=required,
                default=argparse.SUPPRESS,
                **kwargs
            )
        if name not in ACTIONS:
            subparser.add_argument(
                "--output",
                metavar="FOLDER",
                help="new folder for the result (default: show it)",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Spark runs in local mode unless ``spark-submit`` selects a cluster."""
    args = vars(build_parser().parse_args(argv))
    name = args.pop("command")
    output_dir = args.pop("output", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("daycast").setLevel(logging.INFO)
    result = COMMANDS[name](build_session(), **args)
    if output_dir:
        result.write.parquet(output_dir)
    elif name not in ACTIONS:
        result.show()
