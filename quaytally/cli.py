"""Run a query, job or stream by name.

Each function's settings are exposed as options; `NAME --help` lists them.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, fields
from datetime import date

from quaytally.catalog import CATALOG
from quaytally.operators.search import Search
from quaytally.session import build_session
from quaytally.settings import AGENTS, Agent, get_agent_names
from quaytally.sinks.formats import write_csv
from quaytally.sinks.outputs import MissingOutputError, publish_table
from quaytally.sources.tables import SourceError


def main(
    argv: Sequence[str] | None = None,
    catalog: Mapping[str, Callable] = CATALOG,
    program: str = "quaytally",
) -> None:
    """Run the `catalog` entry named on the command line and show the first rows of its result."""
    options = vars(_build_parser(catalog, program).parse_args(argv))
    name, data_dir, output_dir = map(options.pop, ("name", "data", "output"))
    csv_dir = options.pop("csv")
    rows_to_show = options.pop("show")
    entry = catalog[name]
    if "search" in inspect.signature(entry).parameters:
        search_kwargs = {
            field.name: options.pop(f"search_{field.name}") for field in fields(Search)
        }
        options["search"] = Search(**search_kwargs)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quaytally").setLevel(logging.INFO)
    spark = build_session()
    try:
        if _writes_output(entry):
            result_df = entry(spark, data_dir, output_dir, **options)
        else:
            result_df = entry(spark, data_dir, **options)
            result_df = (
                publish_table(result_df, f"{output_dir}/{name}")
                if output_dir
                else result_df
            )
    except (SourceError, MissingOutputError) as error:
        raise SystemExit(f"{name}: {error}") from error
    if csv_dir:
        write_csv(result_df, csv_dir)
    if rows_to_show:
        result_df.show(rows_to_show)


def _build_parser(
    catalog: Mapping[str, Callable], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, entry in catalog.items():
        description = inspect.getdoc(entry)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="the folder with the raw tables"
        )
        subparser.add_argument(
            "--output", required=_writes_output(entry), help="the folder to write to"
        )
        subparser.add_argument("--csv", help="a new folder for the result as CSV files")
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        for parameter in inspect.signature(entry).parameters.values():
            if parameter.annotation == "Search":
                defaults = asdict(parameter.default)
                for field in fields(Search):
                    _add_option(
                        subparser,
                        f"search_{field.name}",
                        field.type,
                        defaults[field.name],
                    )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                default = (
                    date.today() if parameter.name == "run_date" else parameter.default
                )
                _add_option(subparser, parameter.name, parameter.annotation, default)
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: str, default
) -> None:
    kwargs_by_type = {
        "bool": {"action": argparse.BooleanOptionalAction},
        "str": {},
        "int": {"type": int},
        "float": {"type": float},
        "date": {"type": date.fromisoformat},
        "Agent": {"type": _parse_agent},
        "Sequence[str]": {"nargs": "*"},
        "Sequence[int]": {"type": int, "nargs": "+"},
        "Sequence[date]": {"type": date.fromisoformat, "nargs": "+"},
        "Sequence[Agent]": {"type": _parse_agent, "nargs": "+"},
        "Sequence[Sequence[Agent]]": {
            "type": _parse_agent_list,
            "nargs": "*",
            "metavar": "AGENT,...",
        },
    }
    help_text = "" if "Agent" in annotation else "default: %(default)s"
    option = "--" + name.replace("_", "-")
    parser.add_argument(
        option,
        default=default,
        help=help_text,
        **kwargs_by_type[annotation.removesuffix(" | None")],
    )


def _writes_output(entry: Callable) -> bool:
    return "output_dir" in inspect.signature(entry).parameters


def _parse_agent(name: str) -> Agent:
    for agent in AGENTS:
        if agent.name == name.upper():
            return agent
    raise argparse.ArgumentTypeError(
        f"{name} is none of the agents {get_agent_names(AGENTS)}"
    )


def _parse_agent_list(names: str) -> list[Agent]:
    return [_parse_agent(name) for name in names.split(",")]
