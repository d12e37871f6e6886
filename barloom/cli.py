"""Run any job from the command line; its parameters become options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from barloom.catalog import JOBS
from barloom.session import build_session


def _get_argument_type(default: object) -> Callable[[str], object]:
    if dataclasses.is_dataclass(default):
        return lambda text: dataclasses.replace(default, **json.loads(text))
    return type(default) if isinstance(default, int | float) else str


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    display_default = (
        json.dumps(dataclasses.asdict(default))
        if dataclasses.is_dataclass(default)
        else default
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=default,
        type=_get_argument_type(default),
        nargs="+" if parameter.annotation.startswith("Sequence") else None,
        help=None if default is None else f"default: {display_default}",
    )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    master = options.pop("master")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()
