"""Command-line interface: ``python -m moodtape JOB DATA_DIR [WORK_DIR] [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from datetime import UTC, datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

import moodtape
from moodtape.functions.times import floor_hour
from moodtape.plans import (
    collection,
    health,
    history,
    index,
    ingest,
    learn,
    market,
    prices,
    remote,
    score,
    scrape,
    sentiment,
    urls,
    workflows,
)
from moodtape.session import build_session, scratch_scope
from moodtape.sources.model import ChatEndpoint, Model
from moodtape.streaming import intake, metrics, rescore

Job = Callable[..., DataFrame]

BATCH_MODULES = (
    ingest,
    collection,
    urls,
    remote,
    scrape,
    score,
    prices,
    market,
    index,
    sentiment,
    health,
    learn,
)
JOB_MODULES = (workflows, *BATCH_MODULES, history, intake, metrics, rescore)


def time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp. ``now`` is truncated to the hour so that a quick restart maps to the same run."""
    return (
        floor_hour(datetime.now(UTC)) if text == "now" else datetime.fromisoformat(text)
    )


_FROM_TEXT = {str: str, int: int, float: float, datetime: time}

# The defaults of these parameters are meant for ad hoc Python calls and would be misleading on the CLI.
_ALWAYS_REQUIRED = ("as_of", "keyword")


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return all jobs by name: the modules' public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _cli_parameters(target: Callable) -> Iterator[tuple[inspect.Parameter, type]]:
    """Yield each parameter that maps to a CLI option, or to an option group for a dataclass, with its type."""
    for parameter in inspect.signature(target).parameters.values():
        param_type = parameter.annotation
        if type(None) in get_args(param_type) or Model in get_args(param_type):
            param_type = get_args(param_type)[0]
        if param_type is Model:
            param_type = ChatEndpoint
        if parameter.name not in ("data_dir", "work_dir") and (
            param_type in (bool, *_FROM_TEXT) or is_dataclass(param_type)
        ):
            yield parameter, param_type


def _add_arguments(
    parser: argparse.ArgumentParser,
    target: Callable,
    prefix: str = "",
    optional: bool = False,
) -> None:
    for parameter, param_type in _cli_parameters(target):
        flag = f"--{prefix}{parameter.name}".replace("_", "-")
        if is_dataclass(param_type):
            _add_arguments(
                parser,
                param_type,
                f"{parameter.name}_",
                optional=parameter.default is None,
            )
        elif param_type is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction)
        elif parameter.default is parameter.empty or parameter.name in _ALWAYS_REQUIRED:
            parser.add_argument(
                flag, type=_FROM_TEXT[param_type], required=not optional
            )
        else:
            parser.add_argument(
                flag, type=_FROM_TEXT[param_type], help=f"default: {parameter.default}"
            )


def _collect_kwargs(
    args: argparse.Namespace, target: Callable, prefix: str = ""
) -> dict[str, object]:
    """Return the keyword arguments set on the command line. Omitted ones keep their defaults."""
    kwargs = {}
    for parameter, param_type in _cli_parameters(target):
        if is_dataclass(param_type):
            if fields := _collect_kwargs(args, param_type, f"{parameter.name}_"):
                kwargs[parameter.name] = param_type(**fields)
        elif (value := getattr(args, prefix + parameter.name)) is not None:
            kwargs[parameter.name] = value
    return kwargs


def parse_command(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> tuple[argparse.Namespace, dict[str, object]]:
    """Return the parsed arguments, whose ``job`` is the function to call, and that job's keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="moodtape", description=moodtape.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of the input tables, which are never changed"
        )
        if "work_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "work_dir",
                nargs="?",
                help="folder of the tables that jobs write; default: a new one",
            )
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        _add_arguments(subparser, job)
    args = parser.parse_args(argv)
    try:
        return args, _collect_kwargs(args, args.job)
    except TypeError as missing_field_error:
        parser.error(str(missing_field_error))


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, show or write its result, and remove its scratch tables."""
    args, job_kwargs = parse_command(argv, modules)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(moodtape.__name__).setLevel(logging.INFO)
    directories = [
        getattr(args, name) for name in ("data_dir", "work_dir") if name in args
    ]
    spark = build_session()
    with scratch_scope(spark):
        result_df = args.job(spark, *directories, **job_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)
