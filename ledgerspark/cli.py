"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from ledgerspark.jobs import Job, discover_jobs
from ledgerspark.operators.conditional import Line
from ledgerspark.scope import Period
from ledgerspark.session import build_session
from ledgerspark.sources.formats import FORMATS
from ledgerspark.sources.tables import Layout, Store

_PARSERS = {
    Period: Period.parse,
    Line: Line.from_json,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "data_dir", "output")
    ]


def _is_option_group(parameter: inspect.Parameter) -> bool:
    """Check whether a parameter is a dataclass, such as a scope, whose fields become separate options."""
    return (
        dataclasses.is_dataclass(parameter.annotation)
        and parameter.annotation not in _PARSERS
    )


def _add_option(add_argument: Callable, name: str, arg_type: Any, default: Any) -> None:
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    help_default = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    kwargs = {
        "default": default,
        "help": None if help_default in (None, "") else f"default: {help_default}",
    }
    if get_origin(arg_type) is Sequence:
        (arg_type,) = get_args(arg_type)
        kwargs["nargs"] = "*"
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs |= {
            "type": _PARSERS.get(arg_type, arg_type),
            "metavar": arg_type.__name__.upper(),
        }
    add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "--data",
        required=True,
        nargs="+",
        metavar="FOLDER",
        help="the books; the first folder with a table wins",
    )
    subparser.add_argument(
        "--output", metavar="FOLDER", help="where to keep the job's tables"
    )
    subparser.add_argument(
        "--export",
        choices=FORMATS,
        help="also write the result as the table <job>_<format>",
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    for option in _get_job_options(job):
        if _is_option_group(option):
            group = subparser.add_argument_group(
                option.name, inspect.getdoc(option.annotation)
            )
            for field in dataclasses.fields(option.annotation):
                _add_option(
                    group.add_argument,
                    field.name,
                    field.type,
                    getattr(option.default, field.name),
                )
        else:
            _add_option(
                subparser.add_argument, option.name, option.annotation, option.default
            )
        if option.name == "period":
            _add_option(
                subparser.add_argument,
                "first_fiscal_month",
                int,
                option.default.first_fiscal_month,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="ledgerspark", description="Run a job on double-entry books."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_options(subparser, job)
    return parser


def build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """Build a job's keyword arguments from its parsed options."""
    kwargs = {}
    for option in _get_job_options(job):
        if _is_option_group(option):
            fields = dataclasses.fields(option.annotation)
            kwargs[option.name] = option.annotation(
                **{field.name: getattr(args, field.name) for field in fields}
            )
        else:
            kwargs[option.name] = getattr(args, option.name)
    if "period" in kwargs:
        kwargs["period"] = dataclasses.replace(
            args.period, first_fiscal_month=args.first_fiscal_month
        )
    return kwargs


def _run_job(job: Job, args: argparse.Namespace) -> None:
    kwargs = build_job_kwargs(job, args)
    spark = build_session(f"ledgerspark {args.job}")
    store = Store(spark, args.output)
    writes_tables = "output" in inspect.signature(job).parameters
    if writes_tables:
        kwargs["output"] = store.path
    result = job(spark, args.data, **kwargs)
    if args.output and not writes_tables:
        result = store.publish(args.job, result)
    if args.export:
        store.publish(f"{args.job}_{args.export}", result, Layout(args.export))
    if args.show:
        result.show(args.show, truncate=40)
    if writes_tables or args.output:
        print(f"The tables are in {store.path}", file=sys.stderr)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. If it writes no tables itself, its result is written to `--output` under the job's name."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.export and not args.output:
        parser.error("--export needs --output")
    try:
        _run_job(discover_jobs()[args.job], args)
    except (FileNotFoundError, ValueError) as error:
        print(f"ledgerspark: {error}", file=sys.stderr)
        return 2
    return 0
