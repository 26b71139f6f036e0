"""Command-line interface: `python -m tapcast JOB DATA_DIR [options]`."""

import argparse
import inspect
import typing
from collections.abc import Sequence
from datetime import date

from tapcast.jobs import discover_jobs
from tapcast.session import get_session

MAX_DISPLAY_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tapcast", description="Weather-driven forecasts of daily water demand."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet to a new folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_kwargs(parameter),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result = job(get_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    return {
        "type": date.fromisoformat if arg_type is date else arg_type,
        "nargs": "+" if typing.get_origin(parameter.annotation) is Sequence else None,
        "default": parameter.default,
        "help": None if parameter.default is None else "default: %(default)s",
    }


if __name__ == "__main__":
    main()
