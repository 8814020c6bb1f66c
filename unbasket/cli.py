"""Run any job from the command line: ``python -m unbasket <job> <input_dir> [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from unbasket import jobs, streaming
from unbasket.session import build_session


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in the job packages whose first parameters are ``spark`` and ``input_dir``."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and [
                    *inspect.signature(function).parameters
                ][:2] == ["spark", "input_dir"]:
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def build_parser(
    jobs_by_name: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help and its keyword parameters as options."""
    parser = argparse.ArgumentParser(
        prog="unbasket", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in jobs_by_name.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(job=job)
        command.add_argument("input_dir", help="the folder to read")
        command.add_argument(
            "--result-dir",
            help="a new folder for the result; without it the first rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if isinstance(default, bool):
                command.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=default
                )
            else:
                command.add_argument(
                    flag, type=int if isinstance(default, int) else str, default=default
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs_by_name: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the requested job from ``jobs_by_name``, which defaults to the delivery jobs from :func:`find_jobs`."""
    options = vars(build_parser(jobs_by_name or find_jobs()).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("unbasket").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(50, truncate=60)
