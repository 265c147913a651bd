"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
import threading
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame

from intentloop import plans, streaming
from intentloop.plans.training.release import QualityGateError
from intentloop.session import create_cluster_session

logger = logging.getLogger(__name__)

JobRegistry = dict[str, Callable[..., DataFrame]]

_PARSERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}
_ROWS_TO_SHOW = 20


def discover_jobs() -> JobRegistry:
    """Collect the jobs from every module in the `plans` and `streaming` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> JobRegistry:
    """Return the public functions defined in a module that take `spark` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        hints = function.__annotations__
        is_job = "spark" in hints and hints.get("return") is DataFrame
        if (
            is_job
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> int:
    """Run one job and return the exit status: 0 on success, 1 if a quality gate fails."""
    offered = offered or discover_jobs()
    options = vars(_build_parser(offered).parse_args(argv))
    job = offered[options.pop("job")]
    result_path = options.pop("result")
    if options.pop("live", False):
        options["until"] = _install_shutdown_handler()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("intentloop").setLevel(logging.INFO)
    try:
        result_df = job(create_cluster_session(), **options)
    except QualityGateError as error:
        logger.error("%s", error)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(_ROWS_TO_SHOW, truncate=40)
    return 0


def _build_parser(offered: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="intentloop", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--result", help="save the result here as Parquet, instead of showing it"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if parameter.name == "until":
        parser.add_argument(
            "--live", action="store_true", help="keep running until terminated"
        )
    elif parameter.name == "run_time":
        parser.add_argument(flag, type=_PARSERS[arg_type], help="default: now")
    elif arg_type in _PARSERS and parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=_PARSERS[arg_type])
    elif arg_type in _PARSERS:
        parser.add_argument(
            flag,
            type=_PARSERS[arg_type],
            nargs="*" if typing.get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def _install_shutdown_handler() -> Callable[[], bool]:
    """Trap SIGTERM and return a shutdown predicate, so a stream can flush before exiting."""
    shutdown_event = threading.Event()
    signal.signal(signal.SIGTERM, lambda *_: shutdown_event.set())
    return shutdown_event.is_set
