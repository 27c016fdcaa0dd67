"""Command-line interface: ``python -m callcast <job> <data_dir> [options]``.

Each job's help text is generated from its docstring, and its options from its keyword parameters.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from callcast.plans import (
    audits,
    comparisons,
    curves,
    exploration,
    forest,
    loading,
    logistic,
    preparation,
    reports,
    sampling,
    steps,
)
from callcast.runtime import build_session
from callcast.streaming import calls, scores

_JOB_MODULES = (
    reports,
    loading,
    preparation,
    sampling,
    exploration,
    audits,
    logistic,
    forest,
    curves,
    comparisons,
    calls,
    scores,
    steps,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions in ``modules`` whose first parameters are (spark, data_dir)."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="folder that holds the input tables")
    common.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print when not saving",
    )

    parser = argparse.ArgumentParser(
        prog="callcast", description="Run one job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty or default is None:
                job_parser.add_argument(
                    option, required=default is parameter.empty, metavar="PATH"
                )
            else:
                job_parser.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, master, output_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("callcast").setLevel(logging.INFO)
    result = jobs[job_name](build_session(master), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=40)
