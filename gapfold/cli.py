"""Run one job from the command line or ``spark-submit``."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from gapfold import plans
from gapfold.errors import GapfoldError, SettingsError
from gapfold.models.recipes import Recipe
from gapfold.runtime import build_session, releasing_tables

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions in ``modules`` whose first parameters are ``(spark, tables_dir)``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "tables_dir"]
    }


def available_jobs() -> dict[str, Job]:
    """Return all jobs defined in :mod:`gapfold.plans`."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return discover_jobs(
        *[importlib.import_module(module.name) for module in plan_modules]
    )


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=JSON`` strings into keyword arguments. A JSON object overrides fields of the default settings."""
    parameters = inspect.signature(job).parameters
    options: dict[str, object] = {"strict": True} if "strict" in parameters else {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in list(parameters)[2:]:
            raise SettingsError(
                f"{job.__name__} has no option {name}; it takes {list(parameters)[2:]}"
            )
        try:
            value = json.loads(raw_value)
        except ValueError:
            value = raw_value
        default = parameters[name].default
        try:
            if isinstance(default, Recipe):
                value = Recipe.from_settings(default.to_settings() | value)
            elif dataclasses.is_dataclass(default):
                value = dataclasses.replace(default, **value)
        except TypeError as error:
            raise SettingsError(f"cannot set {name} to {raw_value}: {error}") from error
        options[name] = value
    required = [
        name
        for name, parameter in list(parameters.items())[2:]
        if parameter.default is parameter.empty
    ]
    if missing := [name for name in required if name not in options]:
        raise SettingsError(f"{job.__name__} needs the options {missing}")
    return options


@releasing_tables()
def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a job and release its intermediate tables. Return 0 on success, or 1 on invalid input or settings."""
    jobs = jobs or available_jobs()
    jobs_help = "\n".join(
        f"  {name:27}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs.items())
    )
    parser = argparse.ArgumentParser(
        prog="gapfold",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "tables_dir", metavar="TABLES", help="folder of the input tables"
    )
    parser.add_argument("--output", help="workspace folder that the job publishes in")
    parser.add_argument(
        "--result",
        help="new folder for the returned rows as Parquet; otherwise the first are shown",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="an option of the job",
    )
    args = parser.parse_args(arguments)
    job = jobs[args.job]
    try:
        options = parse_job_options(
            job,
            args.set
            + ([f"output_dir={json.dumps(args.output)}"] if args.output else []),
        )
        result = job(build_session(), args.tables_dir, **options)
    except GapfoldError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=False)
    return 0
