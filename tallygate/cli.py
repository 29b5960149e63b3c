"""Run any job from the command line: `python -m tallygate <job> --data-dir ... [--out-dir ...]`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tallygate import plans, streaming
from tallygate.session import build_session


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Maps a job parameter's type annotation to argparse options. Parameters of other types keep their defaults.
_OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": _instant},
    "Sequence[str]": {"nargs": "*"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function in a job module whose first parameter is `spark`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = function.__module__ == module.__name__ and "_" not in (
                    name[0],
                    module_info.name[0],
                )
                if is_public and list(inspect.signature(function).parameters)[:1] == [
                    "spark"
                ]:
                    jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tallygate", description="Invoice reconciliation and change-control jobs."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if option_kwargs := _OPTION_TYPES.get(
                parameter.annotation.removesuffix(" | None")
            ):
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **option_kwargs
                )
        subparser.add_argument(
            "--result-dir", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result as Parquet if `--result-dir` is set or show the first rows otherwise."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)
