"""Run any job from the command line. Arguments and options are derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from functools import partial
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from lanewise.plans import (
    benchmarks,
    cleaning,
    end_to_end,
    features,
    hubs,
    orders,
    panels,
    rankings,
    routes,
    training,
    upserts,
)
from lanewise.session import get_session
from lanewise.streaming import jobs

_JOB_MODULES = (
    cleaning,
    orders,
    panels,
    routes,
    hubs,
    end_to_end,
    features,
    benchmarks,
    rankings,
    training,
    upserts,
    jobs,
)
JOBS = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each parameter after the Spark session."""
    type_hints = get_type_hints(job)
    return [
        (name, type_hints[name], parameter.default)
        for name, parameter in inspect.signature(job).parameters.items()
    ][1:]


def _parse_key_value(kind: Any, text: str) -> tuple[str, Any]:
    """Parse ``name=value``, where the value is a number, a JSON config or a ``module:function`` reference."""
    name, _, value = text.partition("=")
    if get_origin(kind) is Callable:
        return name, pkgutil.resolve_name(value)
    return name, kind(**json.loads(value)) if is_dataclass(kind) else kind(value)


def _add_parameter(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    if isinstance(kind, UnionType):
        kind = get_args(kind)[0]
    if is_dataclass(kind):
        for field, field_type in get_type_hints(kind).items():
            _add_parameter(parser, field, field_type, getattr(default, field))
        return
    if kind is bool:
        argument_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(kind) is Sequence:
        argument_kwargs = {"type": get_args(kind)[0], "nargs": "*"}
    elif get_origin(kind) is Mapping:
        argument_kwargs = {
            "type": partial(_parse_key_value, get_args(kind)[1]),
            "nargs": "+",
            "metavar": "NAME=VALUE",
        }
    elif get_origin(kind) is Callable:
        argument_kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    else:
        argument_kwargs = {"type": kind}
    if default is inspect.Parameter.empty:
        parser.add_argument(name, **argument_kwargs)
    else:
        default_label = (
            ", ".join(default)
            if isinstance(default, Mapping)
            else getattr(default, "__name__", default)
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help=f"default: {default_label}",
            **argument_kwargs,
        )


def _get_option_value(name: str, kind: Any, options: dict[str, Any]) -> Any:
    if is_dataclass(kind):
        return kind(**{field.name: options[field.name] for field in fields(kind)})
    return dict(options[name]) if get_origin(kind) is Mapping else options[name]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanewise", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            _add_parameter(job_parser, *parameter)
        job_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        job_parser.add_argument(
            "--master", help="where Spark runs, if spark-submit has not said"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    job = JOBS[options["job"]]
    job_kwargs = {
        name: _get_option_value(name, kind, options)
        for name, kind, _ in _get_job_parameters(job)
    }
    result = job(get_session(options["master"]), **job_kwargs)
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show()
