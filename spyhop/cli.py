"""Command-line interface: one subcommand per job, with the job's keyword arguments as its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from spyhop import jobs
from spyhop.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, then either show the first rows of its result or save the full result as Parquet."""
    options = vars(build_parser().parse_args(argv))
    job, data_dir, save_path, num_rows, master, spark_conf = (
        options.pop(name)
        for name in ("job", "folder", "save", "show", "master", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spyhop").setLevel(logging.INFO)

    result = job(spark or build_session(master, spark_conf), data_dir, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=48)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spyhop", description="Prediction-market ingestion and whale analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, dir_param, *option_params = inspect.signature(job).parameters.values()
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "folder",
        metavar=dir_param.name.upper(),
        help="the folder that holds the tables",
    )
    for param in option_params:
        is_required = param.default is param.empty
        # CLI runs are production runs, so `run_time` defaults to None, which means the current time.
        default = None if is_required or param.name == "run_time" else param.default
        subparser.add_argument(
            f"--{param.name.replace('_', '-')}",
            required=is_required,
            default=default,
            help=None if default is None else "default: %(default)s",
            **_get_argparse_options(param.annotation),
        )
    common = subparser.add_argument_group("output and session")
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    common.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print when not saving",
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--conf", help="Spark settings", **_get_argparse_options(Mapping[str, str])
    )


def _get_argparse_options(annotation) -> dict:
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is datetime:
        return {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
    if get_origin(annotation) is tuple:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    if get_origin(annotation) is Mapping:
        return {"action": _KeyValueAction, "nargs": "+", "metavar": "KEY=VALUE"}
    return {"type": annotation}


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes KEY=VALUE pairs")
        existing = getattr(namespace, self.dest) or {}
        setattr(
            namespace,
            self.dest,
            existing | dict(value.split("=", 1) for value in values),
        )
