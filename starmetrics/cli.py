"""Command-line interface for running jobs and querying or describing models."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from starmetrics.adhoc.requests import BUNDLED_MODELS, all_tables, open_model
from starmetrics.jobs import JOBS
from starmetrics.plans.model import ModelError, RequestError
from starmetrics.plans.presentation import describe
from starmetrics.plans.view import MetricView
from starmetrics.session import build_session
from starmetrics.sources.warehouse import COMPRESSION, Warehouse
from starmetrics.streaming.sinks import TriggerConfig

# Job-specific options for ``run``, keyed by job parameter name.
_JOB_OPTIONS = {
    "target": ("--target", {"help": "the folder to store tables in"}),
    "as_of": (
        "--as-of",
        {"type": date.fromisoformat, "help": "the date to report or build as of"},
    ),
    "groups": (
        "--group",
        {"action": "append", "help": "a group that the caller belongs to"},
    ),
    "pace": (
        "--interval",
        {"type": TriggerConfig, "help": "keep a stream running, such as '1 minute'"},
    ),
    "requests": ("--requests", {"help": "a YAML file of requests"}),
    "year": ("--year", {"type": int}),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ModelError, RequestError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:35}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    for name in options.keys() - inspect.signature(job).parameters.keys():
        raise RequestError(f"{arguments.job} does not take {_JOB_OPTIONS[name][0]}")
    spark = build_session(arguments.job)
    if "target" in options:
        options["target"] = Warehouse(spark, arguments.namespace, options["target"])
    _write_or_show(job(spark, arguments.data, **options), arguments)


def _query_model(arguments: argparse.Namespace) -> None:
    sort_order = {
        name: direction or "asc"
        for name, _, direction in (key.partition(":") for key in arguments.order_by)
    }
    view = _load_view(arguments).where(arguments.where)
    _write_or_show(view.query(arguments.measures, arguments.by, sort_order), arguments)


def _describe_model(arguments: argparse.Namespace) -> None:
    view = _load_view(arguments)
    describe(view).show(len(view.model.fields), truncate=False)


def _load_view(arguments: argparse.Namespace) -> MetricView:
    return open_model(
        all_tables(build_session(), arguments.data, arguments.groups or ()),
        arguments.model,
    )


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output, compression=COMPRESSION)
    else:
        df.show(arguments.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmetrics", description="Governed metrics over star schemas."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job or report")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--namespace", default="starmetrics", help="the catalog namespace of the target"
    )
    for name, (flag, kwargs) in _JOB_OPTIONS.items():
        run_parser.add_argument(flag, dest=name, **kwargs)

    query_parser = subparsers.add_parser("query", help="evaluate measures of a model")
    query_parser.set_defaults(command=_query_model)
    query_parser.add_argument("--measures", nargs="*", default=[])
    query_parser.add_argument(
        "--by", nargs="*", default=[], help="the dimensions to group by"
    )
    query_parser.add_argument(
        "--where", default="TRUE", help="a SQL condition on dimensions"
    )
    query_parser.add_argument(
        "--order-by", nargs="*", default=[], metavar="FIELD[:desc]"
    )

    describe_parser = subparsers.add_parser(
        "describe", help="check a model and list its fields"
    )
    describe_parser.set_defaults(command=_describe_model)

    for subparser in query_parser, describe_parser:
        subparser.add_argument(
            "model", help=f"a YAML file, or one of: {', '.join(BUNDLED_MODELS)}"
        )
        subparser.add_argument("--group", dest="groups", **_JOB_OPTIONS["groups"][1])
    for subparser in run_parser, query_parser, describe_parser:
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
    for subparser in run_parser, query_parser:
        subparser.add_argument(
            "--output", help="a new folder to write the whole result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="the rows to print without --output"
        )
    return parser
