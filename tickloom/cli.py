"""The command line: run the refresh or any job, query the stored tables, and maintain them."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import FEEDS, RUN_SECONDS
from tickloom.functions.clock import Grain
from tickloom.loads.ticks import export_records
from tickloom.operators.offsets import get_committed_offsets
from tickloom.plans.catalog import discover_jobs
from tickloom.session import build_session, materialize, get_setting
from tickloom.sources import kafka
from tickloom.sources.dataset import read_table, stream_messages
from tickloom.sources.jdbc import Database
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.job import COMPACT_AFTER_LOADS
from tickloom.streaming.refresh import RefreshJob, RunPolicy

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    Grain: {"type": Grain, "metavar": "|".join(grain.value for grain in Grain)},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(pair.split("=", 1) for pair in options.conf)
    )
    options.command(spark, options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.data:
        messages_df = stream_messages(spark, options.data, options.max_per_trigger)
    elif kafka.is_configured(spark):
        kafka_options = kafka.source_options(
            spark, FEEDS, options.max_per_trigger, options.start_offsets
        )
        messages_df = kafka.stream_topics(spark, kafka_options)
    else:
        raise SystemExit("Give --data, or set spark.tickloom.kafka.bootstrap.servers")
    warehouse = Warehouse(spark, options.output, options.database)
    mirror_db = (
        Database.from_settings(spark) if get_setting(spark, "jdbc.url") else None
    )
    job = RefreshJob(
        warehouse,
        rule=RunPolicy(options.run_seconds, options.batch_messages),
        mirror=mirror_db,
        grains={feed: getattr(options, f"{feed.name}_grain") for feed in FEEDS},
        positions=_positions(spark, options) if options.group else None,
    )
    job.compact_loads = options.compact_loads
    trigger_seconds = None if options.once else options.every
    job.start(
        messages_df, every_seconds=trigger_seconds, progress=options.progress
    ).awaitTermination()


def _positions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not (commits_dir := options.commits or options.data):
        raise SystemExit("--group needs --commits or --data")
    commits_df = read_table(spark, commits_dir, "offset_commits")
    offsets_df = materialize(
        get_committed_offsets(commits_df.where(commits_df.group_id == options.group))
    )
    if offsets_df.isEmpty():
        raise SystemExit(f"The group {options.group} has no commits")
    return offsets_df


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {name: getattr(options, name) for name in _job_options(options.job)}
    _save_or_show(options.job(spark, options.data, **job_kwargs), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    for table in Warehouse(spark, options.output, options.database).tables():
        table.read().createOrReplaceTempView(table.spec.name)
    _save_or_show(spark.sql(options.query), options)


def _partitions(spark: SparkSession, options: argparse.Namespace) -> None:
    table = Warehouse(spark, options.output, options.database).existing(options.table)
    _save_or_show(table.partitions().orderBy("range_start"), options)


def _read(spark: SparkSession, options: argparse.Namespace) -> None:
    table = Warehouse(spark, options.output, options.database).existing(options.table)
    _save_or_show(table.read_range(options.after, options.until), options)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    export_records(Warehouse(spark, options.output, options.database), options.data)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    for table in Warehouse(spark, options.output, options.database).tables():
        if not options.tables or table.spec.name in options.tables:
            table.compact(grain=table.spec.grain and options.grain)
            for folder in table.superseded():
                print(folder)


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)


def _job_options(job: Callable) -> dict[str, tuple[type, object]]:
    """Return the type and default of each optional job parameter that the CLI can parse."""
    option_specs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if (
            parameter.default is not parameter.empty
            and param_type in _ARGPARSE_KWARGS_BY_TYPE
        ):
            option_specs[name] = (param_type, parameter.default)
    return option_specs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--output", required=True, help="folder of the stored tables"
    )
    warehouse_args.add_argument(
        "--database", help="catalog database in which to register them"
    )
    result_args = argparse.ArgumentParser(add_help=False)
    result_args.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    result_args.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )

    refresh = commands.add_parser(
        "refresh", parents=[warehouse_args], help="load the three tick tables"
    )
    refresh.set_defaults(command=_refresh)
    source_group = refresh.add_mutually_exclusive_group()
    source_group.add_argument(
        "--data", help="folder with feed_messages.parquet; default is the broker"
    )
    source_group.add_argument(
        "--start-offsets", type=json.loads, help="the broker's, by topic, as JSON"
    )
    refresh.add_argument(
        "--group", help="pass over what this consumer group has committed"
    )
    refresh.add_argument(
        "--commits", help="folder with offset_commits.parquet; default is --data"
    )
    refresh.add_argument(
        "--progress", help="folder for the read position; default is in --output"
    )
    refresh.add_argument(
        "--every", type=int, default=RUN_SECONDS, help="seconds between triggers"
    )
    refresh.add_argument(
        "--run-seconds",
        type=int,
        default=RUN_SECONDS,
        help="what averages and pairs stay within",
    )
    refresh.add_argument(
        "--once", action="store_true", help="drain the backlog and stop"
    )
    refresh.add_argument(
        "--batch-messages", type=int, help="close a topic's batch at this size"
    )
    refresh.add_argument(
        "--max-per-trigger", type=int, help="files or broker messages at a time"
    )
    refresh.add_argument(
        "--compact-loads",
        type=int,
        default=COMPACT_AFTER_LOADS,
        help="triggers between compactions",
    )
    for feed in FEEDS:
        help_text = f"partitions of a new {feed.table}"
        refresh.add_argument(
            f"--{feed.name}-grain", help=help_text, **_ARGPARSE_KWARGS_BY_TYPE[Grain]
        )

    run = commands.add_parser("run", help="run one of the ready-made jobs")
    run.set_defaults(command=_run)
    job_parsers = run.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        help_text = job.__doc__.partition("\n")[0].replace("%", "%%")
        job_parser = job_parsers.add_parser(
            name, parents=[result_args], help=help_text, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        for option, (param_type, default) in _job_options(job).items():
            job_parser.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                **_ARGPARSE_KWARGS_BY_TYPE[param_type],
            )

    sql = commands.add_parser(
        "sql", parents=[warehouse_args, result_args], help="query the stored tables"
    )
    sql.set_defaults(command=_sql)
    sql.add_argument("query")

    partitions = commands.add_parser(
        "partitions",
        parents=[warehouse_args, result_args],
        help="list a table's time partitions",
    )
    partitions.set_defaults(command=_partitions)
    partitions.add_argument("table")

    read = commands.add_parser(
        "read",
        parents=[warehouse_args, result_args],
        help="read a table's range of time",
    )
    read.set_defaults(command=_read)
    read.add_argument("table")
    read.add_argument(
        "--after", help="rows later than this", **_ARGPARSE_KWARGS_BY_TYPE[datetime]
    )
    read.add_argument(
        "--until",
        help="rows up to and including this",
        **_ARGPARSE_KWARGS_BY_TYPE[datetime],
    )

    export = commands.add_parser(
        "export",
        parents=[warehouse_args],
        help="turn the stored ticks into input for the other jobs",
    )
    export.set_defaults(command=_export)
    export.add_argument(
        "--data", required=True, help="folder for the two new input tables"
    )

    compact = commands.add_parser(
        "compact",
        parents=[warehouse_args],
        help="merge small loads, and list the folders left unused",
    )
    compact.set_defaults(command=_compact)
    compact.add_argument("tables", nargs="*", help="default is all")
    compact.add_argument(
        "--grain",
        help="also change their time partitions",
        **_ARGPARSE_KWARGS_BY_TYPE[Grain],
    )
    return parser
