"""The command line: one command per job. A failed job or gate ends with a status other than 0."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.catalog import QUERIES
from tillhouse.functions.money import sum_or_zero
from tillhouse.incremental.dimensions import run_catalogue_update, run_store_update
from tillhouse.incremental.marts import backfill
from tillhouse.incremental.refresh import run_increment
from tillhouse.jobs.bronze import load_products, load_stores, run_bronze
from tillhouse.jobs.gold import run_freshness_check, run_gold
from tillhouse.jobs.nightly import run_nightly
from tillhouse.jobs.refresh import run_refresh
from tillhouse.jobs.serving import load_serving, upsert_serving
from tillhouse.jobs.silver import run_silver
from tillhouse.schemas import CORRECTION_SCHEMA, SERVING_TABLES
from tillhouse.session import get_spark_session
from tillhouse.sources.export import land_export, read_bronze
from tillhouse.sources.lake import BronzeLayer, GoldLayer, SilverLayer, open_lake
from tillhouse.sources.location import Location
from tillhouse.sources.table import FILE_FORMATS
from tillhouse.sources.targets import ServingTarget, open_target
from tillhouse.streaming.bronze import ingest_files, copy_hidden_sales_files
from tillhouse.streaming.jobs import STREAMING_JOBS, build_streaming_job
from tillhouse.streaming.running import run_available_now, run_continuously
from tillhouse.upkeep.compaction import compact
from tillhouse.upkeep.erasure import erase_customers
from tillhouse.upkeep.migration import migrate
from tillhouse.upkeep.release import release_corrected_rows

# How the command line reads a query's parameter, by the type of its default.
_ARGUMENT_PARSERS = {
    int: int,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name, and print its report as one line of JSON."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    report = options.command(get_spark_session(), options)
    if report is not None:
        print(json.dumps(report, default=str))


def _land(spark: SparkSession, options: Namespace) -> dict:
    """Copy the delivered files of an export into the raw folder."""
    return _count_by(land_export(options.export, Location(spark, options.raw)), "feed")


def _bronze(spark: SparkSession, options: Namespace) -> dict:
    """Load the raw files into the bronze tables."""
    bronze = BronzeLayer(Location(spark, options.bronze), file_format=options.format)
    return run_bronze(
        Location(spark, options.raw), bronze, options.run_time, options.by_header
    )


def _silver(spark: SparkSession, options: Namespace) -> dict:
    """Clean the bronze tables into the silver tables."""
    silver = SilverLayer(Location(spark, options.silver), options.format)
    return run_silver(read_bronze(spark, options.bronze), silver, options.run_date)


def _gold(spark: SparkSession, options: Namespace) -> dict:
    """Build the four marts from the silver tables."""
    gold = GoldLayer(Location(spark, options.gold), file_format=options.format)
    return run_gold(SilverLayer(Location(spark, options.silver)).read(), gold)


def _gate(spark: SparkSession, options: Namespace) -> dict:
    """Check that the store mart has the day before the run date."""
    check = run_freshness_check(
        GoldLayer(Location(spark, options.gold)), [options.run_date]
    ).first()
    if not check.passed:
        raise SystemExit(f"no store sales for {check.checked_date}")
    return check.asDict()


def _serve(spark: SparkSession, options: Namespace) -> dict:
    """Load the marts into the serving tables of a target, which is a JDBC address or a folder."""
    gold = GoldLayer(Location(spark, options.gold))
    target = _open_serving_target(spark, options)
    if options.changes_only:
        return {
            name: _count_by(upsert_serving(gold, target, name), "action")
            for name in SERVING_TABLES
        }
    return {"held_back": load_serving(gold, target)}


def _refresh(spark: SparkSession, options: Namespace) -> dict:
    """Run the bronze, silver and gold stages in turn."""
    lake = open_lake(spark, options.lake, file_format=options.format)
    return run_refresh(Location(spark, options.raw), lake, options.run_time)


def _nightly(spark: SparkSession, options: Namespace) -> dict:
    """Refresh the lake, check it and, if it passes, load the serving tables."""
    lake = open_lake(spark, options.lake, file_format=options.format)
    target = _open_serving_target(spark, options)
    figures = run_nightly(Location(spark, options.raw), lake, options.run_time, target)
    if "serving" not in figures:
        raise SystemExit(
            "no store sales for the day before the run; nothing was published"
        )
    return figures


def _increment(spark: SparkSession, options: Namespace) -> dict:
    """Take only the newly landed sales files through all layers."""
    lake = open_lake(spark, options.lake, incremental=True, file_format=options.format)
    return run_increment(Location(spark, options.raw), lake, options.run_time)


def _catalogue(spark: SparkSession, options: Namespace) -> dict:
    """Merge the catalogue files into the product dimension."""
    raw = Location(spark, options.raw)
    lake = open_lake(spark, options.lake)
    return _count_by(run_catalogue_update(raw, lake, options.run_time), "action")


def _stores(spark: SparkSession, options: Namespace) -> dict:
    """Add the new stores of the store list and move the sales that wait for them into silver."""
    raw = Location(spark, options.raw)
    lake = open_lake(spark, options.lake)
    return _count_by(run_store_update(raw, lake, options.run_time), "status")


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a range of days in the dated marts."""
    silver = SilverLayer(Location(spark, options.silver)).read()
    backfill(
        silver,
        GoldLayer(Location(spark, options.gold), incremental=True),
        options.first,
        options.last,
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load the dimensions, then stream the sales files into bronze."""
    raw = Location(spark, options.raw)
    bronze = open_lake(
        spark, options.lake, incremental=True, file_format=options.format
    ).bronze
    for load in (load_products, load_stores):
        load(raw, bronze, datetime.now(timezone.utc), keep_times=True)
    _start(
        ingest_files(raw, bronze),
        options.every,
        lambda: copy_hidden_sales_files(raw, bronze),
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep tables current from the bronze sales that `ingest` adds."""
    lake = open_lake(spark, options.lake, incremental=True, file_format=options.format)
    _start(build_streaming_job(lake, options.job), options.every)


def _release(spark: SparkSession, options: Namespace) -> dict:
    """Move the quarantined sales that a Parquet table of mends puts right into silver."""
    silver = SilverLayer(Location(spark, options.silver))
    return _count_by(
        release_corrected_rows(
            silver, spark.read.schema(CORRECTION_SCHEMA).parquet(options.mends)
        ),
        "status",
    )


def _erase(spark: SparkSession, options: Namespace) -> dict:
    """Erase the customers whose sales were all loaded before the cutoff."""
    return erase_customers(open_lake(spark, options.lake), options.cutoff)


def _compact(spark: SparkSession, options: Namespace) -> dict:
    """Merge the small files of a partitioned table."""
    report = compact(Location(spark, options.table), options.rows_per_file)
    return (
        report.select(
            *(sum_or_zero(name).alias(name) for name in ("files_before", "files_after"))
        )
        .first()
        .asDict()
    )


def _migrate(spark: SparkSession, options: Namespace) -> dict:
    """Copy a lake into another file format, and build the marts of the copy."""
    return migrate(
        open_lake(spark, options.lake),
        open_lake(spark, options.new_lake, file_format=options.format),
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a query by name, and show its first rows or save them all as Parquet."""
    query = QUERIES[options.name]
    chosen = {
        name: value
        for name, value in vars(options).items()
        if name in signature(query).parameters
    }
    rows = query(spark, **chosen)
    if options.save:
        rows.write.parquet(options.save)
    else:
        rows.show()


def _open_serving_target(spark: SparkSession, options: Namespace) -> ServingTarget:
    """Credentials come from a file, since arguments show in process lists and logs."""
    jdbc_options = (
        json.loads(Location(spark, options.jdbc_options).read_bytes())
        if options.jdbc_options
        else {}
    )
    return open_target(
        spark,
        options.target,
        schema=options.schema,
        options=jdbc_options,
        connections=options.connections,
    )


def _start(
    job: DataStreamWriter,
    every: str | None,
    meanwhile: Callable[[], None] | None = None,
) -> None:
    if every:
        run_continuously(job, every, meanwhile)
    else:
        run_available_now(job)


def _count_by(rows: DataFrame, kind: str) -> dict[str, int]:
    return dict(rows.groupBy(kind).count().collect())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    now = datetime.now(timezone.utc)
    details = {
        "first": {"type": date.fromisoformat},
        "last": {"type": date.fromisoformat},
        "cutoff": {"type": datetime.fromisoformat},
        "format": {"choices": FILE_FORMATS},
        "job": {"choices": STREAMING_JOBS},
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "UTC unless it names a zone",
        },
        "--run-date": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "default: today in UTC",
        },
        "--by-header": {
            "action": "store_true",
            "help": "bind the sales cells by name instead of position",
        },
        "--changes-only": {
            "action": "store_true",
            "help": "send only the keys that differ from the loaded tables",
        },
        "--every": {
            "help": "keep running at an interval such as '5 minutes'; default: catch up and stop"
        },
        "--format": {
            "choices": FILE_FORMATS,
            "help": "default: a table keeps its own, and a new one is parquet",
        },
        "--rows-per-file": {"type": int, "default": 1_000_000},
        "--jdbc-options": {
            "help": "a JSON file with Spark's JDBC options, such as user and password"
        },
        "--schema": {
            "default": "gold",
            "help": "the database schema of the serving tables",
        },
        "--connections": {
            "type": int,
            "default": 8,
            "help": "the most connections to the database at a time",
        },
    }
    database = "--jdbc-options", "--schema", "--connections"

    def add(command: Callable, *arguments: str) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        for argument in arguments:
            added.add_argument(argument, **details.get(argument, {}))
        return added

    add(_land, "export", "raw")
    add(_bronze, "raw", "bronze", "--run-time", "--by-header", "--format")
    add(_silver, "bronze", "silver", "--run-date", "--format")
    add(_gold, "silver", "gold", "--format")
    add(_gate, "gold", "--run-date")
    add(_serve, "gold", "target", "--changes-only", *database)
    add(_refresh, "raw", "lake", "--run-time", "--format")
    add(_nightly, "raw", "lake", "target", "--run-time", "--format", *database)
    add(_increment, "raw", "lake", "--run-time", "--format")
    add(_catalogue, "raw", "lake", "--run-time")
    add(_stores, "raw", "lake", "--run-time")
    add(_backfill, "silver", "gold", "first", "last")
    add(_ingest, "raw", "lake", "--every", "--format")
    add(_stream, "job", "lake", "--every", "--format")
    add(_release, "mends", "silver")
    add(_erase, "lake", "cutoff")
    add(_compact, "table", "--rows-per-file")
    add(_migrate, "lake", "new_lake", "format")
    _add_query_subcommands(add(_query))
    return parser


def _add_query_subcommands(parser: ArgumentParser) -> None:
    """One subcommand per query, with an option for each of its dates, times and numbers."""
    names = parser.add_subparsers(required=True, dest="name", metavar="name")
    for name, query in QUERIES.items():
        added = names.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        added.add_argument(
            "data_dir", help="an export or, for reports and models, a lake"
        )
        added.add_argument("--save", help="a folder that does not exist yet")
        for parameter in signature(query).parameters.values():
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if parameter.name == "output_dir":
                added.add_argument(
                    option, help="where to keep the tables that the query writes"
                )
            elif type(default) in _ARGUMENT_PARSERS:
                added.add_argument(
                    option,
                    type=_ARGUMENT_PARSERS[type(default)],
                    default=default,
                    help=f"default: {default}",
                )
