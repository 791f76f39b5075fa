"""The command line, started by ``python -m tarmac`` or ``spark-submit tarmac/__main__.py``."""

import pkgutil
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tarmac import queries
from tarmac.config import (
    DEFAULT_THRESHOLDS,
    DEFAULT_TABLES,
    InvalidConfigError,
    Limits,
    load_config,
)
from tarmac.functions.clock import utc_now
from tarmac.operators.checks import QualityGateError
from tarmac.operators.deliveries import parse_deliveries
from tarmac.plans.dashboard import build_dashboard_model, publish_from_gold
from tarmac.plans.incremental import IncrementalLakehouse
from tarmac.plans.medallion import (
    STAGES,
    Medallion,
    run_folder_pipeline,
    run_medallion,
    run_stage,
)
from tarmac.plans.scheduled import run_scheduled
from tarmac.session import build_session
from tarmac.sources import csv
from tarmac.sources.records import from_records
from tarmac.sources.stores import CatalogStore, FolderStore, TableStore
from tarmac.streaming import layers, monitors

# The streaming jobs that start from CSV files.
STREAMS = {
    "bronze": layers.BronzeStream,
    "silver": layers.SilverStream,
    "gold": layers.GoldDailyStream,
    "anomalies": layers.ProvisionalAnomalyStream,
    "quality": monitors.QualityMonitorStream,
}
OPTIONS = {
    "--config": "the JSON settings file",
    "--data": "the folder that holds the input tables as NAME.parquet",
    "--database": "the catalog database that holds the tables",
    "--input": "the CSV file or folder",
    "--output": "the folder to write to",
    "--root": "the folder that holds one folder per table",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a gate closes or the settings are invalid."""
    options = _build_parser().parse_args(arguments)
    try:
        options.command(build_session(), options)
    except (QualityGateError, InvalidConfigError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def run(spark: SparkSession, options: Namespace) -> None:
    """Load Bronze, Silver and Gold, and halt at the first gate that closes."""
    store = _create_store(spark, options)
    if options.stage:
        results = [run_stage(store, options.config, options.stage)]
    else:
        results = run_medallion(store, options.config, options.resume)
    for check in (check for result in results for check in result.checks):
        print(f"{check.stage:7}{check.check_name:38}{check.check_value:g}")


def folders(spark: SparkSession, options: Namespace) -> None:
    """Load all layers whatever the checks say, print their sizes, and gate at the end."""
    run_folder_pipeline(spark, options.input, options.root, **options.dialect)


def deliveries(spark: SparkSession, options: Namespace) -> None:
    """Load Bronze from files that each have their own header."""
    medallion = Medallion(_create_store(spark, options))
    medallion.gate(medallion.load_deliveries(csv.read_deliveries(spark, options.input)))


def increment(spark: SparkSession, options: Namespace) -> None:
    """Take the files that have landed since the last run through all layers."""
    config = load_config(spark, options.config)
    lakehouse = IncrementalLakehouse(spark, options.root, config.tables, config.limits)
    try:
        source = config.read_source(spark)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        print(lakehouse.finish_run(options.at))
    else:
        print(lakehouse.run(source, options.at))
    if options.database:
        lakehouse.register(options.database)


def scheduled(spark: SparkSession, options: Namespace) -> None:
    """Take new files, each with its own header, through all gates to catalog tables."""
    run_scheduled(
        spark, options.config, options.root, options.database, options.at or utc_now()
    )


def withdraw(spark: SparkSession, options: Namespace) -> None:
    """Take bad deliveries back out of the incremental Silver and Gold tables."""
    config = load_config(spark, options.config)
    lakehouse = IncrementalLakehouse(spark, options.root, config.tables, config.limits)
    lakehouse.withdraw(from_records(spark, zip(options.files), "source_file string"))
    if options.database:
        lakehouse.register(options.database)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep tables current from a folder in which CSV files land, each read by its own header."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    settings = spark, options.root, _limits(spark, options), options.database
    job = STREAMS[options.job](*settings)
    files = csv.stream_deliveries(spark, options.input)
    if isinstance(job, layers.BronzeStream):
        running = [job.start(files, **trigger)]
    else:
        reports = parse_deliveries(files, "delivered_at")
        running = [
            job.start(reports, **trigger),
            layers.RejectedFileStream(*settings).start(files, **trigger),
        ]
    try:
        while not all([query.awaitTermination(1) for query in running]):
            pass
    finally:
        for query in running:
            query.stop()


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Publish the dashboard's JSON model straight from the reports, and print its counts."""
    limits = _limits(spark, options)
    model = build_dashboard_model(
        spark, options.input, options.output, limits, **options.dialect
    )
    print(model.counts)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the dashboard's JSON model from stored Gold, and print its counts."""
    tables = (
        load_config(spark, options.config).tables if options.config else DEFAULT_TABLES
    )
    print(
        publish_from_gold(_create_store(spark, options), options.output, tables).counts
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the functions in tarmac.queries, and show or store its result."""
    result = options.name(spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _query_named(name: str) -> Callable[[SparkSession, str], DataFrame]:
    for found in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        function = getattr(import_module(found.name), name, None)
        if getattr(function, "__module__", None) == found.name:
            return function
    raise ArgumentTypeError(f"there is no query called {name!r}")


def _limits(spark: SparkSession, options: Namespace) -> Limits:
    return (
        load_config(spark, options.config).limits
        if options.config
        else DEFAULT_THRESHOLDS
    )


def _create_store(spark: SparkSession, options: Namespace) -> TableStore:
    if options.root:
        return FolderStore(spark, options.root, options.by_date)
    return CatalogStore(spark, options.database, options.format, options.by_date)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tarmac", description="Flight-operations analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *required: str) -> ArgumentParser:
        added = commands.add_parser(command.__name__, help=command.__doc__)
        added.set_defaults(command=command)
        for option in required:
            added.add_argument(option, required=True, help=OPTIONS[option])
        return added

    stages = _add_store_args(add(run, "--config")).add_mutually_exclusive_group()
    stages.add_argument(
        "--resume", action="store_true", help="skip the stages that have passed"
    )
    stages.add_argument("--stage", choices=STAGES, help="run this stage alone")

    _add_csv_dialect_args(add(folders, "--input", "--root"))
    _add_store_args(add(deliveries, "--input"))
    _add_catalog_args(_add_time_args(add(increment, "--config", "--root")))
    _add_time_args(add(scheduled, "--config", "--root", "--database"))

    withdrawing = _add_catalog_args(add(withdraw, "--config", "--root"))
    withdrawing.add_argument("files", nargs="+", help="values of Bronze's source_file")

    streaming = _add_catalog_args(_add_threshold_args(add(stream, "--input", "--root")))
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--every", help="such as '5 minutes'; by default it stops when done"
    )

    _add_csv_dialect_args(_add_threshold_args(add(dashboard, "--input", "--output")))
    publishing = _add_location_args(add(publish, "--output"))
    publishing.add_argument("--config", help="a settings file that names the tables")

    querying = add(query, "--data")
    querying.add_argument("name", type=_query_named, help="such as route_summary")
    querying.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def _add_location_args(command: ArgumentParser) -> ArgumentParser:
    place = command.add_mutually_exclusive_group(required=True)
    for option in ("--root", "--database"):
        place.add_argument(option, help=OPTIONS[option])
    command.set_defaults(format="parquet", by_date=False)
    return command


def _add_store_args(command: ArgumentParser) -> ArgumentParser:
    _add_location_args(command)
    command.add_argument("--format", help="the format of catalog tables")
    command.add_argument(
        "--by-date", action="store_true", help="partition Silver and Gold by date"
    )
    return command


def _add_threshold_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--config", help="a settings file whose limits replace the usual ones"
    )
    return command


def _add_catalog_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--database", help="a catalog database in which to register the tables"
    )
    return command


def _add_time_args(command: ArgumentParser) -> ArgumentParser:
    purpose = (
        "the UTC time for which the run was scheduled; a restart must name the same"
    )
    command.add_argument("--at", type=datetime.fromisoformat, help=purpose)
    return command


def _add_csv_dialect_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--single-line",
        dest="dialect",
        action="store_const",
        const=csv.SINGLE_LINE_OPTIONS,
        default={},
        help="no field holds a line break, so large files can be split between tasks",
    )
    return command
