"""Check daily data feeds on Spark: load and measure deliveries, work the incidents, read the reports."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from feedcheck.functions.times import resolve_utc_now
from feedcheck.operators.marts import INCIDENT_STATUSES
from feedcheck.plans import backfill, incidents, maintenance, serving
from feedcheck.plans.ingest import ingest_lines, load_lines
from feedcheck.plans.publishing import publish_tables
from feedcheck.plans.registry import update_registry
from feedcheck.plans.repair import repair_missing_metrics
from feedcheck.queries import (
    checks,
    defaults,
    history,
    learning,
    measures,
    merges,
    records,
    reports,
    runs,
    streams,
)
from feedcheck.session import build_session
from feedcheck.sources import feed_files
from feedcheck.sources.folder import Folder, open_tables
from feedcheck.sources.jdbc import Database
from feedcheck.sources.store import ConcurrentWriteError, Store
from feedcheck.streaming.duplicates import ARRIVED_RECORDS, REPEATED_RECORDS
from feedcheck.streaming.loading import load_deliveries
from feedcheck.tables import (
    DELIVERED_RECORDS,
    DELIVERIES,
    SIDE_TABLES,
    SOURCE_UPDATES,
    STORED_TABLES,
)
from feedcheck.thresholds import DEFAULT_THRESHOLDS, Thresholds

EXIT_USAGE_ERROR = 2
EXIT_INPUT_REJECTED = 3
EXIT_RETRYABLE_ERROR = 4

QUERIES = {
    name: query
    for module in (
        runs,
        merges,
        measures,
        checks,
        reports,
        records,
        history,
        learning,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
TABLES = {
    table.name: table
    for table in (*STORED_TABLES, *SIDE_TABLES, REPEATED_RECORDS, ARRIVED_RECORDS)
}
FEED_READERS = {
    "folders": feed_files.read_batch_folders,
    "collected": feed_files.read_collected_lines,
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedcheck").setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(args.master), args) or 0
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        print(f"feedcheck: {error}", file=sys.stderr)
        return EXIT_USAGE_ERROR
    except ConcurrentWriteError as error:
        print(f"feedcheck: {error}; run the command again", file=sys.stderr)
        return EXIT_RETRYABLE_ERROR


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a store from exported tables."""
    tables = [TABLES[name] for name in args.tables]
    maintenance.shallow_clone_tables(
        Store(spark, args.store), Folder(spark, args.input), tables
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a store from the tables of a relational database."""
    tables = [TABLES[name] for name in args.tables]
    maintenance.import_tables(Store(spark, args.store), Database(args.url), tables)


def _sources(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add or update sources from source_updates.parquet. This also starts an empty store."""
    registry_df = update_registry(
        Store(spark, args.store),
        Folder(spark, args.input).read(SOURCE_UPDATES),
        args.now,
    )
    _print_json(dict(registry_df.groupBy("outcome").count().collect()))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Validate, store and measure a range of dates, and raise incidents."""
    inputs = (_open_existing_store(spark, args), *_read_pending_deliveries(spark, args))
    options = {
        "start": args.start_date,
        "days": args.days,
        "reset": args.reset,
        "now": args.now,
    }
    if args.strict and args.enforce_constraints:
        raise ValueError("--strict and --enforce-constraints cannot be combined")
    if not args.strict:
        options["enforce_constraints"] = args.enforce_constraints
        _print_json(
            asdict(
                backfill.run_backfill(
                    *inputs, thresholds=_load_thresholds(args), **options
                )
            )
        )
        return None
    result = backfill.run_strict_backfill(
        *inputs, thresholds=_load_thresholds(args), **options
    )
    _print_json(
        {
            **asdict(result.counts),
            "refused": result.refused and result.refused.asDict(recursive=True),
        }
    )
    return EXIT_INPUT_REJECTED if result.refused else None


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one batch date, by default yesterday."""
    inputs = (_open_existing_store(spark, args), *_read_pending_deliveries(spark, args))
    options = {
        "enforce_constraints": args.enforce_constraints,
        "thresholds": _load_thresholds(args),
        "now": args.now,
    }
    _print_json(asdict(backfill.run_nightly(*inputs, args.date, **options)))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load deliveries as files of headers appear in the folder deliveries.parquet."""
    folder_reader = Folder(spark, args.input)
    store = _open_existing_store(spark, args)
    stream_reader = spark.readStream.schema(DELIVERIES.ddl).option(
        "maxFilesPerTrigger", args.max_files
    )
    headers_df = stream_reader.parquet(folder_reader.path(DELIVERIES))
    writer = load_deliveries(
        headers_df,
        folder_reader.path(DELIVERED_RECORDS),
        store,
        _load_thresholds(args),
        args.now,
    )
    writer = (
        writer.trigger(processingTime=args.every)
        if args.every
        else writer.trigger(availableNow=True)
    )
    writer.start().awaitTermination()


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Measure stored batches that have no metrics."""
    repaired_df = repair_missing_metrics(
        _open_existing_store(spark, args), _load_thresholds(args), args.now
    )
    _print_json({"repaired": repaired_df.count()})


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Validate raw feed files, store the good batches and quarantine the others."""
    batches_df = ingest_lines(
        Store(spark, args.store), FEED_READERS[args.layout](spark, args.input)
    )
    accepted_count, rejected_count = batches_df.agg(
        count_if("accepted"), count_if(~col("accepted"))
    ).first()
    _print_json({"accepted": accepted_count, "refused": rejected_count})
    return EXIT_INPUT_REJECTED if rejected_count else None


def _load_files(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Validate, store and measure raw feed files, and raise incidents."""
    lines_df = FEED_READERS[args.layout](spark, args.input)
    batches_df = load_lines(
        _open_existing_store(spark, args), lines_df, _load_thresholds(args), args.now
    )
    outcome_counts = dict(batches_df.groupBy("outcome").count().collect())
    _print_json(outcome_counts)
    return EXIT_INPUT_REJECTED if "invalid" in outcome_counts else None


def _mark(spark: SparkSession, args: argparse.Namespace) -> None:
    """Acknowledge, resolve or reopen incidents."""
    ids_df = spark.range(1).select(explode(lit(args.ids)).alias("incident_id"))
    _print_json(
        {
            "changed": incidents.set_incident_status(
                _open_existing_store(spark, args), ids_df, args.status, args.now
            )
        }
    )


def _resolve_recovered(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resolve the incidents whose metric has been clean for several batches."""
    store = _open_existing_store(spark, args)
    _print_json(
        {
            "resolved": incidents.resolve_recovered(
                store, args.clean_batches, _load_thresholds(args), args.now
            )
        }
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a store or on a folder of tables."""
    query = QUERIES[args.name]
    date_args = defaults.date_args_as_of(args.today or resolve_utc_now().date())
    params = inspect.signature(query).parameters
    _save_or_show(
        query(
            spark,
            args.store,
            **{name: date_args[name] for name in date_args if name in params},
        ),
        args,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the stored tables and the marts."""
    _save_or_show(
        serving.run_sql(
            open_tables(spark, args.store), args.statement, dict(args.param)
        ),
        args,
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's extracts and print its headline numbers."""
    today = args.today or resolve_utc_now().date()
    _print_json(
        serving.refresh_dashboard(open_tables(spark, args.store), args.output, today)
        .first()
        .asDict()
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy stored tables into new tables of the same name in a relational database."""
    table_reader = open_tables(spark, args.store)
    database = Database(args.url)
    for name in args.tables:
        database.create(spark, TABLES[name])
        database.append(TABLES[name], table_reader.read(TABLES[name]))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a dashboard's relational database up to date: sources, metrics, incidents and the three marts."""
    _print_json(publish_tables(open_tables(spark, args.store), Database(args.url)))


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take old records out of the store. Their headers, metrics and incidents stay."""
    maintenance.expire_records(
        _open_existing_store(spark, args), args.keep_from, args.now
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite tables into few files, without replaced rows."""
    maintenance.compact_tables(
        _open_existing_store(spark, args), [TABLES[name] for name in args.tables]
    )


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the latest version of the store no longer needs."""
    for folder in _open_existing_store(spark, args).unused_folders():
        print(folder)


def _open_existing_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = Store(spark, args.store)
    if not store.exists():
        raise FileNotFoundError(
            f"{store.root} is not a store; start one with 'sources' or 'adopt'"
        )
    return store


def _read_pending_deliveries(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    folder_reader = Folder(spark, args.input)
    return folder_reader.read(DELIVERIES), folder_reader.read(DELIVERED_RECORDS)


def _load_thresholds(args: argparse.Namespace) -> Thresholds:
    return (
        Thresholds.from_yaml(args.thresholds) if args.thresholds else DEFAULT_THRESHOLDS
    )


def _print_json(summary: dict) -> None:
    print(json.dumps(summary, default=str, sort_keys=True))


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


_DATE_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_ARGUMENTS = {
    "--store": {"required": True, "help": "folder of the store"},
    "--input": {"required": True, "help": "folder of the input"},
    "--output": {"required": True, "help": "new folder for the extracts"},
    "--start-date": {
        **_DATE_OPTIONS,
        "help": "first batch date; by default the range ends yesterday",
    },
    "--days": {
        "type": int,
        "default": backfill.DEFAULT_DAYS,
        "help": "number of dates (default: %(default)s)",
    },
    "--date": {**_DATE_OPTIONS, "help": "the batch date"},
    "--today": {
        **_DATE_OPTIONS,
        "help": "the day to look back from; by default the present",
    },
    "--keep-from": {
        **_DATE_OPTIONS,
        "required": True,
        "help": "first batch date whose records stay",
    },
    "--clean-batches": {
        "type": int,
        "default": incidents.CLEAN_BATCHES,
        "help": "default: %(default)s",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "clock for stored times; by default the present",
    },
    "--reset": {
        "action": "store_true",
        "help": "first empty every table but the registry",
    },
    "--strict": {"action": "store_true", "help": "stop at the first invalid batch"},
    "--enforce-constraints": {
        "action": "store_true",
        "help": "quarantine deliveries that the store must not hold",
    },
    "--thresholds": {"metavar": "FILE", "help": "YAML file of limits"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "such as '5 minutes'; by default catch up once and stop",
    },
    "--max-files": {
        "type": int,
        "default": 1000,
        "help": "header files per increment (default: %(default)s)",
    },
    "--layout": {
        "choices": FEED_READERS,
        "default": "folders",
        "help": "how the files name their batches",
    },
    "--tables": {
        "nargs": "+",
        "choices": TABLES,
        "default": [table.name for table in STORED_TABLES],
        "metavar": "TABLE",
        "help": "by default the six main tables",
    },
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--param": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "rows to show (default: %(default)s)",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result as Parquet instead of showing it",
    },
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "statement": {"help": "Spark SQL, with :name for each --param"},
    "status": {"choices": INCIDENT_STATUSES},
    "ids": {"nargs": "+", "type": int, "metavar": "INCIDENT_ID"},
}

_EVALUATION_FLAGS = ("--thresholds", "--now")
_LOAD_FLAGS = ("--enforce-constraints", *_EVALUATION_FLAGS)

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "adopt": (_adopt, ("--input", "--tables")),
    "import": (_import, ("--url", "--tables")),
    "sources": (_sources, ("--input", "--now")),
    "backfill": (
        _backfill,
        ("--input", "--start-date", "--days", "--reset", "--strict", *_LOAD_FLAGS),
    ),
    "nightly": (_nightly, ("--input", "--date", *_LOAD_FLAGS)),
    "watch": (_watch, ("--input", "--every", "--max-files", *_EVALUATION_FLAGS)),
    "repair": (_repair, _EVALUATION_FLAGS),
    "ingest": (_ingest, ("--input", "--layout")),
    "load-files": (_load_files, ("--input", "--layout", *_EVALUATION_FLAGS)),
    "mark": (_mark, ("status", "ids", "--now")),
    "resolve-recovered": (_resolve_recovered, ("--clean-batches", *_EVALUATION_FLAGS)),
    "query": (_query, ("name", "--today", "--rows", "--save")),
    "sql": (_sql, ("statement", "--param", "--rows", "--save")),
    "dashboard": (_dashboard, ("--output", "--today")),
    "export": (_export, ("--url", "--tables")),
    "publish": (_publish, ("--url",)),
    "expire": (_expire, ("--keep-from", "--now")),
    "compact": (_compact, ("--tables",)),
    "unused": (_unused, ()),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedcheck", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in ("--store", *arguments):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


if __name__ == "__main__":
    raise SystemExit(main())
