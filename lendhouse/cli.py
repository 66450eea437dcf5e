"""The warehouse's jobs as commands, for a scheduler to call. A refused or failed job exits with status 1."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lendhouse.errors import LoadError
from lendhouse.plans import merging, nightly, refreshing, staging
from lendhouse.reports import REPORTS
from lendhouse.session import build_session
from lendhouse.sources.jdbc import Connection, JdbcSource
from lendhouse.sources.source import FolderSource, Source
from lendhouse.synthesis.generation import Sizes, generate_source_data
from lendhouse.warehouse.catalog import register_views
from lendhouse.warehouse.layout import Warehouse

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "--source": {
        "required": True,
        "help": "a folder of Parquet tables, or a .json file that describes a database",
    },
    "--database": {"required": True, "help": "a .json file that describes a database"},
    "--data": {"required": True, "help": "a folder of Parquet tables"},
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "the time that all rows of the load share (default: now)",
    },
    "--batch": {
        "type": datetime.fromisoformat,
        "help": "merge only the batch with this load time",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "merge only the batches of this calendar date",
    },
    "--enforce": {
        "action": "store_true",
        "help": "refuse batches that break a constraint of the detail store",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the moment for ages and current versions (default: now)",
    },
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing its first rows"
    },
    "--seed": {"type": int, "default": 0, "help": "the same seed gives the same rows"},
}


def generate(spark: SparkSession, args: Namespace) -> None:
    """Add made-up rows to the source's seven tables and report them in its ledger."""
    sizes = Sizes(**{size.name: getattr(args, size.name) for size in fields(Sizes)})
    generate_source_data(
        _create_source(spark, args.source),
        sizes,
        args.seed,
        args.load_time or datetime.now(),
    )


def night(spark: SparkSession, args: Namespace) -> None:
    """Stage the source, merge it into the detail store and rebuild the marts."""
    nightly.run_nightly_load(
        _create_source(spark, args.source),
        _create_warehouse(spark, args),
        args.load_time or datetime.now(),
    )


def resume(spark: SparkSession, args: Namespace) -> None:
    """Finish a night that stopped halfway, under its original load time."""
    nightly.resume_nightly_load(
        _create_source(spark, args.source), _create_warehouse(spark, args)
    )


def stage(spark: SparkSession, args: Namespace) -> None:
    """Check the ledger, then validate the source's tables and replace the stage tables."""
    staging.load_stage(
        _create_source(spark, args.source),
        _create_warehouse(spark, args),
        args.load_time or datetime.now(),
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the load that stage holds into the detail store."""
    warehouse = _create_warehouse(spark, args)
    merging.merge_all(
        warehouse, merging.read_staged_batches(warehouse, warehouse.last_load_time())
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Merge archived stage batches into the detail store: one, a date's, or all that it lacks."""
    warehouse = _create_warehouse(spark, args)
    batches = merging.read_archived_batches(_create_source(spark, args.source))
    if args.batch:
        merging.merge_batch(warehouse, batches, args.batch, args.enforce)
    elif args.date:
        merging.merge_date(warehouse, batches, args.date, args.enforce)
    else:
        merging.merge_pending(warehouse, batches, args.enforce)


def marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the three monthly marts from the detail store."""
    refreshing.rebuild_marts(
        _create_warehouse(spark, args), args.as_of or datetime.now()
    )


def export_marts(spark: SparkSession, args: Namespace) -> None:
    """Copy the three marts to a database that dashboards read."""
    refreshing.export_marts(
        _create_warehouse(spark, args), _create_jdbc_source(spark, args.database)
    )


def unused(spark: SparkSession, args: Namespace) -> None:
    """Print the data folders that no table uses any more, for a retention job. Run it while no load does."""
    for store in _create_warehouse(spark, args).stores():
        for folder in store.unused_folders():
            print(folder)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a query on the views stage.*, quarantine.*, dds.*, dm.* and tech.etl_logs."""
    register_views(_create_warehouse(spark, args))
    _write_or_show(spark.sql(args.statement), args.output)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a named job or report on a data folder."""
    _write_or_show(REPORTS[args.name](spark, args.data), args.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lendhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        if "--warehouse" in options:
            older = command.add_argument_group("reproducing an older warehouse")
            older.add_argument(
                "--keep-unchanged",
                action="store_true",
                help="open a version for unchanged rows too",
            )
            older.add_argument(
                "--renumber", action="store_true", help="give staged rows the keys 1..n"
            )
        return command

    generating = add(generate, "--source", "--load-time", "--seed")
    for size in fields(Sizes):
        option = f"--{size.name.replace('_', '-')}"
        generating.add_argument(
            option,
            type=int,
            default=size.default,
            help=f"rows to add (default: {size.default})",
        )
    add(night, "--source", "--warehouse", "--load-time")
    add(resume, "--source", "--warehouse")
    add(stage, "--source", "--warehouse", "--load-time")
    add(merge, "--warehouse")
    add(catch_up, "--source", "--warehouse", "--batch", "--date", "--enforce")
    add(marts, "--warehouse", "--as-of")
    add(export_marts, "--warehouse", "--database")
    add(unused, "--warehouse")
    add(sql, "--warehouse", "--output").add_argument("statement")
    add(report, "--data", "--output").add_argument(
        "name", choices=REPORTS, metavar="name", help="one of %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lendhouse").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except LoadError as error:
        logger.error("%s", error)
        return 1
    return 0


def _create_source(spark: SparkSession, location: str) -> Source:
    return (
        _create_jdbc_source(spark, location)
        if location.endswith(".json")
        else FolderSource(spark, location)
    )


def _create_jdbc_source(spark: SparkSession, description: str) -> JdbcSource:
    """The file holds the fields of `Connection` and any `table_names`, which keeps passwords off the command line."""
    settings = json.loads(Path(description).read_text(encoding="utf-8"))
    table_names = settings.pop("table_names", None)
    return JdbcSource(spark, Connection(**settings), table_names)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.keep_unchanged, args.renumber)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
