"""The command line: one command per job. Paths may be on any file system that Spark can reach."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bondmill.catalog import QUERIES
from bondmill.model import CONTRACTS, ENTITIES, to_ddl
from bondmill.operators.frames import row_counts
from bondmill.plans.bi.exports import export_csv
from bondmill.plans.bi.measures import compute_measures
from bondmill.plans.bi.refresh import ROWS_LOADED, run_bi_job
from bondmill.plans.bi.star import Star
from bondmill.plans.bi.views import publish_views
from bondmill.plans.rates.series import get_latest_values
from bondmill.plans.rates.snapshots import get_cdi_with_fallback, refresh_snapshots
from bondmill.plans.rates.yields import backfill_yields
from bondmill.plans.report.datasets import publish_report
from bondmill.plans.synthetic.generator import (
    DEMO_SEED,
    DEMO_SIZES,
    SyntheticDataGenerator,
)
from bondmill.plans.warehouse.controls import (
    profile_column_completeness,
    compute_table_totals,
)
from bondmill.plans.warehouse.job import DeliveryRejected, run_warehouse_job
from bondmill.plans.warehouse.merge import merge_contracts
from bondmill.plans.warehouse.outlets import export_tables, publish_tables
from bondmill.plans.warehouse.schema import (
    register_existing_tables,
    import_tables,
    read_tables,
)
from bondmill.session import build_session
from bondmill.sources.csv_files import CsvFolder
from bondmill.sources.dataset import Dataset
from bondmill.sources.delivery import read_delivery, write_delivery
from bondmill.sources.jdbc import read_database_table
from bondmill.sources.rate_answers import RESPONSE_SCHEMA
from bondmill.sources.scratch import scratch_scope
from bondmill.sources.store import TableStore
from bondmill.streaming.jobs import JOBS, build_job_writer

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def generate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a fictitious delivery of four CSV files."""
    sizes = {entity: getattr(args, entity.name) for entity in ENTITIES}
    delivery = SyntheticDataGenerator(args.as_of, args.seed).delivery(spark, sizes)
    write_delivery(delivery, args.delivery)
    return row_counts({entity.file_name: rows for entity, rows in delivery.items()})


def adopt(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start a warehouse from existing Parquet tables, or from a copy of a database's tables."""
    warehouse = TableStore(spark, args.warehouse)
    if args.tables:
        register_existing_tables(warehouse, Dataset(spark, args.tables))
    else:
        names = {entity: f"{args.schema}.{entity.table}" for entity in ENTITIES}
        tables = {
            entity: read_database_table(spark, args.jdbc, name)
            for entity, name in names.items()
        }
        import_tables(warehouse, tables)
    publish_tables(warehouse.latest(), args.database)
    return compute_table_totals(read_tables(warehouse.latest()))


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a delivery into the warehouse and rebuild the monthly KPI."""
    warehouse = TableStore(spark, args.warehouse)
    run_warehouse_job(
        warehouse,
        args.delivery,
        truncate=args.truncate,
        cdi=_load_cdi_rates(spark, args) if args.rates else None,
        report_to=TableStore(spark, args.report) if args.report else None,
        database=args.database,
        all_or_nothing=args.all_or_nothing,
        installments=args.installments,
        hold_orphans=args.hold_orphans,
    )
    return compute_table_totals(read_tables(warehouse.latest()))


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a delivery's contracts, so that changes reach stored rows."""
    records = read_delivery(spark, args.delivery, [CONTRACTS])[CONTRACTS]
    warehouse = TableStore(spark, args.warehouse)
    changes = merge_contracts(warehouse, records)
    publish_tables(warehouse.latest(), args.database)
    return changes.groupBy("outcome").count()


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Point the warehouse's table names at its latest rows, and run a statement on them."""
    publish_tables(TableStore(spark, args.warehouse).latest(), args.database)
    session = spark.newSession()
    session.catalog.setCurrentDatabase(args.database)
    return session.sql(args.statement)


def dump(spark: SparkSession, args: Namespace) -> None:
    """Write the whole warehouse as CSV, under the four file names of a delivery."""
    export_tables(
        TableStore(spark, args.warehouse).latest(), CsvFolder(spark, args.delivery)
    )


def rates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the CDI and IPCA snapshots from landed answers, and show the latest values."""
    answers = _read_api_responses(spark, args.answers)
    refresh_snapshots(CsvFolder(spark, args.rates), answers)
    return get_latest_values(answers).orderBy("serie", "data")


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give an estimated yield to the contracts that were loaded without one."""
    warehouse = TableStore(spark, args.warehouse)
    backfill_yields(warehouse, _load_cdi_rates(spark, args))
    publish_tables(warehouse.latest(), args.database)
    return profile_column_completeness(warehouse.latest(), [CONTRACTS.table])


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the report's chart series and indicator table from the warehouse."""
    warehouse = TableStore(spark, args.warehouse).latest()
    return publish_report(warehouse, TableStore(spark, args.report))[
        "indicators"
    ].orderBy("ordinal")


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the BI tables with a delivery, extend the calendar and publish the views."""
    store = TableStore(spark, args.bi)
    run_bi_job(store, args.delivery, args.run_date, args.database)
    return store.read(ROWS_LOADED)


def measures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the dashboard measures on the BI layer."""
    star = Star(publish_views(TableStore(spark, args.bi).latest()))
    result = compute_measures(star, args.by, dict(args.where))
    return result.orderBy(*args.by) if args.by else result


def export(spark: SparkSession, args: Namespace) -> None:
    """Export every BI view as header CSV files."""
    exports = CsvFolder(spark, args.exports)
    for view, rows in publish_views(TableStore(spark, args.bi).latest()).items():
        export_csv(exports, view, rows)
        print(view.name, exports.path(view.file_name))


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a continuous job on the Parquet files that land under a folder."""
    warehouse = TableStore(spark, args.warehouse) if args.warehouse else None
    store = TableStore(spark, args.store)
    trigger = (
        {"processingTime": f"{args.every} seconds"}
        if args.every
        else {"availableNow": True}
    )
    build_job_writer(args.job, store, args.landing, warehouse).trigger(
        **trigger
    ).start().awaitTermination()
    return JOBS[args.job].result(store.latest())


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    return QUERIES[args.name](spark, args.tables)


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one table of a store, or the sizes of all its tables."""
    release = TableStore(spark, args.store).latest()
    if not release.tables:
        raise FileNotFoundError(f"No tables have been published in {args.store}")
    if args.table:
        return release.read(args.table)
    return row_counts({name: release.read(name) for name in release.tables})


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table that a stream or many loads have left in many small folders."""
    with TableStore(spark, args.store).change() as release:
        release.compact(args.table)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a store's tables no longer use. Nothing is removed."""
    for folder in TableStore(spark, args.store).unused_folders():
        print(folder)


def _read_api_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(RESPONSE_SCHEMA)).parquet(path)


def _load_cdi_rates(spark: SparkSession, args: Namespace) -> DataFrame:
    answers = _read_api_responses(spark, args.answers) if args.answers else None
    return get_cdi_with_fallback(CsvFolder(spark, args.rates), answers)


def _slicer(text: str) -> tuple[str, list[str]]:
    name, _, values = text.partition("=")
    if not values:
        raise ArgumentTypeError(f"expected NAME=VALUE[,VALUE...], not {text!r}")
    return name, values.split(",")


_PATH_ARG_HELP = {
    "delivery": "folder with clientes.csv, contratos.csv, premios.csv and resgates.csv",
    "warehouse": "the warehouse's store",
    "bi": "the BI layer's store",
    "report": "store for the report datasets",
    "rates": "folder with cdi.csv and ipca.csv, from which yields are estimated",
    "answers": "Parquet table of landed answers of the rate service",
    "exports": "folder for the CSV exports, each named <view>.csv",
    "tables": "folder of Parquet tables, each named <table>.parquet",
    "landing": "folder with one subfolder per feed",
    "store": "a store's folder",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="bondmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command, *needs: str, takes: Sequence[str] = ()) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in (*needs, *takes):
            options.add_argument(
                f"--{name}",
                required=name in needs,
                metavar="PATH",
                help=_PATH_ARG_HELP[name],
            )
        if run in (adopt, load, merge, backfill, sql):
            options.add_argument(
                "--database",
                default="warehouse",
                help="catalog database for the tables' names",
            )
        options.add_argument(
            "--out", metavar="PATH", help="write the result as Parquet to a new folder"
        )
        return options

    options = command(generate, "delivery")
    for entity in ENTITIES:
        options.add_argument(
            f"--{entity.name}", type=int, default=DEMO_SIZES[entity], metavar="ROWS"
        )
    options.add_argument("--seed", type=int, default=DEMO_SEED)
    options.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), metavar="DATE"
    )

    options = command(adopt, "warehouse")
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", metavar="PATH", help=_PATH_ARG_HELP["tables"])
    source.add_argument(
        "--jdbc", metavar="URL", help="database to copy the tables from"
    )
    options.add_argument(
        "--schema", default="analytics", help="the tables' schema in the database"
    )

    options = command(
        load, "delivery", "warehouse", takes=("rates", "answers", "report")
    )
    options.add_argument(
        "--truncate", action="store_true", help="empty the warehouse first"
    )
    way = options.add_mutually_exclusive_group()
    way.add_argument(
        "--all-or-nothing", action="store_true", help="one bad record stops the load"
    )
    way.add_argument(
        "--hold-orphans", action="store_true", help="let records wait for their parent"
    )
    way.add_argument(
        "--installments", type=int, metavar="N", help="publish each table in N pieces"
    )

    command(merge, "delivery", "warehouse")
    command(sql, "warehouse").add_argument("statement", nargs="?", default="SHOW VIEWS")
    command(dump, "warehouse", "delivery")
    command(rates, "answers", "rates")
    command(backfill, "warehouse", "rates", takes=("answers",))
    command(report, "warehouse", "report")

    options = command(refresh, "delivery", "bi")
    options.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today(), metavar="DATE"
    )
    options.add_argument("--database", help="catalog database for permanent views")

    options = command(measures, "bi")
    options.add_argument(
        "--by", nargs="+", default=[], metavar="NAME", help="attributes to group by"
    )
    options.add_argument(
        "--where", nargs="+", type=_slicer, default=[], metavar="NAME=VALUES"
    )

    command(export, "bi", "exports")

    options = command(stream, "landing", "store", takes=("warehouse",))
    options.add_argument("job", choices=JOBS)
    options.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running; else catch up once"
    )

    command(query, "tables").add_argument("name", choices=QUERIES, metavar="name")
    command(show, "store").add_argument("table", nargs="?")
    command(compact, "store").add_argument("table")
    command(unused, "store")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print the start of its result. Returns the exit status."""
    parser = build_parser()
    args = parser.parse_args(arguments)
    if args.run is None:
        for name, function in QUERIES.items():
            print(f"{name}: {inspect.getdoc(function)}")
        return 0
    if args.run is load and args.answers and not args.rates:
        parser.error("--answers needs --rates")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("bondmill").setLevel(logging.INFO)
    try:
        with scratch_scope():
            result = args.run(build_session(), args)
            if result is not None and args.out:
                result.write.parquet(args.out)
            elif result is not None:
                result.show(50, truncate=60)
    except (FileExistsError, FileNotFoundError, DeliveryRejected) as problem:
        log.error("%s", problem)
        return 1
    return 0
