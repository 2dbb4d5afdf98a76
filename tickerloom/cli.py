"""Build, update and query a warehouse of company statements, ratios and prices."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.operators.documents import Condition, Question
from tickerloom.operators.merge import KEPT
from tickerloom.plans import (
    archives,
    cleaning,
    companies,
    constraints,
    delivery,
    documents,
    fetching,
    inserts,
    learning,
    onboarding,
    prices,
    quarantine,
    ratios,
    rebuild,
    setup,
    statements,
    updates,
)
from tickerloom.plans.context import Context, JobResult
from tickerloom.queries.index import all_queries
from tickerloom.runtime import build_session
from tickerloom.settings import Settings
from tickerloom.sources.database import (
    SETTINGS_PREFIX,
    Database,
    get_configured_database,
)
from tickerloom.sources.extract import ExtractReader
from tickerloom.sources.fetchers import make_live_fetcher
from tickerloom.sources.labelled_database import LabelledDatabase
from tickerloom.sources.landing import FILES_PER_BATCH, LandingArea
from tickerloom.streaming.health import HOURLY_HEALTH
from tickerloom.streaming.prices import LATEST_QUOTE, PRICE_UPSERT, YEAR_END_CLOSE
from tickerloom.streaming.statements import STATEMENT_REFRESH
from tickerloom.warehouse.tables import CORE_TABLES


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


JOBS = _index_by_name(
    updates.update_fundamentals,
    inserts.insert_landed_rows,
    inserts.review_sql_inserts,
    onboarding.onboard_symbols,
    companies.update_companies,
    companies.remove_delisted,
    statements.load_balance_sheets,
    statements.load_income_statements,
    statements.load_indirect_cash_flows,
    statements.load_direct_cash_flows,
    statements.refresh_balance_sheets,
    statements.refresh_income_statements,
    statements.refresh_cash_flows,
    ratios.load_ratios,
    ratios.refresh_ratios,
    ratios.store_panels,
    ratios.reprice_ratios,
    archives.archive_quarters,
    archives.merge_refetched_quarters,
    archives.merge_price_documents,
    documents.store_price_documents,
    documents.store_quarterly_documents,
    prices.backfill_prices,
    prices.fill_price_holes,
    prices.catch_up_prices,
    prices.catch_up_each_ticker,
    prices.apply_polls,
    quarantine.quarantine_failed_responses,
    quarantine.screen_quotes,
    cleaning.clean_warehouse,
    constraints.apply_constraints,
)
MODELS = _index_by_name(
    learning.forecast_losses, learning.cluster_peers, learning.find_ratio_anomalies
)
TABLES = {table.label: table for table in CORE_TABLES}
STREAMS = {
    job.name: job
    for job in (
        PRICE_UPSERT,
        LATEST_QUOTE,
        YEAR_END_CLOSE,
        STATEMENT_REFRESH,
        HOURLY_HEALTH,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    context = Context.open(
        build_session(),
        arguments.landing,
        arguments.warehouse,
        Settings(arguments.run_date),
    )
    context.warehouse.attach(arguments.prefix)
    arguments.command(context, arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    parser.add_argument("--landing", required=True, help="folder of the landed feeds")
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse")
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    parser.add_argument(
        "--prefix",
        default="",
        help="for the namespaces, where warehouses share one catalog",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        choices: Mapping[str, Callable] | None = None,
        has_output: bool = False,
    ):
        summaries = [
            f"{key}\n    {choice.__doc__.splitlines()[0]}"
            for key, choice in (choices or {}).items()
        ]
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            epilog="\n".join(summaries),
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help="one of those below"
            )
        if has_output:
            subparser.add_argument("--ticker", help="only the rows of this ticker")
            subparser.add_argument(
                "--output",
                help="write all rows to this new Parquet folder instead of showing some",
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="how many rows to show"
            )
        return subparser

    add_command("setup", _set_up)
    import_parser = add_command("import", _import)
    import_parser.add_argument(
        "folder",
        nargs="?",
        help="folder of an extract; default: the configured database",
    )
    import_parser.add_argument(
        "--tables", nargs="+", choices=TABLES, default=list(TABLES)
    )
    add_command("rebuild", _rebuild)
    add_command("run", _run, JOBS)
    stream_parser = add_command(
        "stream", _stream, {name: job.apply_batch for name, job in STREAMS.items()}
    )
    stream_parser.add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "1 minute"',
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="the most files in one batch",
    )
    fetch_parser = add_command("fetch", _fetch)
    fetch_parser.add_argument("kind", choices=fetching.FETCH_KINDS)
    fetch_parser.add_argument(
        "--call",
        required=True,
        type=pkgutil.resolve_name,
        help="module:function for one request",
    )
    fetch_parser.add_argument(
        "--connections", type=int, default=8, help="the most requests at a time"
    )
    fetch_parser.add_argument(
        "--pause",
        type=float,
        default=0.0,
        help="seconds that a connection waits between requests",
    )
    add_command("query", _query, all_queries(), has_output=True)
    add_command("sql", _sql, has_output=True).add_argument("statement")
    ask_parser = add_command("ask", _ask, has_output=True)
    ask_parser.add_argument("table", choices=documents.DOCUMENT_TABLES)
    ask_parser.add_argument(
        "paths",
        nargs="+",
        help="what to return of each element, such as values[0].value",
    )
    where_help = 'a path that must exist, or a path and then "missing" or a comparison with a JSON value'
    ask_parser.add_argument(
        "--where", nargs="+", action="append", default=[], help=where_help
    )
    add_command("learn", _learn, MODELS, has_output=True).add_argument(
        "model_path", help="new folder for the model"
    )
    add_command("export", _export).add_argument("folder")
    add_command("restore", _restore, has_output=True).add_argument("folder")
    changes_parser = add_command("changes", _changes, has_output=True)
    changes_parser.add_argument("folder")
    changes_parser.add_argument(
        "--since",
        required=True,
        type=date.fromisoformat,
        help="the run date of the earlier export",
    )
    add_command("export-ratios", _export_ratios).add_argument("folder")
    add_command("import-ratios", _import_ratios).add_argument("folder")
    add_command("publish", _publish).add_argument(
        "--tables", nargs="+", choices=TABLES, default=list(TABLES)
    )
    add_command("status", _status)
    return parser


def _set_up(context: Context, _: argparse.Namespace) -> None:
    """create the namespaces and tables (idempotent)"""
    setup.set_up_warehouse(context).rows.show(truncate=False)


def _import(context: Context, arguments: argparse.Namespace) -> None:
    """import tables from an existing warehouse"""
    tables = [TABLES[label] for label in arguments.tables]
    if arguments.folder:
        source = ExtractReader(LandingArea(context.spark, arguments.folder))
    else:
        source = LabelledDatabase(
            context.spark, _database(context), context.landing.templates, tables
        )
    setup.import_tables(source, context.warehouse, tables)


def _rebuild(context: Context, _: argparse.Namespace) -> None:
    """run all loaders, then clean and validate; resumes an interrupted run"""
    _report(rebuild.rebuild_warehouse(context)).show()


def _run(context: Context, arguments: argparse.Namespace) -> None:
    """run one job"""
    result = JOBS[arguments.name](context)
    if "action" in result.rows.columns:
        action_counts_df = (
            result.rows.filter(col("action") != KEPT).groupBy("action").count()
        )
        result.counts.update(dict(action_counts_df.collect()))
    _report(result)


def _stream(context: Context, arguments: argparse.Namespace) -> None:
    """run a streaming job on the files that have landed since its last run"""
    job = STREAMS[arguments.name]
    job.start(
        context,
        context.landing.stream(job.feed, arguments.files_per_batch),
        arguments.every,
    ).awaitTermination()


def _fetch(context: Context, arguments: argparse.Namespace) -> None:
    """fetch the data the loaders still need from a remote source into the landing area"""
    fetcher = make_live_fetcher(arguments.call, arguments.connections, arguments.pause)
    _report(fetching.fetch_pending_responses(context, arguments.kind, fetcher))


def _query(context: Context, arguments: argparse.Namespace) -> None:
    """run a report, or dry-run a job without changing the warehouse"""
    _write_or_show(all_queries()[arguments.name](context.spark, context), arguments)


def _sql(context: Context, arguments: argparse.Namespace) -> None:
    """run a Spark SQL query or insert on the tables"""
    _write_or_show(context.spark.sql(arguments.statement), arguments)


def _ask(context: Context, arguments: argparse.Namespace) -> None:
    """query the stored JSON documents and select paths from the matching elements"""
    conditions = [
        Condition(*tokens[:2], *map(json.loads, tokens[2:]))
        for tokens in arguments.where
    ]
    table = documents.DOCUMENT_TABLES[arguments.table]
    _write_or_show(
        documents.ask(context.warehouse, table, Question(arguments.paths, conditions)),
        arguments,
    )


def _learn(context: Context, arguments: argparse.Namespace) -> None:
    """train a model, save it and apply it"""
    _write_or_show(
        _report(MODELS[arguments.name](context, arguments.model_path)), arguments
    )


def _export(context: Context, arguments: argparse.Namespace) -> None:
    """export each company's statements and prices"""
    _report(delivery.export_bundles(context, arguments.folder))


def _changes(context: Context, arguments: argparse.Namespace) -> None:
    """list the rows that differ between an earlier export and the run date's export"""
    export_dates = arguments.since, context.settings.run_date
    _write_or_show(
        delivery.export_changes(context.spark, arguments.folder, *export_dates),
        arguments,
    )


def _restore(context: Context, arguments: argparse.Namespace) -> None:
    """read the run date's export back as typed statement lines and price bars"""
    run_date = context.settings.run_date
    templates = context.landing.templates
    _write_or_show(
        delivery.import_bundles(context.spark, arguments.folder, run_date, templates),
        arguments,
    )


def _export_ratios(context: Context, arguments: argparse.Namespace) -> None:
    """write each company's ratios to a CSV report, using their display labels"""
    delivery.export_ratio_reports(context, arguments.folder)


def _import_ratios(context: Context, arguments: argparse.Namespace) -> None:
    """overwrite the ratio table from a folder of CSV ratio reports"""
    delivery.import_ratio_reports(context, arguments.folder)


def _publish(context: Context, arguments: argparse.Namespace) -> None:
    """overwrite tables in the configured database with the warehouse tables"""
    database = _database(context)
    for label in arguments.tables:
        delivery.publish_table(context, database, TABLES[label])


def _status(context: Context, _: argparse.Namespace) -> None:
    """show the size of each table"""
    rebuild.summarize_tables(context.warehouse.snapshot()).show()


def _database(context: Context) -> Database:
    database = get_configured_database(context.spark)
    if database is None:
        raise SystemExit(f"set {SETTINGS_PREFIX}url to name the database")
    return database


def _report(result: JobResult) -> DataFrame:
    print(json.dumps(result.counts))
    return result.rows


def _write_or_show(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.ticker:
        rows = rows.filter(col("ticker") == arguments.ticker)
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(arguments.show, truncate=40)
