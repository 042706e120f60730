"""Customer-portfolio analytics on Spark."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tierwise.jobs import campaigns, extracts, portfolio, reports
from tierwise.jobs import workbooks as workbook_jobs
from tierwise.jobs.history import HistoryStore, write_month_end_snapshots
from tierwise.jobs.refresh import PortfolioStore, refresh_portfolio
from tierwise.models import investors
from tierwise.operators.columns import SchemaError
from tierwise.plans.layout import unpack_columns
from tierwise.queries.index import get_all_queries, takes_rules
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.session import build_session
from tierwise.sources.export import export_workbooks
from tierwise.sources.inputs import read_catalog, read_sheet, read_updates
from tierwise.sources.published import Published
from tierwise.sources.storage import escape_glob
from tierwise.sources.tables import VersionedTable
from tierwise.streaming import crossings, customers, enrichment, penetration, quality
from tierwise.streaming import workbooks as arrivals
from tierwise.streaming.feed import FileSource, read_update_stream

log = logging.getLogger("tierwise")

_SHEET_JOBS = {
    "validate": portfolio.validate_sheet,
    "clean": portfolio.clean_sheet,
    "enrich": portfolio.enrich_sheet,
    "calls": extracts.write_call_list,
    "young": extracts.write_young_cohort,
    "segments": extracts.write_segments,
}
_UPDATE_STREAMS = {
    "quality": quality,
    "customers": customers,
    "penetration": penetration,
}
_STREAMS_WITH_SHEET = {"enrich": enrichment, "crossings": crossings}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    if args.command == "stream" and args.kind in _STREAMS_WITH_SHEET and not args.sheet:
        parser.error(f"stream {args.kind} needs --sheet")
    if (
        args.command == "query"
        and args.rules
        and not takes_rules(get_all_queries()[args.name])
    ):
        parser.error(f"{args.name} does not depend on the rules")
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, SchemaError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name, handler, help_text, input_help="folder of input tables", kinds=()
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        if kinds:
            subparser.add_argument("kind", choices=kinds)
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="folder for the results")
        subparser.add_argument(
            "--rules", type=_load_rules, default=DEFAULT_RULES, metavar="JSON_FILE"
        )
        subparser.set_defaults(run=handler)
        return subparser

    workbooks_parser = add_job(
        "workbooks",
        _run_workbooks,
        "load, enrich and export workbooks",
        "folder of workbooks",
    )
    workbooks_parser.add_argument(
        "--first-only", action="store_true", help="load only the first by name"
    )
    workbooks_parser.add_argument(
        "--in-order",
        action="store_true",
        help="export in input order, in few large workbooks",
    )
    analyse_parser = add_job(
        "analyse",
        _run_analyse,
        "write all reports from workbooks",
        "folder of workbooks",
    )
    analyse_parser.add_argument(
        "--catalog", required=True, help="Parquet table of the products"
    )
    add_job(
        "convert",
        _run_convert,
        "turn workbooks of any layout into one table",
        "folder of workbooks",
    )
    add_job("validate", _run_sheet_job, "split the sheet into sound and faulty rows")
    add_job("clean", _run_sheet_job, "write the cleaned table")
    add_job("enrich", _run_sheet_job, "write the enriched table")
    add_job(
        "reports",
        _run_reports,
        "write the enriched table and the main reports; resumes after a stop",
    )
    add_job(
        "calls",
        _run_sheet_job,
        "write all customers in order of their gap to the next tier",
    )
    add_job(
        "young", _run_sheet_job, "write the young cohort with its everyday products"
    )
    add_job("segments", _run_sheet_job, "write each customer's behavioural segment")
    add_job("holdings", _run_holdings, "write a row per customer and product")
    add_job("merge", _run_merge, "merge the updates into the stored portfolio")
    add_job(
        "refresh",
        _run_refresh,
        "merge the updates, re-tier and publish at the output path itself",
    )
    add_job(
        "history",
        _run_history,
        "add the updates to the stored versions of every customer",
    )
    add_job(
        "months", _run_months, "write the enriched portfolio as of each month's end"
    )
    add_job(
        "train",
        _run_train,
        "train and save a model of who invests",
        kinds=investors.MODEL_TYPES,
    )
    add_job(
        "leads",
        _run_leads,
        "rank updated customers with a saved model",
        kinds=investors.MODEL_TYPES,
    )
    stream_kinds = ("workbooks", *_UPDATE_STREAMS, *_STREAMS_WITH_SHEET)
    stream_parser = add_job(
        "stream",
        _run_stream,
        "take in new files and stop",
        "folder they arrive in",
        stream_kinds,
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--sheet", help="folder of input tables to freeze medians and tiers from"
    )
    for subparser in (workbooks_parser, analyse_parser, stream_parser):
        subparser.add_argument(
            "--headers",
            type=_load_json,
            metavar="JSON_FILE",
            help="the header of each renamed column",
        )

    subparsers.add_parser("list", help="list the queries")
    query_parser = subparsers.add_parser("query", help="run one query")
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("input", help="folder of input tables")
    query_parser.add_argument(
        "output", nargs="?", help="folder for the result; shown if left out"
    )
    query_parser.add_argument(
        "--format", choices=("parquet", "xlsx"), default="parquet"
    )
    query_parser.add_argument("--rules", type=_load_rules, metavar="JSON_FILE")
    query_parser.set_defaults(run=_run_query)
    folders_parser = subparsers.add_parser(
        "folders", help="list what is current and what is superseded"
    )
    folders_parser.add_argument("table", help="folder of a table or an export")
    folders_parser.set_defaults(run=_run_folders)
    return parser


def _load_json(file: str) -> dict:
    try:
        return json.loads(Path(file).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _load_rules(file: str) -> Rules:
    settings = {
        key: tuple(v) if isinstance(v, list) else v
        for key, v in _load_json(file).items()
    }
    try:
        return Rules(**settings)
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    workbook_jobs.enrich_workbooks(
        spark,
        args.input,
        args.output,
        args.rules,
        first_only=args.first_only,
        in_order=args.in_order,
        headers=args.headers,
    )


def _run_analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog_df = spark.read.parquet(escape_glob(args.catalog))
    totals_df = workbook_jobs.run_workbook_reports(
        args.input, catalog_df, args.output, args.rules, args.headers
    )
    totals_df.show(truncate=False)


def _run_convert(spark: SparkSession, args: argparse.Namespace) -> None:
    workbook_jobs.convert_workbooks(spark, args.input, args.output)


def _run_sheet_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _SHEET_JOBS[args.command](read_sheet(spark, args.input), args.output, args.rules)


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    reports.run_reports(spark, args.input, args.output, args.rules).show(truncate=False)


def _run_holdings(spark: SparkSession, args: argparse.Namespace) -> None:
    sheet_df = read_sheet(spark, args.input)
    catalog_df = read_catalog(spark, args.input)
    extracts.write_holdings(sheet_df, catalog_df, args.output, args.rules)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    store = PortfolioStore(spark, args.output)
    if not store.versions.exists():
        store.start_from(read_sheet(spark, args.input))
    store.merge(read_updates(spark, args.input))


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    sheet_df = read_sheet(spark, args.input)
    updates_df = read_updates(spark, args.input)
    refresh_portfolio(sheet_df, updates_df, args.output, args.rules)


def _run_history(spark: SparkSession, args: argparse.Namespace) -> None:
    store = HistoryStore(spark, args.output)
    if not store.states.exists():
        store.start_from(read_sheet(spark, args.input))
    store.add(read_updates(spark, args.input))


def _run_months(spark: SparkSession, args: argparse.Namespace) -> None:
    sheet_df = read_sheet(spark, args.input)
    updates_df = read_updates(spark, args.input)
    trend_df = write_month_end_snapshots(sheet_df, updates_df, args.output, args.rules)
    Published(spark, f"{args.output}/month_end_trend").replace(trend_df)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    cohort = investors.split_cohort(read_sheet(spark, args.input), args.rules)
    model = campaigns.train_and_save(cohort, args.kind, args.output, args.rules)
    investors.compare_models(cohort, {args.kind: model}).show()


def _run_leads(spark: SparkSession, args: argparse.Namespace) -> None:
    campaigns.publish_leads(
        read_updates(spark, args.input), args.kind, args.output, args.rules
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    source = FileSource(args.input, args.files_per_batch)
    if args.kind in _UPDATE_STREAMS:
        _UPDATE_STREAMS[args.kind].run(
            read_update_stream(spark, source), args.output, args.rules
        )
    elif args.kind in _STREAMS_WITH_SHEET:
        updates = read_update_stream(spark, source)
        sheet_df = read_sheet(spark, args.sheet)
        _STREAMS_WITH_SHEET[args.kind].run(updates, sheet_df, args.output, args.rules)
    else:
        arrivals.run(spark, source, args.output, args.rules, args.headers)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"rules": args.rules} if args.rules else {}
    result_df = get_all_queries()[args.name](spark, args.input, **options)
    if not args.output:
        result_df.show(50)
    elif args.format == "xlsx":
        export_workbooks(unpack_columns(result_df), args.output)
    else:
        log.info(
            "wrote %d rows", Published(spark, args.output).replace(result_df).count()
        )


def _run_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    table = VersionedTable(spark, args.table)
    for write in table.current_writes():
        print("current", write.folder, sep="\t")
    for folder in (*table.superseded(), *Published(spark, args.table).superseded()):
        print("superseded", folder, sep="\t")
