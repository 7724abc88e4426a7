"""Command-line interface: ``python -m costmill <command>``. A command exits with status 1 when its check fails."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from costmill.catalog import MAX_ROWS
from costmill.feeds import FEEDS, OFFICE_FEEDS, PRODUCT_FEED, Feed
from costmill.jobs import imports, publishing, reporting
from costmill.jobs.close import close_books
from costmill.jobs.masters import import_with_aliases
from costmill.jobs.verification import verify
from costmill.operators.mart import in_months
from costmill.operators.reports import Thresholds
from costmill.operators.search import InvalidSearch, answer
from costmill.plans import get_builtin_queries
from costmill.session import build_session
from costmill.sources.documents import read_documents
from costmill.sources.files import Folder
from costmill.sources.inbox import Inbox
from costmill.sources.schemas import HISTORY_MONTH_COLUMNS, MASTER_TABLES
from costmill.sources.scratch import checkpoint
from costmill.sources.tables import stream_history
from costmill.sources.warehouse import Warehouse
from costmill.streaming.cost_view import start_cost_view_stream
from costmill.streaming.inbox import watch_inbox


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        return args.run(args) or 0
    except (InvalidSearch, publishing.LayersDisagree, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1


def _init(args: argparse.Namespace) -> None:
    """Initialize a warehouse from a folder of history and master tables, plus the alias dictionary if present."""
    dictionary_tables = ["search_terms"] * Folder(_get_spark(), args.data).exists(
        "search_terms.parquet"
    )
    _get_warehouse(args).copy_in(
        args.data, [*HISTORY_MONTH_COLUMNS, *MASTER_TABLES, *dictionary_tables]
    )


def _masters(args: argparse.Namespace) -> None:
    """Load pending factory, customer and product files, migrate aliases, and update the published layers."""
    warehouse = _get_warehouse(args)
    office_inbox = Inbox(
        _get_spark(),
        args.office_inbox or f"{args.warehouse}/office_inbox",
        _get_processed_dir(args),
        OFFICE_FEEDS,
    )
    changes = import_with_aliases(
        warehouse, [office_inbox, _get_inbox(args, [PRODUCT_FEED])], args.today
    )
    if warehouse.table("variance_mart").exists():
        publishing.update_layers(warehouse)
    _show(changes.orderBy("dim", "name"))


def _import(args: argparse.Namespace) -> None:
    """Load pending CSV files from the inbox."""
    print(
        f"{imports.import_inbox(_get_warehouse(args), _get_inbox(args))} files handled"
    )


def _watch(args: argparse.Namespace) -> None:
    """Keep loading CSV files as they arrive in the inbox."""
    watch_inbox(_get_warehouse(args), _get_inbox(args), args.every).awaitTermination()


def _follow(args: argparse.Namespace) -> None:
    """Keep the cost view current as Parquet files are added to a folder of history tables."""
    warehouse = _get_warehouse(args).copy_in(args.data, MASTER_TABLES)
    start_cost_view_stream(
        warehouse,
        stream_history(_get_spark(), args.data),
        warehouse.masters(),
        args.every,
    ).awaitTermination()


def _close(args: argparse.Namespace) -> None:
    """Import the inbox, publish and reconcile the layers, and raise alerts."""
    summary = close_books(
        _get_warehouse(args), _get_inbox(args), args.month, _get_thresholds(args)
    )
    _show(summary.orderBy("target_month", "factory_code"))


def _alerts(args: argparse.Namespace) -> None:
    """Raise alerts from the published mart."""
    _show(
        reporting.raise_alerts(
            _get_warehouse(args),
            _read_mart(args),
            args.month,
            _get_thresholds(args),
            args.dry_run,
        )
    )


def _search(args: argparse.Namespace) -> None:
    """Run one search condition against the published cost view."""
    warehouse = _get_warehouse(args)
    result = answer(
        warehouse.table("cost_view").read(),
        args.condition,
        args.today,
        warehouse.masters(),
    )
    _show(result.rows)
    print(result.notice() or "")


def _report(args: argparse.Namespace) -> None:
    """Publish a month's report tables, and write its draft commentary, closing section and export pack."""
    warehouse = _get_warehouse(args)
    mart = _read_mart(args)
    reporting.export_pack(
        mart, warehouse.masters().customers, args.month, f"{args.out}/export"
    )
    reporting.write_drafts(mart, args.month, f"{args.out}/commentary")
    reporting.write_data_needs(
        mart.filter(in_months([args.month])), f"{args.out}/closing"
    )
    reporting.publish_worst_products(warehouse, mart, [args.month])
    _show(
        reporting.publish_factory_totals(warehouse, mart, [args.month]).orderBy(
            "factory_code"
        )
    )


def _verify(args: argparse.Namespace) -> int:
    """Check the numbers in a folder of commentary files against the published mart."""
    documents = checkpoint(read_documents(_get_spark(), args.folder))
    verification = verify(
        _get_warehouse(args), documents, _read_mart(args), keep=["path"]
    )
    if verification.passed():
        print("every file passed")
        return 0
    failed_docs = verification.results.filter("result != 'PASS'").select(
        "doc_id", "path", "result"
    )
    _show(
        failed_docs.join(verification.failures, "doc_id", "left")
        .drop("doc_id")
        .orderBy("path", "number_no")
    )
    return 1


def _publish(args: argparse.Namespace) -> None:
    """Publish the monthly reports from a folder, using the latest commentary that passes every check."""
    documents = checkpoint(read_documents(_get_spark(), args.folder))
    published = reporting.publish_reports(
        _get_warehouse(args), _read_mart(args), documents
    )
    _show(
        published.groupBy("target_month", "status")
        .count()
        .orderBy("target_month", "status")
    )


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(get_builtin_queries().items()):
        print(f"{name}: {query.__doc__}")


def _run(args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    result = get_builtin_queries()[args.query](_get_spark(), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        _show(result)


def _build_parser() -> argparse.ArgumentParser:
    defaults = Thresholds()
    arguments = {
        "warehouse": (
            "--warehouse",
            dict(required=True, help="the folder of the stored tables"),
        ),
        "data": (
            "--data",
            dict(required=True, help="a folder of <table>.parquet inputs"),
        ),
        "inbox": ("--inbox", dict(help="default: <warehouse>/inbox")),
        "office_inbox": (
            "--office-inbox",
            dict(help="default: <warehouse>/office_inbox"),
        ),
        "processed": ("--processed", dict(help="default: <warehouse>/processed")),
        "every": (
            "--every",
            dict(help="an interval such as '1 minute'; default: catch up and stop"),
        ),
        "month": ("--month", dict(type=_month, required=True, help="YYYY-MM")),
        "months": (
            "--month",
            dict(
                type=_month,
                action="append",
                help="YYYY-MM, repeatable; default: all months",
            ),
        ),
        "worst": ("--worst", dict(type=int, default=defaults.worst)),
        "min_amount": ("--min-amount", dict(type=Decimal, default=defaults.min_amount)),
        "min_rate": ("--min-rate", dict(type=Decimal, default=defaults.min_rate)),
        "dry_run": (
            "--dry-run",
            dict(action="store_true", help="leave the outbox untouched"),
        ),
        "today": ("--today", dict(type=date.fromisoformat, default=date.today())),
        "out": ("--out", dict(required=True, help="a new folder")),
        "save": (
            "--out",
            dict(help="write Parquet to this new folder instead of printing"),
        ),
        "condition": ("condition", dict(help="the condition as JSON")),
        "folder": ("folder", dict(help="a folder of YYYY-MM.md files")),
        "query": (
            "query",
            dict(choices=sorted(get_builtin_queries()), metavar="query"),
        ),
    }
    commands = {
        _init: "warehouse data",
        _masters: "warehouse inbox office_inbox processed today",
        _import: "warehouse inbox processed",
        _watch: "warehouse inbox processed every",
        _follow: "warehouse data every",
        _close: "warehouse inbox processed months worst min_amount min_rate",
        _alerts: "warehouse months worst min_amount min_rate dry_run",
        _search: "warehouse today condition",
        _report: "warehouse month out",
        _verify: "warehouse folder",
        _publish: "warehouse folder",
        _list: "",
        _run: "data save query",
    }
    parser = argparse.ArgumentParser(
        prog="costmill",
        description="Manufacturing cost and variance analytics on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for flag, options in map(arguments.get, arg_names.split()):
            subparser.add_argument(flag, **options)
    return parser


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark(), args.warehouse)


def _read_mart(args: argparse.Namespace) -> DataFrame:
    return _get_warehouse(args).table("variance_mart").read()


def _get_inbox(args: argparse.Namespace, feeds: Sequence[Feed] = FEEDS) -> Inbox:
    return Inbox(
        _get_spark(),
        args.inbox or f"{args.warehouse}/inbox",
        _get_processed_dir(args),
        feeds,
    )


def _get_processed_dir(args: argparse.Namespace) -> str:
    return args.processed or f"{args.warehouse}/processed"


def _get_thresholds(args: argparse.Namespace) -> Thresholds:
    return Thresholds(args.worst, args.min_amount, args.min_rate)


def _show(df: DataFrame) -> None:
    df.show(MAX_ROWS, truncate=False)
