"""Jobs that write the monthly report, its tables, the alert outbox and the export pack."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from costmill.frames import add_columns, project, update
from costmill.jobs.verification import verify
from costmill.model import PRODUCT_MONTH, WORST_PRODUCT_COUNT
from costmill.operators import drafting, publication, reports
from costmill.operators.mart import RANK, in_months
from costmill.session import run_concurrently
from costmill.sources.files import write_text_files
from costmill.sources.scratch import checkpoint
from costmill.sources.store import StoredTable
from costmill.sources.warehouse import Warehouse


def publish_worst_products(
    warehouse: Warehouse, mart: DataFrame, months: Iterable[date] | None = None
) -> DataFrame:
    """Publish the worst products table for ``months`` (all months by default)."""
    return _publish_months(
        warehouse.table("report_worst_products"), reports.worst_products(mart), months
    )


def publish_factory_totals(
    warehouse: Warehouse, mart: DataFrame, months: Iterable[date] | None = None
) -> DataFrame:
    """Publish the factory totals table for ``months`` (all months by default)."""
    return _publish_months(
        warehouse.table("report_factory_totals"), reports.factory_totals(mart), months
    )


def write_drafts(mart: DataFrame, month: date, output_dir: str) -> None:
    """Write each factory's draft commentary to ``<factory_code>/YYYY-MM.md`` for editing and verification."""
    month_rows = mart.filter(in_months([month]))
    drafts = drafting.write_commentary(
        reports.worst_products(month_rows),
        reports.factory_totals(month_rows),
        reports.build_alerts(month_rows),
    )
    path_expr = f"url_encode(factory_code) || '/{month:%Y-%m}.md'"
    write_text_files(
        project(drafts.filter("kind = 'monthly'"), "text", path=path_expr), output_dir
    )


def write_data_needs(mart: DataFrame, output_dir: str) -> DataFrame:
    """Write the closing sections to ``output_dir`` as text partitioned by ``target_month``, and return their data needs."""
    worst_products = checkpoint(reports.worst_products(mart))
    data_needs = checkpoint(drafting.data_needs(worst_products))
    drafting.closing_sections(data_needs, worst_products).write.partitionBy(
        "target_month"
    ).text(output_dir)
    return data_needs


def publish_reports(
    warehouse: Warehouse, mart: DataFrame, documents: DataFrame
) -> DataFrame:
    """Publish each month's report: factory totals, worst products, and the commentary that passes every check.

    ``documents`` must have a ``written_at`` column. Both it and ``mart`` are read several times.
    Rejected drafts are written to ``unfit_drafts`` with their rejection reasons.
    """
    verification = verify(warehouse, documents, mart, keep=["written_at"])
    drafts = checkpoint(publication.assess_drafts(documents, verification.results))
    monthly_reports = publication.assemble_reports(
        reports.factory_totals(mart), reports.worst_products(mart), drafts
    )
    write_tasks = [
        lambda: warehouse.table("monthly_reports").publish(checkpoint(monthly_reports)),
        lambda: warehouse.table("unfit_drafts").publish(
            drafts.filter("size(reasons) > 0")
        ),
    ]
    return run_concurrently(warehouse.spark, write_tasks)[0]


def raise_alerts(
    warehouse: Warehouse,
    mart: DataFrame,
    months: Iterable[date] | None = None,
    thresholds: reports.Thresholds = reports.Thresholds(),
    dry_run: bool = False,
) -> DataFrame:
    """Return the alerts for ``months`` (all months by default) and append new ones to the outbox.

    Alerts are not sent here; delivery reads them from the outbox. A dry run leaves the outbox unchanged.
    """
    alerts = reports.build_alerts(
        mart if months is None else mart.filter(in_months(months)), thresholds
    )
    if not dry_run:
        alerts = checkpoint(alerts)
        warehouse.table("alert_outbox").append_new(
            add_columns(alerts, state="'raised'"), PRODUCT_MONTH
        )
    return alerts


def withdraw_alerts(
    warehouse: Warehouse,
    mart: DataFrame,
    months: Iterable[date] | None = None,
    thresholds: reports.Thresholds = reports.Thresholds(),
    dry_run: bool = False,
) -> DataFrame:
    """Return notices for outbox alerts in ``months`` (all months by default) that are no longer accurate.

    Each notice is appended to ``alert_notices`` once, and the alert's outbox ``state`` is set to its action.
    Notices are not sent here, and a dry run writes nothing.
    """
    outbox = warehouse.table("alert_outbox")
    existing_alerts = outbox.read()
    month_filter = "true" if months is None else in_months(months)
    notices = reports.alert_notices(
        existing_alerts.filter(month_filter), mart, thresholds
    )
    if not dry_run:
        notices = checkpoint(notices)
        warehouse.table("alert_notices").append_new(
            notices, [*PRODUCT_MONTH, "message"]
        )
        updated_alerts = existing_alerts.join(
            notices.select(*PRODUCT_MONTH, "action"), PRODUCT_MONTH, "left"
        )
        updated_alerts = update(
            updated_alerts,
            state=f"if({month_filter}, coalesce(action, 'raised'), state)",
        )
        outbox.overwrite(updated_alerts.select(*existing_alerts.columns))
    return notices


def parse_export_month(month: date | None) -> date:
    """Return the first day of the export month. A month is required because the full mart must not be exported."""
    if not isinstance(month, date):
        raise ValueError("an export needs a month")
    return month.replace(day=1)


def export_pack(
    mart: DataFrame, customers: DataFrame, month: date, output_dir: str
) -> DataFrame:
    """Write the only data approved for export: one month's worst rows per factory, and the factory totals.

    Output goes to ``worst_rows`` and ``factory_totals`` under ``output_dir``, which must not contain a
    previous export. Returns the worst rows as written.
    """
    spark = mart.sparkSession
    month_rows = mart.filter(in_months([parse_export_month(month)]))
    worst_rows = reports.build_export_rows(
        month_rows.filter(f"{RANK} <= {WORST_PRODUCT_COUNT}"),
        reports.factory_sums(month_rows),
        customers,
    )
    run_concurrently(
        spark,
        [
            lambda: worst_rows.write.parquet(f"{output_dir}/worst_rows"),
            lambda: reports.factory_totals(month_rows).write.parquet(
                f"{output_dir}/factory_totals"
            ),
        ],
    )
    return spark.read.schema(worst_rows.schema).parquet(f"{output_dir}/worst_rows")


def _publish_months(
    table: StoredTable, df: DataFrame, months: Iterable[date] | None
) -> DataFrame:
    if months is None:
        return table.publish(df)
    months = list(months)
    table.overwrite(df.filter(in_months(months)), months)
    return table.read(months)
