"""The month-end close: import the inbox into history, publish the mart and raise alerts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from costmill.jobs import imports, publishing, reporting
from costmill.operators.mart import in_months
from costmill.operators.reports import Thresholds, build_close_summary
from costmill.sources.inbox import Inbox
from costmill.sources.warehouse import Warehouse


def close_books(
    warehouse: Warehouse,
    inbox: Inbox,
    months: Iterable[date] | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Import the inbox, publish and reconcile both layers, and raise alerts for ``months`` (default: all).

    Safe to rerun after an interruption: loaded files are no longer in the inbox, up-to-date layers
    are not rebuilt, and the outbox deduplicates alerts. Raises ``LayersDisagree`` before any
    alert if the layers do not reconcile. Earlier alerts for those months that no longer apply
    are withdrawn or corrected. Returns a summary per month and factory.
    """
    imports.import_inbox(warehouse, inbox)
    publishing.update_layers(warehouse)
    publishing.assert_reconciled(warehouse)

    mart = warehouse.table("variance_mart").read()
    if months is not None:
        months = list(months)
        mart = mart.filter(in_months(months))
    if warehouse.table("alert_outbox").exists():
        reporting.withdraw_alerts(warehouse, mart, months, thresholds)
    return build_close_summary(
        mart, reporting.raise_alerts(warehouse, mart, thresholds=thresholds)
    )
