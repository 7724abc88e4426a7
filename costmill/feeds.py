"""Definitions of the CSV feeds that factories upload: header-to-column mappings and target tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql.types import DataType, DateType, DecimalType, StringType


class Field(NamedTuple):
    """The staging column that a CSV header maps to. A date column holds the first day of a month."""

    column: str
    kind: DataType


FIELDS = {
    "年月": Field("month", DateType()),
    "部門CD": Field("factory_code", StringType()),
    "マシンCD": Field("machine_code", StringType()),
    "製品CD": Field("product_code", StringType()),
    "ロットNo": Field("lot_id", StringType()),
    "費目": Field("cost_item", StringType()),
    "金額": Field("amount", DecimalType(18, 2)),
    "生産時間": Field("hours", DecimalType(12, 2)),
    "生産量kg": Field("qty_kg", DecimalType(18, 3)),
    "不良量kg": Field("defect_kg", DecimalType(18, 3)),
    "製品名": Field("product_name", StringType()),
    "顧客CD": Field("customer_code", StringType()),
    "標準kg毎時": Field("standard_kg_per_hour", DecimalType(12, 3)),
    "部門名": Field("factory_name", StringType()),
    "顧客名": Field("customer_name", StringType()),
    "営業担当者名": Field("sales_staff_name", StringType()),
}


@dataclass(frozen=True)
class Feed:
    """The schema and load settings for one type of CSV file.

    ``constants`` holds the target columns that have a fixed value for the feed, and ``control`` is
    the column summed as a control total to validate a load. A file that is not UTF-8 is read with
    the fallback ``other_encoding``, if set. A master feed's first required header is its key.
    """

    name: str
    table: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    control: str | None = None
    constants: Mapping[str, str] = field(default_factory=dict)
    other_encoding: str | None = None

    @property
    def columns(self) -> list[str]:
        return [FIELDS[header].column for header in self.required + self.optional]


COST_FEED = Feed(
    "cost", "cost_postings", ("年月", "部門CD"), ("費目", "ロットNo", "金額"), "amount"
)
PRODUCTION_FEED = Feed(
    "production",
    "production_runs",
    ("年月", "部門CD", "製品CD"),
    ("マシンCD", "ロットNo", "生産時間", "生産量kg", "不良量kg"),
    "qty_kg",
)
BUDGET_FEED = Feed(
    "budget",
    "budget_lines",
    ("年月", "部門CD"),
    ("マシンCD", "金額"),
    "amount",
    {"budget_kind": "cost"},
)
SALES_FEED = Feed(
    "sales", "product_sales", ("年月", "部門CD", "製品CD"), ("金額",), "amount"
)
PRODUCT_FEED = Feed(
    "product", "product_master", ("製品CD",), ("製品名", "顧客CD", "標準kg毎時")
)
FACTORY_FEED = Feed(
    "factory", "factory_master", ("部門CD",), ("部門名",), other_encoding="cp932"
)
CUSTOMER_FEED = Feed(
    "customer",
    "customer_master",
    ("顧客CD",),
    ("顧客名", "営業担当者名"),
    other_encoding="cp932",
)

HISTORY_FEEDS = (COST_FEED, PRODUCTION_FEED, BUDGET_FEED, SALES_FEED)
# Factories send FEEDS; head office sends OFFICE_FEEDS to a separate inbox.
FEEDS = (*HISTORY_FEEDS, PRODUCT_FEED)
OFFICE_FEEDS = (FACTORY_FEED, CUSTOMER_FEED)
ALL_FEEDS = (*FEEDS, *OFFICE_FEEDS)


def get_feed_fields(feeds: Sequence[Feed]) -> dict[str, Field]:
    """Return the subset of ``FIELDS`` used by any of the given feeds."""
    headers = {header for feed in feeds for header in feed.required + feed.optional}
    return {header: column for header, column in FIELDS.items() if header in headers}
