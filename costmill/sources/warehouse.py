"""The warehouse root directory where jobs store their tables, and each table's layout."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from costmill.feeds import ALL_FEEDS
from costmill.frames import add_columns
from costmill.functions.fiscal import month_number
from costmill.model import History, Masters
from costmill.session import configure_session, run_concurrently
from costmill.sources.files import Folder
from costmill.sources.schemas import (
    HISTORY_MONTH_COLUMNS,
    MASTER_TABLES,
    PROVENANCE,
    SCHEMAS,
)
from costmill.sources.scratch import scratch_folder
from costmill.sources.store import Layout, StoredTable
from costmill.sources.tables import read_table

# Spark config key for the number of buckets per month in a new warehouse. Defaults to one per eight cores.
BUCKETS_KEY = "spark.costmill.buckets"
# Bucket count multiplier for tables that are not partitioned by date.
_UNDATED = 16
# Consecutive request IDs share a bucket, so recent requests touch only a few buckets.
_REQUEST_BLOCK_SIZE = 1024


def get_table_layouts(num_buckets: int) -> dict[str, Layout]:
    """Return layouts by table name. Unlisted tables are neither partitioned nor sorted."""
    factory_bucket = (
        f"pmod(xxhash64(factory_code), {num_buckets})" if num_buckets > 1 else None
    )
    user_bucket = (
        f"pmod(xxhash64(user_email), {num_buckets})" if num_buckets > 1 else None
    )
    by_lot = Layout(bucket=f"pmod(xxhash64(lot_id), {_UNDATED * num_buckets})")
    by_request = Layout(
        bucket=f"pmod(request_id div {_REQUEST_BLOCK_SIZE}, {_UNDATED * num_buckets})"
    )
    by_upload = Layout(bucket=month_number("uploaded_at"), shuffle=None)
    return {
        **{
            name: Layout(month_col, ["factory_code"], factory_bucket)
            for name, month_col in HISTORY_MONTH_COLUMNS.items()
        },
        **{f"staging_{feed.name}": by_upload for feed in ALL_FEEDS},
        "cost_view": Layout("target_month", ["factory_name", "product_name"]),
        "variance_mart": Layout(
            "target_month", ["factory_code", "cost_budget_variance_rank"]
        ),
        "report_worst_products": Layout(
            "target_month", ["factory_code", "rank", "product_code"], shuffle="range"
        ),
        "report_factory_totals": Layout(
            "target_month", ["factory_code"], shuffle="range"
        ),
        "monthly_reports": Layout("target_month", ["factory_code"], shuffle="range"),
        "search_log": Layout("log_date", ["log_id"]),
        **dict.fromkeys(
            ["cost_totals", "spending", "budget_breaches"],
            Layout("posting_month", bucket=factory_bucket),
        ),
        "received_by_month": Layout("target_month", ["source"], factory_bucket),
        **dict.fromkeys(["received_by_lot", "lot_matches"], by_lot),
        **dict.fromkeys(["request_events", "search_confirmations"], by_request),
        **dict.fromkeys(
            ["session_events", "search_sessions"], Layout("week", bucket=user_bucket)
        ),
        **dict.fromkeys(["fact_sheets", "commentary_results"], Layout("target_month")),
        "misnamed_commentary": Layout(bucket=month_number("written_at")),
    }


# Schemas of the tables populated by uploads. These tables start empty.
UPLOADED_SCHEMAS = {
    feed.table: ", ".join([SCHEMAS[feed.table], *map(" ".join, PROVENANCE.items())])
    for feed in ALL_FEEDS
}


class Warehouse:
    """History tables, master data, published layers and job results stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self._layouts = get_table_layouts(self._buckets())

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> StoredTable:
        schema = UPLOADED_SCHEMAS.get(name, SCHEMAS.get(name))
        return StoredTable(self.spark, self.path(name), self._layouts.get(name), schema)

    def unpublished(self, name: str) -> StoredTable:
        """Return the table of history rows affected by imports since the layers were last refreshed."""
        return StoredTable(
            self.spark, self.path(f"unpublished_{name}"), schema=SCHEMAS[name]
        )

    def history(self) -> History:
        return History(*(self.table(name).read() for name in HISTORY_MONTH_COLUMNS))

    def masters(self) -> Masters:
        return Masters(*(self.table(name).read() for name in MASTER_TABLES))

    def register_views(self, *names: str) -> None:
        """Register each table's current snapshot as a temp view of the same name for ``spark.sql``."""
        for name in names:
            self.table(name).read().createOrReplaceTempView(name)

    def copy_in(
        self, data_dir: str, names: Iterable[str], replace: bool = False
    ) -> Warehouse:
        """Load the named tables from ``data_dir``, skipping existing tables unless ``replace`` is set."""
        tables_to_load = [
            name for name in names if replace or not self.table(name).exists()
        ]
        run_concurrently(
            self.spark,
            [partial(self._copy_table, data_dir, name) for name in tables_to_load],
        )
        return self

    def _buckets(self) -> int:
        """Return the bucket count, which is persisted at creation because row lookups depend on it."""
        folder = Folder(self.spark, self.root)
        if not folder.exists("buckets"):
            default_buckets = max(self.spark.sparkContext.defaultParallelism // 8, 1)
            folder.write(
                "buckets",
                self.spark.conf.get(BUCKETS_KEY, str(default_buckets)).encode(),
            )
        return int(folder.read("buckets"))

    def _copy_table(self, data_dir: str, name: str) -> None:
        df = read_table(self.spark, data_dir, name)
        if name in UPLOADED_SCHEMAS:
            df = add_columns(
                df,
                **{
                    column: f"cast(NULL AS {data_type})"
                    for column, data_type in PROVENANCE.items()
                },
            )
        table = self.table(name)
        # Input splits yield large enough files when partitioned by month only. Days or buckets need a shuffle.
        table.overwrite(
            df, shuffle=name not in HISTORY_MONTH_COLUMNS or bool(table.layout.bucket)
        )
