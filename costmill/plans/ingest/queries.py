"""Queries that validate, stage and import the files in ``upload_files`` and ``master_files``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costmill.feeds import (
    COST_FEED,
    FEEDS,
    HISTORY_FEEDS,
    OFFICE_FEEDS,
    PRODUCT_FEED,
    Feed,
)
from costmill.frames import add_columns, union_by_name
from costmill.functions.sql import literal
from costmill.jobs import publishing
from costmill.jobs.close import close_books
from costmill.jobs.masters import import_with_aliases
from costmill.operators.allocation import compute_product_costs
from costmill.plans.defaults import TODAY
from costmill.session import run_concurrently
from costmill.sources.schemas import HISTORY_MONTH_COLUMNS, MASTER_TABLES
from costmill.sources.scratch import checkpoint
from costmill.sources.tables import read_costing_inputs, read_table, read_texts
from costmill.sources.warehouse import Warehouse
