"""Helpers for building small test tables."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costmill.model import History, Masters
from costmill.sources.schemas import HISTORY_MONTH_COLUMNS, SCHEMAS

TODAY = date(2026, 10, 25)
EARLY_LOAD_TIME = datetime(2026, 9, 30)
LATE_LOAD_TIME = datetime(2026, 10, 12)


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def to_decimal(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def run(
    year_month,
    product,
    hours,
    kg,
    lot=None,
    machine="MA",
    factory="F1",
    defect=0,
    loaded=EARLY_LOAD_TIME,
) -> dict:
    return {
        "target_month": month(year_month),
        "factory_code": factory,
        "machine_code": machine,
        "product_code": product,
        "lot_id": lot,
        "hours": to_decimal(hours),
        "qty_kg": to_decimal(kg),
        "defect_kg": to_decimal(defect),
        "loaded_at": loaded,
    }


def posting(
    year_month, cost_item, amount, lot=None, factory="F1", loaded=EARLY_LOAD_TIME
) -> dict:
    dimensions = {"posting_month": month(year_month), "factory_code": factory}
    return {
        **dimensions,
        "cost_item": cost_item,
        "lot_id": lot,
        "amount": to_decimal(amount),
        "loaded_at": loaded,
    }


def budget(
    year_month,
    amount,
    machine="MA",
    factory="F1",
    customer=None,
    loaded=EARLY_LOAD_TIME,
) -> dict:
    kind_fields = {
        "budget_kind": "sales" if customer else "cost",
        "customer_code": customer,
    }
    dimensions = {
        "target_month": month(year_month),
        "factory_code": factory,
        "machine_code": machine,
    }
    return {
        **kind_fields,
        **dimensions,
        "amount": to_decimal(amount),
        "loaded_at": loaded,
    }


def sale(year_month, product, amount, factory="F1", loaded=EARLY_LOAD_TIME) -> dict:
    dimensions = {
        "target_month": month(year_month),
        "factory_code": factory,
        "product_code": product,
    }
    return {**dimensions, "amount": to_decimal(amount), "loaded_at": loaded}


def upload(file_id, feed, content, day=1) -> dict:
    return {
        "file_id": file_id,
        "feed": feed,
        "file_name": "x.csv",
        "uploaded_at": datetime(2026, 10, day),
        "content": content,
    }


def log_record(
    log_id,
    stage,
    condition=None,
    question=None,
    request=None,
    at="2026-10-25 09:00",
    user=None,
) -> dict:
    return {
        "log_id": log_id,
        "request_id": log_id if request is None else request,
        "ts": datetime.fromisoformat(at),
        "user_email": user,
        "stage": stage,
        "question": question,
        "condition_json": (
            json.dumps(condition) if isinstance(condition, dict) else condition
        ),
    }


def term(dim, canonical, alias, updated_at=None) -> dict:
    return {
        "dim": dim,
        "canonical": canonical,
        "alias": alias,
        "updated_at": updated_at,
    }


def comment(doc_id, text, file_name="2026-09.md", day=1) -> dict:
    return {
        "doc_id": doc_id,
        "file_name": file_name,
        "written_at": datetime(2026, 10, day),
        "text": text,
    }


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def write_table(output_dir: Path, name: str, rows: list) -> None:
    pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def history(spark: SparkSession, runs=(), postings=(), budgets=(), sales=()) -> History:
    return History(
        *(
            table(spark, name, rows)
            for name, rows in zip(
                HISTORY_MONTH_COLUMNS, (runs, postings, budgets, sales)
            )
        )
    )


def masters(spark: SparkSession, factories=(), products=(), customers=()) -> Masters:
    return Masters(
        table(spark, "factory_master", factories),
        table(spark, "product_master", products),
        table(spark, "customer_master", customers),
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples, with nulls last."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )
