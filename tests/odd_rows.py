"""Edge-case rows appended to the smallest dataset. All values, including names, are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from costmill.sources.schemas import SCHEMAS
from tests.rows import (
    LATE_LOAD_TIME,
    TODAY,
    budget,
    comment,
    to_decimal,
    posting,
    log_record,
    run,
    sale,
    term,
    upload,
)

COST_HEADER = "年月,部門CD,費目,ロットNo,金額"

EDGE_CASE_UPLOADS = [
    upload(-1, "cost", ""),
    upload(-2, "cost", "\ufeff"),
    upload(-3, "cost", "\r\n\n"),
    upload(-4, "cost", f"\n{COST_HEADER}\n2026-9,F1,rent,,1"),
    upload(-5, "cost", f"\ufeff\ufeff{COST_HEADER}\n2026-9,F1,rent,,1"),
    upload(-6, "cost", f"{COST_HEADER}\r\n\r\n"),
    upload(-7, "cost", f"{COST_HEADER}\r\n\r"),
    upload(-8, "cost", '年月,"部門CD\n2026-9,F1'),
    upload(-9, "cost", "年月,部門CD, 年月\n2026-9,F1,2026-9"),
    upload(-10, "a b/c_d+%", f"{COST_HEADER}\n2026-9,F1,rent,,1"),
    upload(-11, "", "x"),
    upload(
        -12,
        "sales",
        '\ufeff"年月",\u3000製品CD ,部門CD,,x,x,費目\r\n2026年3月,007,F2,,"a,""b""",,?\r\n2026/3,"",F2,,,,\r',
    ),
    upload(
        -13,
        "cost",
        "\n".join(
            [
                COST_HEADER,
                '2026-3,F2,rent,," 1,000.500"',
                "2026-3,F2,rent,,0000000000000000000000000000000000000000012.30000000000000000000000000000000000000000",
                "2026-3,F2,re\rnt,,9999999999999999.99",
                "1000-01,F2,rent,,-0",
                *(
                    f"2026-3,F2,rent,,{invalid_amount}"
                    for invalid_amount in (
                        "1.005",
                        "1.",
                        ".5",
                        "+1",
                        "1e3",
                        "１",
                        '","',
                        "10000000000000000",
                    )
                ),
                *(
                    f"{invalid_month},F2,rent,,1"
                    for invalid_month in (
                        "2026-13",
                        "2026-0",
                        "0999-1",
                        "2026年3",
                        "2026-3月",
                        "2026-003",
                        "",
                    )
                ),
                '2026-3,F2,re"nt,,1',
                '2026-3, "F2",rent,,1',
                "2026-3,F2,rent,1",
                " ",
            ]
        ),
    ),
    upload(-15, "sales", "年月,部門CD,製品CD,金額\n" + "2026-2,F2,A,1\n\nbad\n" * 1500),
    upload(-14, "product", "製品CD,製品名\nA,first\nA,last\nB,"),
]


def _filters(key: str, *pairs: tuple) -> list[dict]:
    return [{"dim": dim, key: name} for dim, name in pairs]


_PRODUCTS = [("product", name) for name in ("射出部材P01", "射出部材P02", "Twin")]
_FACTORIES = [("factory", name) for name in ("本社第一工場", "", "本社第一工場")]
_CUSTOMERS = [("customer", name) for name in ("納入先01株式会社", "𠮷商店")]

EDGE_CASE_ROWS = {
    "factory_master": [
        {"factory_code": "F1", "factory_name": ""},
        {"factory_code": "F3"},
    ],
    "customer_master": [
        {
            "customer_code": "C1",
            "customer_name": "𠮷商店",
            "sales_staff_name": " 𠮷テスト\u3000 タロ ",
        },
        {"customer_code": "C2", "sales_staff_name": "\u3000"},
    ],
    "product_master": [
        {
            "product_code": "A",
            "product_name": "Twin",
            "customer_code": "C1",
            "standard_kg_per_hour": to_decimal(-2),
        },
        {
            "product_code": "B",
            "product_name": "Twin",
            "customer_code": "C2",
            "standard_kg_per_hour": to_decimal(0),
        },
        {"product_code": "C", "product_name": "ＴＷＩＮ", "customer_code": "gone"},
    ],
    "production_runs": [
        run("2026-09", "A", 1, 5, "cancels"),
        run("2026-08", "B", 1, -5, "cancels", factory="F3"),
        run("2026-09", "B", 2, None, "no output", machine=None),
        run("2026-09", "*", 3, 1, "", defect=None),
        run("2025-09", "C", 4, "0.001", "huge"),
        run("2025-09", "A", -4, 2, "huge", loaded=LATE_LOAD_TIME),
        run("2027-02", "A", None, None),
    ],
    "cost_postings": [
        posting("2024-01", "material", "0.01", "cancels", factory="F9"),
        posting("2026-09", "material", None, "no output"),
        posting("2026-09", "material", 400_000, ""),
        posting("2026-09", "material", "-99999999999.99", "huge"),
        posting("2026-09", "rent", "100.01", "cancels"),
        posting("2025-09", "power", 7),
        posting("2026-09", "Rent", 5),
        posting("2026-09", None, 5),
        posting("2026-09", None, 5, loaded=LATE_LOAD_TIME),
    ],
    "budget_lines": [
        budget("2026-09", -1000),
        budget("2026-09", 9, machine=None),
        budget("2026-09", 9, factory=None),
        budget("2026-08", None, factory="F3"),
        budget("2026-09", 70, customer="C1", loaded=LATE_LOAD_TIME),
    ],
    "product_sales": [
        sale("2026-09", f"tie{n}", None, factory="F3") for n in range(12)
    ],
    "upload_files": EDGE_CASE_UPLOADS,
    "master_files": [
        upload(-1, "factory", "部門CD,部門名\r\nF1,㈱髙①\r\n".encode("cp932")),
        upload(-2, "customer", "顧客CD,顧客名\nC1,切れ".encode()[:-1] + b"\x81"),
        upload(-3, "product", "製品CD\nA".encode()),
    ],
    "search_log": [
        log_record(-1, "execute", {"metric": "cost_per_kg", "period": "month(1000-1)"}),
        log_record(
            -2,
            "execute",
            {
                "metric": "total_cost",
                "period": "month(1000-1)",
                "compare": "prev_year",
                "limit": 5.0,
            },
        ),
        log_record(
            -3,
            "execute",
            {
                "metric": "cost_budget_variance",
                "period": "last_n_months(36)",
                "filters": _filters("value", *_PRODUCTS, *_FACTORIES, *_CUSTOMERS),
                "group_by": ["customer", "month"],
                "compare": "prev_month",
            },
        ),
        log_record(
            -4,
            "execute",
            {
                "metric": 1,
                "period": 2,
                "filters": [None, 3],
                "group_by": "month",
                "order": [],
                "x": None,
            },
        ),
        log_record(-5, "execute", '{"metric": "total_cost"} trailing'),
        log_record(
            -6, "other", {"period": "range(2026-1,2026-01)"}, user="A@EXAMPLE.TEST"
        ),
        log_record(
            -7,
            "interpret",
            {
                "metric": "total_cost",
                "filters": _filters(
                    "text", ("product", "twin"), ("factory", " "), ("product", "a=b")
                ),
            },
            "予算予算差異率の差異、㈱原\u3000価",
        ),
        log_record(
            -8,
            "execute",
            {
                "metric": "budget_cost",
                "filters": _filters(
                    "value", _PRODUCTS[2], ("factory", ""), _PRODUCTS[0]
                ),
            },
            request=-7,
        ),
        log_record(-9, "interpret", {"type": "unsupported", "reason": 4}),
    ],
    "search_terms": [
        term("product", "Loop b", "loop a"),
        term("product", "Loop a", "loop b"),
        term("product", "loop a", "tail:1"),
        term("product", "self", "self"),
        term("product", "射出部材P01", "twin"),
        term("customer", "𠮷商店", "㈱"),
        term("metric", "total_cost", " "),
        term("compare", "prev_year", "原価"),
    ],
    "question_cases": [
        {
            "case_id": -1,
            "request_id": -7,
            "question": "",
            "asked_on": TODAY,
            "status": "ok",
            "expected": {"group_by": [None]},
        },
        {
            "case_id": -2,
            "request_id": -9,
            "question": "?",
            "asked_on": TODAY,
            "status": "ok",
            "default_used": [None],
        },
    ],
    "report_comments": [
        comment(-1, "", "_2026-09.md"),
        comment(
            -2,
            "■ x（1）（２）\r\n【主要差異】[[ 3\u3000|F1|*|product_count]][[[1|F1|A|rank|x]] [[a|b|c]]",
            "2026-09",
        ),
        comment(
            -3, "𠮷" * 14 + "1-2 a３４ 1234567 P1.5 rank\u30007 -0.5.1", "a/b:%2F.md"
        ),
        comment(-4, "[[+.4E2|F1|*|total_cost_man]]\n[[1\n|F3|tie3|rank]]", "2026-09."),
        comment(-5, "\ufeffno numbers", "1999-01.md"),
        comment(-6, "■\n■", ".."),
        comment(-7, "hidden", f".unfinished-{'0' * 32}"),
        comment(-8, "long", "長%01/" * 150 + "\0.md"),
    ],
}


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    for name in SCHEMAS:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [
                    source_table,
                    pa.Table.from_pylist(EDGE_CASE_ROWS[name], source_table.schema),
                ]
            ),
            output_dir / f"{name}.parquet",
        )
