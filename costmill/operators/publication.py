"""Assemble the monthly report from its two tables and the validated commentary."""

from __future__ import annotations

from pyspark.sql import DataFrame

from costmill.frames import project, aggregate_by
from costmill.functions.markers import render_markers
from costmill.functions.sql import all_matching_labels, first_matching_label
from costmill.model import FACTORY_MONTH
from costmill.operators.commentary_rules import split_sections


def assess_drafts(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Return each factory section with any rejection ``reasons``; ``results`` comes from ``document_results``."""
    rejection_rules = {
        "bad_headings": "NOT headings_ok",
        "bad_file_name": "result = 'BAD_NAME'",
        "no_data": "result = 'NO_DATA'",
        "no_factory": "section_factory IS NULL",
        "wrong_numbers": "result = 'FAIL'",
    }
    sections = split_sections(documents).filter("section_no > 0")
    drafts = sections.join(results.select("doc_id", "written_at", "result"), "doc_id")
    id_columns = [
        "target_month",
        "section_factory AS factory_code",
        "doc_id",
        "section_no",
        "written_at",
    ]
    return project(
        drafts, *id_columns, "text", reasons=all_matching_labels(rejection_rules)
    )


def assemble_reports(
    totals: DataFrame, worst_products: DataFrame, drafts: DataFrame
) -> DataFrame:
    """Return each factory-month's variance, worst products by rank, and latest valid draft rendered for display."""
    ranked_products = (
        "sort_array(collect_list(struct(rank, product_code))).product_code"
    )
    latest_valid_draft = (
        "max(if(size(reasons) = 0, struct(written_at, doc_id, section_no, text), NULL))"
    )
    joined = totals.join(
        aggregate_by(worst_products, FACTORY_MONTH, worst_products=ranked_products),
        FACTORY_MONTH,
    ).join(
        aggregate_by(
            drafts, FACTORY_MONTH, written="count(*)", chosen=latest_valid_draft
        ),
        FACTORY_MONTH,
        "left",
    )
    return project(
        joined,
        *FACTORY_MONTH,
        "factory_name",
        "variance_man",
        "variance_pct",
        "worst_products",
        drafts="coalesce(written, 0)",
        status=first_matching_label(
            {"published": "chosen IS NOT NULL", "held": "written > 0"}, "missing"
        ),
        doc_id="chosen.doc_id",
        commentary=f"trim(TRAILING '\n' FROM replace({render_markers('chosen.text')}, '\r\n', '\n'))",
    )
