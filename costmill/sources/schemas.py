"""Explicit schemas for the input tables. The library never uses schema inference."""

SCHEMAS = {
    "factory_master": "factory_code string, factory_name string",
    "customer_master": "customer_code string, customer_name string, sales_staff_name string",
    "product_master": """
        product_code string, product_name string, customer_code string, standard_kg_per_hour decimal(12,3)""",
    "production_runs": """
        target_month date, factory_code string, machine_code string, product_code string, lot_id string,
        hours decimal(12,2), qty_kg decimal(18,3), defect_kg decimal(18,3), loaded_at timestamp_ntz""",
    "cost_postings": """
        posting_month date, factory_code string, cost_item string, lot_id string, amount decimal(18,2),
        memo string, loaded_at timestamp_ntz""",
    "budget_lines": """
        target_month date, budget_kind string, factory_code string, machine_code string, customer_code string,
        amount decimal(18,2), loaded_at timestamp_ntz""",
    "product_sales": """
        target_month date, factory_code string, product_code string, amount decimal(18,2),
        loaded_at timestamp_ntz""",
    "upload_files": "file_id bigint, feed string, file_name string, uploaded_at timestamp_ntz, content string",
    "master_files": "file_id bigint, feed string, file_name string, uploaded_at timestamp_ntz, content binary",
    "search_log": """
        log_id bigint, request_id bigint, ts timestamp_ntz, user_email string, stage string, question string,
        condition_json string, interpreter string, elapsed_ms int""",
    "search_terms": "dim string, canonical string, alias string, source string, updated_at date",
    "question_cases": """
        case_id bigint, request_id bigint, question string, asked_on date, status string,
        expected struct<metric: string, period: string, filters: array<struct<dim: string, value: string>>,
                        group_by: array<string>, compare: string, reason: string>,
        default_used array<string>""",
    "report_comments": "doc_id bigint, file_name string, written_at timestamp_ntz, text string",
}

# The month column used to partition each stored history table.
HISTORY_MONTH_COLUMNS = {
    "production_runs": "target_month",
    "cost_postings": "posting_month",
    "budget_lines": "target_month",
    "product_sales": "target_month",
}

MASTER_TABLES = ("factory_master", "product_master", "customer_master")

# Lineage columns for tables populated by uploads: each row's source file and line, or null if copied in directly.
PROVENANCE = {
    "source_uploaded_at": "timestamp_ntz",
    "source_file_id": "bigint",
    "source_line_no": "int",
}
