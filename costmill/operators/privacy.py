"""Mask personally identifiable information (PII) in logged questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costmill.frames import project, aggregate_by
from costmill.functions.text import (
    SPACE,
    lower_case,
    escape_regex,
    strip,
    regexp_replace,
    remove_whitespace,
)
from costmill.operators.term_matching import with_occurrences

MASK = "＊＊"


def mask_questions(
    questions: DataFrame, customers: DataFrame, secret: str
) -> DataFrame:
    """Mask staff names in questions, regardless of spacing, and replace each user's email with a hash.

    A join finds the few candidate names for each question. That row's regex is built from only those,
    longest first, so no task needs the full staff list. Emails are lowercased before hashing,
    and the hashes cannot be reproduced without ``secret``.
    """
    name_pattern = regexp_replace(
        escape_regex(strip("sales_staff_name")), f"{SPACE}+", rf"\{SPACE}*+"
    )
    staff = project(
        customers, term=remove_whitespace("sales_staff_name"), pattern=name_pattern
    ).distinct()
    name_matches = with_occurrences(
        project(questions, "log_id", text=remove_whitespace("question")),
        "log_id",
        "text",
        staff,
    )
    patterns = aggregate_by(
        project(
            name_matches, "log_id", term="explode(array_distinct(occurrences.term))"
        ).join(staff, "term"),
        ["log_id"],
        names="array_join(sort_array(collect_list(struct(length(term), pattern)), false).pattern, '|')",
    )
    return project(
        questions.join(patterns, "log_id", "left").withColumn("secret", F.lit(secret)),
        "log_id",
        user_code=f"sha2(concat(secret, '\n', {lower_case('user_email')}), 224)",
        masked_question=f"coalesce(regexp_replace(question, names, '{MASK}'), question)",
        names_masked="coalesce(regexp_count(question, names), 0)",
    )
