"""Test commentary verification against the worked example. The invalid texts are synthetic test data."""

import random
import re

from costmill.frames import project, union_by_name, update
from costmill.jobs.reporting import publish_reports
from costmill.jobs.verification import verify
from costmill.operators import commentary_rules
from costmill.operators.mart import variance_mart
from costmill.plans.commentary.queries import write_commentary
from costmill.sources.scratch import checkpoint
from costmill.sources.tables import read_costing_inputs
from tests.rows import table, collect_tuples

# Maps each marker to its expected result and, for an incorrect number, the cause and the correct token.
MARKERS = {
    "+7.5|F1|A|variance_man": ("PASS",),
    "\u3000++７.５0 |F1| A|variance_man": ("PASS",),
    "+80|F1|A|cost_yoy_pct": ("PASS",),
    "+.173E+2|F1|*|variance_man": ("PASS",),
    f"2{'0' * 60}e-60|F1|A|rank": ("PASS",),
    "-0e999999999999999999999|F1|B|defect_rate_pct": ("PASS",),
    "+7.6|F1|A|variance_man": ("VALUE_MISMATCH", "other", "+7.5"),
    "2.5|F1|B|variance_man": ("VALUE_MISMATCH", "sign", "-2.5"),
    "66.7|F1|A|defect_rate_pct": ("VALUE_MISMATCH", "wrong_figure", "2.0"),
    "+75000|F1|A|variance_man": ("VALUE_MISMATCH", "scale", "+7.5"),
    "0.00008|F1|B|productivity_vs_standard": ("VALUE_MISMATCH", "scale", "0.80"),
    "+7.54|F1|A|variance_man": ("VALUE_MISMATCH", "unrounded", "+7.5"),
    f"2.{'0' * 60}1|F1|A|rank": ("VALUE_MISMATCH", "unrounded", "2"),
    f"2.4{'9' * 60}|F1|A|rank": ("VALUE_MISMATCH", "unrounded", "2"),
    "1e-999|F1|B|defect_rate_pct": ("VALUE_MISMATCH", "unrounded", "0.0"),
    "9e30|F1|A|rank": ("VALUE_MISMATCH", "other", "2"),
    "1e999|F1|A|rank": ("VALUE_MISMATCH", "other", "2"),
    "7.5|F1|A|variance_man": ("SIGN_ERROR", "sign", "+7.5"),
    "+-2.5|F1|B|variance_man": ("SIGN_ERROR", "sign", "-2.5"),
    "0|F1|C|variance_pct": ("EXPECTED_NULL",),
    **{
        f"{token}|F1|A|rank": ("NOT_A_NUMBER",)
        for token in ("", ".", "two", "1,000", "2%", "1.2.3", "2e", "-+2", "NaN")
    },
    "1|F1|D|rank": ("UNKNOWN_REF",),
    "1|F1|*|rank": ("UNKNOWN_REF",),
    "2|F1|A|rank|x": ("UNKNOWN_REF",),
}


def test_drafts_pass_every_check(spark, warehouse, data_dir):
    mart = checkpoint(variance_mart(*read_costing_inputs(spark, data_dir)))
    drafts = checkpoint(
        project(
            write_commentary(spark, data_dir),
            "*",
            doc_id="monotonically_increasing_id()",
        )
    )
    assert (
        drafts.filter("kind = 'monthly'").count()
        == mart.select("target_month", "factory_code").distinct().count()
    )
    assert drafts.filter("kind = 'alert'").count() > 0
    assert (
        verify(warehouse, drafts, mart)
        .results.filter("result != 'PASS' OR checked < 4")
        .isEmpty()
    )
    sections = drafts.join(
        commentary_rules.check_sections(drafts, mart).drop("factory_code"),
        "doc_id",
        "left",
    )
    assert sections.filter(
        "(headings_ok AND outside_worst_ten = 0) IS NOT TRUE"
    ).isEmpty()
    # Headings identify factories by digits only, so the sections for F1 and F3 have no citations.
    uncited_factories = (
        sections.filter("kind = 'monthly' AND NOT cites_worst")
        .select("factory_code")
        .distinct()
    )
    assert collect_tuples(uncited_factories) == [("F1",), ("F3",)]
    assert collect_tuples(commentary_rules.review_wording(drafts, mart)) == []
