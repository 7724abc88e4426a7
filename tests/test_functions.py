"""Test Spark SQL expressions against pure Python reference implementations."""

import math
import random
import re
import unicodedata
from decimal import Decimal
from fractions import Fraction

import pytest

from costmill.frames import add_columns
from costmill.functions.decimals import to_man_yen, ratio, rounded_quotient
from costmill.functions.sql import literal
from costmill.functions.text import initials, normalize, strip
from costmill.operators.periods import month_range, with_months
from tests.rows import TODAY, month, table, collect_tuples


def round_half_away_from_zero(value: Fraction, decimals: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**decimals + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**decimals)


def test_rounded_quotient_avoids_double_rounding(spark):
    rng = random.Random(1)

    def random_decimal(digits: int, scale: int) -> Decimal:
        return Decimal(
            rng.randint(-(10**digits), 10**digits) // 10 ** rng.randint(0, digits)
        ).scaleb(-scale)

    rows = [
        (random_decimal(18, 2), random_decimal(16, 3), random_decimal(16, 3))
        for _ in range(2000)
    ]
    rows = [row for row in rows if not row[2] or abs(row[0] * row[1] / row[2]) < 10**25]
    just_below_half = (Decimal("0.01"), Decimal("49999999.999"), Decimal("100000000"))
    rows += [
        just_below_half,
        (Decimal("-0.01"), Decimal(1), Decimal(2)),
        (Decimal(1), Decimal(1), Decimal(0)),
    ]
    df = table(
        spark, "pool decimal(28,2), part decimal(28,3), whole decimal(28,3)", rows
    )
    for pool, part, whole, share in add_columns(
        df, share=rounded_quotient("pool * part", "whole", 2)
    ).collect():
        assert share == (
            round_half_away_from_zero(
                Fraction(pool) * Fraction(part) / Fraction(whole), 2
            )
            if whole
            else None
        )


def test_report_units_round_half_away_from_zero(spark):
    amounts = table(
        spark,
        "yen decimal(28,2)",
        [(Decimal(text),) for text in ("172500", "-172500", "172499.99", "-499.99")],
    )
    assert [str(row[0]) for row in amounts.selectExpr(to_man_yen("yen")).collect()] == [
        "17.3",
        "-17.3",
        "17.2",
        "0.0",
    ]


def test_equivalent_ratios_compare_equal(spark):
    ratios = spark.range(1).selectExpr(
        ratio("0.1", "0.3"), ratio("7.00", "21.00"), ratio("1.0", "0.0")
    )
    assert ratios.first() == (1 / 3, 1 / 3, None)


def test_normalize_matches_python_unicode_normalization(spark):
    fragments = [
        "第",
        "二",
        "２",
        "Ａ",
        "ｽﾞ",
        "㈱",
        "(株)",
        "株式",
        "会社",
        "株式会社",
        " ",
        "\u3000",
        "\u0085",
        "\n",
        "İ",
        "𠮷",
        "①",
        "㎏",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(500)]
    for text, normalized in add_columns(
        table(spark, "text string", [(t,) for t in texts]), n=normalize("text")
    ).collect():
        folded = "".join(unicodedata.normalize("NFKC", text).lower().split())
        assert normalized == re.sub(r"株式会社|\(株\)", "", folded).replace("二", "2")
    assert (
        table(spark, "text string", [(None,)]).selectExpr(normalize("text")).first()[0]
        is None
    )


def test_strip_and_initials(spark):
    names = table(spark, "name string", [("\u3000Ab \u3000𠮷d\n",), (" \t",), (None,)])
    assert names.selectExpr(strip("name"), initials("name")).collect() == [
        ("Ab \u3000𠮷d", "A.𠮷."),
        ("", None),
        (None, None),
    ]


def test_literal_escapes_special_characters(spark):
    text = "it's a \\d \" \n ? :x"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


PERIODS = {
    "this_month": ("this_month", "2026-10", "2026-10"),
    "last_month": ("last_month", "2026-09", "2026-09"),
    "month(9)": ("month(2026-09)", "2026-09", "2026-09"),
    "month(10)": ("month(2026-10)", "2026-10", "2026-10"),
    "month(11)": ("month(2025-11)", "2025-11", "2025-11"),
    "month(2026-9)": ("month(2026-09)", "2026-09", "2026-09"),
    "last_n_months(03)": ("last_n_months(3)", "2026-07", "2026-09"),
    "last_n_months(36)": ("last_n_months(36)", "2023-10", "2026-09"),
    "range(2025-4,2025-09)": ("range(2025-04,2025-09)", "2025-04", "2025-09"),
    "current_fiscal_year": ("current_fiscal_year", "2026-04", "2026-09"),
    "previous_fiscal_year": ("fiscal_year(2025)", "2025-04", "2026-03"),
    "fiscal_year(9998)": ("fiscal_year(9998)", "9998-04", "9999-03"),
    "fiscal_half(H2)": ("fiscal_half(2026,H2)", "2026-10", "2027-03"),
    "fiscal_half(2025,H1)": ("fiscal_half(2025,H1)", "2025-04", "2025-09"),
}
INVALID_PERIODS = [
    *(
        "month(13)",
        "month(0)",
        "month(９)",
        "month(9999-1)",
        "month(99999999999)",
        "fiscal_year(0999)",
    ),
    *(
        "last_n_months(0)",
        "last_n_months(37)",
        "range(2026-09,2026-01)",
        "range(2020-01,2026-12)",
    ),
    *("range(2025-4, 2025-9)", "Last_Month", "last_month\n", "yesterday", "", None),
]


def test_period_parsing(spark):
    tokens = table(
        spark, "period string", [(token,) for token in [*PERIODS, *INVALID_PERIODS]]
    )
    parsed = dict(with_months(tokens, "period", literal(TODAY)).collect())
    for token, (canonical, start, end) in PERIODS.items():
        assert parsed[token] == (
            canonical,
            month(start),
            month(end),
            start <= "2026-10" <= end,
        )
    assert [parsed[token] for token in INVALID_PERIODS] == [None] * len(INVALID_PERIODS)


def test_current_fiscal_year_at_year_boundary(spark):
    dates = table(
        spark,
        "today date",
        [(month(text),) for text in ("2026-03", "2026-04", "2026-05")],
    )
    assert collect_tuples(
        with_months(dates, "'current_fiscal_year'", "today"),
        "months.end_month",
        "months.provisional",
    ) == [
        (month("2026-02"), False),
        (month("2026-04"), False),
        (month("2026-04"), True),
    ]
    with pytest.raises(ValueError):
        month_range(spark, "last_week", TODAY)
