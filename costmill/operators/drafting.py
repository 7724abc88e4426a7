"""Generate draft monthly and alert commentary from the report tables."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import DataFrame

from costmill.frames import add_columns, top_n_per_group, project, union_by_name
from costmill.functions.decimals import format_signed
from costmill.functions.markers import (
    BARE_NUMBER_PATTERN,
    format_marker,
    remove_non_quantities,
)
from costmill.functions.sql import case, literal, matches, evaluate_once, named_struct
from costmill.model import FACTORY_MONTH, NO_BUDGET, OVER_BUDGET, PRODUCT_MONTH
from costmill.operators.commentary_rules import HEADINGS
from costmill.operators.reports import SIGNED_FIGURES, WHOLE_FACTORY
from costmill.skew import anti_join

_IS_OVER_BUDGET = f"cost_budget_status = '{OVER_BUDGET}'"
_IS_UNBUDGETED = f"cost_budget_status = '{NO_BUDGET}'"
# Thresholds for citing production issues as a possible cause.
_HAS_LOW_PRODUCTIVITY = "productivity_vs_standard < 0.95"
_HAS_HIGH_DEFECT_RATE = "defect_rate_pct >= 3"

_PRODUCT_TEMPLATE = "{product}は予算比{variance_man}万円（{variance_pct}%）"
_FACTORY_TEMPLATE = (
    "工場全体は予算比{factory.variance_man}万円（{factory.variance_pct}%）"
)

# Sentence templates by heading. Each sentence uses the first variant whose condition is true.
# A sentence is omitted if no variant matches or if it references a null figure.
SENTENCE_TEMPLATES = {
    "main_variance": [
        {
            _IS_OVER_BUDGET: _PRODUCT_TEMPLATE + "の超過。",
            _IS_UNBUDGETED: "{product}は予算なしで、差異は{variance_man}万円。",
            "true": _PRODUCT_TEMPLATE + "で予算内。",
        },
        {"true": "差異の大きさは工場内で{rank}番目。"},
    ],
    "causes": [
        {"true": "原価に占める直接材料費は{direct_material_share_pct}%。"},
        {
            _HAS_LOW_PRODUCTIVITY: "生産性は標準の{productivity_vs_standard}倍にとどまり、効率の低下が響いた可能性がある。"
        },
        {
            _HAS_HIGH_DEFECT_RATE: "不良率は{defect_rate_pct}%で、作り直しが原価を押し上げた可能性がある。"
        },
        {"true": "単価と数量の内訳は、この表からは判別できない。"},
    ],
    "remarks": [
        {
            "factory.variance_pct IS NULL": "工場全体は予算なしで、原価は{factory.total_cost_man}万円。",
            "factory.variance_man > 0": _FACTORY_TEMPLATE + "の超過。",
            "factory.variance_man = 0": _FACTORY_TEMPLATE + "で予算並み。",
            "factory.over_budget_count > 0": _FACTORY_TEMPLATE
            + "で予算内だが、個別の製品には超過がある。",
            "true": _FACTORY_TEMPLATE + "で予算内。",
        },
        {
            "true": "{factory.product_count}製品のうち、超過は{factory.over_budget_count}製品。"
        },
        {
            "prior_year_cost_man = 0": "{product}は前年データなし。",
            "true": "{product}の原価は前年同月比{cost_yoy_man}万円（{cost_yoy_pct}%）で、生産量の違いを含む。",
        },
    ],
    "next_actions": [
        {
            _IS_OVER_BUDGET: "購買と{product}の材料単価と使用量を確かめる。",
            _IS_UNBUDGETED: "経理と{product}を作ったマシンの予算登録を確かめる。",
            "true": "今の運用を続け、来月も差異を見る。",
        },
        {
            f"{_HAS_LOW_PRODUCTIVITY} OR {_HAS_HIGH_DEFECT_RATE}": "生産技術に成形条件と段取りの点検を打診する。"
        },
    ],
}

CLOSING_HEADING = "【追加確認が必要なデータ】"
NO_DATA_NEEDED_TEXT = "なし"
# Product data that may be missing from the report tables, as (SQL predicate, data to request).
DATA_NEEDS = {
    "budget": (_IS_UNBUDGETED, "予算"),
    "prior_year": ("prior_year_cost_man = 0", "前年同月の原価"),
    "defect_rate": ("defect_rate_pct IS NULL", "不良率を出すための生産量と不良量"),
    "productivity": (
        "productivity_vs_standard IS NULL",
        "生産性を出すための生産時間と標準出来高",
    ),
    "price_volume_split": (
        f"rank = 1 AND {_IS_OVER_BUDGET}",
        "予算差異の単価と数量の内訳",
    ),
    "prior_year_output": ("rank = 1 AND prior_year_cost_man != 0", "前年同月の生産量"),
}


def write_commentary(
    worst_products: DataFrame, factory_totals: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Draft a 'monthly' section per factory and month, and an 'alert' section per alert.

    ``worst_products`` and ``factory_totals`` are the report tables. Every number is copied from them
    unchanged and with its marker, so the drafts pass verification. Causes are only stated as hypotheses.
    """
    top_ranked = top_n_per_group(worst_products, FACTORY_MONTH, "rank, product_code", 1)
    sections = union_by_name(
        add_columns(top_ranked, kind="'monthly'"),
        add_columns(
            worst_products.join(alerts, PRODUCT_MONTH, "left_semi"), kind="'alert'"
        ),
    )
    sections = add_columns(
        sections.join(
            project(factory_totals, *FACTORY_MONTH, factory="struct(*)"), FACTORY_MONTH
        ),
        product=evaluate_once(_display_name("product", "製品")),
        title=f"format_string('■ %s（%s）', {_display_name('factory', '工場')}, factory_code)",
    )
    paragraphs = {
        name: evaluate_once(_build_paragraph(sentences))
        for name, sentences in SENTENCE_TEMPLATES.items()
    }
    lines = ", ".join(
        f"{literal(heading)} || {name}" for heading, name in zip(HEADINGS, paragraphs)
    )
    return project(
        add_columns(sections, **paragraphs),
        "kind",
        *PRODUCT_MONTH,
        *paragraphs,
        text=f"concat_ws('\n', title, {lines}, '')",
    )


def data_needs(worst_products: DataFrame) -> DataFrame:
    """Explode ``worst_products`` into one row per applicable ``need``, with a sentence requesting the data."""
    need_exprs = ", ".join(
        f"if({condition}, {named_struct(need=literal(need), wanted=literal(description))}, NULL)"
        for need, (condition, description) in DATA_NEEDS.items()
    )
    needs = project(worst_products, "*", f"inline(array_compact(array({need_exprs})))")
    display_names = (
        f"{_display_name('factory', '工場')}, {_display_name('product', '製品')}"
    )
    request = (
        f"format_string('%sの%sについて、%sを確認したい。', {display_names}, wanted)"
    )
    return project(
        needs, *PRODUCT_MONTH, "need", "product_name", "rank", request=request
    )


def closing_sections(needs: DataFrame, months: DataFrame) -> DataFrame:
    """Return the ordered lines of each month's closing section, listing its ``data_needs`` or stating there are none."""
    months = months.select("target_month").distinct()
    lines = union_by_name(
        add_columns(months, line=literal(CLOSING_HEADING)),
        add_columns(
            anti_join(months, needs, ["target_month"]),
            factory_code="''",
            line=literal(NO_DATA_NEEDED_TEXT),
        ),
        add_columns(needs, line="'- ' || request"),
    )
    return lines.orderBy(*FACTORY_MONTH, "rank", "product_code", "need").select(
        "target_month", "line"
    )


def _build_paragraph(sentences: list[dict[str, str]]) -> str:
    sentence_exprs = (
        case(
            (condition, _render_template(template))
            for condition, template in variants.items()
        )
        for variants in sentences
    )
    return f"concat_ws('', {', '.join(sentence_exprs)})"


def _render_template(template: str) -> str:
    """Return a SQL expression that renders the template.

    ``{product}`` becomes the display name; ``{figure}`` and ``{factory.figure}`` become values with markers.
    """

    def format_figure(field: str) -> str:
        figure = field.removeprefix("factory.")
        value_expr = (
            format_signed(field) if figure in SIGNED_FIGURES else f"string({field})"
        )
        # Omit figures for a product whose code equals WHOLE_FACTORY: its markers would refer to the factory.
        subject = (
            f"nullif(product_code, '{WHOLE_FACTORY}')"
            if figure == field
            else literal(WHOLE_FACTORY)
        )
        return format_marker(value_expr, "factory_code", subject, literal(figure))

    parts = []
    for literal_text, field, _, _ in Formatter().parse(template):
        parts.append(literal(literal_text))
        if field:
            parts.append(field if field == "product" else format_figure(field))
    return f"concat({', '.join(parts)})"


def _display_name(dim: str, fallback_prefix: str) -> str:
    """Return a SQL expression for the display name.

    Falls back to the prefixed code if the name would break the layout or be parsed as an unannotated number.
    """
    is_unsafe = matches(
        remove_non_quantities(f"{dim}_name"), rf"(?U){BARE_NUMBER_PATTERN}|[\r\n\[\]|]"
    )
    return f"if({is_unsafe}, {literal(fallback_prefix)} || {dim}_code, {dim}_name)"
