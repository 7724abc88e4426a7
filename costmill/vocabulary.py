"""Built-in rules for parsing search questions. User-defined terms are stored in the ``search_terms`` table."""

from __future__ import annotations

from typing import NamedTuple

from costmill.functions.fiscal import FIRST_FISCAL_MONTH


class NumberedName(NamedTuple):
    """A regex that captures an alias's number from normalized text, and a template for the canonical name."""

    pattern: str
    template: str


NUMBERED_NAMES = {
    "product": NumberedName("(?:射出)?(?:部材)?p0*([1-9][0-9]*)", "射出部材P%s"),
    "customer": NumberedName("納入先?0*([1-9][0-9]*)", "納入先%s株式会社"),
}


class TermSense(NamedTuple):
    """The meaning of an ambiguous term when the question contains one of ``cues``. Empty cues mark the default."""

    cues: tuple[str, ...]
    metric: str
    compare: str | None = None


# The terms for cost, variance and budget, each with its senses in order of precedence.
AMBIGUOUS_TERMS = {
    "原価": (
        TermSense(("材料",), "direct_material_cost"),
        TermSense(("間接", "加工"), "indirect_cost"),
        TermSense(("kg", "単価", "原単位"), "cost_per_kg"),
        TermSense((), "total_cost"),
    ),
    "差異": (
        TermSense(("前年", "去年"), "total_cost", "prev_year"),
        TermSense(("率", "%"), "cost_budget_variance_rate"),
        TermSense((), "cost_budget_variance"),
    ),
    "予算": (
        TermSense(("差", "オーバー", "超過"), "cost_budget_variance"),
        TermSense((), "budget_cost"),
    ),
}

# The message shown for out-of-scope terms, and the closest supported alternatives.
OUT_OF_SCOPE_MESSAGE = "「%s」は検索できません。代わりに%sを調べられます。"
ALTERNATIVES = {
    "cost_item": "間接費の合計",
    "machine_worker": "工場・製品・顧客ごとの内訳",
}
DEFAULT_ALTERNATIVE = "原価と予算"

# Common grouping and comparison terms, recognized in addition to those in the dictionary.
COMMON_TERMS = {
    ("dimension", "month"): "推移 月別 月ごと 月毎 毎月 月次 各月 トレンド",
    ("dimension", "factory"): "工場別 工場ごと 各工場 部門別 部門ごと",
    ("dimension", "product"): "製品別 製品ごと 各製品 品目別 品目ごと",
    ("dimension", "customer"): "顧客別 顧客ごと 各顧客 得意先別 得意先ごと",
    (
        "compare",
        "prev_year",
    ): "前年 去年 昨年 前年度 昨年度 前期 前年同月 前年同期 昨年同月 昨年同期",
    ("compare", "prev_month"): "前月",
}

NUMERAL = "[0-9一二三四五六七八九十百]++"
_YEAR = r"(?<![a-z\d])\d{4}年"
_MONTH = f"(?<![a-z0-9一二三四五六七八九十]){NUMERAL}月[分度]?"
_RANGE_SEPARATOR = r"\s*(?:[〜~-]|から)\s*"
_FIRST_HALF = "上半?期"
_SECOND_HALF = "下半?期"
_QUARTER = "第[1-4一二三四]四半期"
_PART_OF_YEAR_LOOKAHEAD = f"の?(?={_FIRST_HALF}|{_SECOND_HALF}|{_QUARTER})"
_MONTH_LOOKAHEAD = f"の?(?={NUMERAL}月)"
_RECENT = "(?:直近|過去|最近|ここ|この)の?"
_COMPARISON_SUFFIX = "(?:と比|比|より|と並|も添)"

# In the templates below, braces contain SQL over the phrase's numbers ``n`` and the question date's ``this_year``,
# ``fiscal_year`` and month number ``now``. These first rules normalize period expressions before parsing.
PERIOD_SPELLINGS = (
    (r"(?<![a-z\d])(\d{4})[/-](\d\d?)(?![\d/])月?", "$1年$2月"),
    (r"(?<![a-z\d])\d\d?(?=[〜~-]\d\d?月)", "$0月"),
    (
        f"(?<!一)(?:(?:昨年度|前年度|前期){_MONTH_LOOKAHEAD}|(?:[去昨前]年度?|前期){_PART_OF_YEAR_LOOKAHEAD})",
        "{fiscal_year - 1}年度",
    ),
    (
        f"(?:[今本]年度|[今当]期){_MONTH_LOOKAHEAD}|(?:[今本]年度?|[今当]期){_PART_OF_YEAR_LOOKAHEAD}",
        "{fiscal_year}年度",
    ),
    (f"(?<!一)[去昨前]年{_MONTH_LOOKAHEAD}", "{this_year - 1}年"),
    (f"[今本]年{_MONTH_LOOKAHEAD}", "{this_year}年"),
    ("先々月|前々月", "{(now - 2) div 12}年{(now - 2) % 12 + 1}月"),
    (f"([今当]月[^。\n]*?)先月(?={_COMPARISON_SUFFIX})", "$1前月"),
)


def _month_range_template(start_month: str, end_month: str) -> str:
    return f"range({{({start_month}) div 12}}-{{({start_month}) % 12 + 1}},{{({end_month}) div 12}}-{{({end_month}) % 12 + 1}})"


def _quarter_template(year: str, quarter: str) -> str:
    start_month = f"{year} * 12 + {FIRST_FISCAL_MONTH - 1} + ({quarter} - 1) * 3"
    return _month_range_template(start_month, f"{start_month} + 2")


# Period patterns and their token templates, most specific first.
_CALENDAR_YEAR_FROM_FISCAL = f"n[0] + int(n[1] < {FIRST_FISCAL_MONTH})"
_LATEST_END_MONTH = (
    "if(forall(n, month -> month BETWEEN 1 AND 12), now - (now + 1 - n[1]) % 12, NULL)"
)
PERIOD_PHRASES = (
    (
        f"{_YEAR}{_MONTH}{_RANGE_SEPARATOR}{_YEAR}{_MONTH}(?:まで)?",
        "range({n[0]}-{n[1]},{n[2]}-{n[3]})",
    ),
    (
        f"{_YEAR}の?{_MONTH}{_RANGE_SEPARATOR}{_MONTH}(?:まで)?",
        "range({n[0]}-{n[1]},{n[0] + int(n[2] < n[1])}-{n[2]})",
    ),
    (f"{_YEAR}度?の?{_QUARTER}", _quarter_template("n[0]", "n[1]")),
    (f"{_YEAR}度?の?{_FIRST_HALF}", "fiscal_half({n[0]},H1)"),
    (f"{_YEAR}度?の?{_SECOND_HALF}", "fiscal_half({n[0]},H2)"),
    (f"{_YEAR}度の?{_MONTH}", f"month({{{_CALENDAR_YEAR_FROM_FISCAL}}}-{{n[1]}})"),
    (f"{_YEAR}度", "fiscal_year({n[0]})"),
    (f"{_YEAR}の?{_MONTH}", "month({n[0]}-{n[1]})"),
    (rf"(?<![\d和成])\d\d年{_MONTH}", "month({2000 + n[0]}-{n[1]})"),
    (f"{_RECENT}{NUMERAL}[かヶケカヵ箇]月間?", "last_n_months({n[0]})"),
    (f"{_RECENT}半年間?", "last_n_months(6)"),
    (f"{_RECENT}{NUMERAL}年間?", "last_n_months({n[0] * 12})"),
    (
        f"{_MONTH}{_RANGE_SEPARATOR}{_MONTH}(?:まで)?",
        _month_range_template(
            f"{_LATEST_END_MONTH} - pmod(n[1] - n[0], 12)", _LATEST_END_MONTH
        ),
    ),
    (_MONTH, "month({n[0]})"),
    (_QUARTER, _quarter_template("fiscal_year", "n[0]")),
    (_FIRST_HALF, "fiscal_half(H1)"),
    (_SECOND_HALF, "fiscal_half(H2)"),
    ("[今当]期|[今本]年度|期初(?:から)?", "current_fiscal_year"),
    (f"(?<!一)(?:前期|昨年度|前年度)(?!{_COMPARISON_SUFFIX})", "previous_fiscal_year"),
    ("[今当]月分?", "this_month"),
    (f"[先前]月分?+(?!{_COMPARISON_SUFFIX})", "last_month"),
)
# Replaces the period expression once it has been parsed.
PERIOD_PLACEHOLDER = "◇"
# Time expressions that remain after parsing: a second period, an open-ended range or an unsupported unit.
UNPARSED_PERIOD = (
    rf"{NUMERAL}(?:[かヶケカヵ箇]?月|年(?!前)|週)|\d日|半期|半年|[上下今当来]期|[先今当来]月|[今本来]年|[先今来]週|[昨今本]日"
    rf"|一昨年|おととし|きのう|きょう|ことし|\dq|(?<![a-z])q[1-4](?!\d)|{PERIOD_PLACEHOLDER}(?:から|まで|以[降前後来])"
    "|(?:前年|[年月]前)の(?!同)|[去昨]年(?![とよも比同度対]|の同|から|に[比対])"
)

# Patterns for unsupported questions, keyed by rejection reason.
UNSUPPORTED_QUESTION_CUES = {
    "cause_analysis": "なぜ|どうして|理由|原因|わけは|背景",
    "forecast": "見込み|見通|予測|予想|この先|来[月期年]|なりそう",
    "unknown_dimension": r"[\p{IsHan}\p{IsKatakana}ー]{2,}+(?=ごと)|[\p{IsHan}\p{IsKatakana}ー]{2,}(?=別)",
}
# Search types to suggest in place of an unsupported question.
SUGGESTIONS = {"cause_analysis": ("breakdown", "compare"), "forecast": ("trend",)}

# Ranking keywords with an optional row limit. A superlative alone implies a limit of one.
SUPERLATIVE = "[一1]番|いちばん|最も|最[高大多低小少安]"
RANKING = (
    rf"(?:上位|下位|(?<![ァ-ヶーa-z])(?:トップ|ワースト|ベスト|ランキング|top)(?![ァ-ヶーa-z])) ?(?:{NUMERAL}(?![%割])[位件]?)?"
    rf"|{NUMERAL}件|(?<=\p{{IsHiragana}}){NUMERAL}(?=製品|品目|顧客|社)"
)
ASCENDING_CUES = "(?:低|安|少な|小さ)(?:い|かっ)|小さな|下位|最[低小少安]|昇順|ベスト|良い|減っ|減少|下がっ"
DESCENDING_CUES = "(?:高|多|大き)(?:い|かっ)|大きな|最[高大多]|降順|ワースト|悪い"
# These cues require a metric that defines which direction is unfavorable.
BEST_WORST_CUES = "ベスト|ワースト|良い|悪い"
# Cues for ranking by the change in a metric rather than by its value.
ORDER_BY_CHANGE_CUES = {
    "rate": "伸び|増加率|増減率|減少率|(?:[年月期]比|yoy|mom|昨対)(?=[がの](?:[一1]番|最も)?[高低大小])",
    "diff": "増減|増え|増加|減っ|減少|[上下]がっ|より(?=[^。]*[高低多少安大小])",
}
# "Compared with the budget" means budget variance, not a period-over-period comparison.
BUDGET_COMPARISON_CUES = "予算と比|予算に対し|予算比|予算より"
# Comparing two values of one dimension implies a breakdown by that dimension.
COMPARISON_CUES = "比べ|比較|どちら|どっち|それぞれ"
# Nouns that imply a group-by dimension, as in "the top five products".
DIMENSION_NOUNS = {
    "product": "製品|品目",
    "customer": "顧客|得意先|(?<![全会])社",
    "factory": "工場|部門",
    "month": "(?<![同じ])月",
}
# Recognized only when the question has a group-by dimension.
BREAKDOWN = "内訳"
# Non-kanji forms of negation and exclusion, which search conditions cannot express.
NEGATION = "(?:で|では|じゃ)な[いく]|のぞ[いきく]|いがい|ほか"

# Words that only qualify a given metric. They remain unparsed when used with any other metric.
METRIC_WORDS = {
    "total_cost": "実績",
    "direct_material_cost": "実績|材料|直接",
    "indirect_cost": "実績|間接|加工",
    "cost_per_kg": "実績|1?(?:kg|キロ)|単価|原単位",
    "cost_budget_variance": "実績|差額?|オーバー|超過",
    "cost_budget_variance_rate": "率|%",
}
# Words that do not affect a search condition: requests, polite forms and synonyms of "total". Verbs are stemmed.
STOP_WORDS = (
    "合計|総額|金額|全体|全社|会社|製造|時期|表示|一覧|確認|比較|集計|検索|数字|会議|資料|至急|グラフ|データ|トータル"
    "|[教見出知願頼欲並添比当対同何順別表急載構円下]"
)
# Matches the name of the question's requester or recipient.
PERSON_NAME_PATTERN = (
    r"(?<![\p{IsHan}\p{IsKatakana}ーa-z\d])(?:[\p{IsKatakana}ー]+(?: [\p{IsKatakana}ー]+)?|\p{IsHan}{1,3} ?\p{IsHan}{0,3})"
    "さん(?:(?:から)?の(?:依頼|質問)|へ|から|宛|(?= ?:))"
)

# Fallback patterns that infer the dimension of a name missing from the dictionary, in order of precedence.
NAME_PATTERNS = {
    "factory": r"工場|第[\d一二三四五六七八九]|[\d一二三四五六七八九][工場]",
    "customer": r"株式会社|\(株\)|納入|入先|顧客\d|(?:工業|産業|精機|機工|電装|器材|商事|商会|テック|works)\z",
    "product": r"[ァ-ヶ]{3}|[a-z\p{IsHan}ァ-ヶ] ?\d",
}
