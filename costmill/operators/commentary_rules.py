"""Writing rules for the monthly commentary, and checks that detect violations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from costmill.frames import add_columns, over, project, union_by_name, aggregate_by
from costmill.functions.markers import MARKER_PATTERN, render_markers, remove_markers
from costmill.functions.sql import case, literal, matches, evaluate_once
from costmill.functions.text import regexp_extract, regexp_extract_all, strip
from costmill.model import (
    FACTORY_MONTH,
    OVER_BUDGET,
    PRODUCT_MONTH,
    WORST_PRODUCT_COUNT,
)
from costmill.operators.claims import extract_claims
from costmill.operators.mart import RANK, with_budget_variance
from costmill.operators.reports import WHOLE_FACTORY
from costmill.operators.term_matching import with_occurrences
from costmill.skew import semi_join, lookup, with_rank
from costmill.sources.scratch import checkpoint

# The headings of a factory's section: main variance, causes, remarks and next month's actions.
HEADINGS = ("【主要差異】", "【要因】", "【コメント】", "【次月アクション】")

# Matches a budget overrun claim that is not immediately negated.
OVERRUN_PATTERN = (
    "(?:超過|予算オーバー|予算[超越]え|(?:予算|枠)を(?:超え|越え|上回))"
    "(?!(?:して|って|て)?(?:で?は|も)?(?:い?な[いかく]|ありません|いません|[せら]?ず|らな))"
)
# Patterns for expressions of certainty, causal claims and hedging.
CERTAINTY_PATTERN = "に違いない|間違いな[いく]|確実に|明らかに|断定できる"
_EFFECT_PATTERN = "増|減|上が|下が|上昇|低下|悪化|改善|膨ら|押し上げ|かさ|超[過え]|上回|下回|なった|生じ"
CAUSE_PATTERN = (
    "(?:原因|主因|要因|理由)は|が(?:原因|主因|要因)[でだ]|のせい|のおかげ|に起因|が響い|を招いた|によるもの|(?:による|ため|から)(?=(?:だ|である|です)?。?$)"
    f"|(?:により|によって|の影響で|ため(?!の)|ので|を受けて?)(?=.*(?:{_EFFECT_PATTERN})[^、]*(?:[ただ]|ている|ました|です)。?$)"
)
HEDGING_PATTERN = "可能性|かもしれ|と[見み]られ|と思われ|と考えられ|仮説|推測|不明|できない|[分わ]からない"
# Numbers derived by the author: approximate ratios, multiples, estimates, sums, differences and averages.
DERIVED_NUMBER_PATTERN = (
    r"(?U)(?:約|およそ|おおむね|ほぼ|概算で?)[\d一二三四五六七八九十半][\d.,]*[割倍分%万円]*"
    r"|(?:[合累総]?計|総額|合わせ[てる]と?|足すと|差し?引き?|差額|平均|あたり|当たり|換算)(?:する?と|して|で|は|の)?[+-]?\d[\d.,]*[%万千億円]+"
    r"|(?<![\d.])\d[\d.]*+[割倍]|[一二三四五六七八九十][割倍]|半分|半減|倍増"
)
# A clause ends at a comma after a predicate, or where "within budget" or a contrast is followed by more text.
CLAUSE_BOUNDARY_PATTERN = r"(?<=\p{IsHiragana}[、，]|[内過][、，]|[内過]で(?![、，はもあ])|[だたるす]が(?![、，])|を除き|と違い|ものの|一方)"
# Subjects other than a specific product: the whole factory, and products in general.
FACTORY_SUBJECT_PATTERN = (
    "(?:工場|部門)(?:全体|合計|[はもが]|では|としては)|全体(?:[はもが]|では|としては)"
)
GENERIC_SUBJECT_PATTERN = (
    "個別|一部|残り|ほか|他の|(?:製品|品目)(?:には|では?|[がはも])"
)

_SENTENCE_KEYS = ["doc_id", "sentence_no"]
# Subject types. If a clause has several, the highest value takes precedence.
_FACTORY, _ANY_PRODUCTS, _PRODUCT = range(3)


def split_sections(documents: DataFrame) -> DataFrame:
    """Split each document's ``text`` before every line that starts with ■. Section 0 is the preamble."""
    sections = project(
        documents,
        "doc_id",
        "target_month",
        "posexplode(split('\n' || text, '(?<=\n)(?=■)')) AS (section_no, text)",
    )
    factory_codes = regexp_extract_all(
        "substring_index(text, '\n', 1)", "（([0-9]+)）", 1
    )
    headings = regexp_extract_all("text", f"\n({'|'.join(HEADINGS)})", 1)
    return add_columns(
        sections,
        section_factory=f"try_element_at({factory_codes}, -1)",
        headings_ok=f"{headings} = {literal(HEADINGS)}",
    )


def check_sections(documents: DataFrame, mart: DataFrame) -> DataFrame:
    """Check each factory section for the four required headings and summarize the ranks of its cited products."""
    section_keys = ["doc_id", "section_no"]
    sections = split_sections(documents).filter("section_no > 0")
    claims = extract_claims(
        sections, [*section_keys, "target_month", "section_factory"]
    )
    cited_products = project(
        claims.filter("factory_code = section_factory"), *section_keys, *PRODUCT_MONTH
    ).distinct()
    rank_stats = aggregate_by(
        cited_products.join(mart, PRODUCT_MONTH),
        section_keys,
        cited="count(*)",
        outside=f"count_if({RANK} > {WORST_PRODUCT_COUNT})",
        top=f"min({RANK})",
    )
    return project(
        sections.join(rank_stats, section_keys, "left"),
        *section_keys,
        factory_code="section_factory",
        headings_ok="headings_ok",
        cited_products="coalesce(cited, 0)",
        outside_worst_ten="coalesce(outside, 0)",
        cites_worst="top <=> 1",
    )


def review_wording(documents: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the sentences that violate a writing rule, with the ``rule`` and the offending ``phrase``.

    'false_overrun': a clause claims an overrun for a product or factory that is not over budget.
    'guess_as_fact': expresses certainty, or states a cause without hedging.
    'derived_quantity': contains a ratio, multiple, sum or estimate calculated by the author.
    """
    sentences_expr = regexp_extract_all("text", f"(?:{MARKER_PATTERN}|[^。\r\n])++。?")
    # If the section heading has no factory code, fall back to the factory of the first marker.
    factory_expr = (
        f"coalesce(section_factory, {strip(regexp_extract('text', MARKER_PATTERN, 2))})"
    )
    sections = project(
        split_sections(documents),
        "doc_id",
        "target_month",
        "section_no",
        factory=factory_expr,
        parts=sentences_expr,
    )
    sections = add_columns(
        sections,
        earlier=f"sum(size(parts)) {over(['doc_id'], 'section_no')} - size(parts)",
    )
    sentences = project(
        sections,
        "doc_id",
        "target_month",
        "factory",
        "earlier",
        "posexplode(parts) AS (index, text)",
    )
    sentences = add_columns(
        sentences,
        sentence_no="int(earlier + index + 1)",
        prose=evaluate_once(remove_markers("text")),
    )
    assertion_expr = regexp_extract("prose", f"{CERTAINTY_PATTERN}|{CAUSE_PATTERN}")
    rule_exprs = {
        "false_overrun": regexp_extract("prose", OVERRUN_PATTERN),
        "guess_as_fact": f"if({matches('prose', HEDGING_PATTERN)}, {regexp_extract('prose', CERTAINTY_PATTERN)}, {assertion_expr})",
        "derived_quantity": regexp_extract("prose", DERIVED_NUMBER_PATTERN),
    }
    id_columns = [*_SENTENCE_KEYS, "target_month", "factory", "text"]
    by_rule = add_columns(sentences, **rule_exprs).unpivot(
        id_columns, list(rule_exprs), "rule", "phrase"
    )
    candidates = checkpoint(by_rule.filter("phrase != ''"))
    overrun_claims = candidates.filter("rule = 'false_overrun'")
    violations = union_by_name(
        candidates.filter("rule != 'false_overrun'"),
        semi_join(
            overrun_claims,
            _find_false_overrun_claims(overrun_claims, mart),
            _SENTENCE_KEYS,
        ),
    )
    return project(
        violations,
        *_SENTENCE_KEYS,
        "rule",
        "phrase",
        sentence=strip(render_markers("text")),
    )


def _find_false_overrun_claims(sentences: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the clauses that claim an overrun for a subject that is not over budget.

    Subjects are resolved in priority order: named or cited products, products in general (which makes no claim
    about any specific one), then the factory. A clause without a subject inherits that of the previous clause.
    """
    mart = checkpoint(
        project(mart, *PRODUCT_MONTH, "product_name", "total_cost", "budget_cost")
    )
    split_expr = f"posexplode(split(text, {literal(CLAUSE_BOUNDARY_PATTERN)})) AS (clause_no, text)"
    clauses = add_columns(
        project(sentences, "* EXCEPT (text)", split_expr),
        clause="struct(doc_id, sentence_no, clause_no)",
    )
    clauses = checkpoint(add_columns(clauses, prose=remove_markers("text")))
    whole_factory = f"'{WHOLE_FACTORY}'"
    claims = extract_claims(clauses, ["clause", "target_month"])
    subject_type_cases = [
        (f"product_code != {whole_factory}", _PRODUCT),
        ("endswith(figure, '_count')", _ANY_PRODUCTS),
    ]
    mentions = union_by_name(
        add_columns(
            claims, subject="product_code", kind=case(subject_type_cases, _FACTORY)
        ),
        add_columns(_find_mentioned_products(clauses, mart), kind=str(_PRODUCT)),
        project(
            clauses.filter(matches("prose", GENERIC_SUBJECT_PATTERN)),
            "clause",
            kind=str(_ANY_PRODUCTS),
        ),
        project(
            clauses.filter(matches("prose", FACTORY_SUBJECT_PATTERN)),
            "clause",
            "target_month",
            factory_code="factory",
            product_code=whole_factory,
            subject=whole_factory,
            kind=str(_FACTORY),
        ),
    )
    factory_totals = aggregate_by(
        mart,
        FACTORY_MONTH,
        total_cost="sum(total_cost)",
        budget_cost="sum(budget_cost)",
    )
    products = mart.filter(f"product_code != {whole_factory}")
    statuses = with_budget_variance(
        union_by_name(products, add_columns(factory_totals, product_code=whole_factory))
    )
    # Products that share a name are treated as one subject, which is over budget if any of them is.
    subjects = aggregate_by(
        mentions.join(statuses, PRODUCT_MONTH, "left"),
        ["clause", "kind", "subject"],
        within=f"kind != {_ANY_PRODUCTS} AND every(cost_budget_status != '{OVER_BUDGET}')",
    )
    primary_subjects = aggregate_by(
        subjects, ["clause"], about="max(struct(kind, within))"
    )
    forward_fill_expr = f"last(about, true) {over(_SENTENCE_KEYS, 'clause_no')}"
    return add_columns(
        clauses.join(primary_subjects, "clause", "left"), subject=forward_fill_expr
    ).filter(f"subject.within AND {matches('prose', OVERRUN_PATTERN)}")


def _find_mentioned_products(clauses: DataFrame, mart: DataFrame) -> DataFrame:
    """Match each clause to its factory's products by name, code or the model number at the end of the name."""
    aliases_expr = f"array_distinct(array(product_name, product_code, {regexp_extract('product_name', '[A-Z]+[0-9]+$')}))"
    aliases = project(mart, *PRODUCT_MONTH, term=f"explode({aliases_expr})")
    clause_matches = with_occurrences(
        clauses, "clause", "prose", aliases.select("term").distinct()
    )
    match_end = "o.position + length(o.term)"
    is_nested = f"exists(occurrences, p -> p != o AND p.position <= o.position AND p.position + length(p.term) >= {match_end})"
    is_partial_word = matches(
        f"substr(' ' || prose, o.position, 1) || substr(prose, {match_end}, 1)",
        "[A-Za-z0-9]",
    )
    whole_words = f"explode(filter(occurrences, o -> NOT ({is_nested} OR {is_partial_word})).term)"
    mentions = project(
        clause_matches,
        "clause",
        "target_month",
        factory_code="factory",
        term=whole_words,
    )
    return mentions.join(aliases, [*FACTORY_MONTH, "term"]).withColumnRenamed(
        "term", "subject"
    )


def sample_for_spot_check(
    documents: DataFrame, seed: int, fraction: Decimal = Decimal("0.05")
) -> DataFrame:
    """Uniformly sample exactly ``fraction`` of each month's files, rounded up. Invalid file names form one stratum.

    Files are selected by a hash of the seed and ``doc_id``, so row order and retries do not affect the sample.
    """
    hashed_docs = project(
        documents,
        "doc_id",
        "target_month",
        stratum="coalesce(string(target_month), '')",
        ticket=f"xxhash64({seed:d}L, doc_id)",
    )
    stratum_sizes = aggregate_by(
        hashed_docs,
        ["stratum"],
        month_docs="count(*)",
        sample_size=f"bigint(ceil(count(*) * {fraction}BD))",
    )
    sample = lookup(
        with_rank(hashed_docs, ["stratum"], "ticket", "draw"),
        stratum_sizes,
        ["stratum"],
    ).filter("draw <= sample_size")
    return project(sample, "doc_id", "target_month", "month_docs", "sample_size")
