"""Parse free-text questions into search conditions using dictionary joins and phrase rules, without a model.

An incorrect condition yields a plausible but wrong result, which is worse than no result. Each rule therefore
removes the words it has parsed, and a question is rejected if any significant text remains unparsed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from costmill import vocabulary
from costmill.catalog import CATALOG, MAX_GROUP_BY, MAX_RANKING
from costmill.frames import (
    add_columns,
    create_literal_row,
    project,
    union_by_name,
    aggregate_by,
    update,
)
from costmill.functions.fiscal import fiscal_year, month_number
from costmill.functions.sql import (
    all_matching_labels,
    case,
    first_matching_label,
    is_in,
    literal,
    matches,
    evaluate_once,
    named_struct,
)
from costmill.functions.text import (
    KANJI_DIGITS,
    regexp_extract,
    regexp_extract_all,
    fold,
    normalize,
    parse_numeral,
    escape_regex,
    regexp_replace,
)
from costmill.model import NAMED_DIMENSIONS
from costmill.operators import questions as question_terms
from costmill.operators.conditions import (
    catalog_violations,
    shape,
    with_condition,
    with_period,
)
from costmill.operators.periods import DEFAULT_PERIOD
from costmill.operators.search_log import INTERPRET, get_distinct_records
from costmill.skew import lookup
from costmill.sources.scratch import checkpoint

# A verb is a kanji followed by a verb ending. A phrase is any other sequence without hiragana or punctuation.
_VERB = r"\p{IsHan}(?=[いえくきぎしすせたっびべりる])"
_WORD = rf"(?:(?!{_VERB})[\p{{IsHan}}\p{{IsKatakana}}ー・a-z\d]|\(株\))++"
_PHRASE = f"{_WORD}(?: {_WORD})*+"
_ORDERING = "|".join(
    [
        vocabulary.SUPERLATIVE,
        vocabulary.RANKING,
        vocabulary.ASCENDING_CUES,
        vocabulary.DESCENDING_CUES,
    ]
    + [f"(?:{words})率?" for words in vocabulary.ORDER_BY_CHANGE_CUES.values()]
)
_STOP_WORD_PATTERN = "|".join(
    [vocabulary.STOP_WORDS, *vocabulary.DIMENSION_NOUNS.values(), "[ ・]"]
)


def learn_metric_terms(log: DataFrame, min_uses: int = 3) -> DataFrame:
    """Return dictionary rows for terms that logged interpretations have repeatedly mapped to the same metric."""
    logged_terms = project(
        with_condition(get_distinct_records(log, INTERPRET, "condition_json")),
        "condition.metric",
        alias="condition.metric_term",
    )
    votes = aggregate_by(
        logged_terms.filter(is_in("metric", CATALOG)),
        ["alias", "metric"],
        votes="count(*)",
    )
    top_metrics = aggregate_by(
        votes,
        ["alias"],
        canonical="max_by(metric, votes)",
        won="max(votes)",
        polled="sum(votes)",
    )
    return project(
        top_metrics.filter(f"won >= {min_uses:d} AND won * 2 > polled"),
        "canonical",
        "alias",
        dim="'metric'",
    )


def interpret(questions: DataFrame, terms: DataFrame) -> DataFrame:
    """Convert each (``log_id``, ``question``, ``ts``) row to a search condition or a rejection ``reason``.

    Conditions are returned as columns and as JSON, and always satisfy the catalog's rules. Filters hold names
    as typed, to be resolved like those of any other interpreter. ``unread`` lists the words no rule could parse.
    """
    return _as_conditions(
        checkpoint(_with_query_fields(parse_questions(questions, terms)))
    )


def parse_questions(questions: DataFrame, terms: DataFrame) -> DataFrame:
    """Parse each question into its ``period``, vocabulary ``tags``, ``filters`` and other ``phrases``.

    ``text`` is the question with its period and names removed; ``rest`` also has the vocabulary terms removed.
    """
    questions_with_period = checkpoint(_with_period(questions))
    entries = checkpoint(
        question_terms.vocabulary(
            _with_common_terms(terms), *question_terms.CATALOG_DIMS, "out_of_scope"
        )
    )
    tags = aggregate_by(
        question_terms.visible_terms(
            project(questions_with_period, "log_id", question="text"), entries
        ).join(entries, "term"),
        ["log_id"],
        tags="sort_array(collect_list(struct(first_position, dim, canonical, term)))",
    )
    tagged = checkpoint(
        _with_remaining_text(questions_with_period.join(tags, "log_id", "left"))
    )
    parsed = tagged.join(_extract_phrases(tagged, terms), "log_id", "left")
    parsed = update(
        parsed,
        filters="coalesce(filters, array())",
        phrases="coalesce(phrases, array())",
    )
    remove_names_template = (
        "aggregate(filters, {}, (words, name) -> replace(words, name.text, '、'))"
    )
    return project(
        parsed,
        "* EXCEPT (text, rest)",
        text=evaluate_once(remove_names_template.format("text")),
        rest=evaluate_once(remove_names_template.format("rest")),
        unanswerable=first_matching_label(
            _match_cues(vocabulary.UNSUPPORTED_QUESTION_CUES)
        ),
        unknown_dimension=regexp_extract(
            "rest", vocabulary.UNSUPPORTED_QUESTION_CUES["unknown_dimension"]
        ),
        period_left=matches("text", vocabulary.UNPARSED_PERIOD),
    )


def _with_common_terms(terms: DataFrame) -> DataFrame:
    entries = (
        named_struct(
            dim=literal(dim), canonical=literal(canonical), alias=literal(alias)
        )
        for (dim, canonical), aliases in vocabulary.COMMON_TERMS.items()
        for alias in aliases.split()
    )
    return union_by_name(
        terms,
        project(
            create_literal_row(terms.sparkSession, one=1),
            f"inline(array({', '.join(entries)}))",
        ),
    )


def _with_period(questions: DataFrame) -> DataFrame:
    """Extract one period as a token and remove it from ``text``, so other rules do not match its digits."""

    def template_to_sql(template: str) -> str:
        parts = re.split("[{}]", template)
        return f"concat({', '.join(f'string({part})' if i % 2 else literal(part) for i, part in enumerate(parts))})"

    df = project(
        questions,
        "log_id",
        "ts",
        text=evaluate_once(f"coalesce({fold('question')}, '')"),
        now=month_number("ts"),
        this_year="year(ts)",
        fiscal_year=fiscal_year("ts"),
    )
    normalized_text = "text"
    for pattern, replacement in vocabulary.PERIOD_SPELLINGS:
        normalized_text = f"regexp_replace({normalized_text}, {literal(pattern)}, {template_to_sql(replacement)})"
    formats = dict(enumerate(vocabulary.PERIOD_PHRASES))
    period_match = case(
        (
            matches("text", regex),
            named_struct(form=str(i), words=regexp_extract("text", regex)),
        )
        for i, (regex, _) in formats.items()
    )
    numerals = regexp_extract_all("replace(found.words, '四半期')", vocabulary.NUMERAL)
    df = add_columns(
        update(df, text=evaluate_once(normalized_text)),
        found=evaluate_once(period_match),
    )
    token = case(
        (f"found.form = {i}", template_to_sql(template))
        for i, (_, template) in formats.items()
    )
    return project(
        add_columns(
            df,
            n=evaluate_once(
                f"transform({numerals}, numeral -> {parse_numeral('numeral')})"
            ),
        ),
        "log_id",
        "ts",
        period=f"if(found IS NULL, '{DEFAULT_PERIOD}', {token})",
        text=f"coalesce(replace(text, found.words, '{vocabulary.PERIOD_PLACEHOLDER}'), text)",
    )


def _with_remaining_text(questions: DataFrame) -> DataFrame:
    """Add ``rest``, the text with vocabulary terms removed, which is used to match names and other cues."""
    term_pattern = escape_regex("t.term")
    for digit, kanji in enumerate(KANJI_DIGITS, 1):
        term_pattern = f"replace({term_pattern}, '{digit}', '[{digit}{kanji}]')"
    longest_first = f"sort_array(transform(tags, t -> struct(length(t.term), {term_pattern} AS pattern)), false).pattern"
    return project(
        questions,
        "* EXCEPT (tags)",
        tags="coalesce(tags, array())",
        rest=f"coalesce(regexp_replace(text, array_join({longest_first}, '|'), '、'), text)",
    )


def _extract_phrases(tagged: DataFrame, terms: DataFrame) -> DataFrame:
    """Extract each question's ``filters`` (known names or name pattern matches) and its other ``phrases``."""
    spellings = project(
        terms.filter(is_in("dim", NAMED_DIMENSIONS)),
        "dim",
        name="explode(array(alias, canonical))",
    )
    known_names = aggregate_by(
        add_columns(spellings, normalized=normalize("name")),
        ["normalized"],
        known_as="min(dim)",
    )
    phrases = regexp_extract_all(
        regexp_replace("rest", f"{vocabulary.PERSON_NAME_PATTERN}|{_ORDERING}", "、"),
        _PHRASE,
    )
    candidates = project(
        tagged, "log_id", f"posexplode({phrases}) AS (place, text)"
    ).filter(f"NOT {_consists_of('text', _STOP_WORD_PATTERN)}")
    inferred_dim = first_matching_label(
        {
            dim: matches("text", pattern)
            for dim, pattern in vocabulary.NAME_PATTERNS.items()
        }
    )
    candidates = lookup(
        add_columns(candidates, normalized=normalize("text")),
        known_names.filter("length(normalized) > 1"),
        ["normalized"],
    )
    sorted_phrases = (
        "sort_array(collect_list(struct(place, struct(dim, text) AS phrase))).phrase"
    )
    return aggregate_by(
        add_columns(candidates, dim=f"coalesce(known_as, {inferred_dim})"),
        ["log_id"],
        filters=f"filter({sorted_phrases}, phrase -> phrase.dim IS NOT NULL)",
        phrases=f"filter({sorted_phrases}, phrase -> phrase.dim IS NULL).text",
    )


def _with_query_fields(df: DataFrame) -> DataFrame:
    """Add the ``metric``, ``group_by``, ``compare``, sort order and ``limit`` requested by each question."""
    # "Cost" before another metric term is only a qualifier, as in "cost budget".
    precedes_other = "contains(text, t.term || other.term) OR contains(text, t.term || 'の' || other.term)"
    is_qualifier = f"t.canonical = 'total_cost' AND exists({_tags_for_dimension('metric')}, other -> {precedes_other})"
    counts = regexp_extract_all(
        f"array_join({regexp_extract_all('rest', vocabulary.RANKING)}, ' ')",
        vocabulary.NUMERAL,
    )
    text_without_budget_cues = regexp_replace("text", vocabulary.BUDGET_COMPARISON_CUES)
    df = add_columns(
        df,
        metrics=evaluate_once(
            f"filter({_tags_for_dimension('metric')}, t -> NOT ({is_qualifier}))"
        ),
        dimensions=f"array_distinct({_tags_for_dimension('dimension')}.canonical)",
        comparisons=f"array_distinct({_tags_for_dimension('compare')}.canonical)",
        counts=evaluate_once(
            f"array_distinct(transform({counts}, numeral -> coalesce({parse_numeral('numeral')}, 0)))"
        ),
        nouns=all_matching_labels(
            _match_cues(
                {
                    dim: f"(?:{nouns})(?!全体)"
                    for dim, nouns in vocabulary.DIMENSION_NOUNS.items()
                }
            )
        ),
        against_budget=matches("text", vocabulary.BUDGET_COMPARISON_CUES),
        **_match_cues(
            {
                "superlative": vocabulary.SUPERLATIVE,
                "ranked": f"{vocabulary.SUPERLATIVE}|{vocabulary.RANKING}",
                "smallest_first": vocabulary.ASCENDING_CUES,
                "largest_first": vocabulary.DESCENDING_CUES,
                "side_by_side": vocabulary.COMPARISON_CUES,
            }
        ),
        change=first_matching_label(
            {
                order_by: matches(text_without_budget_cues, pattern)
                for order_by, pattern in vocabulary.ORDER_BY_CHANGE_CUES.items()
            }
        ),
    )
    # Outside ranking questions, a dimension noun next to a name only gives that name's type, not a grouping.
    requested_dims = (
        "array_union(dimensions, if(ranked, nouns, array_except(nouns, filters.dim)))"
    )
    repeated_dims = "array_distinct(filter(filters.dim, dim -> size(filter(filters, other -> other.dim = dim)) > 1))"
    groupings = [
        (f"size({requested_dims}) > 0", requested_dims),
        (f"(side_by_side OR ranked) AND size({repeated_dims}) > 0", repeated_dims),
        ("ranked", "array('product')"),
    ]
    return add_columns(
        add_columns(
            df,
            reading=evaluate_once(
                question_terms.reading("get(metrics, 0).term", "text")
            ),
        ),
        metric="if(against_budget, 'cost_budget_variance', coalesce(reading.metric, get(metrics, 0).canonical))",
        group_by=case(groupings, "array()"),
        compare="coalesce(get(comparisons, 0), reading.compare)",
        limit="int(coalesce(get(counts, 0), if(superlative, 1, NULL)))",
    )


def _refusal_rules() -> dict[str, str]:
    """Map rejection reasons to SQL predicates over ``_with_query_fields`` output, in order of precedence."""
    higher_is_not_worse = is_in(
        "metric", (metric.id for metric in CATALOG.values() if metric.worse != "up")
    )
    non_variance_metrics = "array_except(metrics.canonical, array('total_cost', 'budget_cost', 'cost_budget_variance'))"
    return {
        "out_of_scope": f"size({_tags_for_dimension('out_of_scope')}) > 0",
        **{
            reason: f"unanswerable = '{reason}'"
            for reason in vocabulary.UNSUPPORTED_QUESTION_CUES
        },
        "no_metric": "size(metrics) = 0",
        "several_metrics": f"""if(against_budget, size({non_variance_metrics}) > 0,
            size(array_distinct(metrics.canonical)) > 1)""",
        "too_many_dimensions": f"size(group_by) > {MAX_GROUP_BY}",
        "unread_period": "period_left",
        "unread_ranking": f"""size(counts) > 1 OR smallest_first AND largest_first
            OR superlative AND NOT (smallest_first OR largest_first) AND change IS NULL
            OR ordered AND size(group_by) > greatest(size(dimensions), 1)
            OR {higher_is_not_worse} AND {matches("rest", vocabulary.BEST_WORST_CUES)}""",
        "unread_comparison": """size(comparisons) > 1 OR compare IS NULL
            AND (change IS NOT NULL OR side_by_side AND NOT against_budget AND size(group_by) = 0)""",
        "unread_words": "size(unread) > 0",
        "bad_limit": f"limit NOT BETWEEN 1 AND {MAX_RANKING}",
        **catalog_violations(),
    }


def _as_conditions(df: DataFrame) -> DataFrame:
    metric_word_checks = {
        name: _consists_of("word", f"{pattern}|{_STOP_WORD_PATTERN}")
        for name, pattern in vocabulary.METRIC_WORDS.items()
    }
    is_known_word = case(
        ((f"metric = '{name}'", check) for name, check in metric_word_checks.items()),
        _consists_of("word", _STOP_WORD_PATTERN),
    )
    other_tokens = regexp_extract_all(
        regexp_replace("rest", _ORDERING, "、"), f"{_VERB}|{vocabulary.NEGATION}|%"
    )
    is_grouping_word = f"word = '{vocabulary.BREAKDOWN}' AND size(group_by) > 0"
    provided_fields = (
        "array_compact(array('period', 'group_by', nvl2(compare, 'compare', NULL)))"
    )
    df = add_columns(
        df,
        unread=evaluate_once(
            f"filter(array_distinct(phrases || {other_tokens}), word -> NOT ({is_known_word} OR {is_grouping_word}))"
        ),
        condition=f"struct(metric, period, group_by, compare, {provided_fields} AS given)",
        ordered="size(group_by) > 0 AND (ranked OR smallest_first OR largest_first)",
    )
    field_exprs = {
        "metric": "metric",
        "period": "period",
        "filters": "filters",
        "group_by": "group_by",
        "compare": "compare",
        "order_by": "if(ordered, coalesce(change, 'value'), NULL)",
        "order_dir": "if(ordered, if(smallest_first, 'asc', 'desc'), NULL)",
        "limit": "limit",
    }
    conditions = project(
        add_columns(
            with_period(df, "ts"),
            reason=evaluate_once(first_matching_label(_refusal_rules())),
        ),
        "log_id",
        type=f"nvl2(reason, 'unsupported', {shape()})",
        reason="reason",
        suggest=case(
            (f"reason = '{reason}'", literal(suggestions))
            for reason, suggestions in vocabulary.SUGGESTIONS.items()
        ),
        **{
            name: f"if(reason IS NULL, {value}, NULL)"
            for name, value in field_exprs.items()
        },
        unread="if(reason = 'unread_words', unread, NULL)",
    )
    order_expr = f"if(order_by IS NULL, NULL, {named_struct(by='order_by', dir='order_dir')}) AS `order`"
    json_expr = (
        f"to_json(struct(* EXCEPT (log_id, order_by, order_dir, unread), {order_expr}))"
    )
    return add_columns(conditions, condition_json=json_expr)


def _consists_of(text: str, pattern: str) -> str:
    return f"({regexp_replace(text, pattern)} = '')"


def _tags_for_dimension(dim: str) -> str:
    return f"filter(tags, t -> t.dim = '{dim}')"


def _match_cues(cues: Mapping[str, str]) -> dict[str, str]:
    """Map each label to a SQL predicate that matches its cue pattern against ``rest``."""
    return {label: matches("rest", pattern) for label, pattern in cues.items()}
