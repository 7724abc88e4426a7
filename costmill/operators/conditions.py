"""Parse search conditions from JSON and validate them against the catalog and master data.

A condition has a closed schema::

    {"metric": "total_cost", "period": "last_month",
     "filters": [{"dim": "factory", "value": "..."}], "group_by": ["product"],
     "compare": "prev_year", "order": {"by": "diff", "dir": "desc"}, "limit": 5}

Only ``metric`` is required. Until the user confirms a condition, filters hold the raw input ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from costmill.catalog import (
    CATALOG,
    COMPARISONS,
    DIMENSIONS,
    MAX_GROUP_BY,
    MAX_RANKING,
    ORDER_COLUMNS,
    Catalog,
)
from costmill.frames import add_columns, project
from costmill.functions.json_values import (
    as_array,
    as_number,
    as_object,
    as_string,
    parse,
)
from costmill.functions.sql import (
    all_matching_labels,
    case,
    first_matching_label,
    is_in,
    literal,
    evaluate_once,
    named_struct,
)
from costmill.model import NAMED_DIMENSIONS, Masters
from costmill.operators.periods import DEFAULT_PERIOD, with_months
from costmill.session import configure_session
from costmill.skew import anti_join

CONDITION_KEYS = (
    "metric",
    "period",
    "filters",
    "group_by",
    "compare",
    "order",
    "limit",
)
# An interpreter also emits "type" and the detected "metric_term", or the "reason" for a refusal.
_TEXT_KEYS = ("type", "reason", "metric_term", "metric", "period", "compare")
_IS_VALID_FILTER_ENTRY = f"entry -> entry.size = 2 AND {is_in('entry.dim', NAMED_DIMENSIONS)} AND entry.value IS NOT NULL"


def with_condition(
    df: DataFrame, json_col: str = "condition_json", output_col: str = "condition"
) -> DataFrame:
    """Parse ``json_col`` into a condition struct, which is null unless the input is a JSON object.

    A field is null if its JSON value has the wrong type. ``keys`` lists the object's keys and
    ``given`` lists those with non-null values. ``group_by`` is null unless all its entries are strings.
    """
    configure_session(df.sparkSession)
    field_exprs = {key: f"_fields['{key}']" for key in (*CONDITION_KEYS, *_TEXT_KEYS)}
    order = as_object(field_exprs["order"])
    groups = (
        f"transform({as_array(field_exprs['group_by'])}, entry -> {as_string('entry')})"
    )
    filter_entries = (
        f"transform({as_array(field_exprs['filters'])}, entry -> {as_object('entry')})"
    )
    filter_struct = named_struct(
        **{key: as_string(f"entry['{key}']") for key in ("dim", "text", "value")},
        size="size(entry)",
    )
    condition = named_struct(
        keys="map_keys(_fields)",
        given="map_keys(map_filter(_fields, (key, value) -> value IS NOT NULL AND NOT is_variant_null(value)))",
        **{key: as_string(field_exprs[key]) for key in _TEXT_KEYS},
        filters=f"transform({filter_entries}, entry -> {filter_struct})",
        group_by=f"if(exists({groups}, entry -> entry IS NULL), NULL, {groups})",
        order_by=as_string(f"{order}['by']"),
        order_dir=as_string(f"{order}['dir']"),
        order_size=f"size({order})",
        limit=as_number(field_exprs["limit"]),
    )
    parsed = add_columns(df, _fields=evaluate_once(as_object(parse(json_col))))
    return project(
        parsed,
        "* EXCEPT (_fields)",
        **{output_col: evaluate_once(f"if(_fields IS NULL, NULL, {condition})")},
    )


def with_period(df: DataFrame, today: str) -> DataFrame:
    """Add the ``months`` covered by each row's ``condition``, defaulting to last month."""
    return with_months(
        df, f"if({_is_provided('period')}, condition.period, '{DEFAULT_PERIOD}')", today
    )


def is_mention(entry: str) -> str:
    """Return a SQL predicate for a filter entry with a user-entered factory, product or customer name."""
    return f"({is_in(f'{entry}.dim', NAMED_DIMENSIONS)} AND {entry}.text IS NOT NULL)"


def catalog_violations(catalog: Catalog = CATALOG) -> dict[str, str]:
    """Return violation predicates for metric, period, grouping and comparison, for use after ``with_period``."""

    def allowed_values(attribute: str, defaults: tuple[str, ...]) -> str:
        overrides = (
            metric
            for metric in catalog.values()
            if getattr(metric, attribute) != defaults
        )
        return case(
            (
                (f"condition.metric = {literal(m.id)}", literal(getattr(m, attribute)))
                for m in overrides
            ),
            literal(defaults),
        )

    valid_groups = f"array_intersect(condition.group_by, {allowed_values('dimensions', tuple(DIMENSIONS))})"
    return {
        "bad_metric": f"{is_in('condition.metric', catalog)} IS NOT TRUE",
        "bad_period": "months IS NULL",
        "bad_group_by": _violates_rule(
            "group_by",
            f"size(condition.group_by) <= {MAX_GROUP_BY} AND {valid_groups} = condition.group_by",
        ),
        "bad_compare": _violates_rule(
            "compare",
            f"array_contains({allowed_values('comparisons', tuple(COMPARISONS))}, condition.compare)",
        ),
    }


def has_invalid_mention() -> str:
    """Return a SQL predicate for an interpreted condition whose filters do not all satisfy ``is_mention``."""
    return _violates_rule(
        "filters", f"forall(condition.filters, entry -> {is_mention('entry')})"
    )


def validate_requests(
    requests: DataFrame,
    key_col: str,
    masters: Masters | None,
    catalog: Catalog = CATALOG,
) -> DataFrame:
    """Add ``violations``, ``valid`` and ``shape`` to confirmed requests processed by ``with_period``.

    ``key_col`` identifies a request. Filter values are checked against ``masters`` only if it is provided.
    """
    is_valid_order = f"""condition.order_size = 2 AND condition.order_dir IN ('asc', 'desc')
                     AND {is_in("condition.order_by", ORDER_COLUMNS)}
                     AND (condition.order_by = 'value' OR {_is_provided("compare")})"""
    rules = {
        **catalog_violations(catalog),
        "unknown_key": f"size(array_except(condition.keys, {literal(CONDITION_KEYS)})) > 0",
        "bad_filter": _violates_rule(
            "filters", f"forall(condition.filters, {_IS_VALID_FILTER_ENTRY})"
        ),
        "bad_order": _violates_rule("order", is_valid_order),
        "bad_limit": _violates_rule(
            "limit",
            f"condition.limit BETWEEN 1 AND {MAX_RANKING} AND condition.limit % 1 = 0",
        ),
    }
    validated = add_columns(
        requests,
        violations=evaluate_once(
            f"if(condition IS NULL, array('bad_json'), {all_matching_labels(rules)})"
        ),
    )
    if masters is not None:
        validated = _flag_unknown_values(validated, key_col, masters)
    return add_columns(
        add_columns(validated, valid="size(violations) = 0"),
        shape=f"if(valid, {shape('condition.')}, NULL)",
    )


def shape(prefix: str = "") -> str:
    """Return a SQL expression deriving a condition's result type from ``limit``, ``group_by`` and ``compare``."""
    shapes = {
        "ranking": f"{prefix}limit IS NOT NULL",
        "trend": f"array_contains({prefix}group_by, 'month')",
        "breakdown": f"size({prefix}group_by) > 0",
        "compare": f"{prefix}compare IS NOT NULL",
    }
    return first_matching_label(shapes, "aggregate")


def _flag_unknown_values(
    validated: DataFrame, key_col: str, masters: Masters
) -> DataFrame:
    filter_values = project(
        validated,
        key_col,
        f"inline(filter(condition.filters, {_IS_VALID_FILTER_ENTRY}))",
    )
    unmatched = anti_join(
        filter_values, project(masters.entries(), "dim", value="name"), ["dim", "value"]
    )
    flagged = validated.join(
        project(unmatched, key_col, unknown="true").distinct(), key_col, "left"
    )
    violations = (
        "if(unknown, sort_array(array_append(violations, 'unknown_value')), violations)"
    )
    return project(flagged, "* EXCEPT (violations, unknown)", violations=violations)


def _is_provided(key: str) -> str:
    return f"array_contains(condition.given, '{key}')"


def _violates_rule(key: str, rule: str) -> str:
    """Return a SQL predicate that is true when an optional key is provided but fails its rule."""
    return f"({_is_provided(key)} AND ({rule}) IS NOT TRUE)"
