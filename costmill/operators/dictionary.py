"""Alias dictionary maintenance: audit entries, resolve renames and learn aliases from the search log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from costmill.catalog import CATALOG
from costmill.frames import add_columns, over, project, union_by_name, aggregate_by
from costmill.functions.sql import (
    all_matching_labels,
    first_matching_label,
    is_in,
    literal,
)
from costmill.functions.text import normalize
from costmill.operators.conditions import with_condition
from costmill.operators.graph import resolve_chains
from costmill.operators.names import Directory
from costmill.operators.questions import vocabulary
from costmill.operators.search_log import get_latest_records
from costmill.skew import lookup, anti_join

_ALIAS_KEYS = ["dim", "normalized"]


def audit_aliases(directory: Directory) -> DataFrame:
    """Return aliases that are blank, conflicting, dangling, duplicated, or shadowed by another official name."""
    official_names = project(
        directory.official, "dim", canonical="name", official_form="normalized"
    )
    target_counts = aggregate_by(
        directory.aliases, [*_ALIAS_KEYS, "canonical"], copies="count(*)"
    )
    alias_stats = aggregate_by(
        target_counts.join(official_names, ["dim", "canonical"], "left"),
        _ALIAS_KEYS,
        canonicals="sort_array(collect_list(canonical))",
        entries="sum(copies)",
        dangling="any(official_form IS NULL)",
        own_namesakes="count_if(official_form = normalized)",
    )
    checks = {
        "blank": "normalized = ''",
        "conflict": "size(canonicals) > 1",
        "dangling": "dangling",
        "repeated": "entries > size(canonicals)",
        "shadowed": "normalized != '' AND namesakes > own_namesakes",
    }
    return project(
        alias_stats.join(
            aggregate_by(directory.official, _ALIAS_KEYS, namesakes="count(*)"),
            _ALIAS_KEYS,
            "left",
        ),
        "dim",
        normalized_alias="normalized",
        problems=all_matching_labels(checks),
        canonicals="canonicals",
        entries="entries",
    ).filter("size(problems) > 0")


def resolve_renames(directory: Directory) -> DataFrame:
    """Resolve each alias transitively through former names to an official name, a dangling reference or a cycle.

    Uses the latest entry for each alias, breaking ties by canonical name in ascending order.
    """
    latest_canonical = (
        "min(struct(updated_at IS NULL, -unix_date(updated_at), canonical)).canonical"
    )
    latest_entries = aggregate_by(
        directory.aliases.filter("normalized != ''"),
        _ALIAS_KEYS,
        canonical=latest_canonical,
    )
    links = project(
        directory.with_official_flag(latest_entries, "canonical", "official"),
        node="dim || ':' || normalized",
        next=f"if(official, NULL, dim || ':' || {normalize('canonical')})",
        payload="if(official, canonical, NULL)",
    )
    return project(
        resolve_chains(links),
        dim="split(node, ':', 2)[0]",
        normalized_alias="split(node, ':', 2)[1]",
        outcome=first_matching_label(
            {"loop": "next IS NOT NULL", "dead_end": "payload IS NULL"}, "resolved"
        ),
        name="payload",
        hops="nvl2(payload, int(hops), NULL)",
    )


def learn_aliases(
    weekly_review: DataFrame, directory: Directory, today: date
) -> DataFrame:
    """Return new aliases for spellings where more than half of the requests selected the same official name."""
    selections = weekly_review.filter("kind = 'chosen_value' AND asked != ''")
    selection_counts = aggregate_by(
        selections, ["subject", "asked", "chosen"], votes="sum(requests)"
    ).toDF(*_ALIAS_KEYS, "chosen", "votes")
    top_candidates = aggregate_by(
        selection_counts,
        _ALIAS_KEYS,
        canonical="max_by(chosen, votes)",
        won="max(votes)",
        polled="sum(votes)",
    )
    new_aliases = anti_join(
        top_candidates.filter("won * 2 > polled"), directory.aliases, _ALIAS_KEYS
    )
    return project(
        directory.with_official_flag(new_aliases, "canonical", "official").filter(
            "official"
        ),
        "dim",
        alias="normalized",
        canonical="canonical",
        source="'log'",
        updated_at=literal(today),
        requests="won",
    )


def metric_synonyms(search_log: DataFrame, terms: DataFrame) -> DataFrame:
    """Return a ``proposal`` (known, review, add or unsure) for each ``term`` users corrected to another ``metric``."""
    latest_records = get_latest_records(
        search_log, interpret=["condition_json"], execute=["condition_json"]
    )
    interpreted = with_condition(latest_records, "interpret.condition_json", "heard")
    condition_pairs = with_condition(interpreted, "execute.condition_json", "sent")
    valid_pairs = condition_pairs.filter(
        f"heard.metric IS NOT NULL AND {is_in('sent.metric', CATALOG)}"
    )
    spelling_counts = aggregate_by(
        project(
            valid_pairs,
            "heard.metric_term",
            "sent.metric",
            differs="heard.metric != sent.metric",
        ),
        ["metric_term", "metric"],
        switched="count_if(differs)",
        confirmed="count(*)",
    )
    spelling_counts = add_columns(
        spelling_counts, term=normalize("metric_term")
    ).filter("term != ''")
    term_counts = aggregate_by(
        spelling_counts,
        ["term", "metric"],
        switched="sum(switched)",
        confirmed="sum(confirmed)",
    )
    term_counts = add_columns(
        term_counts, requests=f"sum(confirmed) {over(['term'])}"
    ).filter("switched > 0")
    known_terms = aggregate_by(
        vocabulary(terms, "metric"),
        ["term"],
        listed="sort_array(collect_set(canonical))",
    )
    proposal_rules = {
        "known": "array_contains(listed, metric)",
        "review": "listed IS NOT NULL",
        "add": "confirmed * 2 > requests",
    }
    return project(
        term_counts.join(known_terms, "term", "left"),
        *term_counts.columns,
        listed_under="coalesce(listed, array())",
        proposal=first_matching_label(proposal_rules, "unsure"),
    )


def name_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the official names added or retired between two ``Masters.entries`` snapshots.

    A retired name has a ``successor`` if its codes map to exactly one distinct new name.
    """
    # Both sides are full master tables, so use a sort-merge join instead of a broadcast.
    with_new_names = before.join(
        project(after, "dim", "code", new_name="name").hint("merge"),
        ["dim", "code"],
        "left",
    )
    combined = union_by_name(
        add_columns(with_new_names, earlier="true"), add_columns(after, earlier="false")
    ).filter("name IS NOT NULL")
    return aggregate_by(
        combined,
        ["dim", "name"],
        change=first_matching_label(
            {"retired": "every(earlier)", "added": "NOT any(earlier)"}
        ),
        successor="if(min(new_name) = max(new_name), min(new_name), NULL)",
    ).filter("change IS NOT NULL")


def migrate_aliases(terms: DataFrame, changes: DataFrame, today: date) -> DataFrame:
    """Return the dictionary with each retired name and its aliases remapped to its successor."""
    renames = project(
        changes.filter("successor IS NOT NULL"), "dim", "successor", canonical="name"
    )
    remapped = project(
        lookup(terms, renames, ["dim", "canonical"]),
        *(
            (
                column
                if column != "canonical"
                else "coalesce(successor, canonical) AS canonical"
            )
            for column in terms.columns
        ),
    )
    former_name_aliases = project(
        renames,
        "dim",
        canonical="successor",
        alias="canonical",
        source="'master'",
        updated_at=literal(today),
    )
    return union_by_name(
        remapped,
        anti_join(former_name_aliases, remapped, ["dim", "canonical", "alias"]),
    )


def with_entry_counts(
    changes: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Add each name's entry counts in the ``before`` and ``after`` dictionaries to the ``name_changes`` output."""
    combined = union_by_name(
        add_columns(before, earlier="true"), add_columns(after, earlier="false")
    ).withColumnRenamed("canonical", "name")
    counts = aggregate_by(
        combined,
        ["dim", "name"],
        entries_before="count_if(earlier)",
        entries_after="count_if(NOT earlier)",
    )
    return changes.join(counts.hint("merge"), ["dim", "name"], "left").fillna(
        0, ["entries_before", "entries_after"]
    )
