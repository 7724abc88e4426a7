"""Group refused questions by topic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from costmill.frames import add_columns, project, aggregate_by
from costmill.functions.sketches import distinct_sketch
from costmill.functions.sql import case, named_struct
from costmill.functions.text import lower_case
from costmill.operators.conditions import with_condition
from costmill.operators.interpretation import parse_questions
from costmill.operators.search_log import INTERPRET, get_distinct_records
from costmill.skew import lookup
from costmill.sources.scratch import checkpoint

OTHER_TOPIC = "(other)"


def refused_topics(
    log: DataFrame,
    terms: DataFrame,
    min_questions: int = 2,
    min_refused_share: float = 0.7,
) -> DataFrame:
    """Aggregate refusals by ``reason`` and ``topic``, with their ``words``, question and user counts and an example.

    Cause analysis and forecast questions use the metric they mention as their topic. Otherwise, out-of-scope
    words map to their canonical topic in the dictionary. Any other noun that is not a name, period or catalog
    term becomes its own topic if most questions containing it are refused. ``as_dimension`` counts the
    questions that use the topic as a grouping dimension; the rest request it as a metric.
    """
    questions = with_condition(
        get_distinct_records(
            log, INTERPRET, "ts", "user_email", "question", "condition_json"
        )
    )
    questions = project(
        questions,
        "log_id",
        "ts",
        "question",
        address=lower_case("user_email"),
        reason="if(condition.type = 'unsupported', coalesce(condition.reason, ''), NULL)",
    ).transform(checkpoint)
    parsed = checkpoint(
        questions.join(parse_questions(questions, terms).drop("ts"), "log_id")
    )

    nouns = "array_distinct(transform(phrases, noun -> regexp_replace(noun, '別$', '')) || array(unknown_dimension))"
    occurrences = project(parsed, "log_id", "reason", noun=f"explode({nouns})").filter(
        "length(noun) > 1"
    )
    topic_nouns = aggregate_by(
        occurrences, ["noun"], refused="count(reason)", used="count(*)"
    ).filter(f"refused >= {min_questions:d} AND refused >= used * {min_refused_share}")
    candidates = lookup(
        occurrences.filter("reason IS NOT NULL"), topic_nouns, ["noun"], "inner"
    )
    top_candidates = aggregate_by(
        candidates, ["log_id"], noun="max(struct(refused, noun)).noun"
    )

    refused = add_columns(
        parsed.filter("reason IS NOT NULL").join(top_candidates, "log_id", "left"),
        **{
            dim: f"get(filter(tags, t -> t.dim = '{dim}'), 0)"
            for dim in ("metric", "out_of_scope")
        },
    )
    topic_rules = [
        (
            "unanswerable IN ('cause_analysis', 'forecast')",
            named_struct(topic="metric.canonical", word="metric.term"),
        ),
        (
            "out_of_scope IS NOT NULL",
            named_struct(topic="out_of_scope.canonical", word="out_of_scope.term"),
        ),
    ]
    refused = add_columns(
        refused, about=case(topic_rules, named_struct(topic="noun", word="noun"))
    )
    return aggregate_by(
        add_columns(refused, topic=f"coalesce(about.topic, '{OTHER_TOPIC}')"),
        ["reason", "topic"],
        words="sort_array(collect_set(about.word))",
        questions="count(*)",
        as_dimension="""count_if(about.word = unknown_dimension
                                 OR contains(text, about.word || 'ごと') OR contains(text, about.word || '別'))""",
        users=f"hll_sketch_estimate({distinct_sketch('address')})",
        last_asked_at="max(ts)",
        example="min(if(question IS NULL, NULL, struct(length(question), question))).question",
    )
