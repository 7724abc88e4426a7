"""Tests for question term matching, name masking, interpretation, topic grouping and classification."""

import json
import random
import re
from datetime import date

import pytest
from costmill.jobs import learning
from costmill.operators.classifier import QuestionClassifier
from costmill.operators.interpretation import interpret
from costmill.operators.privacy import mask_questions
from costmill.operators.topics import OTHER_TOPIC, refused_topics
from costmill.plans.defaults import TRAIN_BEFORE
from costmill.sources.tables import read_table
from tests.rows import TODAY, log_record, table, term, collect_tuples


def test_masking_matches_reference_regex(spark):
    # The names and email addresses are synthetic.
    names = ["ア イ", "ア\u3000イウ", " アイ ウ ", "ウ", "イ ア", "x.( y", " ", None]
    rng = random.Random(6)
    texts = [
        None,
        "",
        "x.(y xz(y",
        *(
            "".join(rng.choices("アイウエ \u3000\n", k=rng.randint(1, 14)))
            for _ in range(300)
        ),
    ]
    emails = [None, "a@example.test", "A@Example.Test", "b@example.test"]
    questions = [(n, emails[n % 4], text) for n, text in enumerate(texts)]
    masked_df = mask_questions(
        table(spark, "log_id bigint, user_email string, question string", questions),
        table(
            spark,
            "customer_master",
            [(str(n), None, name) for n, name in enumerate(names)],
        ),
        secret="made-up secret",
    )
    name_parts = sorted(
        (name.split() for name in names if name and name.split()),
        key=lambda parts: -len("".join(parts)),
    )
    pattern = re.compile(
        "|".join(r"\s*".join(map(re.escape, parts)) for parts in name_parts)
    )
    rows = collect_tuples(masked_df)
    assert [row[2:] for row in rows] == [
        (None, 0) if text is None else pattern.subn("＊＊", text) for text in texts
    ]
    pseudonyms = [row[1] for row in rows[:4]]
    assert (
        pseudonyms[0] is None
        and pseudonyms[1] == pseudonyms[2] != pseudonyms[3]
        and "example" not in pseudonyms[1]
    )


VOCABULARY = {
    ("metric", "total_cost"): ["原価"],
    ("metric", "direct_material_cost"): ["材料費"],
    ("metric", "indirect_cost"): ["間接費"],
    ("metric", "budget_cost"): ["予算"],
    ("metric", "cost_budget_variance"): ["差異", "予算差異"],
    ("metric", "cost_budget_variance_rate"): ["予算差異率"],
    ("dimension", "product"): ["製品別"],
    ("compare", "prev_year"): ["前年", "一年前"],
    ("compare", "prev_month"): ["前月比"],
    ("out_of_scope", "sales"): ["売上", "儲け"],
    ("customer", "山川商店"): ["山川"],
}
BY_PRODUCT = {"type": "ranking", "group_by": ["product"]}
INTERPRETATIONS = {
    "原価を教えて": {},
    "８月分の材料の原価": {"metric": "direct_material_cost", "period": "month(8)"},
    "第二工場の上期の差異を製品別に、一年前と並べて": {
        "type": "breakdown",
        "metric": "cost_budget_variance",
        "period": "fiscal_half(H1)",
        "filters": [{"dim": "factory", "text": "第二工場"}],
        "group_by": ["product"],
        "compare": "prev_year",
    },
    "山川とＰ７の材料費の推移、過去半年": {
        "type": "trend",
        "metric": "direct_material_cost",
        "period": "last_n_months(6)",
        "filters": [
            {"dim": "customer", "text": "山川"},
            {"dim": "product", "text": "p7"},
        ],
        "group_by": ["month"],
    },
    "2024年5月から8月の予算は前月比でどう": {
        "type": "compare",
        "metric": "budget_cost",
        "period": "range(2024-5,2024-8)",
        "compare": "prev_month",
    },
    "今期、原価が前年より増えた上位3製品": {
        **BY_PRODUCT,
        "period": "current_fiscal_year",
        "compare": "prev_year",
        "order": {"by": "diff", "dir": "desc"},
        "limit": 3,
    },
    "予算差異率が最も低い得意先": {
        **BY_PRODUCT,
        "metric": "cost_budget_variance_rate",
        "group_by": ["customer"],
        "order": {"by": "value", "dir": "asc"},
        "limit": 1,
    },
    "今月の原価を予算と比べたい": {
        "metric": "cost_budget_variance",
        "period": "this_month",
    },
    "今月の原価を先月と比べて": {
        "type": "compare",
        "period": "this_month",
        "compare": "prev_month",
    },
    "4月から9月の原価": {"period": "range(2026-4,2026-9)"},
    "11月から2月までの原価": {"period": "range(2025-11,2026-2)"},
    "2025年10月から3月の原価": {"period": "range(2025-10,2026-3)"},
    "昨年度の上期の原価": {"period": "fiscal_half(2025,H1)"},
    "昨年度の2月の原価": {"period": "month(2026-2)"},
    "去年の9月の原価": {"period": "month(2025-9)"},
    "先々月の原価": {"period": "month(2026-8)"},
    "2026/08 の原価": {"period": "month(2026-8)"},
    "直近三か月の原価": {"period": "last_n_months(3)"},
    "第1四半期の原価": {"period": "range(2026-4,2026-6)"},
    "2024年度の原価予算": {"metric": "budget_cost", "period": "fiscal_year(2024)"},
    "過去十二か月の原価推移": {
        "type": "trend",
        "period": "last_n_months(12)",
        "group_by": ["month"],
    },
    "原価が最も安い製品": {
        **BY_PRODUCT,
        "order": {"by": "value", "dir": "asc"},
        "limit": 1,
    },
    "原価の上位五製品": {
        **BY_PRODUCT,
        "order": {"by": "value", "dir": "desc"},
        "limit": 5,
    },
    "予算差異のベスト5製品": {
        **BY_PRODUCT,
        "metric": "cost_budget_variance",
        "order": {"by": "value", "dir": "asc"},
        "limit": 5,
    },
    "原価を製品別に安い順で": {
        **BY_PRODUCT,
        "type": "breakdown",
        "order": {"by": "value", "dir": "asc"},
    },
    "予算オーバーの製品": {
        **BY_PRODUCT,
        "type": "breakdown",
        "metric": "cost_budget_variance",
    },
    "全社の原価、前年比が一番高かった製品": {
        **BY_PRODUCT,
        "compare": "prev_year",
        "order": {"by": "rate", "dir": "desc"},
        "limit": 1,
    },
    # The person's name is synthetic.
    "第二工場の今月の原価を山田さんへ: 製品別で": {
        "type": "breakdown",
        "period": "this_month",
        "filters": [{"dim": "factory", "text": "第二工場"}],
        "group_by": ["product"],
    },
}
REFUSALS = {
    "原価はどうして上がった": "cause_analysis",
    "来年の材料費は": "forecast",
    "今期の売上と原価": "out_of_scope",
    "金型ごとの原価": "unknown_dimension",
    "原価の上位100製品": "bad_limit",
    "13月の原価": "bad_period",
    "4月から13月の原価": "bad_period",
    "直近48か月の原価": "bad_period",
    "8月と9月の原価": "unread_period",
    "4月以降の原価": "unread_period",
    "去年の原価": "unread_period",
    "先週の原価": "unread_period",
    "先月の材料費と間接費": "several_metrics",
    "予算のワースト3製品": "unread_ranking",
    "原価が最も安定した製品": "unread_ranking",
    "原価が増えた上位3製品": "unread_comparison",
    "工場別に原価が高い製品": "unread_ranking",
    "第二工場より原価が高い工場": "unread_comparison",
    "第二工場ではない工場の原価": "unread_words",
    "原価が上位10%の製品": "unread_words",
    "予算と実績": "unread_words",
    "原価の内訳": "unread_words",
    "原価の平均": "unread_words",
    "予算差異の率": "unread_words",
    "第二工場を除く原価": "unread_words",
    "こんにちは": "no_metric",
    None: "no_metric",
}


def dictionary(spark):
    rows = [
        term(*entry, alias)
        for entry, aliases in VOCABULARY.items()
        for alias in aliases
    ]
    return table(spark, "search_terms", rows)


def test_interpret_returns_conditions_or_refusal_reasons(spark):
    texts = [*INTERPRETATIONS, *REFUSALS]
    questions = [(n, question, TODAY) for n, question in enumerate(texts)]
    interpreted_df = interpret(
        table(spark, "log_id bigint, question string, ts date", questions),
        dictionary(spark),
    )
    conditions = {
        texts[n]: json.loads(payload)
        for n, payload in collect_tuples(interpreted_df, "log_id", "condition_json")
    }
    assert [conditions[question].pop("suggest", None) for question in REFUSALS][:3] == [
        ["breakdown", "compare"],
        ["trend"],
        None,
    ]
    defaults = {
        "type": "aggregate",
        "metric": "total_cost",
        "period": "last_month",
        "filters": [],
        "group_by": [],
    }
    assert conditions == {
        **{
            question: {**defaults, **overrides}
            for question, overrides in INTERPRETATIONS.items()
        },
        **{
            question: {"type": "unsupported", "reason": reason}
            for question, reason in REFUSALS.items()
        },
    }


def test_topics_merge_synonyms_and_exclude_names_and_verbs(spark):
    refused = [
        "先月の売上と原価",
        "儲けを製品別に",
        "先月の在庫",
        "今期の在庫ごとの原価",
        "在庫",
        "天気",
        None,
    ]
    refused += [
        "アルファ第一工場の原価はどうして膨らんだ",
        "アルファ第一工場が動いたのを見たい",
    ] * 2
    answered = ["先月の原価", "先月の原価を製品別に", "今期の原価"]
    log = [
        log_record(n, "interpret", {"type": "unsupported", "reason": "r"}, text)
        for n, text in enumerate(refused)
    ]
    log += [
        log_record(-1 - n, "interpret", {"metric": "total_cost"}, text)
        for n, text in enumerate(answered)
    ]
    topics_df = refused_topics(table(spark, "search_log", log + log), dictionary(spark))
    assert collect_tuples(
        topics_df, "topic", "words", "questions", "as_dimension", "example"
    ) == [
        (OTHER_TOPIC, [], 4, 0, "天気"),
        ("sales", ["儲け", "売上"], 2, 0, "儲けを製品別に"),
        ("total_cost", ["原価"], 2, 0, refused[-2]),
        ("在庫", ["在庫"], 3, 1, "在庫"),
    ]


def test_classifier_learns_all_labels_or_raises_above_max_labels(spark):
    words = [chr(0x4E00 + 7 * n) * 2 for n in range(65)]
    train_df = table(
        spark, "question string, kind string", [(word, word) for word in words * 2]
    )
    classifier = QuestionClassifier.train(train_df, {"kind": ""})
    assert collect_tuples(
        classifier.predict(train_df, "question"), "question", "kind"
    ) == collect_tuples(train_df)
    with pytest.raises(ValueError, match="more than 64"):
        QuestionClassifier.train(train_df, {"kind": ""}, max_labels=64)


def test_condition_model_accuracy_on_held_out_questions(spark, warehouse, data_root):
    cases_df = read_table(spark, str(data_root / "sf0.1"), "question_cases")
    predicted = {
        row[0]: row[1:]
        for row in collect_tuples(
            learning.train_and_predict_conditions(warehouse, cases_df, TRAIN_BEFORE)
        )
    }
    expected = {
        case.case_id: (
            case.expected.metric,
            (case.expected.period or "last_month").split("(")[0],
            sorted(set(case.expected.group_by or [])),
            case.expected.compare or "none",
            bool(case.default_used),
        )
        for case in cases_df.collect()
        if case.asked_on >= TRAIN_BEFORE
        and case.status != "unsupported"
        and case.expected
        and case.expected.metric
    }
    assert predicted.keys() == expected.keys()
    match_rates = {
        target: sum(
            predicted[case_id][n] == expected[case_id][n] for case_id in expected
        )
        / len(expected)
        for n, target in enumerate(learning.CONDITION_TARGETS)
    }
    assert min(match_rates.values()) >= 0.93, match_rates
    assert (
        dict(
            collect_tuples(
                warehouse.table("condition_model_quality").read(),
                "target",
                "match_rate",
            )
        )
        == match_rates
    )


def test_refusal_model_auc_on_held_out_questions(spark, warehouse, data_root):
    cases_df = read_table(spark, str(data_root / "sf0.1"), "question_cases")
    predictions = (
        learning.train_and_predict_refusals(warehouse, cases_df, TRAIN_BEFORE)
        .join(cases_df, "case_id")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.refuse == (row.score >= 0.5) for row in predictions
    )
    positive_scores, negative_scores = (
        [row.score for row in predictions if (row.status == "unsupported") == label]
        for label in (True, False)
    )
    auc = sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    ) / (len(positive_scores) * len(negative_scores))
    assert auc >= 0.95


def test_condition_model_handles_empty_and_minimal_training_sets(spark, warehouse):
    def make_case(case_id, question, asked_on, metric):
        return {
            "case_id": case_id,
            "question": question,
            "asked_on": asked_on,
            "status": "ok",
            "expected": {"metric": metric},
        }

    held_out_case = make_case(1, "", TODAY, "budget_cost")
    fallback_df = learning.train_and_predict_conditions(
        warehouse, table(spark, "question_cases", [held_out_case]), TRAIN_BEFORE
    )
    assert collect_tuples(fallback_df) == [
        (1, "total_cost", "last_month", [], "none", False)
    ]
    cases = [
        make_case(2, "", date(2026, 1, 1), "budget_cost"),
        make_case(3, "x", date(2026, 1, 1), "cost_per_kg"),
        held_out_case,
    ]
    assert (
        learning.train_and_predict_conditions(
            warehouse, table(spark, "question_cases", cases), TRAIN_BEFORE
        ).count()
        == 1
    )
