import random

import pytest

from costmill.llm.repeated_passages import FAN_OUT, remove_repeated_passages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    prose,
    with_null_ids_and_duplicates,
)

SMALL_TASKS = {"bucket_bytes": 2000, "automaton_words": 300, "stream_words": 500}


def brute_force(texts: dict, window: int) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            passage = b" ".join(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        cleaned = b" ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        result[doc_id] = len(words), len(removed), cleaned.decode()
    return result


def collect_cleaned(docs_df, window: int, **sizes) -> dict:
    return collect_by_id(
        remove_repeated_passages(docs_df, window, **sizes),
        "n_words",
        "n_removed",
        "text",
    )


def test_keeps_first_occurrence_and_matches_only_whole_words(spark):
    texts = {5: "x a  b\nc y a b c", 2: "a b c", 3: "ba b cd A b c"}
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, texts), window=3), "removed", "text"
    )
    assert actual == {
        2: ([], "a b c"),
        3: ([], "ba b cd A b c"),
        5: ([(1, 4), (5, 8)], "x y"),
    }


@pytest.mark.parametrize("window", [1, 4, 9])
def test_overlapping_repeats_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = {
        n * 7919 % 101
        - 50: " ".join(rng.choices(["a", "aa", "語"], k=rng.randrange(70)))
        for n in range(90)
    }
    assert collect_cleaned(
        documents(spark, texts), window, **SMALL_TASKS
    ) == brute_force(texts, window)


@pytest.mark.parametrize(
    "sizes, fan_out", [({}, FAN_OUT), (SMALL_TASKS, FAN_OUT), (SMALL_TASKS, 16)]
)
def test_high_frequency_passage_and_near_duplicates(spark, monkeypatch, sizes, fan_out):
    monkeypatch.setattr("costmill.llm.repeated_passages.FAN_OUT", fan_out)
    passage, original = prose(-1, 55), prose(-2, 200)
    texts_with_passage = [
        " ".join(prose(1000 + n, n % 9) + passage[n % 4 :] + prose(2000 + n, n % 5))
        for n in range(80)
    ]
    texts = dict(
        enumerate(
            [
                *(edited(original, n, n % 5) for n in range(40)),
                *texts_with_passage,
                " ".join(passage[:19]),
            ]
        )
    )
    assert collect_cleaned(documents(spark, texts), 20, **sizes) == brute_force(
        texts, 20
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(prose(1, 200_000))
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "again " * 50_000, long_text])
    ) | {2**62: long_text[5000:], -(2**63): "one"}
    assert collect_cleaned(
        with_null_ids_and_duplicates(documents(spark, texts)), 3
    ) == brute_force(texts, 3)


def test_empty_input_and_short_texts_have_no_removals(spark):
    assert collect_cleaned(documents(spark, []), 20) == {}
    assert collect_cleaned(documents(spark, ["a b", None]), 20) == {
        0: (2, 0, "a b"),
        1: (0, 0, ""),
    }
