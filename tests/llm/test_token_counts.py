import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from costmill.llm import tokenizing
from costmill.llm.queries import get_tokenizer_path
from costmill.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_section_tokens,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    tokenizer,
    with_null_ids_and_duplicates,
)

TEXT_FRAGMENTS = [*"   \n\t\xa0\u3000a'1.,é語🙂", "the", "'s", "<|endoftext|>"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 40)) for n in range(400)),
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoders_match_reference_tokenizer_on_full_texts(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "_SLOTS", 256)
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = tokenizing.create_encoder(reference.to_str())
    assert isinstance(encoder, tokenizing.ByteLevelEncoder) == name.startswith("byte")
    byte_coverage_text = "".join(map(chr, range(0x800)))
    for texts in (
        [""],
        [byte_coverage_text],
        *(TEXTS[start : start + 50] for start in range(1, len(TEXTS), 50)),
    ):
        expected = [reference.encode(text, add_special_tokens=False) for text in texts]
        ids, bounds = encoder.encode(pa.array(texts))
        assert [doc_tokens.tolist() for doc_tokens in np.split(ids, bounds[1:-1])] == [
            encoding.ids for encoding in expected
        ]
        starts, ends, _ = encoder.spans(pa.array(texts))
        assert list(zip(starts, ends)) == [
            span for encoding in expected for span in encoding.offsets
        ]


@pytest.mark.parametrize(
    "rule, counts", [("first", [2, 0]), ("last", [1, 1]), ("largest", [1, 1])]
)
def test_attribution_rule_assigns_tokens_crossing_field_boundaries(spark, rule, counts):
    docs_df = spark.createDataFrame(
        [(1, "Hello w", "orld")], "doc_id int, title string, text string"
    )
    actual = count_field_tokens(
        docs_df, ["title", "text"], get_tokenizer_path(), separator="", rule=rule
    ).collect()
    assert [(row.field, row.tokens) for row in actual] == list(
        zip(["title", "text"], counts)
    )
    assert {row.document_tokens for row in actual} == {2}
    assert sum(row.crossing_tokens for row in actual) == 1


def test_separators_and_null_fields(spark):
    docs_df = spark.createDataFrame(
        [(1, "Hello", None, "world")], "doc_id int, a string, b string, lengths string"
    )
    counts_df = count_field_tokens(
        docs_df, ["a", "b", "lengths"], get_tokenizer_path()
    ).select("field", "start", "end", "tokens")
    assert counts_df.collect() == [
        ("a", 0, 5, 1),
        ("b", 6, 6, 0),
        ("lengths", 7, 12, 1),
        (None, None, None, 2),
    ]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_counts_match_per_token_reference(spark, rule):
    section_end, expected = r"[ h\n]", Counter()
    for doc_id, text in enumerate(text or "" for text in TEXTS):
        section_by_offset = [
            len(re.findall(section_end, text[:offset])) for offset in range(len(text))
        ]
        for start, end in tokenizer().encode(text, add_special_tokens=False).offsets:
            sections = section_by_offset[start:end]
            expected[
                doc_id,
                {
                    "first": sections[0],
                    "last": sections[-1],
                    "largest": max(sections, key=sections.count),
                }[rule],
            ] += 1
    actual = count_section_tokens(
        documents(spark, TEXTS), get_tokenizer_path(), section_end, rule
    ).collect()
    assert Counter({(row.doc_id, row.part): row.tokens for row in actual}) == expected


def test_edge_case_rows_are_counted_without_a_shuffle(spark):
    long_text = "\n".join(" ".join(prose(n, 2000)) for n in range(200))
    docs_df = with_null_ids_and_duplicates(documents(spark, [None, "", long_text]))
    actual = count_section_tokens(docs_df, get_tokenizer_path()).collect()
    assert Counter(row.doc_id for row in actual) == {0: 2, None: 1, 1: 1, 2: 200}
    assert sum(row.tokens for row in actual) == len(tokenizer().encode(long_text))
    assert count_section_tokens(docs_df.limit(0), get_tokenizer_path()).collect() == []
    counts_df = count_section_tokens(
        spark.range(3).selectExpr("id AS doc_id", "'a' AS text"), get_tokenizer_path()
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
