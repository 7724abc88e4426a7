"""Synthetic test texts and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costmill.llm.queries import get_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Été à Zürich",
    "été à zürich",
    "a b 　 c   d \x85e\x1f f\x00g",
    "  it's  we'll \n\n 'tis 12 345 ",
    "日本語のテキスト 🙂🙃 é",
    "before  <|endoftext|> after <|endof",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """size tokens shard slot score content digest fingerprint path epoch budget signature component row
    start end length piece ids pool rank offset sequence_id label draw keep_id count document given""".split()


def prose(seed: int, num_words: int) -> list[str]:
    """Generate words from a Zipf-like vocabulary, with random sentence endings."""
    rng = random.Random(seed)
    syllables = "ka to mi re su na lo vi the and of in".split()
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 3, 4])))
        for _ in range(num_words)
    )
    return [word + "." * (rng.random() < 0.1) for word in words]


def edited(words: Sequence[str], seed: int, num_edits: int) -> str:
    words, rng = list(words), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Sequence[str | None],
    **columns,
) -> DataFrame:
    """Create a three-partition DataFrame of documents, filling any missing ``CONFLICTING_COLUMNS`` with nulls."""
    texts = texts if isinstance(texts, Mapping) else dict(enumerate(texts))
    data = {
        "doc_id": pa.array(texts.keys(), pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
        **columns,
    }
    null_columns = {
        name: F.lit(None).cast("string")
        for name in CONFLICTING_COLUMNS
        if name not in columns
    }
    return (
        spark.createDataFrame(pa.table(data)).repartition(3).withColumns(null_columns)
    )


def with_null_ids_and_duplicates(df: DataFrame, key: str = "doc_id") -> DataFrame:
    subset_df = df.filter(f"{key} % 3 = 0")
    return df.unionByName(subset_df).unionByName(
        subset_df.withColumn(key, F.lit(None).cast("bigint"))
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value or tuple of values, asserting that the IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def near_duplicate_components(
    texts: Mapping[int, str | None], threshold_percent: int = 75
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and connected component, using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = (
            {b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    components = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            if min_label != max_label:
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return {doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in shingles}
