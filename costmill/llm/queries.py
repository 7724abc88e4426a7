"""Queries that run the corpus operators with production parameters, given a Spark session and a data directory.

The ``.sql`` files next to this module reimplement some of the queries in DuckDB SQL, as an independent check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costmill.frames import add_columns, project
from costmill.llm.corpus import read_corpus_table
from costmill.llm.exact_duplicates import find_exact_duplicates
from costmill.llm.mixing import MixLevel, MixConfig, mix_sources
from costmill.llm.near_duplicates import find_near_duplicates
from costmill.llm.packing import tokenize_and_chunk, pack_chunks
from costmill.llm.quality import score_quality
from costmill.llm.repeated_passages import remove_repeated_passages
from costmill.llm.sharding import assign_shards
from costmill.llm.token_counts import count_section_tokens
from costmill.llm.tokenizing import token_count
from costmill.llm.top_k import quantize, top_inner_products
from costmill.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 16
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
# 20% holdout split: these documents' labels are never used for training.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"

# Source-to-domain mapping, and target weights for the domain > language > source hierarchy.
DOMAIN = """CASE
    WHEN source IN ('src1', 'src2', 'src3', 'src4') THEN 'books'
    WHEN source IN ('src5', 'src6', 'src7', 'src8', 'src9', 'src10') THEN 'news'
    WHEN source IN ('src11', 'src12', 'src13') THEN 'science'
    ELSE 'web' END"""
MIX = (
    MixLevel(DOMAIN, {"web": 40, "books": 25, "news": 20, "science": 15}),
    MixLevel("lang", {"en": 40, "de": 20, "fr": 20, "es": 20}),
    MixLevel("source"),
)


def get_tokenizer_path() -> str:
    """Return the production tokenizer's path, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_corpus_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        documents, get_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_chunks(
        project(chunks, "* EXCEPT (ids)", ids_crc32="crc32(ids)"), SEQUENCE_TOKENS
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards balanced by bytes, tokens and rows."""
    assignments = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS, get_tokenizer_path()
    )
    return project(
        assignments,
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "tokens",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    scores = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir),
    )
    return project(
        scores,
        "doc_id",
        held_out=HELD_OUT,
        score="score",
        predicted=f"int(score >= {QUALITY_THRESHOLD}D)",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every hundredth embedding, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that occurred earlier, and return each document's word counts and cleaned text hash."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    return project(
        cleaned, "doc_id", "n_words", "n_removed", kept_sha256="sha2(text, 256)"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target weights, with its total token count as the budget and at most three epochs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokens = token_count(F.col("text"), get_tokenizer_path())
    samples = mix_sources(documents, MixConfig(MIX, max_epochs=3), tokens + 1)
    with_levels = add_columns(
        samples, domain="path[0]", lang="path[1]", source="path[2]"
    )
    return with_levels.select(
        "doc_id", "domain", "lang", "source", "epoch", "tokens", "tokens_taken"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return add_columns(
        find_near_duplicates(read_corpus_table(spark, data_dir, "documents")),
        kept="doc_id = component_id",
    )


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each paragraph when its document is tokenized as a whole."""
    return count_section_tokens(
        read_corpus_table(spark, data_dir, "documents"), get_tokenizer_path()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being spam (bad quality in the labels), and then of being toxic."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents,
        add_columns(read_training_labels(spark, data_dir), spam="1 - quality"),
        ["spam", "toxic"],
    )
    return project(
        score_toxicity(documents, model),
        "doc_id",
        "toxic_score",
        toxic=f"toxic_score > {TOXICITY_THRESHOLD}D",
        spam_score="spam_score",
        held_out=HELD_OUT,
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return project(
        groups,
        "doc_id",
        "keep_id",
        "group_size",
        kept="doc_id = keep_id",
        text_sha256="lower(hex(digest))",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 2,048-token sequences as the search can find."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))
