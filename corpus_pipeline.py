"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the output of the previous one. Its result is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so an executor failure recomputes at most the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costmill.llm.corpus import read_corpus_table, store
from costmill.llm.exact_duplicates import drop_exact_duplicates
from costmill.llm.mixing import MixConfig, get_mixed_documents
from costmill.llm.near_duplicates import drop_near_duplicates
from costmill.llm.quality import fit_quality, filter_by_quality
from costmill.llm.queries import (
    MIX,
    QUALITY_THRESHOLD,
    build_packing_manifest,
    get_tokenizer_path,
    read_training_labels,
)
from costmill.llm.tokenizing import token_count
from costmill.session import build_session

# Limit to one epoch so that mixing does not reintroduce duplicates after deduplication.
RECIPE = MixConfig(MIX, fraction=0.8, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Null text is scored as empty; without labels, all are kept."""
    return filter_by_quality(
        docs, fit_quality(docs, read_training_labels(spark, sf_dir)), QUALITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the last row and treating null as empty. Also drop null and duplicate ids."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Texts without words are unclustered and kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to a budget of 80% of the tokens. A null language or source forms its own group."""
    return get_mixed_documents(
        docs, RECIPE, token_count(F.col("text"), get_tokenizer_path()) + 1
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text yields only the EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. An empty table gives an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    arguments = argparse.ArgumentParser(description=__doc__)
    arguments.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    arguments.add_argument("out", help="a new folder for the result")
    given = arguments.parse_args()
    run(build_session(), given.data).write.parquet(given.out)
