"""Toxicity scoring with a classifier chain over document-level word, stem and word-shape features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costmill.frames import add_columns, project, aggregate_by
from costmill.llm.arrays import (
    from_binary,
    parent_indices,
    run_start_mask,
    splitmix64,
    to_binary,
)
from costmill.llm.classifier_chain import (
    TERM_SPACE,
    BinaryClassifier,
    TermSets,
    fit_chain,
    predict_chain,
)
from costmill.llm.corpus import identified_texts, store
from costmill.llm.near_duplicates import find_near_duplicates
from costmill.llm.tasks import Columns, map_texts, sanitize_text
from costmill.llm.words import TokenizedTexts, fingerprint_spans

# Byte lengths of the prefixes used as stems, so that inflections of a word share a feature.
STEM_LENGTHS = (4, 5)
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@dataclass(frozen=True)
class ToxicityModel:
    categories: Sequence[str]
    links: Sequence[BinaryClassifier]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 3,
    max_examples: int = 30_000,
    max_sample_bytes: int = 64 * 2**20,
) -> ToxicityModel:
    """Fit a classifier chain on ``categories``, which are 0/1 columns of ``labels``, in the given order.

    Training uses a deterministic random sample of the distinct labelled texts, capped at ``max_examples``
    rows and ``max_sample_bytes`` of terms. Duplicates add no information, so near-duplicates with the same
    label share the weight of one example. Near-duplicates are always assigned to the same fold.

    Values other than 0 and 1 are treated as missing, conflicting labels for a text resolve to the maximum,
    and labels without a matching document are ignored. A category with only one class gets a constant low
    or high score, and a category without labels gets 0.5.
    """
    sampled_texts = _sample_labelled_texts(
        identified_texts(documents), labels, categories, max_examples
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        term_sets = extract_term_sets(batch["text"])
        passthrough = {
            name: batch[name] for name in ("doc_id", "draw", "fold", "marks")
        }
        return {"terms": to_binary(term_sets.terms, term_sets.bounds), **passthrough}

    schema = "doc_id bigint, draw bigint, fold int, marks array<int>, terms binary"
    examples = store(
        map_texts(
            add_columns(sampled_texts, fold=f"pmod(hash(text), {num_folds:d})"),
            extract_features,
            schema,
        )
    )
    sizes = (
        examples.selectExpr("draw", "length(terms) AS size").toArrow().sort_by("draw")
    )
    keys_over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_sample_bytes
    ]
    if len(keys_over_limit):
        examples = examples.filter(F.col("draw") < int(keys_over_limit[0]))
    sample = (
        examples.join(find_near_duplicates(sampled_texts), "doc_id")
        .orderBy("draw")
        .toArrow()
    )

    label_matrix = (
        pc.list_flatten(sample["marks"]).to_numpy().reshape(-1, len(categories))
    )
    _, first_indices, cluster_ids = np.unique(
        sample["component_id"].to_numpy(), return_index=True, return_inverse=True
    )
    cluster_folds = sample["fold"].to_numpy()[first_indices]
    classifiers = fit_chain(
        TermSets(*from_binary(sample["terms"], np.int32)),
        label_matrix,
        cluster_folds[cluster_ids],
        cluster_ids,
    )
    return ToxicityModel(tuple(categories), tuple(classifiers))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``<category>_score`` probability per category, without a shuffle.

    Null text is treated as empty. Duplicate rows and rows with a null ID are scored like any other.
    """
    score_columns = [f"{category}_score" for category in model.categories]
    model_terms = np.concatenate([classifier.terms for classifier in model.links])

    def score_batch(batch: pa.RecordBatch) -> Columns:
        probabilities = predict_chain(
            model.links, extract_term_sets(batch["text"], model_terms)
        )
        return {
            "doc_id": batch["doc_id"],
            **dict(zip(score_columns, probabilities.T.copy())),
        }

    schema = ", ".join(
        ["doc_id bigint", *(f"`{name}` double" for name in score_columns)]
    )
    return map_texts(
        documents.select(F.col("doc_id").cast("bigint"), "text"), score_batch, schema
    )


def extract_term_sets(
    texts: pa.Array, allowed_terms: np.ndarray | None = None
) -> TermSets:
    """Return each text's hashed terms, limited to ``allowed_terms`` if given. Term 0 flags a word used 3 times in a row."""
    words = TokenizedTexts.of(texts)
    text_indices = parent_indices(words.counts)
    is_repeat = ~run_start_mask(words.ids, text_indices)
    packed_keys = [text_indices[1:][is_repeat[1:] & is_repeat[:-1]] * TERM_SPACE]
    for terms in _extract_word_terms(words.vocabulary):
        selected = (
            slice(None)
            if allowed_terms is None
            else np.flatnonzero(np.isin(terms, allowed_terms, kind="table")[words.ids])
        )
        packed_keys.append(
            text_indices[selected] * TERM_SPACE + terms[words.ids[selected]]
        )
    packed_keys = np.sort(np.concatenate(packed_keys))
    term_text_indices, terms = np.divmod(
        packed_keys[run_start_mask(packed_keys)], TERM_SPACE
    )
    return TermSets(
        terms.astype(np.int32),
        np.searchsorted(term_text_indices, np.arange(len(texts) + 1)),
    )


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, categories: Sequence[str], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct labelled texts, each with one ID, labels (``marks``) and a sampling key (``draw``)."""
    digests = texts.select(
        "doc_id", F.unhex(F.sha2(sanitize_text(F.col("text")), 256)).alias("digest")
    )
    label_array = F.array(
        *(
            F.when(labels[name].isin(0, 1), labels[name]).otherwise(-1)
            for name in categories
        )
    )
    labelled = labels.select(
        "doc_id", label_array.cast("array<int>").alias("marks")
    ).filter("array_max(marks) >= 0")
    max_labels_expr = f"array({', '.join(f'max(marks[{index}])' for index in range(len(categories)))})"
    deduplicated = aggregate_by(
        digests.join(labelled, "doc_id"),
        ["digest"],
        doc_id="min(doc_id)",
        marks=max_labels_expr,
    )
    sample = (
        project(deduplicated, "doc_id", "marks", draw="xxhash64(digest)")
        .orderBy("draw")
        .limit(sample_size)
    )
    # Materialize the sample first, since a full scan of the texts can exceed Spark's broadcast timeout.
    return store(texts.join(F.broadcast(store(sample)), "doc_id"))


def _extract_word_terms(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of hashed terms per feature type: normalized word, stems and shape (case, trailing punctuation)."""
    normalized_bytes, offsets = from_binary(
        pc.utf8_lower(pc.ascii_trim(vocabulary, _PUNCTUATION))
    )
    ends = np.stack(
        [
            offsets[1:],
            *(
                np.minimum(offsets[:-1] + length, offsets[1:])
                for length in STEM_LENGTHS
            ),
        ]
    )
    fingerprints = fingerprint_spans(
        splitmix64(np.arange(1, 257))[np.append(normalized_bytes, 0)],
        offsets[:-1],
        ends,
    )

    raw_bytes, offsets = from_binary(vocabulary)
    trailing_punct = (
        np.diff(offsets)
        - pc.binary_length(pc.ascii_rtrim(vocabulary, _PUNCTUATION)).to_numpy()
    )
    is_all_caps = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False) & (
        np.diff(offsets) - trailing_punct > 2
    )
    shape = (
        1
        + is_all_caps
        + 2 * np.minimum(trailing_punct, 3)
        + 8 * (trailing_punct > 0) * raw_bytes[offsets[1:] - 1]
    )
    return (
        np.vstack([fingerprints, splitmix64(shape)]) % np.uint64(TERM_SPACE - 1)
    ).astype(np.int64) + 1
