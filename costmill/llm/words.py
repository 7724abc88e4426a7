"""Word tokenization and span fingerprinting for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from costmill.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)

# An odd multiplier for polynomial hashes modulo 2**64, and its modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. The words of text ``i`` are ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace: space and the control characters from tab to carriage return."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        if not is_nonempty.all():
            words = words.filter(is_nonempty)
            offsets = sizes_to_offsets(is_nonempty)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return hash_strings(self.vocabulary)[self.ids]


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def fingerprint_spans(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit fingerprint of each span ``hashes[start:end]``, in constant time per span."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * _powers(_HASH_BASE_INVERSE, len(hashes))[starts]
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle fingerprints as a flat array with offsets.

    ASCII case is ignored. A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    sizes = np.minimum(words.counts, shingle_size)
    counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    offsets = sizes_to_offsets(counts)
    shingles = fingerprint_spans(
        words.hashes(), starts, starts + np.repeat(sizes, counts)
    )
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
