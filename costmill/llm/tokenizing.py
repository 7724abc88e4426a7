"""Encode whole texts using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from costmill.llm.arrays import sizes_to_offsets, from_binary, run_start_mask, to_binary
from costmill.llm.tasks import map_text_column
from costmill.llm.words import hash_strings

ID_TYPE = np.dtype("<u4")

# Per-worker memory budget for caching the token ids of words, and the size of the cache's hash table.
_MEMORY_BYTES = 24 * 2**20
_SLOTS = 2**22
# Input bytes per tokenizer call. The tokenizer holds a few hundred bytes of state per token.
_CALL_BYTES = 2**12
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE, _LINE_FEED, _COMMA, _FULL_STOP = b" \n,."

_encoder_cache: WeakKeyDictionary[Broadcast, Encoder] = WeakKeyDictionary()


class Encoder:
    """Generic tokenizer wrapper that encodes without truncating, padding or adding special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text's tokens."""
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in self._encodings(texts)]
        return np.concatenate(ids), sizes_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and end character position in its text, and the offsets delimiting each text's tokens."""
        spans = [
            np.array(encoding.offsets, np.int64).reshape(-1, 2)
            for encoding in self._encodings(texts)
        ]
        return *np.concatenate(spans).T, sizes_to_offsets(
            np.array([len(text_spans) for text_spans in spans])
        )

    def _encodings(self, texts: pa.Array):
        return (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )


class ByteLevelEncoder(Encoder):
    """Caching encoder for byte-level BPE that matches the output of ``Encoder`` and is several times faster.

    The pre-tokenizer regex always splits at a space or line feed that precedes a visible character,
    after such a line feed, and between a letter and punctuation. A text's token ids are therefore the
    concatenated ids of the words split at those points, and each distinct word is encoded only once.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        # Disable tokenizer parallelism by default, since each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        added_tokens = {
            token_id: token.content
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(content.encode()[0] for content in added_tokens.values()),
            ]
        ] = False
        self._known_words = self._known_ids = pa.array([b""])
        self._slots = np.zeros(_SLOTS, np.int32)

        # The vocabulary represents bytes as characters; these map to the UTF-8 continuation bytes 0x80 to 0xBF.
        continuation_chars = set(
            map(chr, [*range(0x122, 0x144), *range(0xA1, 0xAD), *range(0xAE, 0xC0)])
        )
        vocabulary = self.tokenizer.get_vocab()
        self._bytes, self._characters_begun, self._begins_midway = np.zeros(
            (3, max(vocabulary.values()) + 1), np.int32
        )
        for token, token_id in vocabulary.items():
            is_continuation = [
                token_id not in added_tokens and char in continuation_chars
                for char in token
            ]
            self._bytes[token_id] = len(
                token.encode() if token_id in added_tokens else token
            )
            self._characters_begun[token_id], self._begins_midway[token_id] = (
                is_continuation.count(False),
                is_continuation[0],
            )

    @staticmethod
    def suits(config: dict) -> bool:
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        return (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex"),
                pre_tokenizer.get("add_prefix_space"),
            )
            == ("ByteLevel", True, False)
            and model.get("type") == "BPE"
            and model["vocab"].keys() >= set(ByteLevel.alphabet())
            and not any(
                model.get(key)
                for key in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and not (config["normalizer"] or config["post_processor"])
            and not any(
                set(" \n,.") & set(token["content"])
                or token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                for token in config["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts)
        boundaries = self._cuts(data, text_offsets)
        words = to_binary(data, boundaries).dictionary_encode()
        ids, word_offsets = from_binary(
            self._ids_of(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, offsets = self.encode(texts)
        char_offsets = sizes_to_offsets(self._characters_begun[ids])
        text_starts = np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
        return (
            char_offsets[:-1] - self._begins_midway[ids] - text_starts,
            char_offsets[1:] - text_starts,
            offsets,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        candidate_idx = np.flatnonzero(data[:-1] <= _FULL_STOP)
        current_bytes = data[candidate_idx]
        previous_bytes = data[candidate_idx - 1]
        precedes_word = (
            self._starts_word[data[candidate_idx + 1]] & ~is_boundary[candidate_idx + 1]
        )
        follows_letter = (previous_bytes >= ord("a")) & (previous_bytes <= ord("z"))
        line_feed_idx = candidate_idx[precedes_word & (current_bytes == _LINE_FEED)]
        is_boundary[
            candidate_idx[
                precedes_word & (current_bytes == _SPACE)
                | follows_letter
                & ((current_bytes == _COMMA) | (current_bytes == _FULL_STOP))
            ]
        ] = True
        is_boundary[line_feed_idx] = is_boundary[line_feed_idx + 1] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words. The oldest cache entries are likely the most frequent, so are evicted last."""
        if self._known_words.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            num_retained = (len(self._known_words) + 1) // 2
            self._known_words, self._known_ids = (
                self._known_words[:num_retained],
                self._known_ids[:num_retained],
            )
            self._slots[self._slots >= num_retained] = 0
        slots = hash_strings(words) % np.uint64(_SLOTS)
        cache_idx = self._slots[slots]
        is_cache_miss = pc.not_equal(self._known_words.take(cache_idx), words).to_numpy(
            zero_copy_only=False
        )
        uncached_words = words.filter(is_cache_miss)
        is_empty_slot = cache_idx == 0
        cache_idx[is_cache_miss] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(*from_binary(uncached_words))]
        )
        self._known_words = pa.concat_arrays([self._known_words, uncached_words])
        self._slots[slots[is_empty_slot]] = cache_idx[is_empty_slot]
        return self._known_ids.take(cache_idx)

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode multiple words per tokenizer call, then map the tokens back to words by byte offset.

        A line feed is inserted as a separator before each word that starts with a visible character. A word that
        starts with neither a visible character nor a space followed by one begins a new call.
        """
        starts = offsets[:-1]
        needs_separator = self._starts_word[data[starts]]
        has_space_prefix = (data[starts] == _SPACE) & self._starts_word[
            data[np.minimum(starts + 1, offsets[1:] - 1)]
        ]
        delimited = np.insert(data, starts[needs_separator], _LINE_FEED)
        starts = starts + sizes_to_offsets(needs_separator)[:-1]
        is_chunk_start = ~(needs_separator | has_space_prefix) | run_start_mask(
            starts // _CALL_BYTES
        )
        chunks = (
            to_binary(delimited, np.append(starts[is_chunk_start], len(delimited)))
            .cast(pa.string())
            .to_pylist()
        )
        encodings = (
            self.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        ids = np.delete(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._bytes[ids]), starts[needs_separator]
            ),
        )
        return to_binary(
            ids, np.searchsorted(sizes_to_offsets(self._bytes[ids]), offsets)
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer definition and return a function that tasks call to get the encoder.

    The file only needs to exist on the driver. A worker caches the encoder for as long as it holds
    the broadcast variable, which is until it runs a task that does not use it.
    """
    return partial(
        _get_cached_encoder,
        spark.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8")),
    )


def _get_cached_encoder(definition: Broadcast) -> Encoder:
    if definition not in _encoder_cache:
        _encoder_cache[definition] = create_encoder(definition.value)
    return _encoder_cache[definition]


def create_encoder(definition: str) -> Encoder:
    return (
        ByteLevelEncoder if ByteLevelEncoder.suits(json.loads(definition)) else Encoder
    )(definition)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Return the number of tokens in each text, or 0 for null."""
    get_encoder = broadcast_encoder(SparkSession.active(), tokenizer_path)
    return map_text_column(
        text, lambda texts: pa.array(np.diff(get_encoder().encode(texts)[1])), "bigint"
    )
