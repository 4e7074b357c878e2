"""Encode text with a ``tokenizers`` vocabulary, caching the token ids of common words."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hushroute.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    as_ragged_bytes,
    lengths_to_offsets,
)
from hushroute.llm.corpus import limit_arrow_batch_bytes, broadcast_by_value
from hushroute.llm.texts import (
    iter_block_slices,
    is_between,
    keep_low_bytes,
    sliding_uint64_view,
)

TOKEN_DTYPE = np.dtype("<i4")

# With 16-bit ids, each entry takes 32 bytes and the cache takes 64 MB per Python worker.
_CACHE_BITS = 21
_CACHED_BYTES = 16
_CACHED_IDS = 7
_BLOCK_BYTES = 1 << 21
_CHUNKS_PER_TEXT = 128

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"

# Matches a space or newline followed by Latin, Greek or Cyrillic letters.
_PLAIN_WORD_PATTERN = "^[ \n][A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-џ]+$"

# Matches tokens that could span a plain word's boundary. In a byte-level vocabulary, Ġ encodes
# a space, Ċ a newline and Âł a no-break space.
_CROSS_BOUNDARY_TOKEN_PATTERN = re.compile("[^ĠĊ](?<!Âł)[ĠĊ]|Ċ[^ĠĊÂ]")

# BPE options that make merges non-deterministic or dependent on word boundaries.
_CHUNKING_UNSAFE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of vocabulary files, or set TOKENIZER_DIR")
    return Path(directory, name)


def broadcast_encoder(
    spark: SparkSession, vocabulary: str | Path, end_id: int
) -> Broadcast[Encoder]:
    """Build an encoder on the driver and broadcast it, so executors need no vocabulary file.

    Python workers reuse broadcast values across tasks, which also keeps the encoder's cache warm.
    """
    limit_arrow_batch_bytes(spark)
    return broadcast_by_value(
        spark, Encoder(Path(vocabulary).read_text("utf-8"), end_id)
    )


def encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast[Encoder]
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield a partition's rows in blocks, each with the token ids of its ``text`` column."""
    for batch in batches:
        for row_slice in iter_block_slices(batch["text"], _BLOCK_BYTES):
            yield batch[row_slice], encoder.value.encode(batch["text"][row_slice])


class Encoder:
    """A much faster way to get the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the start of a whitespace run, or between a letter
    and most punctuation, so texts are split into chunks at those boundaries. A fixed-size cache
    maps recent short chunks to their token ids, and only cache misses go to the tokenizer. Other
    tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        self._is_chunkable = _is_chunkable(json.loads(definition))
        self._tokenizer: Tokenizer | None = None
        self._unsplit: Tokenizer | None = None
        self._token_sizes = np.empty(0, np.int64)
        self._cache = np.empty(0)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids with the end id appended. Nulls are treated as empty."""
        if self._tokenizer is None:
            self._load()
        content = as_ragged_bytes(_to_valid_utf8(texts))
        if self._is_chunkable:
            ids = self._by_chunks(content)
        else:
            ids = _tokenise(self._tokenizer, content)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self._end_id)
        return RaggedArray(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))

    def _load(self) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = self._tokenizer.get_vocab()
        self._token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_sizes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        entry_dtype = [
            ("key", np.uint64, _CACHED_BYTES // 8),
            ("size", np.uint8),
            ("count", np.uint8),
            ("ids", np.min_scalar_type(len(self._token_sizes) - 1), _CACHED_IDS),
        ]
        self._cache = np.zeros(1 << _CACHE_BITS, entry_dtype)

    def _by_chunks(self, content: RaggedArray) -> RaggedArray:
        boundaries = _find_chunk_boundaries(content)
        chunks = RaggedArray(content.values, boundaries).to_binary().dictionary_encode()
        encoded_dictionary = self._look_up(
            as_ragged_bytes(chunks.dictionary)
        ).to_binary()
        ids, offsets = as_ragged_bytes(encoded_dictionary.take(chunks.indices))
        return RaggedArray(
            ids.view(TOKEN_DTYPE),
            offsets[np.searchsorted(boundaries, content.offsets)]
            // TOKEN_DTYPE.itemsize,
        )

    def _look_up(self, chunks: RaggedArray) -> RaggedArray:
        keys = _chunk_prefix_keys(chunks)
        hashes = reduce(
            lambda acc, key: (acc + key) * GOLDEN_RATIO_64, keys, np.uint64(0)
        )
        slots = (hashes >> np.uint64(64 - _CACHE_BITS)).view(np.int64)
        entries = self._cache.take(slots)
        is_hit = entries["size"] == chunks.lengths
        for cached_key, key in zip(entries["key"].T, keys):
            is_hit &= cached_key == key

        miss_idx = np.flatnonzero(~is_hit)
        new_ids = self._tokenise_chunks(chunks.take(miss_idx))
        counts = (entries["count"] * is_hit).astype(np.int64)
        cached_ids = entries["ids"][np.arange(_CACHED_IDS) < counts[:, None]].astype(
            TOKEN_DTYPE
        )
        ids = np.insert(
            cached_ids,
            np.repeat(lengths_to_offsets(counts)[miss_idx], new_ids.lengths),
            new_ids.values,
        )
        counts[miss_idx] = new_ids.lengths

        self._remember(
            slots[miss_idx], keys[:, miss_idx], chunks.lengths[miss_idx], new_ids
        )
        return RaggedArray(ids, lengths_to_offsets(counts))

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, sizes: np.ndarray, ids: RaggedArray
    ) -> None:
        is_cacheable = (sizes <= _CACHED_BYTES) & (ids.lengths <= _CACHED_IDS)
        entries = np.zeros(is_cacheable.sum(), self._cache.dtype)
        entries["key"], entries["size"] = keys.T[is_cacheable], sizes[is_cacheable]
        token_idx = ids.offsets[:-1][is_cacheable, None] + np.arange(_CACHED_IDS)
        entries["ids"], entries["count"] = (
            ids.values.take(token_idx, mode="clip"),
            ids.lengths[is_cacheable],
        )
        self._cache[slots[is_cacheable]] = entries

    def _tokenise_chunks(self, chunks: RaggedArray) -> RaggedArray:
        """Tokenise chunks, skipping regex pre-tokenisation for plain words, where it is a no-op."""
        matches = pc.match_substring_regex(
            chunks.to_binary().view(pa.string()), _PLAIN_WORD_PATTERN
        )
        is_plain = matches.to_numpy(zero_copy_only=False)
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        ids = np.append(
            _tokenise(self._unsplit, _coalesce_chunks(chunks.take(plain_idx))).values,
            _tokenise(self._tokenizer, _coalesce_chunks(chunks.take(other_idx))).values,
        )
        # Split the ids back into chunks using each token's byte length.
        order = np.append(plain_idx, other_idx)
        token_byte_offsets = lengths_to_offsets(self._token_sizes[ids])
        offsets = np.searchsorted(
            token_byte_offsets, lengths_to_offsets(chunks.lengths[order])
        )
        return RaggedArray(ids, offsets).take(np.argsort(order, kind="stable"))


def _coalesce_chunks(chunks: RaggedArray) -> RaggedArray:
    """Concatenate chunks where no token can span the boundary, avoiding most tokenizer calls."""
    data, offsets = chunks
    boundaries = offsets[1:-1]
    keep_boundary = ~(
        _can_end_word(data)[boundaries - 1] & _is_separator(data[boundaries])
    )
    keep_boundary[::_CHUNKS_PER_TEXT] = True
    return RaggedArray(
        data, np.concatenate([[0], boundaries[keep_boundary], [len(data)]])
    )


def _tokenise(tokenizer: Tokenizer, content: RaggedArray) -> RaggedArray:
    texts = content.to_binary().view(pa.string()).to_pylist()
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return RaggedArray(
        np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE),
        lengths_to_offsets(list(map(len, ids))),
    )


def _to_valid_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [(text or b"").decode(errors="replace") for text in texts.to_pylist()]
        )


def _find_chunk_boundaries(content: RaggedArray) -> np.ndarray:
    data = content.values
    is_letter = is_between(data[:-1] | np.uint8(32), "a", "z")
    is_punctuation = is_between(data[1:], "!", "/") & (data[1:] != ord("'"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _can_end_word(data)[:-1] & _is_separator(data[1:])
    is_boundary[1:-1] |= is_letter & is_punctuation
    is_boundary[content.offsets] = True
    return np.flatnonzero(is_boundary)


def _chunk_prefix_keys(chunks: RaggedArray) -> np.ndarray:
    """Build cache keys from each chunk's prefix, with one uint64 row per eight bytes."""
    uint64_view = sliding_uint64_view(
        np.append(chunks.values, np.zeros(_CACHED_BYTES, np.uint8))
    )
    starts = chunks.offsets[:-1]
    sizes = chunks.lengths
    keys = np.zeros((_CACHED_BYTES // 8, len(sizes)), np.uint64)
    for key, byte_offset in zip(keys, range(0, _CACHED_BYTES, 8)):
        chunk_idx = np.flatnonzero(sizes > byte_offset) if byte_offset else slice(None)
        key[chunk_idx] = keep_low_bytes(
            uint64_view[starts[chunk_idx] + byte_offset], sizes[chunk_idx] - byte_offset
        )
    return keys


def _is_separator(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _can_end_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that cannot be the final byte of a whitespace character."""
    is_multibyte_non_space = data >= 0x80
    for space_byte in _MULTIBYTE_SPACE_BYTES:
        is_multibyte_non_space[1:] &= data[:-1] != space_byte
    return is_between(data, "!", "~") | is_multibyte_non_space


def _is_chunkable(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and model.get("type") == "BPE"
        and not any(map(model.get, _CHUNKING_UNSAFE_OPTIONS))
        and not any(map(_CROSS_BOUNDARY_TOKEN_PATTERN.search, model["vocab"]))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search("[^0-~]", token["content"])
            for token in definition["added_tokens"]
        )
    )
