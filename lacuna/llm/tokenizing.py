"""Text tokenization with a chunk cache to avoid re-encoding repeated words.

A byte-level BPE token never spans from a visible character into whitespace, or from a letter into
punctuation. Splitting at those boundaries leaves the token ids unchanged, and the resulting chunks
repeat so often that a cache lookup is several times faster than re-encoding them.
"""

import json
import os
import string
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lacuna.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    cache_per_worker,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Takes non-null texts and returns their concatenated token ids and per-text offsets.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Encoder cache limits, about 130 MB when full. Chunks longer than a cache key always miss and are re-encoded.
_SLOT_BITS = 21
_KEY_BYTES = 24
_REMEMBERED_IDS = 1 << 24

# Row n masks all but the first n bytes of a key with 0xFF, which never occurs in UTF-8.
_KEY_PADDING_MASKS = np.triu(
    np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)
).view(np.uint64)
_KEY_MULTIPLIERS = (
    np.random.default_rng(0).integers(
        2**64, size=_KEY_PADDING_MASKS.shape[1], dtype=np.uint64
    )
    | 1
)

# Byte pair kinds: a split point, a two-byte letter, or a split point only if the first byte ends a letter.
_CUT, _LETTER, _CUT_AFTER_LETTER = 1, 2, 3

_CHUNKS_PER_CALL = 200


def read_tokenizer(path: str | None = None) -> str:
    """Read the JSON of a local tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def is_plain_byte_level(config: dict) -> bool:
    """Check whether a tokenizer is a deterministic BPE that splits unmodified text with the standard byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def broadcast_library_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Callable[[], Encoder]:
    """Return a getter for a per-worker ``tokenizers`` encoder that does not add special tokens, pad or truncate."""
    return cache_per_worker(
        spark, _build_library_encoder, read_tokenizer(tokenizer_path)
    )


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each encoded text, returning little-endian uint32 ids and the updated offsets."""
    return np.insert(ids.astype("<u4"), offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )


class ChunkedEncoder:
    """A caching encoder for plain byte-level tokenizers that passes only cache misses to ``encode_chunks``.

    ``encode_chunks`` returns the concatenated token ids of its chunks. The cache is direct-mapped: a chunk
    stays in the slot it hashes to until a colliding chunk evicts it.
    """

    def __init__(
        self, config: dict, encode_chunks: Callable[[list[str]], Iterable[int]]
    ):
        self._encode_chunks = encode_chunks
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._pair_kinds = _pair_kinds(special_tokens.values())
        token_sizes = {
            id_: len(token) for token, id_ in config["model"]["vocab"].items()
        }
        token_sizes |= {id_: len(content) for id_, content in special_tokens.items()}
        self._token_bytes = np.array(
            [token_sizes.get(id_, 0) for id_ in range(max(token_sizes) + 1)]
        )
        self._forget(room=_REMEMBERED_IDS)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        kinds = self._pair_kinds.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[1:-1] = kinds == _CUT
        is_boundary[2:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _CUT_AFTER_LETTER)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        if self._used + len(data) > len(self._ids):
            self._forget(room=max(_REMEMBERED_IDS, len(data)))
        starts, counts = self._locate(data, chunk_offsets).T
        offsets = sizes_to_offsets(counts)
        ids = self._ids.take(
            np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
        )
        return ids, offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def _forget(self, room: int) -> None:
        self._keys = np.tile(_KEY_PADDING_MASKS[0], (1 << _SLOT_BITS, 1))
        self._runs = np.zeros((1 << _SLOT_BITS, 2), np.int32)
        self._ids, self._used = np.zeros(room, np.int32), 0

    def _locate(self, data: np.ndarray, chunk_offsets: np.ndarray) -> np.ndarray:
        """Return each chunk's ``(start, length)`` span in the cached id buffer, encoding any cache misses."""
        lengths = np.diff(chunk_offsets)
        keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[
            chunk_offsets[:-1]
        ].view(np.uint64)
        keys |= _KEY_PADDING_MASKS.take(lengths, axis=0, mode="clip")
        slots = ((keys ^ keys >> 29) @ _KEY_MULTIPLIERS >> 64 - _SLOT_BITS).astype(
            np.int64
        )
        spans = self._runs.take(slots, axis=0)
        is_miss = lengths > _KEY_BYTES
        for key_mismatch in (self._keys.take(slots, axis=0) != keys).T:
            is_miss |= key_mismatch
        misses = np.flatnonzero(is_miss)
        spans[misses] = self._encode(to_binary_array(data, chunk_offsets).take(misses))
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        unique_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        self._keys[unique_slots], self._runs[unique_slots] = (
            keys[cacheable[first_idx]],
            spans[cacheable[first_idx]],
        )
        return spans

    def _encode(self, chunks: pa.Array) -> np.ndarray:
        dict_array = chunks.dictionary_encode()
        unique_chunks = (
            dict_array.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = np.fromiter(self._encode_chunks(unique_chunks), np.int32)
        bounds = self._used + np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            flatten_bytes(dict_array.dictionary)[1],
        )
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return np.column_stack([bounds[:-1], np.diff(bounds)])[
            dict_array.indices.to_numpy()
        ]


def _pair_kinds(special_tokens: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table that classifies adjacent byte pairs for splitting. Special tokens are never split."""
    spaces = list(b" \n")
    punctuation = list(string.punctuation.encode())
    kinds = np.zeros((256, 256), np.uint8)
    kinds[np.ix_(range(ord("!"), ord("~") + 1), spaces)] = _CUT
    kinds[np.ix_(list(string.ascii_letters.encode()), punctuation)] = _CUT
    kinds[np.ix_(range(0x80, 0xC0), spaces + punctuation)] = _CUT_AFTER_LETTER
    # Accented Latin, Greek and Cyrillic.
    for letter in filter(str.isalpha, map(chr, range(0xC0, 0x530))):
        kinds[tuple(letter.encode())] = _LETTER
    for token_bytes in map(list, special_tokens):
        kinds[token_bytes[:-1], token_bytes[1:]] = 0
    return kinds


def _build_library_encoder(text: str) -> Encoder:
    # Each task has one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_chunks(chunks: list[str]) -> Iterable[int]:
        batches = [
            chunks[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        ]
        encodings = tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        return chain.from_iterable(encoding.ids for encoding in encodings)

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(rows), np.int32), sizes_to_offsets(
            [len(ids) for ids in rows]
        )

    config = json.loads(text)
    return (
        ChunkedEncoder(config, encode_chunks)
        if is_plain_byte_level(config)
        else encode_full_texts
    )
