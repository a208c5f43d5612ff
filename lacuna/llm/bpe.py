"""Column functions for byte-level byte-pair encoding and decoding (Sennrich, Haddow and Birch, 2016).

Each word starts as a doubly linked list of bytes. A priority queue holds the rank of every mergeable
adjacent pair. The queue uses lazy deletion: entries invalidated by a neighbouring merge are skipped
when popped, so a word of n bytes takes O(n log n) steps. No shuffle is required.
"""

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, count, pairwise

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from lacuna.llm.batches import (
    SLICE_BYTES,
    flatten_bytes,
    flatten_numeric_lists,
    lists,
    map_texts,
    cache_per_worker,
    slice_by_size,
)
from lacuna.llm.tokenizing import ChunkedEncoder, is_plain_byte_level, read_tokenizer

# Maps a pair of adjacent token ids to (merge rank, merged token id).
Merges = dict[tuple[int, int], tuple[int, int]]

_NO_SYMBOL = -1


class BytePairCodec:
    """Encoder and decoder that broadcasts the vocabulary and merges of a byte-level BPE tokenizer file.

    Each row is processed independently, regardless of other columns or duplicate rows.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        tokenizer_json = read_tokenizer(tokenizer_path)
        if not is_plain_byte_level(json.loads(tokenizer_json)):
            raise ValueError(
                "The tokenizer must be a plain byte-level BPE without a normalizer"
            )
        self._encoder = cache_per_worker(spark, _build_encoder, tokenizer_json)
        self._spellings = cache_per_worker(spark, _spellings, tokenizer_json)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without truncation. Null or empty text produces an empty array.

        Special tokens that appear in the text map to their own ids. None are added automatically.
        """
        get_encoder = self._encoder
        return map_texts(text, lambda texts: lists(*get_encoder()(texts)), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        get_token_bytes = self._spellings

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in slice_by_size(
                    batch.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
                ):
                    yield _decode_token_ids(batch[row_slice], get_token_bytes())

        return F.arrow_udf(decode_ids, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
        get_encoder = self._encoder
        get_token_bytes = self._spellings

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = lists(*get_encoder()(texts))
            return pa.StructArray.from_arrays(
                [ids, _decode_token_ids(ids, get_token_bytes())], ["ids", "decoded"]
            )

        return map_texts(
            text, encode_and_decode, "struct<ids:array<int>,decoded:string>"
        )


def merge_symbols(word: list[int], merges: Merges) -> list[int]:
    """Apply all possible BPE merges to a word's token ids, lowest rank first, breaking ties from the left."""
    # A sentinel terminates the list. At index -1, it also serves as the first symbol's predecessor.
    symbols = [*word, _NO_SYMBOL]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(word)))
    queue = [
        (merge, left)
        for left, merge in enumerate(map(merges.get, pairwise(word)))
        if merge
    ]
    heapify(queue)
    while queue:
        merge, left = heappop(queue)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) is not merge:
            continue
        merged = symbols[left] = merge[1]
        symbols[right] = _NO_SYMBOL
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        if merge := merges.get((symbols[prev_index[left]], merged)):
            heappush(queue, (merge, prev_index[left]))
        if merge := merges.get((merged, symbols[successor])):
            heappush(queue, (merge, left))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-character table. Visible bytes map to themselves, the rest to code points from U+0100."""
    fallback_codes = count(0x100)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_codes)
        )
        for byte in range(256)
    ]


def _build_encoder(text: str) -> ChunkedEncoder:
    config = json.loads(text)
    vocabulary = config["model"]["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = {
        (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
        for rank, (a, b) in enumerate(pairs)
    }
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_pattern = "|".join(
        map(re.escape, sorted(special_ids, key=len, reverse=True))
    )
    split_on_special_tokens = re.compile(f"({special_pattern or '(?!)'})").split
    # Use the library's pre-tokenizer to match its word splits, since the set of letters varies by Unicode version.
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def encode_chunks(chunks: list[str]) -> list[int]:
        ids = []
        for part in chain.from_iterable(map(split_on_special_tokens, chunks)):
            if part in special_ids:
                ids.append(special_ids[part])
            else:
                for word, _ in pre_tokenize(part):
                    ids += merge_symbols([vocabulary[char] for char in word], merges)
        return ids

    return ChunkedEncoder(config, encode_chunks)


def _spellings(text: str) -> pa.Array:
    """Build the lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    config = json.loads(text)
    to_byte = {ord(char): byte for byte, char in enumerate(_build_byte_alphabet())}
    bytes_by_id = {
        id_: token.translate(to_byte).encode("latin-1")
        for token, id_ in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )


def _decode_token_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids, offsets = flatten_numeric_lists(id_lists)
    ids = ids.copy()
    ids[~((ids >= 0) & (ids < len(token_bytes)))] = len(token_bytes) - 1
    data, token_offsets = flatten_bytes(
        token_bytes.take(ids.astype("int32", copy=False))
    )
    row_offsets = token_offsets[offsets].tolist()
    return pa.array(
        [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(row_offsets)
        ],
        pa.string(),
    )
