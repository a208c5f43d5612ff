"""Tests for byte-pair encoding and chunked tokenization, using the tokenizers library as the reference."""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lacuna.llm import bpe, tokenizing
from lacuna.llm.batches import lists
from lacuna.llm.bpe import BytePairCodec, merge_symbols
from lacuna.llm.jobs import byte_pair_round_trip
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    documents,
    library_ids,
    library_tokenizer,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

TEXT_FRAGMENTS = [
    *"ab1 \n\t'.,<|>éà×ж水🦦\xa0\x85\x1c\u0301\x00\ua7ce",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
    "q" * 23,
]
TEXT_STRATEGY = st.lists(
    st.one_of(st.sampled_from(TEXT_FRAGMENTS), st.text(max_size=3)), max_size=25
).map("".join)


@pytest.fixture(
    scope="module", params=[bpe._build_encoder, tokenizing._build_library_encoder]
)
def encoder(request):
    return request.param(tokenizing.read_tokenizer())


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_chunking_and_caching_preserve_token_ids(encoder, texts):
    assert lists(*encoder(pa.array(texts, pa.string()))).to_pylist() == list(
        map(library_ids, texts)
    )


def test_cache_overflow_and_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 3)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 900)
    encoder = bpe._build_encoder(tokenizing.read_tokenizer())
    for seed in range(30):
        text = generate_text(seed % 7, 10 * seed)
        assert encoder(pa.array([text]))[0].tolist() == library_ids(text)


@given(st.lists(st.integers(0, 1), max_size=30), st.permutations(range(7)))
def test_priority_queue_merge_matches_naive_rescan(symbols, ranks):
    pairs = [(0, 0), (0, 1), (1, 0), (2, 2), (2, 1), (3, 4), (1, 1)]
    merges = {
        pair: (rank, merged_id)
        for merged_id, (pair, rank) in enumerate(zip(pairs, ranks), start=2)
    }
    expected = list(symbols)
    while candidates := [
        (merges[pair], index)
        for index, pair in enumerate(pairwise(expected))
        if pair in merges
    ]:
        (_, merged_id), index = min(candidates)
        expected[index : index + 2] = [merged_id]
    assert merge_symbols(symbols, merges) == expected


def test_edge_case_rows_match_library_ids_and_round_trip(spark):
    codec = BytePairCodec(spark)
    two_step_df = documents(spark, make_edge_case_rows()).select(
        "doc_id", codec.encode("text"), codec.decode(codec.encode("text"))
    )
    assert_rows_equal(
        two_step_df,
        [
            (doc_id, library_ids(text), text or "")
            for doc_id, text in make_edge_case_rows()
        ],
    )
    round_trip_df = documents(spark, make_edge_case_rows()).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    assert_rows_equal(round_trip_df.select("doc_id", "coded.*"), two_step_df)
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


def test_decoding_truncated_utf8_and_unknown_ids_matches_library(spark):
    truncated_ids = library_ids("a🦦")[:-1]
    unknown_ids = [64, 999_999, 50256, 65]
    df = spark.createDataFrame(
        [(truncated_ids,), (unknown_ids,), ([64, None, -1],), (None,), ([],)],
        "ids array<int>",
    )
    expected = [
        library_tokenizer().decode(ids, skip_special_tokens=False)
        for ids in (truncated_ids, unknown_ids)
    ]
    assert [
        text for (text,) in df.select(BytePairCodec(spark).decode("ids")).collect()
    ] == [*expected, "a", "", ""]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_hashes_every_sample_document_without_shuffle(spark, sample_dir):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := library_ids(text)),
            hash_text(",".join(map(str, ids))),
            hash_text(text),
        )
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    result_df = byte_pair_round_trip(spark, sample_dir)
    assert_rows_equal(result_df, expected)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("over_slices") == 1
    )
