"""Tests for token files: binary block layout and lossless round trips."""

import os
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from lacuna.llm.frame_of_reference import decode_range, encode_blocks
from lacuna.llm.jobs import token_file_export
from lacuna.llm.token_files import read_token_files, write_token_files
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    documents,
    library_ids,
    make_edge_case_rows,
    read_stored_rows,
)


def as_binary(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_stream(rows, tokenizer_path=None) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )
    ids_per_doc = [[*library_ids(text, tokenizer_path), 2] for _, text in sorted_rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, offset, len(ids), as_binary(ids))
        for (doc_id, _), offset, ids in zip(sorted_rows, offsets, ids_per_doc)
    ]


def test_block_bit_packs_values_and_stores_outlier_as_exception():
    values = np.array([1000, 1001] * 64)
    values[5] = 1000 + (300 << 1) + 1
    encoded, block_offsets = encode_blocks(values)
    header = struct.pack("<IBBB", 1000, 1, 1, 2)
    low_bits = bytes([0b10101010] * 16)
    assert encoded == header + low_bits + struct.pack("<BH", 5, 300)
    assert block_offsets.tolist() == [0]


def test_constant_values_encode_to_headers_only():
    encoded, block_offsets = encode_blocks(np.full(300, 2**32 - 1))
    assert len(encoded) == 21 and block_offsets.tolist() == [0, 7, 14]


@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.floats(0, 0.5),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0),
)
def test_arbitrary_ranges_round_trip(size, bit_width, outlier_rate, percentile, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(
        np.where(rng.random(size) < outlier_rate, 2**32, 2**bit_width)
    )
    encoded = encode_blocks(values, percentile)
    start, stop = sorted(rng.integers(size + 1, size=2).tolist())
    assert decode_range(*encoded, 0, size).tolist() == values.tolist()
    assert decode_range(*encoded, start, stop).tolist() == values[start:stop].tolist()


def test_full_and_range_reads_return_edge_case_rows_in_order_across_shards(
    spark, tmp_path, as_if_large
):
    write_token_files(documents(spark, make_edge_case_rows()), str(tmp_path), end_id=2)
    expected = expected_stream(make_edge_case_rows())
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)
    assert len(list((tmp_path / "segments").glob("part-*"))) > 3

    stream = b"".join(ids for *_, ids in expected)
    for start, stop in [
        (3, 4),
        (10, 20_000),
        (len(stream) // 4 - 5, 10**9),
        (10**8, 10**9),
    ]:
        chunks = (
            read_token_files(spark, str(tmp_path), start=start, stop=stop)
            .select("start", "ids")
            .collect()
        )
        assert (
            b"".join(ids for _, ids in sorted(chunks)) == stream[4 * start : 4 * stop]
        )


def test_alternate_tokenizer_encodes_unsplit_texts(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = make_edge_case_rows()[:12]
    write_token_files(
        documents(spark, rows), str(tmp_path), end_id=2, tokenizer_path=path
    )
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), expected_stream(rows, path)
    )


def test_empty_input_writes_empty_stream_and_overwrite_raises(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), str(tmp_path), end_id=2)


def test_token_file_export_stores_sample_in_about_two_bytes_per_token(
    spark, sample_dir, tmp_path
):
    expected = expected_stream(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    exported_df = token_file_export(spark, sample_dir, output_dir=str(tmp_path))
    assert_rows_equal(
        exported_df, [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]
    )
    stored_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("tokens/segments/part-*")
    )
    assert stored_bytes < 2.05 * sum(n_tokens for _, _, n_tokens, _ in expected)
