"""Tests for sequence packing: exactly-once token placement, capacity limits and genetic algorithm improvement."""

import struct
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lacuna.llm.grouping_genetics import Island, bin_count_lower_bound
from lacuna.llm.jobs import packed_documents
from lacuna.llm.packing import (
    EvolutionConfig,
    _run_epoch,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    documents,
    library_ids,
    make_edge_case_rows,
    read_stored_rows,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def expected_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*library_ids(text), 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            tokens = ids[max(end - capacity, 0) : end]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    end - len(tokens),
                    len(tokens),
                    struct.pack(f"<{len(tokens)}I", *tokens),
                )
            )
    return pieces


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(sizes, capacity: int) -> int:
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= size),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - size)
    return len(remaining_capacities)


def test_crossover_injects_full_bin_and_unassigns_items_in_conflicting_bins():
    island = Island(np.array([6, 3, 4, 5, 9]), 10, np.random.default_rng(0))
    child = island.crossover(
        receiver=np.array([0, 0, 1, 1, 2]), donor=np.array([0, 1, 0, 1, 2])
    )
    assert child.tolist() == [3, -1, 3, -1, 2]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60), st.integers(0, 100))
def test_packings_are_valid_and_best_bin_count_is_within_bounds(sizes, seed):
    island = Island(np.array(sizes), 30, np.random.default_rng(seed))
    island.seed(3)
    island.evolve(15, 3)
    for packing in island.packings:
        bin_loads = np.bincount(packing, sizes)
        assert 0 < bin_loads.min() and bin_loads.max() <= 30
    n_bins = island.packings[0].max() + 1
    assert (
        bin_count_lower_bound(np.array(sizes), 30)
        <= n_bins
        <= best_fit_decreasing(sizes, 30)
    )


def test_elite_migrates_to_next_island(spark):
    sizes = [6, 6, 4, 4]
    poor_packing = [0, 1, 2, 3]
    elite_packing = [0, 1, 1, 0]
    rows = [
        (0, 0, sizes, poor_packing),
        (0, 1, sizes, elite_packing),
        (0, 2, sizes, poor_packing),
    ]
    packings_df = spark.createDataFrame(
        rows, "shard long, island int, sizes array<int>, packing array<int>"
    )
    result_rows = _run_epoch(
        packings_df, 10, EvolutionConfig(islands=3, children=0), epoch=1
    ).collect()
    assert {row.island for row in result_rows if row.packing == elite_packing} == {1, 2}


def test_island_model_beats_best_fit_decreasing_regardless_of_partitioning(
    spark, as_if_large
):
    lengths = np.random.default_rng(1).integers(400, 1100, 1_500).tolist()
    pieces_df = documents(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    options = {"capacity": 2048, "evolution": EvolutionConfig(shard_pieces=500)}
    packed_rows = pack_pieces(pieces_df, **options).collect()
    assert count_sequences(packed_rows, 2048) <= best_fit_decreasing(lengths, 2048) - 5
    assert_rows_equal(pack_pieces(pieces_df.repartition(5), **options), packed_rows)


def test_edge_case_rows_are_recoverable_from_packed_sequences(spark):
    packed_df = pack_pieces(
        split_into_pieces(
            documents(spark, make_edge_case_rows()), capacity=20, end_id=0
        ),
        capacity=20,
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert_rows_equal(
        [row[:5] for row in rows], expected_pieces(make_edge_case_rows(), 20)
    )
    assert count_sequences(rows, 20) == len(sequences)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_invalid_lengths_get_null_offsets_and_empty_input_returns_no_rows(spark):
    pieces_df = documents(
        spark, [(1, 0, None), (2, 0, 0), (3, None, 11), (4, None, 10)], PIECES_SCHEMA
    )
    packed_df = pack_pieces(pieces_df, capacity=10).select(
        "doc_id", "offset", "position"
    )
    assert_rows_equal(
        packed_df,
        [(1, None, "extra"), (2, None, "extra"), (3, None, "extra"), (4, 0, "extra")],
    )
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), capacity=10, end_id=0), capacity=10
        ).collect()
        == []
    )


def test_job_packs_sample_within_one_sequence_of_lower_bound(spark, sample_dir):
    expected = expected_pieces(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    rows = packed_documents(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    assert (
        count_sequences(rows, 2048) <= -(-sum(row.length for row in rows) // 2048) + 1
    )
