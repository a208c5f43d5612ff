"""Packing documents into as few fixed-length training sequences as possible, without cutting short ones.

Only documents longer than a sequence are cut (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The pieces are dealt out by length into shards of bounded size, so that each shard has
the same mix. A shard is packed by a ring of islands of ``grouping_genetics``, each a group of its own,
and between epochs a shuffle carries every island's best packing to the next. Only lengths take part;
the ids wait in a stored table.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    slice_texts,
    sanitize_text,
)
from lacuna.llm.grouping_genetics import Island
from lacuna.llm.tokenizing import broadcast_library_encoder, append_end_id
from lacuna.operators.ordering import with_position
from lacuna.workspace import materialize

_PACKING_SCHEMA = "shard long, island int, sizes array<int>, packing array<int>"


class EvolutionConfig(NamedTuple):
    """How hard to search. ``children`` are bred per island and epoch."""

    shard_pieces: int = 4_096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 40
    seed: int = 0


def split_into_pieces(
    documents: DataFrame,
    *,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the tokens of each ``text`` and ``end_id``, in pieces of ``capacity``.

    Only a document's first piece may be shorter. ``start`` counts its ids before the piece, and ``ids`` is
    binary, little-endian unsigned 32-bit. A null or empty text is one piece of the end id. Every row is
    cut on its own, whether its id is null or repeated. Other columns are ignored.
    """
    encoder = broadcast_library_encoder(documents.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                ids, offsets = append_end_id(*encoder()(batch["text"][rows]), end_id)
                first_pieces = sizes_to_offsets(-(-np.diff(offsets) // capacity))
                document = np.repeat(np.arange(len(offsets) - 1), np.diff(first_pieces))
                serial = np.arange(len(document))
                ends = (
                    offsets[document + 1]
                    - (first_pieces[document + 1] - serial - 1) * capacity
                )
                bounds = np.append(0, ends)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(document),
                        "piece": (serial - first_pieces[document]).astype(np.int32),
                        "start": bounds[:-1] - offsets[document],
                        "length": np.diff(bounds),
                        "ids": to_binary_array(ids, bounds * ids.itemsize).cast(
                            pa.binary()
                        ),
                    }
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``, replacing such columns.

    The pieces of a sequence follow each other without gaps from offset 0 and hold at most ``capacity``
    tokens. Every row is placed, also one with null or repeated ids. Equal lengths are taken in order of
    id, so the result does not depend on how the input is partitioned. An empty table stays empty. A
    length that is null, below 1 or above the capacity fits nowhere and gets nulls.
    """
    whole_row = F.struct("*").alias("row")
    rows = pieces.drop("sequence_id", "offset").select(
        "doc_id", "piece", "length", whole_row
    )
    stored = materialize(rows.withColumn("row_id", F.monotonically_increasing_id()))
    fitting = stored.drop("row").filter(F.col("length").between(1, capacity))
    numbered = with_position(fitting, ["length", "doc_id", "piece", "row_id"]).select(
        "position", "row_id", "length"
    )

    is_full = F.col("length") == capacity
    alone = numbered.filter(is_full).select(
        "row_id", F.col("position").alias("sequence_id"), F.lit(0).alias("offset")
    )
    places = _pack_short_pieces(
        numbered.filter(~is_full), capacity, evolution
    ).unionByName(alone)
    return stored.join(places, "row_id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, doc_ids, offsets, ids``: the sequences of packed pieces that still have their ``ids``."""
    in_order = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        placed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(in_order.alias("pieces"))
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda head, piece: F.concat(head, piece)
    )
    columns = sequences.select("sequence_id", "pieces.doc_id", "pieces.offset", ids)
    return columns.toDF("sequence_id", "doc_ids", "offsets", "ids")


def _pack_short_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """``row_id, sequence_id, offset``. A sequence is named after the position of its longest piece."""
    n_shards = max(-(-pieces.count() // evolution.shard_pieces), 1)
    members = F.sort_array(
        F.collect_list(F.struct("position", "row_id", "length")), asc=False
    )
    shards = pieces.groupBy((F.col("position") % n_shards).alias("shard")).agg(
        members.alias("members")
    )

    packings = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
        F.col("members.length").cast("array<int>").alias("sizes"),
        F.lit(None).cast("array<int>").alias("packing"),
    )
    for epoch in range(evolution.epochs):
        packings = _run_epoch(packings, capacity, evolution, epoch)
    best = packings.groupBy("shard").agg(
        F.min(F.struct(F.array_max("packing"), "packing"))["packing"].alias("bin")
    )

    binned = shards.join(best, "shard").select(
        "shard", F.inline(F.arrays_zip("bin", "members"))
    )
    so_far = Window.partitionBy("shard", "bin").orderBy(F.desc("position"))
    return binned.select("shard", "bin", "members.*").select(
        "row_id",
        F.first("position").over(so_far).alias("sequence_id"),
        (F.sum("length").over(so_far) - F.col("length")).alias("offset"),
    )


def _run_epoch(
    packings: DataFrame, capacity: int, evolution: EvolutionConfig, epoch: int
) -> DataFrame:
    """Evolve every island, and address a copy of its fittest packing to the next one."""

    def evolve(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        home = group["island"][0].as_py()
        sizes = group["sizes"][0].values.to_numpy()
        # Fixed seeds and a fixed order of arrival let a repeated task breed the same packings.
        island = Island(
            sizes, capacity, np.random.default_rng([evolution.seed, shard, home, epoch])
        )
        for packing in sorted(
            (row.values.to_numpy() for row in group["packing"].drop_null()), key=bytes
        ):
            island.admit(packing)
        if epoch == 0:
            island.seed(evolution.population)
        if epoch == 0 or not island.is_optimal():
            island.evolve(evolution.children, evolution.population)
        leaving = [*island.packings, island.packings[0]]
        return pa.table(
            {
                "shard": [shard] * len(leaving),
                "island": pa.array(
                    [home] * (len(leaving) - 1) + [(home + 1) % evolution.islands],
                    pa.int32(),
                ),
                "sizes": pa.array([sizes] * len(leaving)),
                "packing": pa.array([packing.astype(np.int32) for packing in leaving]),
            }
        )

    return packings.groupBy("shard", "island").applyInArrow(evolve, _PACKING_SCHEMA)
