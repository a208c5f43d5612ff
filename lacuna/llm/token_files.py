"""Corpus storage as a single compressed, random-access stream of token ids, ordered by ``doc_id``.

The stream is split into segments at document boundaries. Each segment is encoded as patched
frame-of-reference (PFOR) blocks, with an index of block offsets. A token directory holds two tables:

    segments   shard, shard_start, doc_ids, doc_lengths, n_tokens, block_starts, blocks
    shards     shard, start: the number of tokens in all preceding shards

A shard is the output of one task, and ``shard_start`` is a segment's token offset within its shard.
Uncompressed Parquet is only a container for the blocks. This delegates writing to Spark, which
commits each file exactly once even if its task is retried, on any supported file system.

Ids are read back as one binary value per row, in the little-endian uint32 layout that a trainer memory-maps.
"""

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.llm.batches import (
    to_binary_array,
    lists,
    sizes_to_offsets,
    slice_texts,
    sanitize_text,
)
from lacuna.llm.frame_of_reference import decode_range, encode_blocks
from lacuna.llm.tokenizing import broadcast_library_encoder, append_end_id

_SEGMENT_SCHEMA = (
    "shard int, shard_start long, doc_ids array<long>, doc_lengths array<long>, n_tokens long, "
    "block_starts array<long>, blocks binary"
)
_SHARD_SCHEMA = "shard int, start long"

# Segments are large values. Small row groups limit writer and reader memory, and let readers skip most of a file.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    percentile: float = 90
) -> None:
    """Tokenize ``doc_id, text`` rows into a new token directory, appending ``end_id`` to each document.

    ``percentile`` is the percentage of a block's ids that must fit its bit width. A null or empty text
    yields only ``end_id``, and a text is never split across segments. Every row is written: null ids
    sort first, and rows with duplicate ids are ordered by text. Other columns are ignored, and empty
    input produces a directory with no segments.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must lie between 0 and 100")
    spark = documents.sparkSession
    get_encoder = broadcast_library_encoder(spark, tokenizer_path)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                ids, offsets = append_end_id(
                    *get_encoder()(batch["text"][row_slice]), end_id
                )
                blocks, block_starts = encode_blocks(ids, percentile)
                yield pa.record_batch(
                    {
                        "shard": pa.array(
                            [TaskContext.get().partitionId()], pa.int32()
                        ),
                        "shard_start": [shard_offset],
                        "doc_ids": _to_single_row_list(batch["doc_id"][row_slice]),
                        "doc_lengths": _to_single_row_list(np.diff(offsets)),
                        "n_tokens": [len(ids)],
                        "block_starts": _to_single_row_list(block_starts),
                        "blocks": [blocks],
                    }
                )
                shard_offset += len(ids)

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    # Range partitioning collects a sample of keys to the driver, so keep the text out of the partition key.
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    segments = sorted_texts.mapInArrow(encode_segments, _SEGMENT_SCHEMA)
    segments.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
        posixpath.join(path, "segments")
    )

    shards = (
        _read(spark, path, "segments", _SEGMENT_SCHEMA)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.select("shard", start.alias("start")).write.parquet(
        posixpath.join(path, "shards")
    )


def read_token_files(
    spark: SparkSession, path: str, *, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document from a token directory, with ``start`` as its stream offset.

    If ``start`` or ``stop`` is given, only the blocks overlapping that token range are decoded, and
    documents that cross its boundaries are truncated.
    """

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_start, doc_ids, doc_lengths, block_starts, blocks in zip(
                *batch.columns
            ):
                bounds = (
                    segment_start.as_py()
                    + sizes_to_offsets(doc_lengths.values.to_numpy())
                ).clip(start, stop)
                local_range = (bounds[[0, -1]] - segment_start.as_py()).tolist()
                ids = decode_range(
                    blocks.as_buffer(), block_starts.values.to_numpy(), *local_range
                ).astype("<u4")
                documents = {
                    "doc_id": doc_ids.values,
                    "start": bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(
                        ids, (bounds - bounds[0]) * ids.itemsize
                    ).cast(pa.binary()),
                }
                yield pa.record_batch(documents).filter(documents["n_tokens"] > 0)

    shard_offsets = F.broadcast(_read(spark, path, "shards", _SHARD_SCHEMA))
    segments = _read(spark, path, "segments", _SEGMENT_SCHEMA).join(
        shard_offsets, "shard"
    )
    segment_start = F.col("start") + F.col("shard_start")
    overlapping = segments.filter(
        (segment_start < stop) & (segment_start + F.col("n_tokens") > start)
    )
    encoded = overlapping.select(
        segment_start.alias("start"), "doc_ids", "doc_lengths", "block_starts", "blocks"
    )
    return encoded.mapInArrow(
        decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def _to_single_row_list(values: np.ndarray | pa.Array) -> pa.Array:
    return lists(values, np.array([0, len(values)]))


def _read(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(posixpath.join(path, table))
