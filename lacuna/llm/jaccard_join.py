"""Exact Jaccard self-join of word shingle sets, using partition-based pigeonhole filtering.

Two matching sets differ in at most h shingles. Each set allocates 0, 1 or 2 to each of its segments, for
a total of h + 1. Any match then differs from it by less than the allocation in some segment: the two
subsets are either equal or one deletion apart. Subsets and their one-deletion neighbourhoods are
therefore indexed, and each set allocates to the segments with the shortest posting lists (Deng, Li, Wen
and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins", VLDB 2015).

1. Deduplicate identical texts.
2. Prune sets with more than h unshared subsets, which have a zero-cost allocation and thus no match.
   This removes most sets before any neighbourhood is built.
3. Fully index the remaining sets and allocate probes by posting list length.
4. Verify the candidates with ``families``, which avoids comparing all pairs in a near-duplicate group.

Shingles are hashed to 64 bits for the index. Every match is verified against the original words.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.batches import to_utf8_bytes, map_texts, slice_texts, sanitize_text
from lacuna.llm.families import verify_candidates
from lacuna.llm.linking import with_components, with_representatives
from lacuna.llm.shingles import BAND_BITS, Segments, Shingling
from lacuna.operators.skew import find_hot_keys, salt_buckets_per_key
from lacuna.workspace import broadcast_if_small, materialize

# Per-row overhead added to each text's weight, so that a tile is bounded in row count as well as text size.
_BYTES_PER_ROW = 1_000


def cluster_by_jaccard(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents by Jaccard similarity and return ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id in the document's connected component.

    Each document is represented by the distinct ``width``-word shingles of its full ``text``, with A-Z
    lowercased and words split on ASCII whitespace. A text with fewer words forms a single shingle. A null
    or blank text has an empty set and matches nothing. Two sets are linked if their Jaccard similarity is
    at least ``threshold``. The comparison uses integer arithmetic, so exact ties are linked.

    ``count_links`` adds ``n_links``, the number of directly linked documents. This requires verifying
    all pairs in each candidate group.

    Rows that share an id count as one document, using the text with the smallest SHA-256. Rows with a
    null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    clusters = _cluster_documents(documents, width, threshold, count_links)
    return clusters.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    documents: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each ``cluster_by_jaccard`` cluster.

    Rows with a null id belong to no cluster and are all kept.
    """
    clusters = _cluster_documents(documents, width, threshold, count_links=False)
    is_kept = (F.col("doc_id") == F.col("component_id")).alias("is_kept")
    affected_ids = materialize(
        clusters.filter(~is_kept | (F.col("n_rows") > 1)).select("doc_id", is_kept)
    )
    unaffected_rows = documents.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_id_rows = documents.join(
        broadcast_if_small(affected_ids.filter("is_kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    hashed_rows = duplicate_id_rows.select(
        "doc_id", _text_digest().alias("digest"), F.struct("*").alias("row")
    )
    deduplicated = (
        hashed_rows.groupBy("doc_id")
        .agg(F.min_by("row", "digest").alias("row"))
        .select("row.*")
    )
    return unaffected_rows.unionByName(deduplicated).select(
        *(f"`{name.replace('`', '``')}`" for name in documents.columns)
    )


def _cluster_documents(
    documents: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    shingling = Shingling(width, Fraction(threshold).limit_denominator())
    texts = documents.select(
        F.col("doc_id").cast("long").alias("id"), sanitize_text("text").alias("text")
    ).dropna()
    set_stats = materialize(
        with_representatives(_compute_set_stats(texts, shingling)).drop("digest")
    )
    candidates = _find_candidate_sets(texts, set_stats, shingling)
    candidate_texts = candidates.select("id", "copies", "text")
    links = verify_candidates(
        _allocate_probes(candidates, shingling),
        candidate_texts,
        shingling,
        all_links=count_links,
    )
    return with_components(set_stats, links).withColumnsRenamed(
        {"id": "doc_id", "size": "n_shingles"}
    )


def _compute_set_stats(texts: DataFrame, shingling: Shingling) -> DataFrame:
    """Return ``id, digest, size, n_rows`` for each document. The digest is null for an empty shingle set."""

    def count_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [len(shingling.shingles(text)) for text in to_utf8_bytes(batch)], pa.int64()
        )

    row_stats = F.struct(
        _text_digest().alias("digest"),
        map_texts("text", count_shingles, "long").alias("size"),
    )
    by_id = texts.select("id", row_stats.alias("facts")).groupBy("id")
    set_stats = by_id.agg(
        F.min("facts").alias("facts"), F.count("*").alias("n_rows")
    ).select("id", "facts.*", "n_rows")
    return materialize(
        set_stats.withColumn("digest", F.when(F.col("size") > 0, F.col("digest")))
    )


def _find_candidate_sets(
    texts: DataFrame, set_stats: DataFrame, shingling: Shingling
) -> DataFrame:
    """Return ``id, size, copies, text, weight`` for representatives with too few unshared subsets to be pruned."""
    is_representative = (F.col("id") == F.col("leader")) & (F.col("size") > 0)
    representatives = texts.join(
        broadcast_if_small(set_stats.filter(~is_representative).select("id")),
        "id",
        "left_anti",
    )
    subsets = _build_signature_rows(
        representatives,
        shingling,
        lambda segments: {"signature": segments.occupied_subsets()},
        "signature long",
    )
    signature_counts = subsets.groupBy("signature").agg(
        F.min("id").alias("id"), F.count("*").alias("owners")
    )
    unshared_counts = (
        signature_counts.filter(F.col("owners") == 1)
        .groupBy("id", _signature_band())
        .agg(F.count("*").alias("unshared"))
    )

    bands = set_stats.filter(is_representative).select(
        "*", F.inline(shingling.bands(F.col("size")))
    )
    # Unshared counts are summed over all texts with the same id, so ids with multiple rows cannot be pruned.
    is_pruned = (F.coalesce("unshared", F.lit(0)) > F.col("differences")) & (
        F.col("n_rows") == 1
    )
    unpruned = (
        bands.join(unshared_counts, ["id", "band"], "left")
        .filter(~is_pruned)
        .select("id", "size", "copies")
    )
    candidate_rows = texts.join(broadcast_if_small(unpruned.distinct()), "id")
    candidates = candidate_rows.groupBy("id", "size", "copies").agg(
        F.min_by("text", _text_digest()).alias("text")
    )
    return materialize(
        candidates.withColumn("weight", F.octet_length("text") + _BYTES_PER_ROW)
    )


def _allocate_probes(candidates: DataFrame, shingling: Shingling) -> DataFrame:
    """Choose the posting lists each set probes and return ``id, weight, cost, probed, posted``.

    ``probed`` holds the chosen lists, ``cost`` is their total length, and ``posted`` holds the lists that
    contain the set. Sets with a zero-cost allocation are dropped.
    """
    entries = _build_signature_rows(
        candidates,
        shingling,
        _build_index_entries,
        "signature long, segment int, is_whole boolean",
    )
    is_whole = F.col("is_whole")
    n_whole = F.col("wholes")
    n_deletions = F.col("deletions")
    shared_entries = _with_posting_lists(entries).filter(
        (n_whole > 0) & (n_whole + n_deletions > 1)
    )

    whole_list = F.col("whole_list")
    deletion_list = F.col("deletion_list")
    first_cost = F.sum(F.when(is_whole, n_whole - 1).otherwise(0))
    second_cost = F.sum(F.when(is_whole, n_deletions).otherwise(n_whole))
    first_step = _allocation_step(
        first_cost, 1, first_cost, F.when(is_whole & (n_whole > 1), whole_list)
    )
    neighbour_list = F.when(is_whole, deletion_list).otherwise(whole_list)
    second_step = _allocation_step(
        F.greatest(first_cost, second_cost), 2, second_cost, neighbour_list
    )
    posted_lists = F.collect_set(F.when(is_whole, whole_list).otherwise(deletion_list))
    by_segment = (
        shared_entries.withColumn("band", _signature_band())
        .drop("signature")
        .repartition("id")
        .groupBy("id", "band", "segment")
    )
    segments = by_segment.agg(
        F.array(first_step, second_step).alias("steps"), posted_lists.alias("posted")
    )
    sorted_steps = F.sort_array(F.flatten(F.collect_list("steps")))
    bands = segments.groupBy("id", "band").agg(
        sorted_steps.alias("steps"), _collect_array_union("posted").alias("posted")
    )

    # Each segment without a shared entry contributes two zero-cost steps.
    limits = candidates.select(
        "id", "weight", shingling.bands(F.col("size")).alias("bands")
    )
    band_limit = F.filter("bands", lambda entry: entry["band"] == F.col("band"))[0]
    n_steps_needed = (
        band_limit["differences"] + 1 - (2 * band_limit["segments"] - F.size("steps"))
    )
    selected_steps = bands.join(limits, "id").withColumn(
        "steps", F.slice("steps", 1, F.greatest(n_steps_needed, F.lit(0)).cast("int"))
    )
    cost = F.aggregate(
        "steps.cost", F.lit(0).cast("long"), lambda acc, step_cost: acc + step_cost
    )
    allocations = selected_steps.groupBy("id", "weight").agg(
        F.sum(cost).alias("cost"),
        _collect_array_union(F.flatten("steps.lists")).alias("probed"),
        _collect_array_union("posted").alias("posted"),
    )
    return materialize(allocations.filter(F.col("cost") > 0))


def _with_posting_lists(entries: DataFrame) -> DataFrame:
    """Add the lengths and ids of each signature's two posting lists: whole subsets and deletions.

    A list's id is a hash of its members, which deduplicates the many lists shared by the same few
    near-duplicates. Hot signatures are salted into buckets. Their list ids are derived from the signature,
    and each bucket estimates the lengths, never as zero. Estimates suffice because lengths only guide
    the allocation.
    """
    n_buckets = salt_buckets_per_key(
        find_hot_keys(entries, ["signature"]), ["signature"]
    )
    salted_window = Window.partitionBy("signature", F.pmod(F.hash("id"), n_buckets))
    list_columns = {}
    for kind, is_member in {
        "whole": F.col("is_whole"),
        "deletion": ~F.col("is_whole"),
    }.items():
        length = F.count_if(is_member)
        list_id = F.bit_xor(F.when(is_member, F.xxhash64("id")))
        list_columns[f"{kind}s"] = (length.over(salted_window) + 1) * n_buckets - 1
        list_columns[f"{kind}_list"] = F.when(
            n_buckets > 1, F.xxhash64("signature", F.lit(kind))
        ).otherwise(list_id.over(salted_window))
    return entries.withColumns(list_columns)


def _allocation_step(
    sort_key: Column, allocation: int, cost: Column, probed_list: Column
) -> Column:
    """Build the struct for a step that increments a segment's allocation.

    Steps are selected in ``sort_key`` order, and a segment's second step never precedes its first.
    """
    fields = {
        "price": sort_key,
        "allotment": F.lit(allocation),
        "cost": cost,
        "lists": F.collect_set(probed_list),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _build_signature_rows(
    texts: DataFrame,
    shingling: Shingling,
    build_entries: Callable[[Segments], dict[str, np.ndarray]],
    entry_schema: str,
) -> DataFrame:
    """Apply ``build_entries`` to each text's shingle set in each band and return the rows with the text's ``id``."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                doc_ids, chunks = [], []
                for doc_id, text in zip(
                    batch["id"][row_slice].to_pylist(),
                    to_utf8_bytes(batch["text"][row_slice]),
                ):
                    for segments in shingling.partitions(text):
                        doc_ids.append(doc_id)
                        chunks.append(build_entries(segments))
                if chunks:
                    ids = np.repeat(
                        doc_ids, [len(chunk["signature"]) for chunk in chunks]
                    )
                    fields = {
                        name: np.concatenate([chunk[name] for chunk in chunks])
                        for name in chunks[0]
                    }
                    yield pa.record_batch({"id": ids, **fields})

    return texts.select("id", "text").mapInArrow(
        expand_batches, f"id long, {entry_schema}"
    )


def _build_index_entries(segments: Segments) -> dict[str, np.ndarray]:
    n_segments = len(segments.sums)
    return {
        "signature": np.concatenate([segments.subsets(), segments.deletions()]),
        "segment": np.concatenate(
            [np.arange(n_segments), segments.places], dtype=np.int32
        ),
        "is_whole": np.arange(n_segments + len(segments.places)) < n_segments,
    }


def _signature_band() -> Column:
    return F.col("signature").bitwiseAND(2**BAND_BITS - 1).cast("int").alias("band")


def _collect_array_union(arrays: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(arrays)))


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text("text"), 256))
