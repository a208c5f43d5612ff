"""Near-duplicate clustering of embeddings by cosine similarity.

Each distinct vector is encoded by the ``quantizer`` and assigned to one inverted list. It probes its own
list and any others with a nearby boundary. Within a list, table lookups on the codes select candidates,
which are verified by exact cosine similarity. Long lists are split into tiles, whose links are counted
without emitting every pair.

A large cluster of near duplicates tends to get a centroid at its centre. Vectors within half the link radius
of that point form a separate list, a *core*. They are all guaranteed to link, so pairwise comparison is skipped.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lists,
    sizes_to_offsets,
    cache_per_worker,
)
from lacuna.llm.linking import (
    assign_tiles,
    link_tiles,
    with_components,
    with_representatives,
)
from lacuna.llm.quantizer import ROUNDING_TOLERANCE, Quantizer, fit_quantizer
from lacuna.llm.sampling import sample_by_key
from lacuna.workspace import broadcast_if_small, materialize

# Approximate number of vectors on each side of a tile.
BLOCK_VECTORS = 1_500

_MIN_SAMPLE_PER_LIST = 8
_INVERTED_LIST_KEYS = ["label", "length", "list"]


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    probe_sigmas: float = 3.5,
    max_sample: int = 32_768,
) -> DataFrame:
    """Cluster ``vec_id, embedding, label`` rows and return ``vec_id, n_links, component_id, kept``.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at
    least ``threshold``. ``n_links`` counts a vector's direct neighbours, ``component_id`` is the smallest id
    in its connected component, and ``kept`` flags the vector with that id. Pairs below the threshold are
    never linked. A pair exactly at the threshold is missed with the probability that a standard normal
    variable exceeds ``probe_sigmas``, so an infinite value gives exact results. The quantizer is fitted on
    at most ``max_sample`` vectors, but all vectors are indexed.

    A vector has no links if it or its label is null, or if it is empty, all zeros, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the smallest ``(label, embedding)``.
    Rows with a null id are dropped, other columns are ignored, and empty input produces no rows.
    """
    vectors = _deduplicate_by_id(
        embeddings.select(
            F.col("vec_id").cast("long").alias("id"), "label", "embedding"
        )
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    items = materialize(
        with_representatives(
            materialize(
                vectors.select(
                    "id", F.when(_is_valid_embedding(), digest).alias("digest")
                )
            )
        )
    )
    representatives = items.filter(
        F.col("digest").isNotNull() & (F.col("id") == F.col("leader"))
    ).select("id", "copies")

    radius = math.sqrt(2 - 2 * threshold)
    quantizer = cache_per_worker(
        embeddings.sparkSession,
        Quantizer,
        *_fit_quantizer_on_sample(vectors, representatives, max_sample, radius),
    )
    index = _build_index(
        _get_representative_vectors(vectors, items), quantizer, radius, probe_sigmas
    )

    def compare(probes: pa.Table, members: pa.Table) -> np.ndarray:
        queries = _to_scaled_matrix(probes["embedding"])
        cell = members["cell"][0].as_py()
        codes = flatten_bytes(members["codes"].combine_chunks())[0].reshape(
            len(members), -1
        )
        normalized = quantizer().fit_width(_l2_normalize(queries))
        linked = quantizer().may_be_within(
            normalized, cell, codes, members["error"].to_numpy(), radius
        )
        rows = np.flatnonzero(linked.any(axis=1))
        columns = np.flatnonzero(linked.any(axis=0))
        linked[np.ix_(rows, columns)] &= (
            _cosine_similarities(
                queries[rows], _to_scaled_matrix(members["embedding"])[columns]
            )
            >= threshold
        )
        return linked

    index = index.withColumns(
        {"length": F.size("embedding"), "weight": F.lit(1), "list": F.col("home")}
    )
    members = index.select(
        *_INVERTED_LIST_KEYS,
        "id",
        "copies",
        "weight",
        "embedding",
        "cell",
        "codes",
        "error",
    )
    probes = index.withColumn("list", F.explode("probed")).withColumn(
        "mutual", F.col("list") == F.col("home")
    )
    probes = probes.select(
        *_INVERTED_LIST_KEYS, "id", "copies", "weight", "embedding", "mutual"
    )
    links = link_tiles(
        assign_tiles(probes, members, _INVERTED_LIST_KEYS, BLOCK_VECTORS), compare
    ).union(_build_core_links(index))
    is_kept = (F.col("id") == F.col("component_id")).alias("kept")
    return with_components(items, links).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", is_kept
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``(label, embedding)`` per id. Only rows with duplicate ids are aggregated."""
    rows = rows.dropna(subset="id")
    duplicate_ids = broadcast_if_small(
        rows.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )
    duplicates_by_id = rows.join(duplicate_ids, "id", "left_semi").groupBy("id")
    deduplicated = duplicates_by_id.agg(
        F.min(F.struct("label", "embedding")).alias("row")
    ).select("id", "row.*")
    return rows.join(duplicate_ids, "id", "left_anti").unionByName(
        materialize(deduplicated)
    )


def _get_representative_vectors(vectors: DataFrame, items: DataFrame) -> DataFrame:
    """Return the valid representative vectors with their ``copies`` count. The lookup table holds only duplicates."""
    duplicates = broadcast_if_small(
        items.filter(F.col("copies") > 1).select("id", "leader", "copies")
    )
    representatives = (
        vectors.filter(_is_valid_embedding())
        .join(duplicates, "id", "left")
        .filter(F.col("id") == F.coalesce("leader", "id"))
    )
    return representatives.drop("leader").fillna(1, ["copies"])


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding",
        lambda component: F.coalesce(F.abs(component) < math.inf, F.lit(False)),
    )
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )


def _fit_quantizer_on_sample(
    vectors: DataFrame, representatives: DataFrame, max_sample: int, radius: float
) -> Quantizer:
    """Fit a quantizer for the sample's most common dimension. The number of lists scales with sqrt(row count)."""
    sampled_ids = sample_by_key(representatives.select("id"), "id", max_sample)
    sample = (
        vectors.join(F.broadcast(sampled_ids), "id")
        .select(F.xxhash64("id").alias("lot"), "embedding")
        .toArrow()
    )
    groups = _split_by_dimension(sample.sort_by("lot"))
    training_vectors = (
        _to_scaled_matrix(max(groups, key=len)["embedding"])
        if groups
        else np.ones((1, 1))
    )
    n_lists = min(
        math.isqrt(representatives.count()) // 4,
        len(training_vectors) // _MIN_SAMPLE_PER_LIST,
    )
    return fit_quantizer(
        _l2_normalize(training_vectors), max(n_lists, 1), spacing=radius
    )


def _build_index(
    vectors: DataFrame, quantizer: Callable[[], Quantizer], radius: float, sigmas: float
) -> DataFrame:
    """Add each vector's ``cell``, ``codes``, quantization ``error``, ``home`` list and ``probed`` lists.

    Regular lists use their cell's index as their id. Core lists are numbered after all regular lists.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(i, BLOCK_VECTORS)
            for batch in batches
            for i in range(0, len(batch), BLOCK_VECTORS)
        )
        for group in (
            group for block in blocks for group in _split_by_dimension(block)
        ):
            normalized = quantizer().fit_width(
                _l2_normalize(_to_scaled_matrix(group["embedding"]))
            )
            cells, codes, errors = quantizer().encode(normalized)
            home_lists, probe_mask = _assign_inverted_lists(
                quantizer(), normalized, cells, radius, sigmas
            )
            index_columns = {
                "cell": cells,
                "home": home_lists,
                "codes": to_binary_array(
                    codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                ).cast(pa.binary()),
                "error": errors,
                "probed": lists(
                    np.nonzero(probe_mask)[1].copy(),
                    sizes_to_offsets(probe_mask.sum(axis=1)),
                ),
            }
            yield pa.record_batch(
                dict(zip(group.column_names, group.columns)) | index_columns
            )

    schema = f"{vectors.schema.toDDL()}, cell long, home long, codes binary, error float, probed array<long>"
    return materialize(vectors.mapInArrow(encode, schema))


def _assign_inverted_lists(
    quantizer: Quantizer,
    vectors: np.ndarray,
    cells: np.ndarray,
    radius: float,
    sigmas: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home list and a boolean mask of the lists it probes."""
    hub_distances = quantizer.hub_distances(vectors)
    in_core = (
        hub_distances[np.arange(len(cells)), cells] <= radius / 2 - ROUNDING_TOLERANCE
    )
    home_lists = cells + in_core * len(quantizer.centroids)
    in_range = np.hstack(
        [
            quantizer.lists_in_reach(vectors, cells, radius, sigmas),
            hub_distances <= 1.5 * radius + ROUNDING_TOLERANCE,
        ]
    )
    # For a pair in different lists, only the vector in the lower-numbered list probes for the other.
    return home_lists, in_range & (
        np.arange(in_range.shape[1]) >= (home_lists + in_core)[:, None]
    )


def _build_core_links(index: DataFrame) -> DataFrame:
    """Link each core vector to all others in the same core, in the output format of ``link_tiles``."""
    core_vectors = index.filter(F.col("home") != F.col("cell"))
    cores = core_vectors.groupBy(*_INVERTED_LIST_KEYS).agg(
        F.min("id").alias("first"), F.sum("copies").alias("total")
    )
    return core_vectors.join(broadcast_if_small(cores), _INVERTED_LIST_KEYS).select(
        "id", "first", F.col("total") - F.col("copies")
    )


def _split_by_dimension(rows: pa.Table | pa.RecordBatch) -> list:
    dims = np.asarray(pc.list_value_length(rows["embedding"]))
    return [rows.filter(dims == dim) for dim in np.unique(dims)]


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack same-dimension vectors as float64, scaling each by a power of two to avoid overflow when squaring."""
    vectors = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (
        rows
        @ columns.T
        / np.outer(np.linalg.norm(rows, axis=1), np.linalg.norm(columns, axis=1))
    )
