"""Score text quality with a k-nearest-neighbours classifier.

The latent semantic vectors of a bounded sample of labelled texts are broadcast. Every text is compared
with all of them by exact cosine similarity, one block of texts at a time, so scoring needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.batches import (
    flatten_numeric_lists,
    lists,
    map_texts,
    sizes_to_offsets,
    cache_per_worker,
)
from lacuna.llm.latent_semantics import (
    N_TERMS,
    LatentSpace,
    fit_latent_space,
    count_terms,
)
from lacuna.llm.sampling import sample_by_key
from lacuna.workspace import materialize

# A text with at least this score is more likely good than not.
QUALITY_THRESHOLD = 0.5

_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier. Scores depend only on the text, so duplicate rows get the same score."""

    _voters: Callable[[], "_Voters"] | None

    def score(self, text: Column | str) -> Column:
        """Score the whole text from 0 to 1 as the similarity-weighted mean label of its nearest neighbours.

        All neighbours tied with the k-th nearest are included. A null or blank text scores 0. A text that
        is similar to no labelled text gets the sample's mean label, or 0.5 if the sample was empty.
        """
        get_model = self._voters
        if get_model is None:
            return F.when(
                F.regexp_like(text, F.lit(r"\S")), QUALITY_THRESHOLD
            ).otherwise(0.0)
        return map_texts(text, lambda texts: get_model().scores(texts), "double")


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 10_000,
    dimensions: int = 48,
    neighbours: int = 10,
) -> QualityClassifier:
    """Fit a classifier on the ``doc_id, text`` rows whose id has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_labelled`` texts are sampled by id hash, which bounds the data collected and broadcast.
    Rows with a null id, a null label or a blank text are skipped. For duplicate ids, labels are averaged
    and the lexicographically smallest text is used. Other columns are ignored.
    """
    sample = _sample_labelled_documents(documents, labels, max_labelled)
    if not len(sample):
        return QualityClassifier(None)
    blocks = sample.combine_chunks().to_batches(_BLOCK_ROWS)
    quality = sample["quality"].to_numpy()
    space = fit_latent_space(map(_to_dense_counts, blocks), dimensions)
    vectors = np.vstack(
        [space.vectors(counts) for counts in map(_to_dense_counts, blocks)]
    )
    return QualityClassifier(
        cache_per_worker(
            documents.sparkSession, _Voters, tuple(space), vectors, quality, neighbours
        )
    )


def compute_knn_scores(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the weighted mean label of the nearest neighbours for each row of a cosine similarity matrix."""
    kth = -min(neighbours, len(labels))
    # The tolerance stops rounding errors from breaking ties between identical vectors.
    min_similarity = np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-9
    rows, neighbour_indices = np.nonzero(similarities > min_similarity.clip(min=0))
    weights = similarities[rows, neighbour_indices]
    total_weight = np.bincount(rows, weights, len(similarities))
    weighted_sum = np.bincount(
        rows, weights * labels[neighbour_indices], len(similarities)
    )
    return np.divide(
        weighted_sum,
        total_weight,
        out=np.full(len(total_weight), labels.mean()),
        where=total_weight > 0,
    )


class _Voters:
    def __init__(
        self, space: tuple, vectors: np.ndarray, quality: np.ndarray, neighbours: int
    ):
        self._space = LatentSpace(*space)
        self._vectors = vectors
        self._quality = quality
        self._neighbours = neighbours

    def scores(self, texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for rows in _block_slices(len(texts)):
            counts = count_terms(texts[rows])
            similarities = self._space.vectors(counts) @ self._vectors.T
            scores[rows] = compute_knn_scores(
                similarities, self._quality, self._neighbours
            ) * counts.any(axis=1)
        return pa.array(scores.round(6))


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, size: int
) -> pa.Table:
    """Collect a sample's ``quality, terms, counts``. Ids are sampled first, so no other text is shuffled or counted."""
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    sampled_labels = sample_by_key(
        materialize(mean_labels.join(documents.select("doc_id").distinct(), "doc_id")),
        "doc_id",
        size,
    )
    sampled_documents = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = sampled_documents.groupBy("doc_id", "quality").agg(
        F.min("text").alias("text")
    )
    sparse = map_texts(
        "text",
        _compute_sparse_counts,
        "struct<terms:array<smallint>,counts:array<float>>",
    )
    table = (
        sample.select("doc_id", "quality", sparse.alias("row"))
        .select("doc_id", "quality", "row.*")
        .toArrow()
    )
    return table.filter(pc.greater(pc.list_value_length(table["terms"]), 0)).sort_by(
        "doc_id"
    )


def _to_dense_counts(rows: pa.RecordBatch) -> np.ndarray:
    terms, offsets = flatten_numeric_lists(rows["terms"])
    counts = np.zeros((len(rows), N_TERMS), np.float32)
    counts[np.repeat(np.arange(len(rows)), np.diff(offsets)), terms] = rows[
        "counts"
    ].flatten()
    return counts


def _compute_sparse_counts(texts: pa.Array) -> pa.Array:
    blocks = []
    for rows in _block_slices(len(texts)):
        counts = count_terms(texts[rows])
        offsets = sizes_to_offsets(np.count_nonzero(counts, axis=1))
        fields = [
            lists(np.nonzero(counts)[1].astype(np.int16), offsets),
            lists(counts[counts > 0], offsets),
        ]
        blocks.append(pa.StructArray.from_arrays(fields, ["terms", "counts"]))
    return pa.concat_arrays(blocks)


def _block_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _BLOCK_ROWS) for start in range(0, n_rows, _BLOCK_ROWS)
    ]
