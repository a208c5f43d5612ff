"""Latent semantic analysis (LSA) of texts (Deerwester et al., 1990).

Each text is converted to a fixed-length vector of term counts: hashed words, word lengths, repetitions
and character class trigrams. The counts are weighted by inverse document frequency (IDF) and
projected onto the leading singular vectors of a training matrix.
"""

import string
import zlib
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lacuna.llm.batches import to_utf8_bytes, sizes_to_offsets

# Characters grouped by orthographic role. All other ASCII characters form one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "\"'()-",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (n for n, members in enumerate(_CHAR_CLASSES) if chr(byte) in members),
        len(_CHAR_CLASSES),
    )
    for byte in range(128)
).ljust(256, b"\0")

_WORD_BUCKETS = 1024
_LONGEST_WORD = 24
_ECHO_DISTANCES = (1, 2, 3, 4)

# Start offset of each feature group: words, word lengths, repeated words, repeated lines, character class trigrams.
_FEATURE_GROUP_OFFSETS = sizes_to_offsets(
    [_WORD_BUCKETS, _LONGEST_WORD + 1, len(_ECHO_DISTANCES) + 1, 2, _N_CHAR_CLASSES**3]
)
N_TERMS = int(_FEATURE_GROUP_OFFSETS[-1])


class LatentSpace(NamedTuple):
    """A fitted LSA model: the IDF weights, the mean of the weighted training vectors, and the projection axes."""

    weights: np.ndarray
    centre: np.ndarray
    axes: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Project each row of term counts to a unit vector, or to a zero vector if its projection is negligible."""
        return _l2_normalize(
            (_normalize_term_counts(counts) * self.weights - self.centre) @ self.axes
        )


def fit_latent_space(batches: Iterable[np.ndarray], n_components: int) -> LatentSpace:
    """Fit a latent space to term counts using a randomized truncated SVD (Halko et al., 2011).

    Requires at least one row. Rows are streamed in batches, and only running totals and the scatter
    matrix are kept in memory.
    """
    n_rows = 0
    doc_freqs = np.zeros(N_TERMS)
    sums = np.zeros(N_TERMS)
    scatter = np.zeros((N_TERMS, N_TERMS))
    for term_freqs in map(_normalize_term_counts, batches):
        n_rows += len(term_freqs)
        doc_freqs += np.count_nonzero(term_freqs, axis=0)
        sums += term_freqs.sum(axis=0)
        scatter += term_freqs.T @ term_freqs
    idf = 1 + np.log((1 + n_rows) / (1 + doc_freqs))
    scatter -= np.outer(sums, sums / n_rows)
    scatter *= np.outer(idf, idf)
    basis = np.random.default_rng(0).standard_normal((N_TERMS, 2 * n_components))
    for _ in range(4):
        basis = np.linalg.qr(scatter @ basis)[0]
    eigenvectors = np.linalg.eigh(basis.T @ scatter @ basis)[1]
    return LatentSpace(
        idf, sums / n_rows * idf, basis @ eigenvectors[:, -n_components:]
    )


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return one row of ``N_TERMS`` counts per text, computed over the full text."""
    counts = np.zeros((len(texts), N_TERMS), np.float32)
    for row, text in zip(counts, to_utf8_bytes(texts)):
        if words := text.split():
            row[:] = np.concatenate(
                [
                    *_count_word_features(words),
                    _count_line_features(text),
                    _count_char_class_trigrams(text),
                ]
            )
    return counts


def _count_word_features(
    words: list[bytes],
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)).clip(max=_LONGEST_WORD)
    repeat_counts = [
        np.count_nonzero(hashes[lag:] == hashes[:-lag]) for lag in _ECHO_DISTANCES
    ]
    return (
        np.bincount(hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS),
        np.bincount(lengths, minlength=_LONGEST_WORD + 1),
        [*repeat_counts, len(words) - repeat_counts[0]],
    )


def _count_line_features(text: bytes) -> list[int]:
    """Return the byte counts of distinct lines and of lines that duplicate an earlier one."""
    lines = text.splitlines()
    distinct_bytes = sum(map(len, set(lines)))
    return [distinct_bytes, sum(map(len, lines)) - distinct_bytes]


def _count_char_class_trigrams(text: bytes) -> np.ndarray:
    classes = np.frombuffer(
        (b" " + text + b" ").translate(_BYTE_TO_CHAR_CLASS), np.uint8
    ).astype(np.uint16)
    return np.bincount(
        (classes[:-2] * _N_CHAR_CLASSES + classes[1:-1]) * _N_CHAR_CLASSES
        + classes[2:],
        minlength=_N_CHAR_CLASSES**3,
    )


def _normalize_term_counts(counts: np.ndarray) -> np.ndarray:
    """Return the square root of each term's relative frequency within its feature group.

    This gives equal weight to all feature groups and text lengths.
    """
    term_freqs = counts.astype(np.float64)
    for start, end in pairwise(_FEATURE_GROUP_OFFSETS):
        term_freqs[:, start:end] /= (
            term_freqs[:, start:end].sum(axis=1, keepdims=True).clip(min=1)
        )
    return np.sqrt(term_freqs, out=term_freqs)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 1e-5, norms, np.inf)
