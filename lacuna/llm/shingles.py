"""Build word shingle sets and hash-partition them into segments by size band.

Band b holds the sets with 2 ** (b - 1) to 2 ** b - 1 shingles. Two sets are compared in the band of the
smaller one, where every possible shingle hashes to one of the band's segments.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from lacuna.llm.batches import sizes_to_offsets

# Number of low-order bits in a signature that store its band.
BAND_BITS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """A shingle set partitioned for one band: the hash sum of each segment and the segment id of each hash."""

    band: int
    sums: np.ndarray
    hashes: np.ndarray
    places: np.ndarray

    def subsets(self) -> np.ndarray:
        """Return a signature of the set's shingles in each segment."""
        return self._signatures(self.sums)

    def occupied_subsets(self) -> np.ndarray:
        """Return the signatures of the non-empty segments."""
        return self.subsets()[np.bincount(self.places, minlength=len(self.sums)) > 0]

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return self._signatures(self.sums[self.places] - self.hashes)

    def _signatures(self, sums: np.ndarray) -> np.ndarray:
        return (sums << BAND_BITS | self.band).view(np.int64)


@dataclass(frozen=True)
class Shingling:
    """Builds ``width``-word shingle sets. Two sets match if their Jaccard similarity is at least ``threshold``."""

    width: int
    threshold: Fraction

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's shingle set, after lowercasing A-Z and splitting on ASCII whitespace."""
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.width, len(words)))))
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of a text's shingles, in ascending order."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        hashes = np.zeros(max(len(word_hashes) - self.width, 0) + 1, np.uint64)
        for shift in range(min(self.width, len(word_hashes))):
            hashes = (
                hashes ^ hashes >> 32 ^ word_hashes[shift : shift + len(hashes)]
            ) * _HASH_MULTIPLIER
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def partitions(self, text: bytes) -> list[Segments]:
        """Partition a text's shingle set, if non-empty, for its own band and those of smaller sets it could match."""
        hashes = self.hashes(text)
        if not len(hashes):
            return []
        partitions = []
        min_match_size = -(
            -len(hashes) * self.threshold.numerator // self.threshold.denominator
        )
        for band in range(min_match_size.bit_length(), len(hashes).bit_length() + 1):
            n_segments = self.n_segments(band)
            segment_ids = ((hashes >> 32) * n_segments >> 32).astype(np.int64)
            # Seed each sum with a different value so that empty segments get distinct signatures.
            sums = np.arange(n_segments, dtype=np.uint64) * _HASH_MULTIPLIER
            np.add.at(sums, segment_ids, hashes)
            partitions.append(Segments(band, sums, hashes, segment_ids))
        return partitions

    def n_segments(self, band: int) -> int:
        """Return the number of segments in a band.

        It exceeds the maximum symmetric difference of matching sets, so each set can skip its costliest segments.
        """
        num, denom = self.threshold.as_integer_ratio()
        max_diff = (2**band - 1) * (denom - num) // num
        return max_diff + max_diff // 8 + 2

    def bands(self, size: Column) -> Column:
        """Return the bands used by ``partitions`` as ``band, segments, differences`` structs.

        ``differences`` bounds the size of the symmetric difference with any matching set in that band.
        """
        num, denom = self.threshold.as_integer_ratio()
        segment_counts = F.lit(
            np.array([self.n_segments(band) for band in range(2**BAND_BITS)])
        )

        def build_band_struct(band: Column) -> Column:
            max_band_size = (
                F.call_function("shiftleft", F.lit(1).cast("long"), band) - 1
            )
            max_match_size = F.when(size > max_band_size, max_band_size).otherwise(
                _int_div(size * denom, num)
            )
            max_diff = _int_div((size + max_match_size) * (denom - num), denom + num)
            return F.struct(
                band.alias("band"),
                segment_counts[band].alias("segments"),
                max_diff.alias("differences"),
            )

        min_match_size = _int_div(size * num + denom - 1, denom)
        return F.transform(
            F.sequence(F.length(F.bin(min_match_size)), F.length(F.bin(size))),
            build_band_struct,
        )

    def changes(self, text: bytes, pivot: bytes) -> tuple[np.ndarray, int]:
        """Return the symmetric difference of two texts' shingle hashes, and its prefix length for prefix filtering.

        A set that matches the text but not the pivot shares at least one change in any subset of that length.
        This holds because, at a threshold of k / w, a shared addition moves it w closer to matching and a shared
        removal k closer, while a change that is not shared contributes w + k less.
        """
        text_hashes = self.hashes(text)
        pivot_hashes = self.hashes(pivot)
        added = np.setdiff1d(text_hashes, pivot_hashes, assume_unique=True)
        removed = np.setdiff1d(pivot_hashes, text_hashes, assume_unique=True)
        num, denom = self.threshold.as_integer_ratio()
        prefix_length = -(-(denom * len(added) + num * len(removed)) // (denom + num))
        return np.concatenate([added, removed]).view(np.int64), prefix_length

    def links(self, probes: list[bytes], members: list[bytes]) -> np.ndarray:
        """Return the probe-by-member match matrix, comparing actual shingles rather than hashes.

        The symmetric difference of two sets equals that of their diffs against a pivot set. These diffs are
        small for near-duplicates.
        """
        pivot = self.shingles(members[0])
        sizes, changes = [], []
        for shingles in map(self.shingles, chain(members, probes)):
            sizes.append(len(shingles))
            changes.append([b" ".join(shingle) for shingle in shingles ^ pivot])
        sizes = np.array(sizes)
        offsets = sizes_to_offsets(list(map(len, changes)))
        codes, uniques = pd.factorize(np.fromiter(chain.from_iterable(changes), object))

        n = len(members)
        overlaps = np.empty((len(probes), n), np.int64)
        member_codes = codes[: offsets[n]]
        member_indices = np.repeat(np.arange(n), np.diff(offsets[: n + 1]))
        for row, start, end in zip(overlaps, offsets[n:], offsets[n + 1 :]):
            is_changed = np.zeros(len(uniques), bool)
            is_changed[codes[start:end]] = True
            row[:] = np.bincount(
                member_indices[is_changed.take(member_codes)], minlength=n
            )
        n_changes = np.diff(offsets)
        differences = n_changes[n:, None] + n_changes[:n] - 2 * overlaps
        num, denom = self.threshold.as_integer_ratio()
        return differences * (denom + num) <= (sizes[n:, None] + sizes[:n]) * (
            denom - num
        )


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
