"""Parallel reads of large source tables, range-partitioned on a numeric key.

Boundaries use key quantiles rather than a fixed stride, so gaps in the IDs do not produce empty partitions.
"""

from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A key histogram bucket: (min key, max key, row count).
Bucket = tuple[int, int, int]

_BUCKETS_PER_QUERY = 1_024

# Maximum boundary error, as a fraction of the rows per range.
_TOLERANCE = 0.02


@dataclass(frozen=True)
class JdbcTable:
    """A table, or a parenthesised subquery with an alias, in a relational database.

    ``properties`` are JDBC connection properties such as ``user`` and ``password``.
    """

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_in_ranges(
        self, spark: SparkSession, schema: StructType, key: str, n_ranges: int
    ) -> DataFrame:
        """Read the columns in ``schema`` using one JDBC connection per range of ``key``.

        The JDBC reader converts to the declared types, because casting afterwards would prevent
        predicate pushdown to the database.
        """
        properties = {"fetchsize": "10000", **self.properties}

        def run_query(query: str) -> list[Bucket]:
            rows = (
                spark.read.jdbc(
                    self.url, f"({query}) key_counts", properties=properties
                )
                .dropna()
                .collect()
            )
            return [tuple(map(int, row)) for row in rows]

        predicates = build_range_predicates(
            key, compute_range_boundaries(run_query, self.table, key, n_ranges)
        )
        reader = spark.read.option("customSchema", schema.toDDL())
        return reader.jdbc(
            self.url, self.table, predicates=predicates, properties=properties
        ).select(*schema.names)


def scan_in_ranges(df: DataFrame, key: str, n_ranges: int) -> DataFrame:
    """Scan a file-based copy of a source table by key range; each scan skips the other ranges' row groups."""
    boundaries = df.approxQuantile(
        key, _quantile_fractions(n_ranges), _TOLERANCE / n_ranges
    )
    return reduce(
        DataFrame.union,
        map(df.where, build_range_predicates(key, list(map(int, boundaries)))),
    )


def compute_range_boundaries(
    run_query: Callable[[str], list[Bucket]], table: str, key: str, n_ranges: int
) -> list[int]:
    """Compute key boundaries for ``n_ranges`` roughly equal partitions from a database-side histogram.

    ``run_query`` executes a SQL query. Buckets containing a boundary are subdivided until they are
    within tolerance or hold a single key.
    """
    fractions = _quantile_fractions(n_ranges)
    select_clause = (
        f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key, COUNT({key}) AS n_rows"
    )
    buckets = run_query(f"{select_clause} FROM {table}")
    while buckets:
        cumulative_counts = list(accumulate(n_rows for _, _, n_rows in buckets))
        boundary_buckets = [
            buckets[bisect_right(cumulative_counts, q * cumulative_counts[-1])]
            for q in fractions
        ]
        max_rows = _TOLERANCE * cumulative_counts[-1] / n_ranges
        oversized = [
            (low, high, n_rows)
            for low, high, n_rows in boundary_buckets
            if low < high and n_rows > max_rows
        ]
        if not oversized:
            return [low for low, _, _ in boundary_buckets]
        low, high, _ = oversized[0]
        bucket_expr = f"FLOOR(({key} - ({max(low, min(high, 0))})) / {(high - low) // _BUCKETS_PER_QUERY + 1})"
        bucket_query = f"SELECT {key}, {bucket_expr} AS key_slot FROM {table} WHERE {key} BETWEEN {low} AND {high}"
        buckets.remove(oversized[0])
        buckets = sorted(
            buckets
            + run_query(
                f"{select_clause} FROM ({bucket_query}) slotted GROUP BY key_slot"
            )
        )
    return []


def build_range_predicates(key: str, boundaries: Sequence[int]) -> list[str]:
    """Build SQL predicates for the ranges defined by ascending ``boundaries``.

    The outer ranges are unbounded and the first includes null keys, so every row matches exactly one
    predicate even if the table has grown since the boundaries were computed.
    """
    if not boundaries:
        return ["1 = 1"]
    return [
        f"({key} < {boundaries[0]} OR {key} IS NULL)",
        *(f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(boundaries)),
        f"{key} >= {boundaries[-1]}",
    ]


def _quantile_fractions(n_ranges: int) -> list[float]:
    if n_ranges < 1:
        raise ValueError(f"ranges must be at least 1, not {n_ranges}")
    return [i / n_ranges for i in range(1, n_ranges)]
