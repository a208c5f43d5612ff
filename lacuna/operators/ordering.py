"""Assign row numbers without moving a whole table or a large group into a single task.

Rows are range-partitioned into similarly sized partitions, so a large group spans many of them. Each
partition numbers its own rows, and only the per-partition row counts go through a cumulative sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lacuna.workspace import materialize


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a global 1-based row number. ``order_by`` must not produce ties."""
    return _add_position(_sort_into_partitions(df, order_by)).drop("_slice", "_serial")


def with_group_row_numbers(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    position: bool = False,
) -> DataFrame:
    """Number rows within nested groups. Group keys must be non-null and ``order_by`` must not produce ties.

    For each column in ``group_keys``, ``<column>_place`` is the 1-based row number within the group defined
    by that column and the preceding ones, and ``<column>_rows`` is the group size. Set ``position`` to
    also add a global row number.
    """
    sorted_df = _sort_into_partitions(df, [*group_keys, *order_by])
    partition_counts = _count_group_partition_rows(sorted_df, group_keys)
    window_columns = {}
    for depth, column in enumerate(group_keys, start=1):
        window = Window.partitionBy(*group_keys[:depth])
        window_columns[f"{column}_place"] = _row_number_offset(window.orderBy("_first"))
        window_columns[f"{column}_rows"] = F.sum("_rows").over(window)
    offsets = partition_counts.withColumns(window_columns).drop("_first", "_rows")
    row_numbers = {
        f"{column}_place": F.col(f"{column}_place") + F.col("_serial")
        for column in group_keys
    }
    numbered = _add_position(sorted_df) if position else sorted_df
    return (
        numbered.join(offsets, [*group_keys, "_slice"])
        .withColumns(row_numbers)
        .drop("_slice", "_serial")
    )


def with_blocks(
    df: DataFrame, order_by: Sequence[Column | str], block_size: int
) -> DataFrame:
    """Materialize ``df`` with a unique ``row_id`` and a ``block`` id shared by up to ``block_size`` consecutive rows."""
    sorted_df = _sort_into_partitions(df, order_by).withColumnRenamed(
        "_serial", "row_id"
    )
    return sorted_df.withColumn(
        "block", F.col("row_id") - F.col("row_id") % block_size
    ).drop("_slice")


def with_rank_by_count(df: DataFrame, count_column: str, rank_column: str) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows with a larger ``count_column``, so that ties share a rank.

    Only the distinct counts are sorted. Counts that sum to n have at most sqrt(2n) distinct values.
    """
    tie_counts = df.groupBy(count_column).agg(F.count("*").alias("_ties"))
    rank = (
        F.sum("_ties").over(Window.orderBy(F.desc(count_column))) - F.col("_ties") + 1
    )
    return df.join(
        tie_counts.select(count_column, rank.alias(rank_column)), count_column
    ).select(*df.columns, rank_column)


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give every later step the same partitions.
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(id_columns))


def _count_group_partition_rows(
    sorted_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    return sorted_df.groupBy(*group_keys, "_slice").agg(
        F.min("_serial").alias("_first"), F.count("*").alias("_rows")
    )


def _row_number_offset(ordered_window: WindowSpec) -> Column:
    """Return the offset to add to ``_serial`` so that numbering continues from the preceding partition counts."""
    return F.sum("_rows").over(ordered_window) - F.col("_rows") - F.col("_first") + 1


def _add_position(sorted_df: DataFrame) -> DataFrame:
    offset = _row_number_offset(Window.orderBy("_first")).alias("position")
    partition_offsets = _count_group_partition_rows(sorted_df, []).select(
        "_slice", offset
    )
    joined = sorted_df.join(F.broadcast(partition_offsets), "_slice")
    return joined.withColumn("position", F.col("position") + F.col("_serial"))
