"""Cluster candidate groups into connected components without materializing every link.

Exact duplicates are first collapsed into one representative (``leader``). Each candidate group is then
split into tiles, each pairing a bounded block of probes with a bounded block of members. A tile emits
per-item link counts and a spanning forest of its links, so its output is linear in its size.

Digests, representatives and components can be skewed join keys. They are joined against materialized
tables, so that adaptive execution can split skewed partitions when a table is too large to broadcast.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators.components import connected_components, to_undirected_edges
from lacuna.workspace import broadcast_if_small, materialize


def with_representatives(items: DataFrame) -> DataFrame:
    """Add each digest's minimum id (``leader``) and row count (``copies``) to materialized ``id, digest`` rows.

    An item with a null digest is its own representative.
    """
    groups = items.groupBy("digest").agg(
        F.min("id").alias("leader"), F.count("digest").alias("copies")
    )
    joined = items.join(
        broadcast_if_small(groups.filter(F.col("copies") > 1)), "digest", "left"
    )
    return joined.withColumns(
        {"leader": F.coalesce("leader", "id"), "copies": F.coalesce("copies", F.lit(1))}
    )


def assign_tiles(
    probes: DataFrame, members: DataFrame, keys: Sequence[str], block_weight: int
) -> DataFrame:
    """Union both sides, adding ``is_probe`` and ``tile`` so a probe and member with equal keys share exactly one tile.

    Both inputs need the ``keys``, ``id`` and ``weight`` columns. The total weight on each side of a tile is
    approximately bounded by ``block_weight``.
    """

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.ceil(F.sum("weight") / block_weight).alias(count_col)
        )

    grids = (
        count_blocks(probes, "rows")
        .join(count_blocks(members, "columns"), list(keys), "full")
        .fillna(1, ["rows", "columns"])
    )
    large_grids = broadcast_if_small(grids.filter(F.col("rows") * F.col("columns") > 1))

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replica_col: str, is_probe: bool
    ) -> DataFrame:
        with_grid = df.join(large_grids, list(keys), "left").fillna(
            1, [salt_col, replica_col]
        )
        salted = with_grid.withColumn(salt_col, F.pmod(F.xxhash64("id"), salt_col))
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        tile = F.struct(*keys, "rows", "columns")
        return replicated.withColumns({"tile": tile, "is_probe": F.lit(is_probe)}).drop(
            *keys, salt_col, replica_col
        )

    tiled_members = salt_and_replicate(members, "columns", "rows", is_probe=False)
    return salt_and_replicate(probes, "rows", "columns", is_probe=True).unionByName(
        tiled_members, allowMissingColumns=True
    )


def compute_tile_loads(
    probes: DataFrame, members: DataFrame, keys: Sequence[str], block_weight: int
) -> DataFrame:
    """Compute the ``load`` of each key present on both sides: the total weight of the tiles it would produce."""
    probes, members = (
        df.groupBy(*keys).agg(F.sum("weight").cast("double"))
        for df in (probes, members)
    )
    joined = probes.join(members, list(keys)).toDF(*keys, "probing", "probed")
    probe_weight = F.col("probing")
    member_weight = F.col("probed")
    load = probe_weight * F.ceil(member_weight / block_weight) + member_weight * F.ceil(
        probe_weight / block_weight
    )
    return joined.select(*keys, load.alias("load"))


def link_tiles(
    tiles: DataFrame, compare: Callable[[pa.Table, pa.Table], np.ndarray]
) -> DataFrame:
    """Return materialized ``source, target, n_links`` rows for tiled representatives with a ``copies`` count.

    ``compare`` returns the probe-by-member adjacency matrix. An output row is either an edge from source to
    target, or has a null target and adds to the source's link count. A probe marked ``mutual`` is also
    probed by the members, so it skips the pairs in which it has the larger id.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        probes = tile.filter(tile["is_probe"])
        members = tile.filter(pc.invert(tile["is_probe"]))
        # Row order is not guaranteed, so sort to make a retried task choose the same links.
        probes = probes.sort_by("id")
        members = members.sort_by("id")
        probe_ids = probes["id"].to_numpy()
        member_ids = members["id"].to_numpy()
        is_mutual = probes["mutual"].to_numpy()[:, None]
        adjacency = np.where(
            is_mutual, probe_ids[:, None] < member_ids, probe_ids[:, None] != member_ids
        )
        if adjacency.any():
            adjacency &= compare(probes, members)
        rows, columns = find_spanning_forest(adjacency)
        counts = np.concatenate(
            [
                adjacency @ members["copies"].to_numpy(),
                probes["copies"].to_numpy() @ adjacency,
            ]
        )
        linked_ids = np.concatenate([probe_ids, member_ids])[counts > 0]
        return pa.table(
            {
                "source": np.concatenate([probe_ids[rows], linked_ids]),
                "target": pa.concat_arrays(
                    [
                        pa.array(member_ids[columns]),
                        pa.nulls(len(linked_ids), pa.int64()),
                    ]
                ),
                "n_links": np.concatenate(
                    [np.zeros(len(rows), np.int64), counts[counts > 0]]
                ),
            }
        )

    return materialize(
        tiles.groupBy("tile").applyInArrow(
            link_tile, "source long, target long, n_links long"
        )
    )


def find_spanning_forest(adjacency: np.ndarray) -> tuple[list[int], list[int]]:
    """Return the row and column indices of the edges in a spanning forest of a bipartite adjacency matrix."""
    rows, columns = [], []
    roots = np.arange(adjacency.shape[1])
    for row in np.flatnonzero(adjacency.any(axis=1)).tolist():
        is_reached = np.bincount(roots[adjacency[row]], minlength=len(roots)) > 0
        reached_roots = np.flatnonzero(is_reached).tolist()
        rows += [row] * len(reached_roots)
        columns += reached_roots
        roots[is_reached[roots]] = reached_roots[0]
    return rows, columns


def with_components(items: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` (the minimum reachable id) to materialized items with a ``leader``."""
    components = materialize(
        connected_components(materialize(to_undirected_edges(links)))
    )
    min_ids = broadcast_if_small(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labelled = components.join(min_ids, "component").select(
        F.col("node").alias("leader"), "component_id"
    )
    link_counts = links.groupBy(F.col("source").alias("leader")).agg(
        F.sum("n_links").alias("n_links")
    )
    return items.join(
        broadcast_if_small(labelled.join(link_counts, "leader", "left")),
        "leader",
        "left",
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
            "component_id": F.coalesce("component_id", "leader"),
        }
    )
