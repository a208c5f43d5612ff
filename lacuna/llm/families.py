"""Candidate verification for the Jaccard join, grouped by family to avoid all-pairs comparison of near duplicates.

A family is a group of sets that probe the same posting lists, and its centre is the most representative set.
Each set is first verified against its centre, which resolves most of a near-duplicate cluster in linear time.
Unmatched sets and cross-family probes are then verified against the members in tiles of bounded size.

In large families, prefix filtering limits the members compared. A set that does not match the centre can
match a member only if it shares more than half of that member's changes from the centre, so it must share
at least one change from the rarer half.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions.aggregates import collect_ordered
from lacuna.llm.batches import to_utf8_bytes
from lacuna.llm.linking import assign_tiles, link_tiles, compute_tile_loads
from lacuna.llm.shingles import Shingling
from lacuna.operators.reshaping import union_by_name
from lacuna.operators.skew import find_hot_keys, salted_join, with_group_size
from lacuna.workspace import broadcast_if_small, materialize

# Approximate bytes of text on each side of a tile.
BLOCK_BYTES = 1_500_000

# A family is considered large if its tiles would exceed this many blocks in total.
LARGE_FAMILY_BLOCKS = 64

_CHANGE_KEYS = ["family", "change"]


def verify_candidates(
    allocations: DataFrame, texts: DataFrame, shingling: Shingling, *, all_links: bool
) -> DataFrame:
    """Return enough ``link_tiles`` rows to build the connected components or, with ``all_links``, to count every link.

    ``allocations`` has columns ``id, weight, cost, probed, posted`` and ``texts`` has ``id, copies, text``.
    Both must be materialized.
    """
    families = _assign_families(allocations)
    members = families.select("family", "id", "weight")
    cross_probes = _find_cross_family_probes(families)

    def compare(probes: pa.Table, block: pa.Table) -> np.ndarray:
        return shingling.links(
            to_utf8_bytes(probes["text"]), to_utf8_bytes(block["text"])
        )

    def verify(probes: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
        return link_tiles(
            assign_tiles(probes, targets, keys, BLOCK_BYTES).join(texts, "id"), compare
        )

    if all_links:
        all_probes = cross_probes.withColumn("mutual", F.lit(False)).unionByName(
            members.withColumn("mutual", F.lit(True))
        )
        return verify(materialize(all_probes), members, ["family"])
    centres = members.select("family", "family.id", F.lit(1).alias("weight")).distinct()
    centre_links = verify(
        centres.withColumn("mutual", F.lit(False)), members, ["family"]
    )
    matched_ids = centre_links.select(F.col("target").alias("id"))
    unmatched = members.filter(F.col("id") != F.col("family.id")).join(
        matched_ids, "id", "left_anti"
    )
    probes, targets = _assign_branches(
        materialize(cross_probes.unionByName(unmatched)), members, texts, shingling
    )
    return centre_links.union(
        verify(probes.withColumn("mutual", F.lit(False)), targets, ["family", "branch"])
    )


def _assign_families(allocations: DataFrame) -> DataFrame:
    """Add ``family``: the ``cost, id`` of the highest-cost (most representative) set within two probe hops."""
    own_family = F.struct("cost", "id").alias("family")
    hubs = (
        allocations.select(own_family, F.explode("posted").alias("list"))
        .groupBy("list")
        .agg(F.max("family").alias("hub"))
    )
    probes = salted_join(
        allocations.select("id", own_family, F.explode("probed").alias("list")),
        hubs,
        ["list"],
        "left",
    )
    one_hop = materialize(
        probes.groupBy("id").agg(F.max(F.greatest("family", "hub")).alias("family"))
    )
    two_hop = salted_join(
        one_hop.select("id", F.col("family.id").alias("via")),
        one_hop.toDF("via", "family"),
        ["via"],
    )
    return materialize(allocations.join(two_hop.drop("via"), "id"))


def _find_cross_family_probes(families: DataFrame) -> DataFrame:
    """Return ``family, id, weight`` for sets whose probed lists contain members of a higher-cost family.

    Matching sets find each other symmetrically, so the higher-cost family does not need to probe in reverse.
    """
    probes = families.select(
        "id", "weight", "family", F.explode("probed").alias("list")
    )
    hot_keys = find_hot_keys(probes, ["list", "family"])
    postings = families.select(
        F.col("family").alias("host"), F.explode("posted").alias("list")
    ).distinct()
    family_pairs = (
        probes.select("list", "family")
        .distinct()
        .join(postings, "list")
        .filter(F.col("host") > F.col("family"))
    )
    cross_probes = salted_join(probes, family_pairs, ["list", "family"], hot=hot_keys)
    return cross_probes.select(F.col("host").alias("family"), "id", "weight").distinct()


def _assign_branches(
    probes: DataFrame, members: DataFrame, texts: DataFrame, shingling: Shingling
) -> tuple[DataFrame, DataFrame]:
    """Add a ``branch`` blocking key to probes and members, dropping families that have no probes.

    All rows use branch 0, except in large families where blocking by change shuffles less text. In those,
    the centre is the only member of branch 0, and changes are bucketed into branches of about one block each.
    """
    loads = materialize(compute_tile_loads(probes, members, ["family"], BLOCK_BYTES))
    default_branch = F.lit(0).cast("long").alias("branch")
    all_probes = probes.select("*", default_branch)
    all_members = members.join(loads, "family", "left_semi").select("*", default_branch)
    large_families = loads.filter(F.col("load") > LARGE_FAMILY_BLOCKS * BLOCK_BYTES)
    if large_families.isEmpty():
        return all_probes, all_members

    centres = large_families.select(
        "family", "family.id", F.lit(1).alias("weight"), default_branch
    )
    centre_texts = materialize(
        centres.join(texts, "id").select("family", F.col("text").alias("centre"))
    )
    # Treat cross-family probes as members too: one that matches the centre is found by unmatched sets, not vice versa.
    sets = union_by_name(probes.withColumn("probes", F.lit(True)), members).groupBy(
        *members.columns
    )
    diffs = _diff_against_centres(
        sets.agg(F.max("probes").alias("probes")), texts, centre_texts, shingling
    )
    probe_changes = diffs.filter("probes")
    rarest_changes = materialize(_keep_rarest_changes(diffs))
    # Editing one word changes several shingles. Those changes occur in the same sets, so they hash to the same branch.
    signatures = rarest_changes.groupBy(*_CHANGE_KEYS).agg(
        F.bit_xor(F.xxhash64("id")).alias("holders")
    )
    change_loads = materialize(
        compute_tile_loads(
            probe_changes, rarest_changes, _CHANGE_KEYS, BLOCK_BYTES
        ).join(signatures, _CHANGE_KEYS)
    )
    branched_loads = large_families.join(
        change_loads.groupBy("family").agg(F.sum("load").alias("branched")),
        "family",
        "left",
    ).fillna(0)
    split_families = broadcast_if_small(
        branched_loads.filter(F.col("branched") < F.col("load")).drop("load")
    )
    branch = F.pmod("holders", F.ceil(F.col("branched") / BLOCK_BYTES)) + 1
    branches = change_loads.join(split_families, "family").select(
        *_CHANGE_KEYS, branch.alias("branch")
    )

    def join_branches(df: DataFrame) -> DataFrame:
        return (
            salted_join(df, branches, _CHANGE_KEYS)
            .select(*all_probes.columns)
            .distinct()
        )

    default_members = all_members.join(split_families, "family", "left_anti").union(
        centres.join(split_families, "family", "left_semi")
    )
    return all_probes.union(join_branches(probe_changes)), default_members.unionByName(
        join_branches(rarest_changes)
    )


def _diff_against_centres(
    sets: DataFrame, texts: DataFrame, centres: DataFrame, shingling: Shingling
) -> DataFrame:
    """Diff each set against its family's centre, skipping families that are not in ``centres``.

    Return one row per set and ``change``, with the set's prefix-filter length in ``telling``.
    """

    @F.arrow_udf("changes array<long>, telling int")
    def compute_diffs(set_texts: pa.Array, centre_texts: pa.Array) -> pa.Array:
        results = map(
            shingling.changes, to_utf8_bytes(set_texts), to_utf8_bytes(centre_texts)
        )
        return pa.array(
            results, pa.struct({"changes": pa.list_(pa.int64()), "telling": pa.int32()})
        )

    family_sets = sets.join(centres, "family", "left_semi")
    paired = salted_join(
        family_sets.join(texts, "id"),
        centres,
        ["family"],
        hot=find_hot_keys(family_sets, ["family"]),
    )
    diffs = materialize(
        paired.select(*sets.columns, compute_diffs("text", "centre").alias("found"))
    )
    return diffs.select(
        *sets.columns, "found.telling", F.explode("found.changes").alias("change")
    )


def _keep_rarest_changes(changes: DataFrame) -> DataFrame:
    """Keep the least frequent changes of each set, up to the count in its ``telling`` column."""
    per_set = with_group_size(changes, _CHANGE_KEYS, "holders").groupBy(
        "family", "id", "weight", "telling"
    )
    ordered = per_set.agg(
        collect_ordered(F.col("change"), F.col("holders")).alias("changes")
    )
    return ordered.select(
        "family",
        "id",
        "weight",
        F.explode(F.slice("changes", 1, "telling")).alias("change"),
    )
