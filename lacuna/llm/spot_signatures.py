"""Fingerprinting documents by their running prose, in built-in functions only.

Common words such as "the" are frequent in sentences and rare in menus and advertisements. Each one
anchors a signature: itself and the chain of content words after it. Documents are alike if their sets
of signatures are, and sets of very different lengths need not be compared at all (Theobald, Siddharth
and Paepcke, "SpotSigs", SIGIR 2008).
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.linking import with_components, with_representatives
from lacuna.operators.components import to_undirected_edges
from lacuna.operators.skew import find_hot_keys, salted_join, with_group_size
from lacuna.workspace import materialize

# Articles, forms of "to be" and the commonest other function words of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    the a an is are was be of and to in that it for on with as by this from
    der die das den dem des ein eine ist und zu von mit nicht sich auf für als
    le la les un une est et de du en que qui dans pour pas sur par avec
    el los las una es y del por con para no se su lo
    """.split())

# A text with fewer anchors than one in this many words is not prose in a language of the anchors.
_WORDS_PER_ANCHOR = 32

_POSTING_LIST_KEYS = ["partition", "signature"]


class FingerprintMatches(NamedTuple):
    """``members`` has ``doc_id, representative, component_id``, and ``pairs`` has ``doc_a, doc_b, likeness``."""

    members: DataFrame
    pairs: DataFrame


def spot_signatures(
    text: Column | str,
    *,
    anchors: Sequence[str] = COMMON_WORDS,
    chain: int = 2,
    distance: int = 1,
) -> Column:
    """The sorted, distinct 64-bit signatures of a whole text, in time linear in its length.

    Words are runs of letters and digits, in lower case. A signature hashes an anchor with ``chain`` of the
    content words after it, every ``distance``-th one, or with as many as are left. The start of the text
    is an anchor too. In a text with hardly any anchors, a chain starts at every content word. A text
    without words has one signature of all its characters, and a null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))

    def is_anchor(word: Column) -> Column:
        return word.isin(*anchors)

    def of_parts(words: Column, places: Column, content: Column) -> Column:
        def signature(anchor: Column, content_before: Column) -> Column:
            return F.xxhash64(
                anchor,
                *(
                    F.get(content, content_before + n * distance - 1)
                    for n in range(1, chain + 1)
                ),
            )

        # The anchor with n others before it, at place p, comes after p - n content words.
        anchored = F.transform(
            places, lambda place, n: signature(F.get(words, place), place - n)
        )
        return (
            F.when(
                F.size(words) == 0,
                F.array_compact(F.array(F.when(text != "", F.xxhash64(text)))),
            )
            .when(
                F.size(places) * _WORDS_PER_ANCHOR < F.size(words),
                F.transform(content, lambda _, place: signature(F.lit(""), place)),
            )
            .otherwise(F.array_append(anchored, signature(F.lit(""), F.lit(0))))
        )

    def of_words(words: Column) -> Column:
        places = F.array_compact(
            F.transform(words, lambda word, place: F.when(is_anchor(word), place))
        )
        parts = F.struct(
            places.alias("places"),
            F.filter(words, lambda word: ~is_anchor(word)).alias("content"),
        )
        return _evaluate_once(
            parts, lambda part: of_parts(words, part["places"], part["content"])
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(_evaluate_once(words, of_words)))


def fingerprint(signatures: Column | str) -> Column:
    """Signatures as one string, of 16 hexadecimal digits each. Equal texts have equal fingerprints."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")), ""
    )


def length_partition(n_signatures: Column, threshold: float) -> Column:
    """A number that differs by at most 1 between two sets with a Jaccard similarity of ``threshold`` or more."""
    # Partitions are a little wider than they have to be, so that rounding separates no such sets.
    return F.floor(
        F.log(F.greatest(n_signatures, F.lit(1))) / (1e-6 - math.log(threshold))
    )


def likeness(
    signatures: Column | str, others: Column | str, *, threshold: float = 0.05
) -> Column:
    """The Jaccard similarity of two sets of signatures, or 1 if both are empty.

    It is pruned to 0, without a look at the signatures, if their lengths alone keep it below ``threshold``.
    """
    size = F.size(signatures)
    other_size = F.size(others)
    apart = (
        F.abs(
            length_partition(size, threshold) - length_partition(other_size, threshold)
        )
        > 1
    )
    return (
        F.when(size + other_size == 0, 1.0)
        .when(
            apart
            | (F.least(size, other_size) / F.greatest(size, other_size) < threshold),
            0.0,
        )
        .otherwise(
            _evaluate_once(
                F.size(F.array_intersect(signatures, others)),
                lambda both: both / (size + other_size - both),
            )
        )
    )


def match_fingerprints(
    documents: DataFrame, *, threshold: float = 0.8, hubs: int = 4, **signature_options
) -> FingerprintMatches:
    """Group the ``doc_id, text`` rows whose ``spot_signatures`` match, with a likeness of at least ``threshold``.

    Documents with equal fingerprints are represented by their smallest id, and ``component_id`` is the
    smallest id that any chain of matches leads to. The pairs are matches between representatives, the
    smaller first, and are enough to connect every class.

    Each set is first compared with up to ``hubs`` sets that head its posting lists, which connects most of
    a group of near copies. After that only sets that are not yet connected are compared, so the group is
    never paired up. ``hubs`` changes no class; with 0, the pairs are all matches.

    Texts without signatures make one class that matches no other. Rows with one id are one document, that
    with the smallest signatures. Rows with a null id are left out, other columns are ignored, and an empty
    table gives no rows.
    """
    signatures = spot_signatures("text", **signature_options).alias("signatures")
    signed = documents.select(
        F.col("doc_id").cast("long").alias("id"), signatures
    ).dropna(subset="id")
    sets = materialize(
        signed.groupBy("id").agg(F.min("signatures").alias("signatures"))
    )
    digests = materialize(
        sets.select("id", F.sha2(fingerprint("signatures"), 256).alias("digest"))
    )
    items = materialize(with_representatives(digests).drop("digest"))
    leaders = items.filter(F.col("id") == F.col("leader"))
    index = _build_prefix_index(sets.join(leaders, "id", "left_semi"), threshold)

    def classes(of: DataFrame, links: DataFrame) -> DataFrame:
        return with_components(of, links.withColumn("n_links", F.lit(0))).select(
            "id", "leader", "component_id"
        )

    stars = _verify(_find_hub_pairs(index, hubs), sets, threshold)
    classed = materialize(index.join(classes(leaders, stars).drop("leader"), "id"))
    links = stars.union(
        _verify(_find_cross_component_pairs(classed, threshold), sets, threshold)
    )
    members = classes(items, links).toDF("doc_id", "representative", "component_id")
    return FingerprintMatches(members, links.toDF("doc_a", "doc_b", "likeness"))


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """``id, size, partition, signature`` for the rarest signatures of each set. Matching sets share one of them.

    A set needs to look no further once it has missed more signatures than a match can lack.
    """
    postings = materialize(
        sets.select("id", F.explode("signatures").alias("signature"))
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("sets", "signature"))).alias(
        "by_rarity"
    )
    ordered = (
        with_group_size(postings, ["signature"], "sets").groupBy("id").agg(by_rarity)
    )
    size = F.size("by_rarity")
    rarest = F.slice("by_rarity", 1, (size * (1 - threshold) + 1e-6).cast("int") + 1)
    partition = length_partition(size, threshold).alias("partition")
    entries = ordered.select("id", size.alias("size"), partition, F.inline(rarest))
    return materialize(entries.filter(F.col("sets") > 1).drop("sets"))


def _find_hub_pairs(index: DataFrame, hubs: int) -> DataFrame:
    """Each set with some of the sets that head its lists. Every list draws its own, so no odd one heads them all."""
    heads = index.groupBy(*_POSTING_LIST_KEYS).agg(
        F.min_by("id", F.xxhash64("id", "signature")).alias("hub")
    )
    headed = salted_join(index, heads, _POSTING_LIST_KEYS).filter(
        F.col("id") != F.col("hub")
    )
    in_lot_order = F.sort_array(
        F.collect_set(F.struct(F.xxhash64("id", "hub"), "hub"))
    )["hub"]
    chosen = headed.groupBy("id").agg(F.slice(in_lot_order, 1, hubs).alias("hubs"))
    return chosen.select("id", F.explode("hubs"))


def _find_cross_component_pairs(index: DataFrame, threshold: float) -> DataFrame:
    """The sets of different classes that share a signature, in equal or adjacent partitions and at matching lengths.

    Of two classes, the one with fewer sets under the signature visits the other, whose sets are spread over tasks.
    """
    counted = with_group_size(index, ["signature", "component_id"], "sets")
    entries = materialize(
        counted.select(
            "id",
            "size",
            *_POSTING_LIST_KEYS,
            F.struct("sets", "component_id").alias("host"),
        )
    )
    probes = entries.withColumnsRenamed(
        {"id": "probe", "size": "probe_size", "host": "home"}
    )
    probes = probes.withColumn(
        "partition",
        F.explode(F.sequence(F.col("partition") - 1, F.col("partition") + 1)),
    )
    visits = salted_join(
        probes,
        entries.select(*_POSTING_LIST_KEYS, "host").distinct(),
        _POSTING_LIST_KEYS,
    ).filter(F.col("home") < F.col("host"))
    met = salted_join(entries, visits, [*_POSTING_LIST_KEYS, "host"])
    length_ratio = F.least("size", "probe_size") / F.greatest("size", "probe_size")
    return met.filter(length_ratio >= threshold).select("probe", "id")


def _verify(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Stored ``source, target, likeness`` for those of some pairs of ids that match, each once."""
    pairs = materialize(to_undirected_edges(candidates.toDF("source", "target")))
    for end, hot in [(end, find_hot_keys(pairs, [end])) for end in pairs.columns]:
        pairs = salted_join(pairs, sets.toDF(end, f"{end}_set"), [end], hot=hot)
    alike = likeness("source_set", "target_set", threshold=threshold).alias("likeness")
    return materialize(
        pairs.select("source", "target", alike).filter(F.col("likeness") >= threshold)
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once. Named inside a lambda, it would be computed for every element."""
    return F.transform(F.array(value), lambda computed: use(computed))[0]
