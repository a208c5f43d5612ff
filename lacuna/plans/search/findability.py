"""Rank of each item in a full-text search for its own label and description.

The search is modelled as follows. An entity is as relevant as the item itself if its names contain
every token of the label, and its searchable texts contain every token of the description. Ties are
broken by incoming links, then by stored search weight, then by id.

Running that query for every item would join all items that share a frequent token. Instead, candidates
are retrieved by the query's two rarest tokens and then verified against all its tokens. Matches are
ranked once per distinct query.

An entity's tokens are stored in an array column, so candidates can be verified without another shuffle.
Only entities with too many tokens for that have one row per token and are verified with joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.aggregates import collect_ordered
from lacuna.functions.text import words
from lacuna.operators.facts import searchable_facts
from lacuna.operators.narrowing import bloom_prefilter
from lacuna.operators.ordering import with_group_row_numbers
from lacuna.operators.patterns import item_links, item_terms, matches_any, search_weight
from lacuna.operators.sets import find_common_members
from lacuna.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_by_size,
    salted_join,
    with_group_size,
)
from lacuna.plans.search.competition import MAX_SUGGESTIONS
from lacuna.sources.tables import read_statements, read_terms
from lacuna.vocabulary import DESCRIPTION, ENGLISH, LABEL, NAME_TYPES
from lacuna.workspace import broadcast_if_small, materialize

# All token pairs are generated for entities with at most this many words. Does not affect results.
MAX_WORDS_IN_ROW = 48

# The columns that rank an entity within a query's matches, plus the id of the entity's own query.
_RANKING_COLUMNS = ("entity", "incoming_links", "weight", "own_search")


def search_findability(
    spark: SparkSession,
    data_dir: str,
    *,
    language: str = ENGLISH,
    page_size: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return each item's rank in a search for its own label and description.

    There is one row per item with a term in ``language``. If labels or descriptions conflict, the query
    uses the smallest, since that is the one users see. ``matches`` is the number of results, and hence the
    worst possible rank under a different weighting. An item is ``hard_to_reach`` if its ``place`` is beyond
    the first page, or if its query has no tokens, in which case both numbers are null.
    """
    terms = read_terms(spark, data_dir)
    statements = read_statements(spark, data_dir)
    entities = materialize(_build_entity_search_fields(terms, statements, language))
    items = entities.filter("has_terms").select(
        "entity", LABEL, DESCRIPTION, "incoming_links"
    )
    documents, long_doc_index = _build_search_tables(
        searchable_facts(terms, statements, language), entities
    )
    index = documents.select("entity", F.explode("held").alias("token")).union(
        long_doc_index
    )
    queries = materialize(
        _build_search_queries(items, index, find_hot_keys(index, ["token"]))
    )
    # A query containing a token unique to its entity needs no ranking.
    queries_to_rank = queries.filter(F.col("holders") > 1)
    single_match_queries = queries.filter(F.col("holders") == 1)
    queries_to_rank = materialize(queries_to_rank.drop("entity").distinct())
    ranked = _rank_matches(
        _match_short_documents(queries_to_rank, documents).union(
            _match_long_documents(queries_to_rank, documents, long_doc_index)
        )
    )
    item_ranks = ranked.union(single_match_queries.select("entity", F.lit(1), F.lit(1)))
    hard_to_reach = F.coalesce(F.col("place") > page_size, F.lit(True))
    return items.join(item_ranks, "entity", "left").withColumn(
        "hard_to_reach", hard_to_reach
    )


def _build_entity_search_fields(
    terms: DataFrame, statements: DataFrame, language: str
) -> DataFrame:
    """Return each entity's query fields (label, description) and ranking signals (weight, incoming links)."""
    text_aggs = [
        F.min(F.when(F.col("term_type") == term_type, F.col("text"))).alias(term_type)
        for term_type in (LABEL, DESCRIPTION)
    ]
    entity_terms = (
        item_terms(terms, language).groupBy("entity").agg(*text_aggs, search_weight())
    )
    in_degrees = (
        item_links(statements)
        .filter(F.col("entity") != F.col("target"))
        .groupBy("target")
        .agg(F.count_distinct("entity"))
        .toDF("entity", "incoming_links")
    )
    return (
        entity_terms.withColumn("has_terms", F.lit(True))
        .join(in_degrees, "entity", "full")
        .fillna(0)
    )


def _hash_tokens(name: Column, text: Column) -> Column:
    """Return the distinct token hashes of ``name`` and ``text``. The same word hashes differently in each field."""

    def hash_words(field: str, value: Column) -> Column:
        return F.transform(
            words(F.coalesce(value, F.lit(""))),
            lambda word: F.xxhash64(F.lit(field), word),
        )

    return F.array_union(hash_words("name", name), hash_words("text", text))


def _search_id(tokens: Column) -> Column:
    return F.xxhash64(F.sort_array(tokens))


def _build_search_tables(
    facts: DataFrame, entities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build and materialize the document table and the inverted index for long documents.

    The document table has each entity's ranking columns and its token array, ``held``. For long documents
    the array is empty, and the tokens are stored as distinct ``entity, token`` rows in the index.
    """
    length_flags = facts.groupBy("entity").agg(
        (F.sum(F.size(words(F.col("value")))) > MAX_WORDS_IN_ROW).alias("is_long")
    )
    facts = facts.join(
        broadcast_if_small(length_flags.filter("is_long")), "entity", "left"
    )
    tokens = _hash_tokens(
        F.when(matches_any("field", NAME_TYPES), F.col("value")), F.col("value")
    )
    doc_tokens = F.array_distinct(
        F.flatten(F.collect_list(F.when(F.isnull("is_long"), tokens)))
    )
    ranking_fields = entities.withColumn(
        "own_search", _search_id(_hash_tokens(F.col(LABEL), F.col(DESCRIPTION)))
    )
    documents = (
        facts.groupBy("entity")
        .agg(doc_tokens.alias("held"))
        .join(ranking_fields.select(*_RANKING_COLUMNS), "entity", "left")
    )
    long_doc_index = (
        facts.filter("is_long")
        .select("entity", F.explode(tokens).alias("token"))
        .distinct()
    )
    return materialize(documents.fillna(0, ["incoming_links", "weight"])), materialize(
        long_doc_index
    )


def _build_search_queries(
    items: DataFrame, index: DataFrame, hot_tokens: HotKeys
) -> DataFrame:
    """Return each entity's query ``tokens``, rarest first, and the rarest token's document frequency (``holders``)."""
    query_tokens = items.select(
        "entity",
        F.explode(_hash_tokens(F.col(LABEL), F.col(DESCRIPTION))).alias("token"),
    )
    tokens_by_frequency = collect_ordered(F.col("token"), F.col("count"))
    return (
        salted_join(
            query_tokens, index.groupBy("token").count(), ["token"], hot=hot_tokens
        )
        .groupBy("entity")
        .agg(tokens_by_frequency.alias("tokens"), F.min("count").alias("holders"))
    )


def _match_short_documents(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Match queries against documents whose tokens are stored in an array column.

    Token pairs are generated during the scan, and a Bloom filter prunes unqueried pairs before the shuffle.
    """
    rarest_tokens = F.slice("tokens", 1, 2)
    queries = queries.withColumn(
        "pair", F.xxhash64(F.array_min(rarest_tokens), F.array_max(rarest_tokens))
    )
    pairs = documents.withColumn("low", F.explode("held")).withColumn(
        "high", F.explode("held")
    )
    pairs = pairs.filter(F.col("low") <= F.col("high")).withColumn(
        "pair", F.xxhash64("low", "high")
    )
    filtered_pairs = bloom_prefilter(
        pairs.drop("low", "high"), queries, "pair", exploded=True
    )
    hot_pairs = find_hot_keys_by_size(
        queries.groupBy(F.xxhash64("pair")).agg(F.max("holders"))
    )
    candidates = salted_join(filtered_pairs, queries, ["pair"], hot=hot_pairs)
    matches = candidates.filter(
        F.forall("tokens", lambda token: F.array_contains("held", token))
    )
    return _select_ranking_columns(
        matches.withColumn("search", _search_id(F.col("tokens")))
    )


def _match_long_documents(
    queries: DataFrame, documents: DataFrame, index: DataFrame
) -> DataFrame:
    """Match queries against documents stored as one row per token in ``index``."""
    candidate_queries = queries.join(
        index.select("token").distinct(),
        F.get("tokens", 0) == F.col("token"),
        "left_semi",
    )
    candidate_queries = materialize(
        candidate_queries.select("tokens", _search_id(F.col("tokens")).alias("search"))
    )
    matches = _match_all_tokens(
        candidate_queries, index, find_hot_keys(index, ["token"])
    )
    return _select_ranking_columns(
        matches.join(documents.filter(F.size("held") == 0), "entity")
    )


def _select_ranking_columns(matches: DataFrame) -> DataFrame:
    is_own_query = F.col("search").eqNullSafe(F.col("own_search"))
    return matches.select(
        "search", *_RANKING_COLUMNS, is_own_query.alias("is_own")
    ).drop("own_search")


def _match_all_tokens(
    queries: DataFrame, index: DataFrame, hot_tokens: HotKeys
) -> DataFrame:
    """Return ``search, entity`` for each entity that contains all tokens of a query. Queries must be distinct."""
    first_token = F.get("tokens", 0)
    queries = queries.withColumns(
        {"first": first_token, "second": F.coalesce(F.get("tokens", 1), first_token)}
    )
    pair_matches = materialize(
        _find_entities_with_token_pairs(queries, index, hot_tokens)
    )
    candidates = salted_join(pair_matches, queries, ["first", "second"])
    required_tokens = candidates.select(
        "search",
        "entity",
        F.size("tokens").alias("needed"),
        F.explode("tokens").alias("token"),
    )
    match_counts = (
        required_tokens.join(index, ["entity", "token"], "left_semi")
        .groupBy("search", "entity", "needed")
        .count()
    )
    return match_counts.filter(F.col("count") == F.col("needed")).select(
        "search", "entity"
    )


def _find_entities_with_token_pairs(
    queries: DataFrame, index: DataFrame, hot_tokens: HotKeys
) -> DataFrame:
    """Return ``entity, first, second`` for each entity that contains both tokens of a queried pair.

    The tokens of each entity containing ``first`` are intersected with the tokens paired with ``first`` in queries.
    """
    query_pairs = queries.select(
        F.col("first").alias("set_id"), F.col("second").alias("member")
    ).distinct()
    pair_tokens = query_pairs.select(
        F.stack(F.lit(2), "set_id", F.lit(1), "member", F.lit(0)).alias(
            "token", "as_first"
        )
    )
    query_tokens = pair_tokens.groupBy("token").agg(F.sum("as_first").alias("size_b"))
    postings = materialize(
        salted_join(index, query_tokens, ["token"], hot=hot_tokens).withColumn(
            "set_a", F.xxhash64("entity")
        )
    )
    set_pairs = (
        with_group_size(postings, ["set_a"], "size_a")
        .filter(F.col("size_b") > 0)
        .withColumn("set_b", F.col("token"))
    )
    pair_matches = find_common_members(
        set_pairs, query_pairs.union(postings.select("set_a", "token"))
    )
    return pair_matches.select(
        "entity", F.col("token").alias("first"), F.col("member").alias("second")
    )


def _rank_matches(matches: DataFrame) -> DataFrame:
    """Rank matches per query and return each item's rank (``place``) and hit count (``matches``) for its own query."""
    self_matches = with_group_row_numbers(
        matches, ["search"], [F.desc("incoming_links"), F.desc("weight"), "entity"]
    ).filter("is_own")
    return self_matches.select(
        "entity",
        F.col("search_place").alias("place"),
        F.col("search_rows").alias("matches"),
    )
