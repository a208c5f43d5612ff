"""Incremental refresh of the study's taxon profiles from the term table's change feed."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.changes import is_delete, last_edits
from lacuna.operators.facts import common_name_facts, term_facts
from lacuna.operators.narrowing import bloom_prefilter
from lacuna.operators.patterns import instances_of, is_item_term, filter_to_entities
from lacuna.operators.profiles import fact_profiles, is_sampled
from lacuna.operators.reshaping import union_by_name
from lacuna.sources.tables import read_statements, read_terms
from lacuna.sources.versioned import VersionedTable
from lacuna.streaming.edits import get_latest_edits_table
from lacuna.streaming.runner import BATCH_BYTES, cached, read_stream, run_stream
from lacuna.vocabulary import ENGLISH, P_COMMON_NAME, TAXON
from lacuna.workspace import materialize, output_path

_PROFILE_SCHEMA = "struct<description:string,labels:array<string>,aliases:array<string>,common_names:array<string>>"
_ENTITY_ID_COLUMN = "term_full_entity_id"


def read_current_sample(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the current profiles of the sampled taxons, maintained by ``stream_taxon_profile_refresh``."""
    return (
        _get_profile_history_table(spark, job_dir)
        .read()
        .select("entity", "after.*")
        .filter(is_sampled())
    )


def stream_taxon_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH,
    common_name_property: str = P_COMMON_NAME,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> DataFrame:
    """Refresh the sampled taxons' profiles and report their status in the sample: entered, left, changed or same.

    Each batch rebuilds profiles only for the taxons that its term rows reference or previously referenced,
    which retracts deleted and reassigned terms. Statements are read once at startup.
    """
    job_dir = output_path(spark, output_dir, "taxon_profile_refresh")
    history_table = _get_profile_history_table(spark, job_dir)
    edits_table = get_latest_edits_table(spark, job_dir)
    statements = read_statements(spark, data_dir)
    base_terms = read_terms(spark, data_dir).filter(is_item_term(language))
    taxons = materialize(instances_of(statements, class_id))
    common_names = materialize(
        filter_to_entities(
            common_name_facts(statements, language, common_name_property), taxons
        )
    )

    def build_profiles(
        entities: DataFrame, terms: DataFrame, version: int
    ) -> DataFrame:
        facts = union_by_name(
            entities,
            filter_to_entities(
                union_by_name(term_facts(terms, language), common_names), entities
            ),
        )
        profiles = fact_profiles(facts).filter(is_sampled() | F.lit(version > 0))
        profile_struct = F.struct(*profiles.drop("entity").columns)
        history_rows = profiles.select(
            "entity",
            F.lit(version).cast("bigint"),
            F.when(F.lit(version == 0), profile_struct),
            profile_struct,
        )
        return history_rows.toDF("entity", "version", "before", "after")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit profiles before edits so that a retried profile write still sees each row's previous entity.
        if history_table.latest_version() <= batch_id:
            previous_edits = edits_table.read()
            with cached(
                taxons.join(
                    _find_affected_entities(batch_df, base_terms, previous_edits),
                    "entity",
                    "left_semi",
                )
            ) as affected_taxons:
                terms = _get_current_terms(
                    affected_taxons,
                    base_terms,
                    last_edits(previous_edits.unionByName(batch_df)),
                )
                history_table.upsert(
                    build_profiles(affected_taxons, terms, batch_id + 1), batch_id + 1
                )
        edits_table.upsert(batch_df, batch_id)

    if history_table.latest_version() is None:
        history_table.upsert(build_profiles(taxons, base_terms, 0), 0)
    run_stream(
        read_stream(spark, data_dir, "term_edits", batch_bytes),
        write_batch,
        job_dir,
        every,
    )

    was_sampled = F.col("before").isNotNull()
    status = F.when(~was_sampled, "entered").when(~is_sampled(), "left")
    status = status.when(F.col("before") == F.col("after"), "same").otherwise("changed")
    sample_history = (
        history_table.read().select("*", "after.*").filter(was_sampled | is_sampled())
    )
    return sample_history.select("entity", status.alias("status"), "after.*")


def _get_profile_history_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the table of each taxon's latest profile (``after``) and, if initially sampled, its baseline (``before``)."""

    def merge(df: DataFrame) -> DataFrame:
        before = F.first("before", ignorenulls=True)
        after = F.max_by("after", "version")
        return (
            df.groupBy("entity").agg(F.max("version"), before, after).toDF(*df.columns)
        )

    schema = f"entity string, version bigint, before {_PROFILE_SCHEMA}, after {_PROFILE_SCHEMA}"
    return VersionedTable(spark, posixpath.join(job_dir, "profiles"), schema, merge)


def _find_affected_entities(
    batch_df: DataFrame, base_terms: DataFrame, previous_edits: DataFrame
) -> DataFrame:
    """Return each ``entity`` that an edited term row references in the batch, the base table or its previous edit."""
    previous_refs = bloom_prefilter(
        union_by_name(base_terms, previous_edits).select(
            "term_row_id", _ENTITY_ID_COLUMN
        ),
        batch_df,
        "term_row_id",
    )
    previous_refs = previous_refs.join(
        batch_df.select("term_row_id").distinct(), "term_row_id", "left_semi"
    )
    return (
        union_by_name(batch_df, previous_refs)
        .select(F.col(_ENTITY_ID_COLUMN).alias("entity"))
        .distinct()
    )


def _get_current_terms(
    entities: DataFrame, base_terms: DataFrame, latest_edits: DataFrame
) -> DataFrame:
    """Return all term rows of ``entities`` after applying ``latest_edits``. May include some rows of other entities."""
    unedited_terms = bloom_prefilter(
        base_terms, entities.toDF(_ENTITY_ID_COLUMN), _ENTITY_ID_COLUMN
    ).join(latest_edits, "term_row_id", "left_anti")
    return unedited_terms.unionByName(
        latest_edits.filter(~is_delete()).select(*base_terms.columns)
    )
