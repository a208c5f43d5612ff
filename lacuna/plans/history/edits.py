"""Merge the change feed into the term table and measure its effect on completeness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.operators.changes import (
    build_before_after_snapshot,
    build_daily_versions,
    is_delete,
    merge_edits,
)
from lacuna.operators.patterns import item_terms
from lacuna.operators.reshaping import union_by_name
from lacuna.sources import schemas
from lacuna.sources.tables import read_table, read_terms
from lacuna.sources.versioned import VersionedTable
from lacuna.vocabulary import ENGLISH, TERM_TYPES
from lacuna.workspace import output_path


def term_edits_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into a stored copy of the term table and return its current rows.

    The first run copies the full term table. Each merge then writes only the changed rows as a new
    version, so the previous version stays readable if the job is interrupted. Feeds may overlap and
    may be merged in any order.
    """
    table = VersionedTable(
        spark,
        output_path(spark, output_dir, "current_terms"),
        schemas.TERM_EDITS,
        merge_edits,
    )
    if table.latest_version() is None:
        table.upsert(read_terms(spark, data_dir).to(schemas.TERM_EDITS), version=0)
    table.upsert(
        read_table(spark, data_dir, "term_edits"), version=table.latest_version() + 1
    )
    return table.read().filter(~is_delete()).select(*schemas.TERMS.names)


def completeness_change_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items that have a term before and after the edits, per language and term type.

    ``gained`` and ``lost`` show the churn that the net change hides.
    """
    snapshot = build_before_after_snapshot(
        read_terms(spark, data_dir), read_table(spark, data_dir, "term_edits")
    )
    exists_before = F.col("before")
    exists_after = F.col("after")
    return (
        item_terms(snapshot, term_types=None)
        .groupBy("language", "term_type", "entity")
        .agg(
            F.bool_or(exists_before).alias("before"),
            F.bool_or(exists_after).alias("after"),
        )
        .groupBy("language", "term_type")
        .agg(
            F.count_if(exists_before).alias("items_before"),
            F.count_if(exists_after).alias("items_after"),
            F.count_if(~exists_before).alias("gained"),
            F.count_if(~exists_after).alias("lost"),
        )
    )


def daily_completeness_trend(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH
) -> DataFrame:
    """Count items per term type (label, description, alias) at the end of every day with an edit.

    Uses running sums instead of building daily snapshots. Each row version contributes +1 to its item
    when it starts and -1 when it ends, and the item count changes on days when an item's running sum
    moves to or from zero. The null date sorts first and represents the baseline before any edits.
    """
    edits = read_table(spark, data_dir, "term_edits")
    versions = item_terms(
        build_daily_versions(read_terms(spark, data_dir), edits), language
    )
    end_delta = F.when(F.col("valid_until").isNotNull(), -1).otherwise(0)
    start_and_end = F.stack(
        F.lit(2), "valid_from", F.lit(1), "valid_until", end_delta
    ).alias("edit_date", "step")
    deltas = versions.select("entity", "term_type", start_and_end)
    daily_deltas = deltas.groupBy("entity", "term_type", "edit_date").agg(
        F.sum("step").alias("step")
    )
    active_count = F.sum("step").over(
        Window.partitionBy("entity", "term_type").orderBy("edit_date")
    )
    change = (active_count > 0).cast("int") - (active_count - F.col("step") > 0).cast(
        "int"
    )
    changes = daily_deltas.select("edit_date", "term_type", change.alias("change"))

    edit_dates = edits.select(
        F.to_date("edited_at").alias("edit_date"), F.lit(0).alias("change")
    )
    date_spine = edit_dates.withColumn("term_type", F.explode(F.lit(list(TERM_TYPES))))
    net_changes = (
        union_by_name(changes, date_spine)
        .groupBy("edit_date", "term_type")
        .agg(F.sum("change").alias("net_change"))
    )
    item_count = F.sum("net_change").over(
        Window.partitionBy("term_type").orderBy("edit_date")
    )
    trend = net_changes.select(
        "edit_date", "term_type", item_count.alias("items"), "net_change"
    )
    return trend.filter(F.col("edit_date").isNotNull())
