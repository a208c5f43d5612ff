"""Operators for applying the term table's change data capture (CDC) feed.

Each edit carries the full after-image of its row, so only the latest edit per row matters. Edits are
ordered by ``edited_at``, with ties going to the largest ``edit_id``. Arrival order is irrelevant.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def is_delete() -> Column:
    """Return whether an edit is a delete. Any other edit is treated as an upsert."""
    return F.col("edit_kind").eqNullSafe(DELETE)


def last_edits(edits: DataFrame, *per: str) -> DataFrame:
    """Return the latest edit for each ``term_row_id`` and any additional grouping columns in ``per``."""
    keys = ["term_row_id", *per]
    payload = F.struct(*(name for name in edits.columns if name not in keys))
    latest_edits = edits.groupBy(*keys).agg(
        F.max_by(payload, F.struct("edited_at", "edit_id")).alias("edit")
    )
    return latest_edits.select(*keys, "edit.*")


def merge_edits(rows: DataFrame) -> DataFrame:
    """Merge edits and imported rows (null ``edit_id``) into the latest record per ``term_row_id``.

    Deletes are kept as tombstones so that a late-arriving older edit cannot undo them. Only the edits
    are aggregated; the much larger set of imported rows goes through an anti join.
    """
    is_edit = F.col("edit_id").isNotNull()
    latest_edits = last_edits(rows.filter(is_edit))
    return latest_edits.unionByName(
        rows.filter(~is_edit).join(latest_edits, "term_row_id", "left_anti")
    )


def build_before_after_snapshot(terms: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the pre- and post-edit term table in one pass, flagging rows as existing ``before`` and/or ``after``."""
    latest_edits = last_edits(edits)
    changed_keys = latest_edits.select("term_row_id", F.lit(False).alias("after"))
    base_rows = (
        terms.join(changed_keys, "term_row_id", "left")
        .fillna({"after": True})
        .withColumn("before", F.lit(True))
    )
    upserts = latest_edits.filter(~is_delete()).withColumns(
        {"before": F.lit(False), "after": F.lit(True)}
    )
    return base_rows.unionByName(upserts.select(*base_rows.columns))


def build_daily_versions(terms: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of end-of-day term row versions, with ``valid_from`` and ``valid_until`` dates.

    ``valid_from`` is null for the original version from the term table. ``valid_until`` is exclusive,
    and null for the current version.
    """
    dated_edits = edits.withColumn("valid_from", F.to_date("edited_at"))
    first_edits = dated_edits.groupBy("term_row_id").agg(
        F.min("valid_from").alias("valid_until")
    )
    base_rows = terms.join(first_edits, "term_row_id", "left").withColumn(
        "valid_from", F.lit(None).cast("date")
    )
    next_edit_date = F.lead("valid_from").over(
        Window.partitionBy("term_row_id").orderBy("valid_from")
    )
    edited_rows = (
        last_edits(dated_edits, "valid_from")
        .withColumn("valid_until", next_edit_date)
        .filter(~is_delete())
    )
    return base_rows.unionByName(edited_rows.select(*base_rows.columns))
