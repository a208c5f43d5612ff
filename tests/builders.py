"""Helpers for building small input tables row by row."""

import uuid
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lacuna.sources.schemas import TABLE_SCHEMAS
from lacuna.sources.tables import table_path
from lacuna.vocabulary import P_COMMON_NAME, P_INSTANCE_OF, P_OF


class Tables:
    """Collects rows for all input tables. Unspecified columns default to null."""

    def __init__(self):
        self.rows = {table: [] for table in TABLE_SCHEMAS}
        self._ids = count(1)

    def add(self, table: str, *values) -> None:
        self.rows[table].append(dict(zip(TABLE_SCHEMAS[table].names, values)))

    def term(self, entity, term_type, text, language="en", **columns) -> int:
        row = _term_row(next(self._ids), entity, term_type, text, language) | columns
        self.rows["entity_terms"].append(row)
        return row["term_row_id"]

    def statement(
        self,
        subject,
        property_id,
        value,
        value_type="item",
        language=None,
        best_rank=True,
    ) -> str:
        statement_id = f"S{next(self._ids)}"
        self.add(
            "entity_statements",
            statement_id,
            subject,
            property_id,
            value,
            value_type,
            language,
            best_rank,
        )
        return statement_id

    def item(self, entity, class_id, *, groups=(), common_name=None, **terms) -> None:
        """Add an instance of a class, with English terms passed as ``term_type=text``."""
        statement_id = self.statement(entity, P_INSTANCE_OF, class_id)
        for group in groups:
            self.add("statement_qualifiers", statement_id, P_OF, group)
        if common_name:
            self.statement(entity, P_COMMON_NAME, common_name, "string", "en")
        for term_type, text in terms.items():
            self.term(entity, term_type, text)

    def edit(
        self,
        kind,
        row_id,
        timestamp: datetime,
        entity=None,
        term_type=None,
        text=None,
        language="en",
        **columns,
    ):
        metadata = {
            "edit_id": next(self._ids),
            "edit_kind": kind,
            "edited_at": timestamp,
            "logged_at": timestamp,
        }
        self.rows["term_edits"].append(
            metadata | _term_row(row_id, entity, term_type, text, language) | columns
        )

    def lines(self, table: str, *texts: str) -> None:
        for text in texts:
            self.add(table, next(self._ids), text)

    def write(self, data_dir: Path) -> str:
        for table, rows in self.rows.items():
            append_rows(data_dir, table, rows)
        return str(data_dir)


def append_rows(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append the rows to a table as a single Parquet file."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), temp_path
    )
    temp_path.rename(table_dir / temp_path.name.lstrip("."))


def _term_row(row_id, entity, term_type, text, language) -> dict:
    return {
        "term_row_id": row_id,
        "term_full_entity_id": entity,
        "term_entity_type": "item",
        "term_language": language,
        "term_type": term_type,
        "term_text": text,
    }
