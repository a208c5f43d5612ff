"""Helpers for comparing job output with its SQL specification or with expected rows."""

import gzip
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lacuna.sources.schemas import TABLE_SCHEMAS
from lacuna.sources.tables import table_path
from lacuna.specs import with_definitions


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, table))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def run_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query against the tables in ``data_dir`` and the shared definitions, and return its rows."""
    with connect(data_dir) as connection:
        return connection.execute(with_definitions(sql)).fetchall()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of plain tuples for order-independent comparison."""
    return Counter(
        _normalize_value(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query run against ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.execute(sql)
        assert result_df.columns == [column[0] for column in expected.description]
        assert_rows_equal(result_df, expected.fetchall())


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of Spark's plain or gzipped text part files, in file order."""
    lines = []
    for path in sorted(output_dir.glob("part-*")):
        content = (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        lines += content.decode().split("\n")[:-1]
    return lines


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return f"{value:.12g}" if isinstance(value, float) else value
