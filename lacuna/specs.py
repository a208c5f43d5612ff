"""Reference SQL queries that specify the expected output of each job.

A job's specification is the ``.sql`` file of the same name next to its code. It is written in DuckDB
SQL, for clarity rather than scale, against views named after the input tables. The tests compare
every job with its specification. A ``${job}`` placeholder references the result of another job.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS_PATH = Path(__file__).with_name("graph_definitions.sql")


def spec_path(job: Callable) -> Path:
    """Return the path of the specification for ``job``. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def spec_sql(job: Callable) -> str:
    """Render the specification for ``job`` as a self-contained query."""

    def resolve_placeholder(match: re.Match) -> str:
        (referenced_path,) = _DEFINITIONS_PATH.parent.rglob(f"{match[1]}.sql")
        return f"({referenced_path.read_text('utf-8')})"

    return with_definitions(
        re.sub(r"\$\{(\w+)\}", resolve_placeholder, spec_path(job).read_text("utf-8"))
    )


def with_definitions(query: str) -> str:
    """Prefix ``query`` with the definitions shared by all specifications, such as taxon membership."""
    return f"{_DEFINITIONS_PATH.read_text('utf-8')}\nSELECT * FROM (\n{query}\n)"
