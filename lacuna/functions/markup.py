"""HTML fragments for report table cells.

Values are inserted without escaping. Pass untrusted input through ``escape_html`` first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lacuna.functions.presence import count_present
from lacuna.vocabulary import ENTITY_URL

# Report markup for an empty cell, a missing value within a cell, and the opening tag of a list.
DASH = "—"
MISSING = "NA"
LIST_START = '<ul style = "padding-left: 0;">'

HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def escape_html(text: Column) -> Column:
    """Replace HTML special characters with entities."""
    for character, entity in HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def fill_null_with_dash(text: Column) -> Column:
    """Replace null with a dash."""
    return F.coalesce(text, F.lit(DASH))


def entity_link(entity: Column, base_url: str = ENTITY_URL) -> Column:
    """Render a link to the entity's page, or an empty string if the id is null."""
    link = F.concat(
        F.lit(f'<a href="{base_url}'), entity, F.lit('">'), entity, F.lit("</a>")
    )
    return F.coalesce(link, F.lit(""))


def format_label_with_link(label: Column, entity: Column) -> Column:
    """Format an entity as ``label (link)``."""
    return F.concat(
        _fill_null_with_na(label), F.lit(" ("), entity_link(entity), F.lit(")")
    )


def list_markup(values: Column) -> Column:
    """Render an array as a bullet list, or a dash if it has no non-null elements."""
    entries = F.array_join(values, "</li><li>", MISSING)
    list_html = F.concat(F.lit(f"{LIST_START}<li>"), entries, F.lit("</li></ul>"))
    return F.when(count_present(values) > 0, list_html).otherwise(DASH)


def value_or_list(values: Column) -> Column:
    """Render a dash for an empty array, the plain value for one element, and a bullet list for several."""
    return F.when(
        F.array_size(values) == 1, fill_null_with_dash(F.get(values, 0))
    ).otherwise(list_markup(values))


def records_markup(records: Column) -> Column:
    """Render ``(item, label)`` structs as a table of links and labels, or a dash if there are none."""

    def render_row(record: Column) -> Column:
        cells = F.concat(
            entity_link(record["item"]),
            F.lit("</td><td>"),
            _fill_null_with_na(record["label"]),
        )
        return F.when(
            record["item"].isNotNull(),
            F.concat(F.lit("<tr><td>"), cells, F.lit("</td></tr>")),
        )

    rows = F.array_join(F.transform(records, render_row), "")
    return fill_null_with_dash(
        F.concat(F.lit("<table>"), F.nullif(rows, F.lit("")), F.lit("</table>"))
    )


def _fill_null_with_na(text: Column) -> Column:
    return F.coalesce(text, F.lit(MISSING))
