"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _column(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


TERMS = StructType(
    [
        _column("term_row_id", LongType(), "Unique id of the stored row"),
        _column(
            "term_entity_id",
            LongType(),
            "Number of the entity; items and properties share numbers",
        ),
        _column(
            "term_full_entity_id",
            StringType(),
            "Id of the entity as other tables name it",
        ),
        _column("term_entity_type", StringType(), "item or property"),
        _column("term_language", StringType(), "Code of the language of the text"),
        _column("term_type", StringType(), "label, description or alias"),
        _column("term_text", StringType(), "The term itself"),
        _column(
            "term_search_key",
            StringType(),
            "The text in lower case, without outer spaces",
        ),
        _column("term_weight", FloatType(), "Weight of the term in search results"),
    ]
)

STATEMENTS = StructType(
    [
        _column(
            "statement_id",
            StringType(),
            "Id of the statement; rows that share it are copies",
        ),
        _column("subject", StringType(), "Item that the statement is about"),
        _column("property", StringType(), "Id of the stated property"),
        _column("value", StringType(), "An item id or a literal"),
        _column(
            "value_type",
            StringType(),
            "item, string, external-id, time, quantity or url",
        ),
        _column("language", StringType(), "Language tag of a text value"),
        _column("best_rank", BooleanType(), "False for a superseded statement"),
    ]
)

QUALIFIERS = StructType(
    [
        _column("statement_id", StringType(), "Statement that is qualified"),
        _column("property", StringType(), "Id of the qualifying property"),
        _column("value", StringType(), "An item id or a literal"),
    ]
)

TERM_EDITS = StructType(
    [
        _column("edit_id", LongType(), "Id of the edit; rows that share it are copies"),
        _column("edited_at", TimestampNTZType(), "When the edit was made, in UTC"),
        _column("logged_at", TimestampNTZType(), "When the edit arrived, in UTC"),
        _column("edit_kind", StringType(), "insert, update or delete"),
        *TERMS.fields,
    ]
)

ENTITY_LIST = StructType(
    [
        _column("list_pos", LongType(), "Place in the list, from 1"),
        _column("entity", StringType(), "Id of the listed item"),
    ]
)

STAGED_ALIASES = StructType(
    [
        _column("entity", StringType(), "Id of the item"),
        _column("alias", StringType(), "One English alias of the item"),
    ]
)

STAGED_COMMON_NAMES = StructType(
    [
        _column("entity", StringType(), "Id of the item"),
        _column(
            "taxon_common_name", StringType(), "One English common name of the item"
        ),
    ]
)

LINES = StructType(
    [
        _column("line_no", LongType(), "Order of the line among all lines"),
        _column("line_text", StringType(), "The line without its line end"),
    ]
)

COMMONS_BINDINGS = StructType(
    [
        _column("item", StringType(), "Address of the commons item"),
        _column("item_label", StringType(), "Its label, or its bare id"),
        _column("item_desc", StringType(), "Its description"),
        _column("group_item", StringType(), "Address of a group that it stands for"),
        _column("group_label", StringType(), "Label of that group, or its bare id"),
        _column(
            "different_from", StringType(), "Address of an item that it differs from"
        ),
        _column(
            "different_from_label", StringType(), "Label of that item, or its bare id"
        ),
        _column("aliases", StringType(), "Its aliases, joined into one text"),
    ]
)

LANGUAGE_CODES = StructType(
    [
        _column("language_code", StringType(), "Code of the language"),
        _column("language_name", StringType(), "Its English name"),
        _column(
            "fallback_code", StringType(), "Language that its readers are shown next"
        ),
    ]
)

TABLE_SCHEMAS = {
    "entity_terms": TERMS,
    "entity_statements": STATEMENTS,
    "statement_qualifiers": QUALIFIERS,
    "term_edits": TERM_EDITS,
    "review_list": ENTITY_LIST,
    "staged_aliases": STAGED_ALIASES,
    "staged_common_names": STAGED_COMMON_NAMES,
    "rollup_lines": LINES,
    "extract_lines": LINES,
    "commons_bindings": COMMONS_BINDINGS,
    "language_codes": LANGUAGE_CODES,
}
