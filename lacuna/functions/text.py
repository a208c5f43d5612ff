"""Functions for cleaning, splitting and comparing strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter for lists that are stored or displayed as a single string.
LIST_SEPARATOR = ", "

# A word is a maximal run of Unicode letters, marks and decimal digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def null_if_in(text: Column, null_values: Iterable[str]) -> Column:
    """Replace ``text`` with null when it equals one of ``null_values``."""
    return F.when(~text.isin(*null_values), text)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return null_if_in(text, [""])


def split_list(text: Column) -> Column:
    """Split a delimited string into its non-empty elements. Return null for null input."""
    return F.array_remove(F.split(text, LIST_SEPARATOR), "")


def words(text: Column) -> Column:
    """Tokenize the full text into lowercase words, preserving order, duplicates and accents."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def search_key(text: Column) -> Column:
    """Trim and lowercase text to produce the lookup key stored in the term table."""
    return F.lower(F.trim(text))


def common_prefix_length(text: Column, other: Column) -> Column:
    """Return the common prefix length of two non-null strings in code points, using binary search for speed."""
    length = F.length(text)

    def extend_prefix(prefix_len: Column, power: Column) -> Column:
        next_len = prefix_len + F.pow(2, power).cast("int")
        return F.when(
            (next_len <= length) & other.startswith(F.left(text, next_len)), next_len
        ).otherwise(prefix_len)

    return F.aggregate(
        F.sequence(F.log2(length + 1).cast("int"), F.lit(0)), F.lit(0), extend_prefix
    )


def recode(code: Column, mapping: Mapping[str, str]) -> Column:
    """Map a code to its name, or to null if it is not in ``mapping``."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), code
    )
