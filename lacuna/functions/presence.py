"""Missing-value checks for scalars, arrays and arrays of structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def count_present(values: Column) -> Column:
    """Count the non-null elements of an array. Return zero for a null array."""
    return F.coalesce(F.array_size(F.array_compact(values)), F.lit(0))


def is_present(value: Column, data_type: DataType) -> Column:
    """Check whether a value is present. The result is never null.

    An array needs at least one present element, so null, ``[]`` and ``[null]`` all count as missing.
    A struct is present when its first field (the id) is not null.
    """
    if isinstance(data_type, ArrayType):
        any_present = F.exists(
            value, lambda element: is_present(element, data_type.elementType)
        )
        return F.coalesce(any_present, F.lit(False))
    if isinstance(data_type, StructType):
        return value[data_type.names[0]].isNotNull()
    return value.isNotNull()
