"""Schema-agnostic DataFrame transformations."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_by_name``, tagging each row with its 1-based ``source_no`` and its ``source_name``."""
    tagged = (
        df.select(
            F.lit(source_no).alias("source_no"), F.lit(name).alias("source_name"), "*"
        )
        for source_no, (name, df) in enumerate(sources.items(), start=1)
    )
    return union_by_name(*tagged)


def map_text_columns(df: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    """Apply ``func`` to every string, including those nested in arrays and structs; other values are unchanged."""

    def map_strings(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            return F.transform(
                value, lambda element: map_strings(element, data_type.elementType)
            )
        if isinstance(data_type, StructType):
            fields = [
                map_strings(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        return func(value) if isinstance(data_type, StringType) else value

    return df.select(
        [
            map_strings(F.col(column.name), column.dataType).alias(column.name)
            for column in df.schema
        ]
    )
