"""Readers, writers and parsers for two TSV dialects.

*Quoted* TSV is lossless: values containing a tab, quote or line break are wrapped in double quotes,
and embedded quotes are doubled. *Raw* TSV is query console output: it has no quoting, and log lines
and repeated headers may be interleaved with the data rows.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lacuna.functions.text import null_if_in
from lacuna.sources.split_records import read_records

# Tokens that represent null in each dialect.
QUOTED_NULL_TOKENS = ("", "NA")
RAW_NULL_TOKENS = ("", "NA", "NULL")

# Substrings that identify log lines in captured console output.
LOG_MARKERS = ("JAVA_TOOL_OPTIONS", "parquet.hadoop", "WARN:", ":WARN")

_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches one field of quoted TSV. Possessive quantifiers keep matching time linear in the field length.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"|[^"\t]*+'


def write_tsv(df: DataFrame, path: str, *, null: str = "NA") -> None:
    """Write quoted TSV files, each with a header, overwriting existing output."""
    df.write.options(**_TSV_OPTIONS).csv(
        path, mode="overwrite", escape='"', nullValue=null, emptyValue=""
    )


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    null: str = "NA",
    header: bool = True,
) -> DataFrame:
    """Read quoted TSV files. Empty fields and fields equal to ``null`` are read as null.

    Without ``schema``, schema inference takes an extra pass. Values may span lines, so files are read
    in parallel but individual files are not splittable.
    """
    return spark.read.options(**_TSV_OPTIONS).csv(
        path,
        schema,
        header=header,
        inferSchema=schema is None,
        escape='"',
        nullValue=null,
        multiLine=True,
    )


def read_large_tsv(
    spark: SparkSession, path: str, schema: StructType, *, null: str = "NA"
) -> DataFrame:
    """Read quoted TSV like ``read_tsv``, but split a large file across tasks and keep header rows."""
    options = {
        name: str(value)
        for name, value in _TSV_OPTIONS.items()
        if name not in ("lineSep", "header")
    }
    parsed_record = F.from_csv(
        "record", schema.toDDL(), {**options, "escape": '"', "nullValue": null}
    )
    return (
        read_records(spark, path)
        .filter(F.col("record") != "")
        .select(F.inline(F.array(parsed_record)))
    )


def write_raw_tsv(df: DataFrame, path: str) -> None:
    """Write gzipped raw TSV files, each with a header, overwriting existing output.

    Nulls are written as NULL. Raw TSV values cannot contain tabs, line breaks or NUL characters, so
    each is replaced with a space to keep every row on one line with the correct field count.
    """
    sanitized_df = df.select(
        [
            F.regexp_replace(name, r"[\t\r\n\x00]", " ").alias(name)
            for name in df.columns
        ]
    )
    # The writer quotes lines that start with its comment character, so use one that cannot occur in the data.
    sanitized_df.write.options(**_TSV_OPTIONS, comment="\r").csv(
        path,
        mode="overwrite",
        compression="gzip",
        quote="",
        escapeQuotes=False,
        nullValue="NULL",
        emptyValue="",
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line_text`` to gzipped text files, overwriting existing output.

    Reading the files in filename order yields the lines in ``line_no`` order.
    """
    lines.orderBy("line_no").select("line_text").write.mode("overwrite").text(
        path, compression="gzip"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped text files into one ``line_text`` row per line.

    Gzip is not splittable, so one task decompresses each file and the lines are repartitioned for processing.
    """
    lines = spark.read.text(path, lineSep="\n").toDF("line_text")
    if not any(name.endswith(".gz") for name in lines.inputFiles()):
        return lines
    repartitioned_df = lines.withColumn(
        "serial", F.monotonically_increasing_id()
    ).repartition("serial")
    # The explode blocks predicate pushdown, which would move downstream filters and their parsing into the read task.
    return repartitioned_df.select(F.explode(F.array("line_text")).alias("line_text"))


def drop_noise_lines(
    lines: DataFrame, markers: Iterable[str] = LOG_MARKERS
) -> DataFrame:
    """Drop lines that contain any of ``markers`` as a literal substring."""
    conditions = (F.col("line_text").contains(marker) for marker in markers)
    return lines.filter(~reduce(operator.or_, conditions, F.lit(False)))


def drop_header_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop header rows left by file concatenation, identified by ``column`` holding its own name."""
    return df.filter(~F.col(column).eqNullSafe(column))


def parse_raw_lines(
    lines: DataFrame,
    columns: Sequence[str],
    null_tokens: Sequence[str] = RAW_NULL_TOKENS,
) -> DataFrame:
    """Parse raw ``line_text`` into ``columns``, skipping headers and lines with the wrong field count."""
    split_df = lines.select(F.split("line_text", "\t").alias("fields")).filter(
        F.size("fields") == len(columns)
    )
    column_exprs = [
        null_if_in(F.get("fields", i), null_tokens).alias(name)
        for i, name in enumerate(columns)
    ]
    return drop_header_rows(split_df.select(*column_exprs), columns[0])


def parse_numbered_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace quoted ``line_text`` with parsed ``columns``: a bigint followed by strings.

    Lines that do not strictly conform to the dialect are dropped. Spark's CSV parser is not used
    because it tolerates unescaped quotes and would accept malformed lines.
    """
    number_column, *text_columns = columns
    line_pattern = rf"\A[0-9]{{1,18}}(?:\t(?:{_QUOTED_FIELD})){{{len(text_columns)}}}\z"
    split_df = lines.filter(F.col("line_text").rlike(line_pattern)).withColumns(
        {
            number_column: F.substring_index("line_text", "\t", 1).try_cast("bigint"),
            "fields": F.regexp_extract_all("line_text", F.lit(rf"\t({_QUOTED_FIELD})")),
        }
    )
    unquoted_df = split_df.withColumn("fields", F.transform("fields", _unquote))
    column_exprs = {
        name: null_if_in(F.get("fields", i), QUOTED_NULL_TOKENS)
        for i, name in enumerate(text_columns)
    }
    return unquoted_df.withColumns(column_exprs).drop("line_text", "fields")


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
