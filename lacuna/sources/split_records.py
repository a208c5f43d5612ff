"""Parallel reader for large delimited files whose quoted values may contain newlines.

A task that starts mid-file cannot tell whether it is inside a quoted value. However, the final quote state
of a line, and therefore of a split, can be computed for both initial states. Composing these transitions
over a file's few splits gives each split its actual initial state
(Ge et al., "Speculative Distributed CSV Data Parsing", 2019).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lacuna.functions.aggregates import collect_ordered
from lacuna.workspace import materialize

# Matches zero or more complete fields followed by a field with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^\t]*+\t)*+"(?:[^"]++|"")*+\z'
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each quoted TSV row into ``record``. Shuffles only if there are multiline records."""
    split_cols = [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
    ]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("record"), *split_cols
    )
    line = F.col("record")
    opens_quote = line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    if lines.filter(opens_quote).isEmpty():
        return lines.select("record")
    quote_stays_open = F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)
    line_state_cols = {
        "serial": F.monotonically_increasing_id(),
        "opens": opens_quote,
        "stays_open": quote_stays_open,
    }
    return _join_lines(materialize(lines.withColumns(line_state_cols)))


def _join_lines(lines: DataFrame) -> DataFrame:
    split_window = Window.partitionBy("file", "split").orderBy("serial")
    file_window = Window.partitionBy("file").orderBy("split")
    lines = _accumulate_quote_state(lines, split_window)
    splits = lines.groupBy("file", "split").agg(
        *(F.max_by(state, "serial").alias(state) for state in ("opens", "stays_open")),
        F.count_if(~F.col("opens")).alias("ends_from_outside"),
        F.count_if(~F.col("stays_open")).alias("ends_from_inside"),
    )
    starts_in_quotes = F.col("starts_inside")
    splits = _accumulate_quote_state(splits, file_window).withColumn(
        "starts_inside", F.lag("opens", default=False).over(file_window)
    )
    record_count = F.when(starts_in_quotes, F.col("ends_from_inside")).otherwise(
        F.col("ends_from_outside")
    )
    split_offsets = splits.select(
        "file",
        "split",
        starts_in_quotes,
        _exclusive_running_sum(record_count, file_window).alias("records_before"),
    )

    ends_in_quotes = F.when(starts_in_quotes, F.col("stays_open")).otherwise(
        F.col("opens")
    )
    record_index = F.col("records_before") + _exclusive_running_sum(
        (~ends_in_quotes).cast("int"), split_window
    )
    indexed_lines = lines.join(split_offsets, ["file", "split"]).withColumn(
        "number", record_index
    )
    ordered_lines = collect_ordered(F.col("record"), F.struct("split", "serial"))
    return (
        indexed_lines.groupBy("file", "number")
        .agg(F.array_join(ordered_lines, "\n").alias("record"))
        .select("record")
    )


def _accumulate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the quote state transitions of segments (lines or splits) cumulatively over ``window``.

    ``opens`` and ``stays_open`` indicate whether a segment ends inside quotes when it starts outside or
    inside them, respectively. Each segment therefore preserves the state, toggles it, or sets it to a constant.
    """
    opens_quote = F.col("opens")
    quote_stays_open = F.col("stays_open")
    flipped = F.col("flipped")
    segments = segments.withColumn(
        "flipped", F.count_if(opens_quote & ~quote_stays_open).over(window) % 2 == 1
    )
    last_reset_state = F.last(
        F.when(opens_quote == quote_stays_open, opens_quote != flipped),
        ignorenulls=True,
    ).over(window)
    initial_states = {"opens": F.lit(False), "stays_open": F.lit(True)}
    return segments.withColumns(
        {
            name: F.coalesce(last_reset_state, initial) != flipped
            for name, initial in initial_states.items()
        }
    )


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value
