"""Draw bounded samples for model fitting. Rows are selected by id hash, so sampling is deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sample_candidate(key: str, sample_size: int, n_rows: Column | int) -> Column:
    """Return a predicate for the roughly ``2 * sample_size`` of ``n_rows`` rows with the smallest ``key`` hashes.

    Without this prefilter, every partition would send a full-size sample to the task that selects the final one.
    """
    return F.xxhash64(key) / 2.0**64 + 0.5 <= F.try_divide(
        F.lit(2 * sample_size + 100), F.lit(n_rows)
    )


def sample_by_key(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` rows from a materialized DataFrame with unique keys."""
    return (
        df.filter(is_sample_candidate(key, sample_size, df.count()))
        .orderBy(F.xxhash64(key))
        .limit(sample_size)
    )
