"""Text corpus tables, each stored in the data directory as a Parquet file or directory named ``<table>.parquet``.

documents    doc_id long, text string, lang string, source string, n_chars long
labels       doc_id long, quality int: 1 for a high-quality document and 0 for a low-quality one
pages        page_id long, url string
embeddings   vec_id long, embedding array<float>, label int
"""

from pyspark.sql import DataFrame, SparkSession

from lacuna.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with its stored schema, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table))
