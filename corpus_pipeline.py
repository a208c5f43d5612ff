"""Pipeline that turns raw documents into packed training sequences using the ``lacuna.llm`` operators.

Each stage takes the session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns, including any extra ones. Every stage processes full texts and
returns an empty DataFrame for empty input. Duplicate rows are treated identically, and only the
near-duplicate stage removes them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.jaccard_join import drop_near_duplicates
from lacuna.llm.jobs import SEQUENCE_END_ID, SEQUENCE_TOKENS
from lacuna.llm.language import fit_language_identifier
from lacuna.llm.packing import split_into_pieces, pack_pieces
from lacuna.llm.quality import QUALITY_THRESHOLD, fit_quality_classifier
from lacuna.llm.secret_scan import calibrate_scanner
from lacuna.llm.tables import read_corpus_table
from lacuna.workspace import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, contains no letters, or scores about equally for two languages.

    The identifier is trained on rows that have a ``lang`` and applied to all rows.
    """
    return docs.filter(~fit_language_identifier(docs).identify("text")["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, blank, or classified as low quality.

    Ties are kept. If ``labels`` matches no documents, every non-blank text is kept.
    """
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(classifier.score("text") >= QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates (5-word shingles, Jaccard >= 0.8), keeping one row with each cluster's smallest id.

    Rows with a null id and texts without words are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. All rows are kept, including null texts."""
    redacted = calibrate_scanner(docs).redact("text")
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and pack them into training sequences. Null text is treated as empty."""
    pieces = split_into_pieces(docs, capacity=SEQUENCE_TOKENS, end_id=SEQUENCE_END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), capacity=SEQUENCE_TOKENS
    )


PIPELINE_STAGES = [
    ("language", keep_identified_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
