"""Jobs that each apply one corpus operator to a whole table with standard settings.

The jobs return one compact row per input row, with digests in place of large values, so that two runs or
two versions of a corpus are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.bpe import BytePairCodec
from lacuna.llm.embedding_dedup import cluster_embeddings
from lacuna.llm.jaccard_join import cluster_by_jaccard
from lacuna.llm.language import fit_language_identifier
from lacuna.llm.packing import split_into_pieces, pack_pieces
from lacuna.llm.quality import QUALITY_THRESHOLD, fit_quality_classifier
from lacuna.llm.secret_scan import KNOWN_SECRET_PATTERNS, RANDOM, calibrate_scanner
from lacuna.llm.spot_signatures import fingerprint, spot_signatures
from lacuna.llm.tables import read_corpus_table
from lacuna.llm.token_files import read_token_files, write_token_files
from lacuna.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    site_rule,
    wildcard_rule,
)
from lacuna.workspace import output_path

# Training sequence length and end-of-document token id.
SEQUENCE_TOKENS, SEQUENCE_END_ID = 2_048, 0

SITE_RULES = (
    site_rule(ALLOW, "com/"),
    site_rule(BLOCK, "example.com/en/"),
    site_rule(ALLOW, "www.example.com/en/"),
    site_rule(BLOCK, "net/es/"),
    site_rule(BLOCK, "net/fr/"),
)

# Block non-prose pages on any site: login forms, shopping carts, admin pages and downloads.
NON_PROSE_RULES = tuple(
    wildcard_rule(BLOCK, pattern)
    for pattern in (
        "*/login",
        "*/login?*",
        "*/cart/*",
        "*/checkout/*",
        "*/wp-admin/*",
        "*/*.exe",
        "*/*.zip",
    )
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document. One third is ``held_out`` from training for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _fold(3) == 1
    classifier = fit_quality_classifier(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def similar_documents(
    spark: SparkSession, data_dir: str, *, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Assign each document to a near-duplicate cluster by the Jaccard similarity of word shingles."""
    return cluster_by_jaccard(
        read_corpus_table(spark, data_dir, "documents"),
        width=width,
        threshold=threshold,
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of known-pattern matches.

    ``value_spans`` lists the same spans without assignment keywords. These are the ranges that get redacted.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    findings = documents.select(
        "doc_id", calibrate_scanner(documents).spans("text").alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span.kind, span[start_field], span.end),
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*KNOWN_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
        F.size(filter_spans(RANDOM)).cast("long").alias("n_random"),
        format_spans(F.col("found"), "value_start").alias("value_spans"),
    )


def page_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    site_rules: Sequence[Rule] = SITE_RULES,
    patterns: Sequence[Rule] = NON_PROSE_RULES,
) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, then by ``pattern``, defaulting to allow."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"),
        [*site_rules, *patterns],
    )
    is_site_rule = F.col("rule").isin(*(rule.name for rule in site_rules))
    rule = F.when(is_site_rule, F.col("rule"))
    pattern = F.when(~is_site_rule, F.col("rule"))
    return verdicts.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.98
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and mark one per cluster as kept."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=threshold
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. One fifth is ``held_out`` from training for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _fold(5) == 0
    prediction = fit_language_identifier(documents.filter(~is_held_out)).identify(
        "text"
    )
    predictions = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "language", "lang_pred"
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as token files to a new ``tokens`` directory, then read them back with checksums."""
    path = output_path(spark, output_dir, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(documents, path, end_id=end_id, tokenizer_path=tokenizer_path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document's body text so that it can be matched across corpora or layouts."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", fingerprint(spot_signatures("text")).alias("fingerprint")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's position and token id checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = split_into_pieces(
        documents,
        capacity=SEQUENCE_TOKENS,
        end_id=SEQUENCE_END_ID,
        tokenizer_path=tokenizer_path,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_path)
    round_trips = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return round_trips.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
