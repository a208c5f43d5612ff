"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its most frequent words. A text is compressed
with every dictionary and assigned the language with the smallest output (cf. Benedetto, Caglioti and
Loreto, 2002). The dictionaries are broadcast, so prediction needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.batches import map_texts, cache_per_worker
from lacuna.llm.sampling import is_sample_candidate
from lacuna.workspace import materialize

UNDETERMINED = "und"

# Each language adds a dictionary to the broadcast, so fitting fails above this limit.
MAX_LANGUAGES = 1_000

# Compress passages separately. In one long frame, back-references would point to the text instead of the dictionary.
_PASSAGE_WORDS = 128

# zstandard stores a frame uncompressed unless compression saves enough bytes, which would hide the differences
# between dictionaries on short texts. This padding makes every frame compressible.
_PADDING_SUFFIX = b" " + bytes(24)

# Maximum dictionary entry size. Longer words, as in scripts without spaces, are split into chunks.
_ENTRY_BYTES = 32

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {
        "language": pa.string(),
        "score": pa.float64(),
        "margin": pa.float64(),
        "rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identifier. Predictions depend only on the text, so duplicate rows get the same result."""

    _compressors: Callable[[], dict[str, zstandard.ZstdCompressor]]

    def identify(self, text: Column | str, *, min_margin: float = 0.005) -> Column:
        """Return a struct of ``language``, ``score``, ``margin`` and ``rejected`` for the full text.

        ``margin`` is the fraction of bytes the best language saves over the second best. Predictions with
        a margin below ``min_margin`` are ``rejected``. Ties are broken by ascending language code.
        ``score`` is the prediction confidence, from 0 to 1. A text that is null or has no letters is
        labelled ``und`` with score 0 and rejected. If fewer than two languages were fitted, no other text
        is rejected. If none were fitted, every text is ``und``.
        """
        get_compressors = self._compressors

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _predict_language(text, get_compressors(), min_margin)
                    for text in texts.to_pylist()
                ],
                _PREDICTION_TYPE,
            )

        return map_texts(
            text,
            predict_batch,
            "struct<language:string,score:double,margin:double,rejected:boolean>",
        )


def fit_language_identifier(
    documents: DataFrame,
    *,
    max_per_language: int = 1_000,
    dictionary_words: int = 1_000,
) -> LanguageIdentifier:
    """Fit a dictionary for each ``lang`` on the ``text`` of at most ``max_per_language`` of its documents.

    Documents are sampled by a hash of ``doc_id``. Each dictionary holds the words with the highest
    document frequency. Duplicate texts count once, rows with a null in any of the three columns do not
    contribute, and other columns are ignored.
    """
    labelled = documents.select("doc_id", "lang").dropna()
    language_counts = materialize(labelled.groupBy("lang").count())
    if language_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    labelled_with_counts = labelled.join(F.broadcast(language_counts), "lang")
    candidates = labelled_with_counts.filter(
        is_sample_candidate("doc_id", max_per_language, F.col("count"))
    )
    sampled = _limit_per_language(candidates, [F.xxhash64("doc_id")], max_per_language)
    texts = documents.select("doc_id", "lang", "text").join(
        F.broadcast(sampled), ["doc_id", "lang"], "left_semi"
    )
    entries = map_texts("text", _extract_dictionary_entries, "array<binary>")
    words = (
        texts.select("lang", "text")
        .distinct()
        .select("lang", F.explode_outer(entries).alias("word"))
    )
    doc_freqs = (
        words.groupBy("lang", "word")
        .agg(F.count("word").alias("texts"))
        .filter(F.col("texts") > 0)
    )
    top_words = _limit_per_language(
        doc_freqs,
        [F.desc("texts"), F.length("word"), F.xxhash64("word")],
        dictionary_words,
    )

    # Put the most frequent words last, where back-references are cheapest.
    words_by_language = defaultdict(list)
    for language, _, word in sorted(
        top_words.select("lang", "texts", "word").collect()
    ):
        words_by_language[language].append(word)
    dictionaries = {
        language: b" ".join([b"", *words, b""])
        for language, words in words_by_language.items()
    }
    return LanguageIdentifier(
        cache_per_worker(documents.sparkSession, _build_compressors, dictionaries)
    )


def _limit_per_language(df: DataFrame, order_by: list[Column], limit: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
    return (
        df.withColumn("place", row_number).filter(F.col("place") <= limit).drop("place")
    )


def _split_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_LETTERS_ONLY).split()


def _extract_dictionary_entries(texts: pa.Array) -> pa.Array:
    entries = [
        {
            word[offset : offset + _ENTRY_BYTES]
            for word in set(_split_words(text))
            for offset in range(0, len(word), _ENTRY_BYTES)
        }
        for text in texts.to_pylist()
    ]
    return pa.array(entries, pa.list_(pa.binary()))


def _build_compressors(
    dictionaries: dict[str, bytes],
) -> dict[str, zstandard.ZstdCompressor]:
    short_match_params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=4,
        window_log=17,
        hash_log=15,
        chain_log=15,
    )
    compressors = {}
    for language, content in dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=short_match_params)
        compressors[language] = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=short_match_params
        )
    return compressors


def _predict_language(
    text: str, compressors: dict, min_margin: float
) -> tuple[str, float, float, bool]:
    has_letter = any(map(str.isalpha, text))
    if not has_letter or not compressors:
        return UNDETERMINED, 0.0, 0.0, not has_letter
    words = _split_words(text)
    # Deduplicate words within a passage: repeats cost the same with every dictionary and would dilute the margin.
    passages = [
        b" "
        + b" ".join(dict.fromkeys(words[start : start + _PASSAGE_WORDS]))
        + _PADDING_SUFFIX
        for start in range(0, len(words), _PASSAGE_WORDS)
    ]
    compressed_sizes = np.array(
        [
            sum(map(len, map(compressor.compress, passages)))
            for compressor in compressors.values()
        ]
    )
    min_size = compressed_sizes.min()
    margin = (
        1 - min_size / np.sort(compressed_sizes)[1]
        if len(compressed_sizes) > 1
        else 1.0
    )
    # Random variation in a compressed size is a few tenths of its square root.
    score = 1 / np.exp(2 * (min_size - compressed_sizes) / np.sqrt(min_size)).sum()
    return (
        list(compressors)[compressed_sizes.argmin()],
        float(score),
        float(margin),
        bool(margin < min_margin),
    )
