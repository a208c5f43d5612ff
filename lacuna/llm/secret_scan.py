"""Detect and redact credentials using known patterns and randomness tests.

Every long token in an encoding such as hex or base64 goes through the tests in ``randomness``, and is
treated as a secret unless they find it non-random. Each false discovery leaves a real key in the text,
so the false discovery rate is controlled over the whole corpus (Benjamini and Hochberg, 1995). The tests
gain power with token length, so each encoding and length band has its own cutoff.

The corpus is scanned once for the cutoffs and once for the spans. Only token hashes are shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.batches import map_texts
from lacuna.llm.randomness import combined_p_value, infer_encoding

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""

# Maps each kind of secret to its regex and the minimum length of the captured value.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        re.compile(_ASSIGNMENT + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}
RANDOM = "random"

MIN_TOKEN_LENGTH = 20
_TOKEN = re.compile(f"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}")

# Every secret contains a match of this pattern. Prefiltering in Arrow is far faster than finding spans in Python.
_PREFILTER_PATTERN = f"{_ASSIGNMENT}|AKIA|{_TOKEN.pattern}"

# P-values are rounded up to 10 ** (-level / 10), so that a small histogram can summarise the whole corpus.
_LEVELS_PER_DECADE, _MAX_LEVEL = 10, 300

# Tokens at or above this level count as non-random in any corpus. This misses one real key in a million.
_MAX_EVIDENCE_LEVEL = 60

# (encoding, length band)
Stratum = tuple[str, int]

# (kind, start, end, value_start)
Span = tuple[str, int, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """Scans each text independently and in full, whatever its length. A null or empty text has no secrets.

    ``cutoffs`` maps each stratum to the minimum evidence level at which a token counts as non-random.
    """

    cutoffs: Mapping[Stratum, int]

    def spans(self, text: Column | str) -> Column:
        """Return each secret's ``kind, start, end, value_start``, sorted by start, then ``KNOWN_SECRET_PATTERNS`` order.

        Offsets are in code points, and the end is exclusive. An assignment span starts at its keyword, and any
        other span at its value. Matches of different known patterns may overlap; a ``RANDOM`` span is added
        only if none of them covers the token.
        """
        cutoffs = self.cutoffs
        offset_fields = dict.fromkeys(["start", "end", "value_start"], pa.int64())
        spans_type = pa.list_(pa.struct({"kind": pa.string(), **offset_fields}))
        scan_batch = _with_prefilter(
            lambda candidate: find_secret_spans(candidate, cutoffs),
            spans_type,
            otherwise=[],
        )
        return map_texts(
            text,
            scan_batch,
            "array<struct<kind:string,start:bigint,end:bigint,value_start:bigint>>",
        )

    def redact(self, text: Column | str, placeholder: str = "[REDACTED]") -> Column:
        """Replace each run of overlapping secret values with one placeholder. Nulls and other texts are unchanged."""
        cutoffs = self.cutoffs
        redact_batch = _with_prefilter(
            lambda candidate: _redact_spans(
                candidate, find_secret_spans(candidate, cutoffs), placeholder
            ),
            pa.string(),
        )
        return F.coalesce(map_texts(text, redact_batch, "string"), text)


def calibrate_scanner(
    documents: DataFrame, *, false_discovery_rate: float = 0.01
) -> SecretScanner:
    """Fit the cutoffs to all tokens in the ``text`` column. Other columns are ignored.

    Tokens are deduplicated within and across rows. With an empty table, only the most clearly
    non-random tokens are ruled out as secrets.
    """

    def extract_evidence(text: str) -> list[tuple]:
        tokens = _score_tokens(text)
        return [
            (xxhash.xxh3_64_digest(match[0].encode()), *stratum, level)
            for match, stratum, level in tokens
        ]

    evidence_type = pa.struct(
        {
            "token": pa.binary(),
            "encoding": pa.string(),
            "band": pa.int32(),
            "level": pa.int32(),
        }
    )
    return_type = "array<struct<token:binary,encoding:string,band:int,level:int>>"
    scored = documents.select(
        map_texts(
            "text",
            _with_prefilter(extract_evidence, pa.list_(evidence_type)),
            return_type,
        ).alias("tokens")
    )
    # An inner explode would make the optimizer add a filter, which would run the tests a second time.
    tokens = scored.select(F.inline_outer("tokens")).dropna().distinct()
    histograms = defaultdict(dict)
    for encoding, band, level, count in (
        tokens.groupBy("encoding", "band", "level").count().collect()
    ):
        histograms[encoding, band][level] = count
    return SecretScanner(
        {
            key: benjamini_hochberg_cutoff(levels, false_discovery_rate)
            for key, levels in histograms.items()
        }
    )


def benjamini_hochberg_cutoff(
    counts_by_level: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return the lowest level whose p-value is at most the rate times the fraction of tokens at or above that level."""
    total = at_or_above = sum(counts_by_level.values())
    for level in sorted(counts_by_level):
        if (
            10 ** (-level / _LEVELS_PER_DECADE)
            <= false_discovery_rate * at_or_above / total
        ):
            return min(level, _MAX_EVIDENCE_LEVEL)
        at_or_above -= counts_by_level[level]
    return _MAX_EVIDENCE_LEVEL


def find_secret_spans(text: str, cutoffs: Mapping[Stratum, int]) -> list[Span]:
    """Find the secret spans in one text. See ``SecretScanner.spans`` for the format."""
    spans = [
        (kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    for match, stratum, level in _score_tokens(text):
        if level < cutoffs.get(stratum, _MAX_EVIDENCE_LEVEL):
            spans.append((RANDOM, *match.span(), match.start()))
    filtered_spans, max_end = [], 0
    for kind, start, end, value_start in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM or end > max_end:
            filtered_spans.append((kind, start, end, value_start))
            max_end = max(max_end, end)
    return filtered_spans


def _score_tokens(text: str) -> Iterator[tuple[re.Match, Stratum, int]]:
    """Yield the match, stratum and p-value level of each token with a recognised encoding."""
    for match in _TOKEN.finditer(text):
        if encoding := infer_encoding(match[0]):
            p_value = combined_p_value(match[0], encoding)
            level = (
                min(int(-_LEVELS_PER_DECADE * math.log10(p_value)), _MAX_LEVEL)
                if p_value
                else _MAX_LEVEL
            )
            yield match, (encoding, int(2 * math.log2(len(match[0])))), level


def _with_prefilter(
    scan: Callable[[str], object], return_type: pa.DataType, otherwise=None
) -> Callable[[pa.Array], pa.Array]:
    """Build a batch function that applies ``scan`` to texts matching the prefilter. The rest get ``otherwise``."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        return pa.array(
            [
                scan(texts[i].as_py()) if matched else otherwise
                for i, matched in enumerate(mask)
            ],
            return_type,
        )

    return scan_batch


def _redact_spans(text: str, spans: Iterable[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((value_start, end) for _, _, end, value_start in spans):
        if start >= cursor:
            parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*parts, text[cursor:]])
