"""Tests for secret scanning. All keys and passwords in this module are fake."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lacuna.llm import randomness
from lacuna.llm.jobs import document_secrets
from lacuna.llm.randomness import ENCODINGS, combined_p_value, infer_encoding
from lacuna.llm.secret_scan import (
    calibrate_scanner,
    find_secret_spans,
    benjamini_hochberg_cutoff,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

NON_RANDOM_STRINGS = [
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "a1a1a1a1a1a1a1a1a1a1a1a1",
    "0000000000000000000000a1",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByClassNameAndTagName",
]


def generate_fake_key(rng: Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


@pytest.mark.parametrize(
    "token, encoding",
    [
        ("0f3a9c", "hex"),
        ("0F3A9C", "upper_hex"),
        ("JBSW7Y3D", "base32"),
        ("k9z0q1", "base36"),
        ("k9Z0q1", "base62"),
        ("k9Z+q/1", "base64"),
        ("k9Z-q_1", "base64url"),
        ("12345678", None),
        ("Internationalization", None),
        ("docs/2024/HOW-to_read", None),
    ],
)
def test_infer_encoding_returns_smallest_alphabet_or_none(token, encoding):
    assert infer_encoding(token) == encoding


@pytest.mark.parametrize("length", [20, 64])
@pytest.mark.parametrize("encoding", ["hex", "base32", "base64"])
def test_random_key_rejection_rate_is_bounded_by_significance_level(encoding, length):
    rng = Random(length)
    p_values = np.array(
        [
            combined_p_value(generate_fake_key(rng, encoding, length), encoding)
            for _ in range(2_000)
        ]
    )
    assert (p_values <= 0.05).mean() <= 0.06 and (p_values <= 0.01).mean() <= 0.016


def test_each_randomness_test_detects_its_target_pattern():
    equal_probs = np.array([0.5, 0.5])
    assert (
        randomness.uniformity_p_value(np.array([0, 1] * 20), np.full(16, 1 / 16)) < 1e-6
    )
    assert randomness.uniformity_p_value(np.array([0, 1] * 20), equal_probs) > 0.5
    assert randomness.runs_p_value(np.array([0, 1] * 20), equal_probs) < 1e-6
    assert randomness.runs_p_value(np.repeat([0, 1], 20), equal_probs) < 1e-6
    assert randomness.serial_correlation_p_value(np.arange(40)) < 1e-6


@given(
    st.dictionaries(st.integers(0, 59), st.integers(1, 20), min_size=1),
    st.sampled_from([0.013, 0.21]),
)
def test_histogram_cutoff_matches_reference_benjamini_hochberg(counts, fdr):
    p_values = sorted(
        10 ** (-level / 10) for level, count in counts.items() for _ in range(count)
    )
    passing_ranks = [
        rank
        for rank, p in enumerate(p_values, start=1)
        if p <= fdr * rank / len(p_values)
    ]
    cutoff = benjamini_hochberg_cutoff(counts, fdr)
    assert sum(count for level, count in counts.items() if level >= cutoff) == max(
        passing_ranks, default=0
    )


@pytest.mark.parametrize(
    "text, spans",
    [
        ("🦦 API_KEY\" :  'abcd.efg'", [("assign", 2, 23, 15)]),
        ("password=seven77 token\t=abcdefgh paſſword=abcdefgh", []),
        ("token=secret=abcdefgh", [("assign", 0, 21, 6)]),
        ("xAKIAAAAAAAAAAAAA AKIAAAAAAAAAAAA", [("access", 1, 17, 1)]),
        ("G" + "a" * 32 + " " + "b" * 31, [("hex", 1, 33, 1)]),
        ("token = " + "0" * 40, [("assign", 0, 48, 8), ("hex", 8, 48, 8)]),
    ],
)
def test_finds_known_patterns_with_code_point_offsets(text, spans):
    assert find_secret_spans(text, {}) == spans


def test_detects_bare_keys_and_ignores_non_random_strings_and_prose(spark):
    rng = Random(1)
    keys = [
        generate_fake_key(rng, encoding, length)
        for encoding in ENCODINGS
        for length in (24, 30)
        for _ in range(25)
    ]
    rows = [
        (doc_id, f"{token} {generate_text(doc_id, 30)}")
        for doc_id, token in enumerate(NON_RANDOM_STRINGS + keys)
    ]
    # Duplicates of a non-random string must not relax the cutoff used to detect keys.
    df = documents(spark, rows + rows[1:2] * 2_000)
    spans_by_doc = dict(
        df.select("doc_id", calibrate_scanner(df).spans("text")).collect()
    )
    assert not any(spans_by_doc[doc_id] for doc_id in range(len(NON_RANDOM_STRINGS)))
    hits = [
        spans_by_doc[doc_id] == [("random", 0, len(key), 0)]
        for doc_id, key in enumerate(keys, start=len(NON_RANDOM_STRINGS))
    ]
    assert sum(hits) >= 0.98 * len(keys)


def test_redact_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    key = generate_fake_key(Random(2), "base62", 40)
    long_text = generate_text(3, 50_000)
    redactions = {
        f'a token = "{"f" * 40}" b': 'a token = "[REDACTED]" b',
        f"{long_text} {key}": f"{long_text} [REDACTED]",
    }
    df = documents(spark, [*make_edge_case_rows(), *((7, text) for text in redactions)])
    redacted_df = df.select("doc_id", calibrate_scanner(df).redact("text"))
    assert_rows_equal(
        redacted_df,
        [*make_edge_case_rows(), *((7, text) for text in redactions.values())],
    )


def test_empty_input_yields_no_cutoffs_or_spans(spark):
    scanner = calibrate_scanner(documents(spark, []))
    assert (
        not scanner.cutoffs
        and documents(spark, []).select(scanner.spans("text")).collect() == []
    )


def test_document_secrets_reports_all_known_patterns_in_sample(spark, sample_dir):
    patterns = {
        "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[a-z0-9+/_.=-]{8,}""",
        "access": "AKIA[A-Z0-9]{12,}",
        "hex": "[0-9a-f]{32,}",
    }
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        spans = sorted(
            (*match.span(), kind)
            for kind, pattern in patterns.items()
            for match in re.finditer(pattern, text)
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        expected.append(
            (
                doc_id,
                *map(serialized.count, patterns),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert_rows_equal(document_secrets(spark, sample_dir).drop("value_spans"), expected)
    assert any(row[-2] for row in expected)
