"""Statistical tests for whether a string was drawn at random from the alphabet of an encoding.

Implements the chi-squared, runs and serial-correlation tests from Knuth, "The Art of Computer
Programming", section 3.3.2. Each returns the probability that a random string looks at least as regular.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Alphabets used to encode keys, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}

_WORD_OR_NUMBER = re.compile("[A-Z]?[a-z]*|[A-Z]+|[0-9]+")


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that covers a token, if any. Words and numbers, even when delimited, give None."""
    if all(map(_WORD_OR_NUMBER.fullmatch, re.split("[-+/_]", token))):
        return None
    chars = set(token)
    return next(
        (
            name
            for name, char_classes in ENCODINGS.items()
            if chars.issubset("".join(char_classes))
        ),
        None,
    )


def combined_p_value(token: str, encoding: str) -> float:
    """Return the Bonferroni-corrected minimum p-value of all tests. It is near 0 for a non-random token."""
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes).encode()
    values = np.frombuffer(
        token.encode().translate(
            bytes.maketrans(alphabet, bytes(range(len(alphabet))))
        ),
        np.uint8,
    )
    class_sizes = np.array([len(char_class) for char_class in char_classes])
    class_probs = class_sizes / len(alphabet)
    class_ids = np.repeat(np.arange(len(char_classes)), class_sizes)[values]
    p_values = (
        uniformity_p_value(values, np.full(len(alphabet), 1 / len(alphabet))),
        uniformity_p_value(class_ids, class_probs),
        runs_p_value(class_ids, class_probs),
        serial_correlation_p_value(values),
    )
    return min(1.0, len(p_values) * min(p_values))


def uniformity_p_value(observations: np.ndarray, expected_probs: np.ndarray) -> float:
    """Run Pearson's chi-squared goodness-of-fit test of observed categories against their expected probabilities.

    A key is often shorter than its alphabet, in which case the statistic has a longer tail than the chi-squared
    distribution. The p-value therefore uses a gamma distribution matched to its exact first three moments.
    """
    n, k = len(observations), len(expected_probs)
    statistic = (
        float(
            np.sum(np.bincount(observations, minlength=k) ** 2 / (n * expected_probs))
        )
        - n
    )
    r1 = float(np.sum(1 / expected_probs))
    r2 = float(np.sum(1 / expected_probs**2))
    variance = 2 * (k - 1) + (r1 - k * k - 2 * k + 2) / n
    third_moment = (
        8 * (k - 1)
        + (22 * r1 - 18 * k * k - 36 * k + 32) / n
        + (r2 - (3 * k + 22) * r1 + 2 * k**3 + 18 * k * k + 28 * k - 24) / n**2
    )
    shape = 4 * variance**3 / third_moment**2
    # The cube root of a gamma variable is approximately normal (Wilson and Hilferty, 1931).
    ratio = max(1 + (statistic - (k - 1)) / math.sqrt(variance * shape), 0)
    return _normal_upper_tail(
        (ratio ** (1 / 3) - 1 + 1 / (9 * shape)) * math.sqrt(9 * shape)
    )


def runs_p_value(class_ids: np.ndarray, class_probs: np.ndarray) -> float:
    """Test for too few or too many runs of the same character class, as in camelCase or a1b2c3."""
    n_pairs = len(class_ids) - 1
    p_same_pair = float(np.sum(class_probs**2))
    p_same_triple = float(np.sum(class_probs**3))
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    deviation = abs(
        np.count_nonzero(class_ids[1:] != class_ids[:-1]) - n_pairs * (1 - p_same_pair)
    )
    return 2 * _normal_upper_tail(max(deviation - 0.5, 0) / math.sqrt(variance))


def serial_correlation_p_value(values: np.ndarray) -> float:
    """Test for lag-1 autocorrelation between character values, as in abcdef."""
    n = len(values)
    centred = values - values.mean()
    sum_of_squares = float(centred @ centred)
    if not sum_of_squares:
        return 0.0
    correlation = float(centred[1:] @ centred[:-1]) / sum_of_squares
    return 2 * _normal_upper_tail(
        abs(correlation + 1 / n) * n * math.sqrt(n - 1) / (n - 2)
    )


def _normal_upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2
