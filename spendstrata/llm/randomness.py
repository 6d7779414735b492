"""Statistical tests for whether a token was sampled uniformly at random from its encoding's alphabet.

Each test returns a p-value under that null hypothesis. Random keys give p-values uniform on (0, 1], while
names, counters and padded numbers give p-values near 0.
"""

import math
from collections import Counter
from statistics import fmean
from string import ascii_lowercase, ascii_uppercase, digits

from spendstrata.llm.probability import chi2_tail, normal_tail

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Alphabets of common key encodings, in ascending order of size.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": "+/" + _BASE62,
    "base64url": "-_" + _BASE62,
    "mixed": "+/-_" + _BASE62,
}


def infer_encoding(token: str) -> str:
    """Return the encoding with the smallest alphabet that contains all of the token's characters."""
    return next(
        name for name, alphabet in ENCODINGS.items() if not token.strip(alphabet)
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Run the randomness tests and combine their p-values with Fisher's method.

    The tests are not independent, so the effective number of tests is reduced by one.
    """
    alphabet = ENCODINGS[encoding]
    centred = [
        alphabet.index(character) - (len(alphabet) - 1) / 2 for character in token
    ]
    p_values = [
        symbol_uniformity_p_value(token, alphabet),
        runs_p_value(centred),
        serial_correlation_p_value(centred, len(alphabet)),
    ]
    if encoding != "decimal":
        p_values.append(class_uniformity_p_value(token, alphabet))
    dof = 2 * (len(p_values) - 1)
    return chi2_tail(-dof * fmean(math.log(max(p, 1e-300)) for p in p_values), dof)


def symbol_uniformity_p_value(token: str, alphabet: str) -> float:
    """Run Pearson's chi-squared test for uniform symbol frequencies.

    Tokens are often shorter than their alphabet, so the asymptotic distribution does not apply. The tail
    probability instead uses the Wilson-Hilferty approximation with the statistic's exact first three moments.
    """
    n, k = len(token), len(alphabet)
    statistic = k / n * sum(count * count for count in Counter(token).values()) - n
    variance = 2 * (k - 1) * (n - 1) / n
    skewness = 4 * (k - 1) * (n - 1) * (k + 2 * n - 6) / n**2 / variance**1.5
    shape = 4 / skewness**2
    scaled = max(0.0, 1 + (statistic - (k - 1)) / math.sqrt(variance * shape))
    return normal_tail((scaled ** (1 / 3) - 1 + 1 / (9 * shape)) * 3 * math.sqrt(shape))


def class_uniformity_p_value(token: str, alphabet: str) -> float:
    """Run a chi-squared test on uppercase, lowercase and other counts, which are large enough even in short tokens."""

    def count_classes(characters: str) -> tuple[int, int, int]:
        n_upper = sum(map(str.isupper, characters))
        n_lower = sum(map(str.islower, characters))
        return n_upper, n_lower, len(characters) - n_upper - n_lower

    cells = [
        (observed, size * len(token) / len(alphabet))
        for observed, size in zip(count_classes(token), count_classes(alphabet))
        if size
    ]
    return chi2_tail(
        sum((observed - expected) ** 2 / expected for observed, expected in cells),
        len(cells) - 1,
    )


def runs_p_value(centred: list[float]) -> float:
    """Apply a two-sided runs test to transitions between the lower and upper halves of the alphabet."""
    n_pairs = len(centred) - 1
    sign_changes = sum(left * right < 0 for left, right in zip(centred, centred[1:]))
    return 2 * normal_tail(abs(2 * sign_changes - n_pairs) / math.sqrt(n_pairs))


def serial_correlation_p_value(centred: list[float], alphabet_size: int) -> float:
    """Test for lag-1 autocorrelation in the centred alphabet indices."""
    variance = (alphabet_size**2 - 1) / 12
    product_sum = sum(left * right for left, right in zip(centred, centred[1:]))
    return 2 * normal_tail(abs(product_sum) / variance / math.sqrt(len(centred) - 1))
