"""Hash the words of a text and their prefix stems to 64-bit integers."""

import sys

import numpy as np

# Word prefixes of these lengths are emitted as stems, so inflected forms share terms. Shorter
# prefixes occur by chance in any long text.
STEM_LENGTHS = np.arange(4, 9)

# Lookup table of word characters (letters, digits and underscore), indexed by code point.
_IS_WORD_CHAR = np.char.isalnum(
    np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
)
_IS_WORD_CHAR[ord("_")] = True

# The polynomial hash base is odd, so it is invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def hash_terms(text: str | None) -> np.ndarray:
    """Return the sorted, distinct hashes of all words and stems in the lowercased text.

    Uses a polynomial rolling hash (Karp and Rabin, 1987), so one prefix sum over the text hashes
    all terms at once. A whole word hashes differently from a stem with the same spelling.
    """
    code_points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
    is_word_char = _IS_WORD_CHAR.take(code_points)
    before_word_idx, last_char_idx = (
        np.flatnonzero(is_word_char[1:] != is_word_char[:-1]).reshape(-1, 2).T
    )
    prefix_sums = np.cumsum(_powers(_HASH_BASE, len(code_points)) * code_points)
    inverse_powers = _powers(_INVERSE_HASH_BASE, len(code_points))[before_word_idx]

    def hash_word_prefixes(end_idx: np.ndarray) -> np.ndarray:
        return (
            prefix_sums.take(end_idx, mode="clip") - prefix_sums[before_word_idx]
        ) * inverse_powers

    stem_end_idx = before_word_idx + STEM_LENGTHS[:, None]
    stem_hashes = hash_word_prefixes(stem_end_idx)[stem_end_idx <= last_char_idx]
    terms = np.sort(
        np.concatenate([~hash_word_prefixes(last_char_idx), stem_hashes]).view(np.int64)
    )
    return np.concatenate([terms[:1], terms[1:][terms[1:] != terms[:-1]]])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
