"""Tests for term hashing. All texts are synthetic."""

import re

from hypothesis import example, given, settings
from hypothesis import strategies as st

from adlens.llm.terms import STEM_LENGTHS, hash_terms

TEXTS = st.none() | st.text() | st.text("aAbé_1𝒜 ,\x00", max_size=60)


def reference_terms(text: str | None) -> set[str]:
    words = set(re.findall(r"\w+", (text or "").lower()))
    return words | {
        f"{word[:n]}-" for word in words for n in STEM_LENGTHS if n <= len(word)
    }


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS)
@example("Snibblers, grok!", "the groks and one snibbler")
def test_hash_overlap_matches_word_and_stem_overlap(text_a, text_b):
    hashes = hash_terms(text_a).tolist()
    assert hashes == sorted(set(hashes)) and len(hashes) == len(reference_terms(text_a))
    shared_hashes = set(hashes) & set(hash_terms(text_b).tolist())
    assert len(shared_hashes) == len(reference_terms(text_a) & reference_terms(text_b))
