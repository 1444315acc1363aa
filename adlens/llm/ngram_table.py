"""Extract word n-grams from batches of texts and intern them in an open-addressing hash table."""

from collections.abc import Iterable, Iterator, Sequence
from zlib import crc32

import numpy as np
from xxhash import xxh64_intdigest

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code >= 0x80 or bytes([code]).isalnum() else ord(" ") for code in range(256)
).lower()

_EMPTY_SLOT = -1

# N-grams per batch, small enough for the hash table to fit in the CPU cache.
_BATCH_SIZE = 1 << 14


def iter_ngram_batches(
    texts: Iterable[bytes | None], max_n: int, size: int = _BATCH_SIZE
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield all n-grams of up to `max_n` words in `texts`, in batches of about `size`.

    A long text can span several batches, so each batch includes an ordered array of its text
    segments, with one (text index, word count, n-gram count) row per segment.
    """
    ngrams, segments = [], []
    for text_index, text in enumerate(texts):
        prev_words = []
        for words in _iter_word_chunks(text or b"", size):
            segment_start = len(ngrams)
            ngrams += words
            for n in range(2, max_n + 1):
                window = prev_words[1 - n :] + words
                ngrams += map(b" ".join, zip(*(window[offset:] for offset in range(n))))
            prev_words = (prev_words + words)[-max_n:]
            segments.append((text_index, len(words), len(ngrams) - segment_start))
            if len(ngrams) >= size:
                yield ngrams, np.array(segments)
                ngrams, segments = [], []
    if segments:
        yield ngrams, np.array(segments)


def _iter_word_chunks(text: bytes, n_bytes: int) -> Iterator[list[bytes]]:
    """Yield the words of `text` in chunks, splitting at the first word boundary after `n_bytes`."""
    normalized = text.translate(_NORMALIZATION_TABLE)
    start = 0
    while (end := normalized.find(b" ", start + n_bytes)) >= 0:
        yield normalized[start:end].split()
        start = end
    yield normalized[start:].split()


class NgramTable:
    """Hash table that maps each distinct n-gram to a slot holding its bucket and count.

    `slots` holds the slot of every occurrence, and `buckets` and `counts` are indexed by slot. Each
    occurrence starts at the slot given by its xxHash64 and probes linearly until it finds an empty
    slot or one with the same hash and bytes. Probing is vectorized across all occurrences.
    """

    def __init__(self, ngrams: Sequence[bytes], n_buckets: int):
        hashes = np.fromiter(map(xxh64_intdigest, ngrams), np.uint64, len(ngrams)).view(
            np.int64
        )
        ngram_bytes = np.fromiter(ngrams, object, len(ngrams))
        # Keep the load factor at or below 0.5 so that probe sequences stay short.
        capacity = 2 << len(ngrams).bit_length()
        slot_owners = np.full(capacity, _EMPTY_SLOT, np.int32)
        self.slots = hashes & (capacity - 1)

        pending = np.arange(len(ngrams))
        inserted = [np.arange(0)]
        while pending.size:
            probe_slots = self.slots[pending]
            is_empty = slot_owners[probe_slots] == _EMPTY_SLOT
            # If several occurrences probe one empty slot, one claims it and the rest compare to it.
            slot_owners[probe_slots[is_empty]] = pending[is_empty]
            owners = slot_owners[probe_slots]
            resolved = owners == pending
            inserted.append(pending[resolved])
            same_hash = np.flatnonzero(~resolved & (hashes[owners] == hashes[pending]))
            resolved[same_hash] = (
                ngram_bytes[owners[same_hash]] == ngram_bytes[pending[same_hash]]
            )
            pending = pending[~resolved]
            self.slots[pending] = (self.slots[pending] + 1) & (capacity - 1)

        distinct = np.concatenate(inserted)
        checksums = np.fromiter(
            map(crc32, ngram_bytes[distinct]), np.int64, len(distinct)
        )
        self.buckets = np.zeros(capacity, np.int32)
        self.buckets[self.slots[distinct]] = checksums % n_buckets
        self.counts = np.bincount(self.slots, minlength=capacity)
        self._n_buckets = n_buckets

    def bucket_counts(self) -> np.ndarray:
        """Return the number of n-gram occurrences in each bucket."""
        return np.bincount(self.buckets, self.counts, self._n_buckets).astype(np.int64)

    def gather(self, bucket_values: np.ndarray) -> np.ndarray:
        """Look up the value in `bucket_values` for each occurrence's bucket."""
        return bucket_values[self.buckets[self.slots]]
