"""What a task computes from one text for near-duplicate detection: shingles and their sketches.

Texts come as UTF-8 bytes, so only A to Z are lower-cased and only ASCII white space splits words.
"""

from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

# A parity sketch is this wide, so that unrelated texts agree in no segment however many there are.
SKETCH_BITS = 2**56

# To be compared, it is folded to between this many bits a shingle and twice as many.
_FOLDED_BITS_PER_SHINGLE = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WIDTH_BITS = np.uint64(32)
_SHINGLES_PER_BATCH = 2048


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """The distinct runs of `width` words. Fewer words than that form one shingle, and none none."""
    words = text.lower().split()
    return set(zip(*(words[n:] for n in range(min(width, len(words))))))


def are_similar(one: set, other: set, threshold: Fraction) -> bool:
    shared = len(one & other)
    return (
        shared * threshold.denominator
        >= (len(one) + len(other) - shared) * threshold.numerator
    )


def max_symmetric_difference[Sizes](total_size: Sizes, threshold: Fraction) -> Sizes:
    """In how many shingles two similar sets can differ, given the sum of their sizes."""
    over = threshold.numerator
    under = threshold.denominator
    return total_size * (under - over) // (under + over)


def mix_hashes(numbers: np.ndarray) -> np.ndarray:
    """Scatters unsigned 64-bit numbers, keeping distinct ones distinct."""
    numbers = numbers * _HASH_MULTIPLIER
    return numbers ^ (numbers >> _HALF_WIDTH_BITS)


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """One 64-bit hash for each member of `shingle_set`, in ascending order."""
    words = (text or b"").lower().split()
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashed
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for n in range(width):
        shingles = mix_hashes(shingles ^ hashed[n : n + len(shingles)])
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def set_bits(hashes: np.ndarray) -> np.ndarray:
    """The parity sketch of ascending `hashes`, as the ascending positions of its ones.

    Each shingle flips one bit, so sets differ in no fewer shingles than their sketches do in bits.
    """
    flipped = hashes // np.uint64(2**64 // SKETCH_BITS)
    if (flipped[1:] != flipped[:-1]).all():
        return flipped
    positions, n_flips = np.unique(flipped, return_counts=True)
    return positions[n_flips % 2 == 1]


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """`set_bits` folded into a power of two of 64-bit words, as many as the set's size needs."""
    n_bits = max(64, 1 << (_FOLDED_BITS_PER_SHINGLE * len(hashes) - 1).bit_length())
    flips = np.bincount(
        set_bits(hashes).astype(np.intp) & (n_bits - 1), minlength=n_bits
    )
    return np.packbits(flips.astype(np.uint8) & 1).view(np.uint64)


def fold_sketch(sketch: np.ndarray, n_words: int) -> np.ndarray:
    """The sketch as a smaller set would have it. Folding never moves two sketches further apart."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, n_words))


class TensoredBands:
    """Two collections of `n_halves` half keys, each made of `minhashes_per_half` minhashes.

    Every pair of a left and a right half is the key of one table (Christiani, "Fast
    locality-sensitive hashing frameworks for approximate near neighbor search", 2019). By default
    96 minhashes so give 256 tables with keys of 6, for which plain banding would compute 1536.
    """

    def __init__(self, n_halves: int = 16, minhashes_per_half: int = 3, seed: int = 0):
        self.n_halves = n_halves
        self.minhashes_per_half = minhashes_per_half
        chance = np.random.default_rng(seed)
        n_minhashes = 2 * n_halves * minhashes_per_half
        self._factors = (
            chance.integers(2**32, size=(n_minhashes, 1), dtype=np.uint32) | 1
        )
        self._addends = chance.integers(2**32, size=(n_minhashes, 1), dtype=np.uint32)
        self._combiners = chance.integers(
            2**64, size=n_minhashes, dtype=np.uint64
        ) | np.uint64(1)

    def collision_chance(self, similarity: float) -> float:
        """How likely two sets of this Jaccard similarity are to meet in at least one table."""
        return (1 - (1 - similarity**self.minhashes_per_half) ** self.n_halves) ** 2

    def half_keys(self, hashes: np.ndarray) -> np.ndarray:
        """The left and then the right half keys of a set of shingle hashes."""
        short = hashes.astype(np.uint32)
        lowest = np.full(len(self._factors), 2**32 - 1, np.uint32)
        for first in range(0, len(short), _SHINGLES_PER_BATCH):
            permuted = self._factors * short[first : first + _SHINGLES_PER_BATCH]
            permuted += self._addends
            np.minimum(lowest, permuted.min(axis=1), out=lowest)
        combined = (
            (lowest * self._combiners).reshape(-1, self.minhashes_per_half).sum(axis=1)
        )
        return combined.view(np.int64)
