"""Shingling, MinHash LSH banding and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from stridewatch.llm.batches import chain_hashes, to_ragged_bytes, slices, hash_words

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024
# For a pair exactly at the threshold: the probability of sharing no band, and the sketch filter's margin.
BAND_FALSE_NEGATIVE_RATE = 1e-6
SKETCH_MARGIN_STDDEVS = 6

_SHINGLES_PER_CHUNK = 512
_PERMUTATION_SEEDS = np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)
_MULTIPLIERS = chain_hashes(_PERMUTATION_SEEDS, _PERMUTATION_SEEDS).astype(
    np.uint32
) | np.uint32(1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 10 <= self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold must be from 10 to 100 percent."
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text shorter than ``shingle_words`` produces one shingle, and a text with no words produces none.
        """
        for batch_slice in slices(texts):
            data, offsets = to_ragged_bytes(texts[batch_slice])
            hashes, word_offsets = hash_words(
                np.frombuffer(data.tobytes().lower(), np.uint8), offsets
            )
            for words in np.split(hashes, word_offsets[1:-1]):
                shingles = words
                for i in range(1, min(self.shingle_words, len(words))):
                    shingles = chain_hashes(shingles[:-1], words[i:])
                shingles = np.sort(shingles)
                yield np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH keys for each signature by hashing each band together with its index."""
        num_bands, width = self.banding
        keys = np.tile(_PERMUTATION_SEEDS[:num_bands], (len(signatures), 1))
        for i in range(width):
            keys = chain_hashes(
                keys, signatures[:, i * num_bands : (i + 1) * num_bands]
            )
        return keys.view(np.int64)

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number and width of the widest bands that satisfy ``BAND_FALSE_NEGATIVE_RATE``."""
        return next(
            (num_bands, width)
            for width in range(NUM_PERMUTATIONS, 0, -1)
            for num_bands in range(1, NUM_PERMUTATIONS // width + 1)
            if (1 - (self.min_percent / 100) ** width) ** num_bands
            <= BAND_FALSE_NEGATIVE_RATE
        )

    @cached_property
    def max_sketch_distance(self) -> int:
        """The maximum Hamming distance allowed between the odd sketches of similar texts.

        Matching signature values cancel in the XOR of two sketches. Each mismatch flips two random bits, and
        ``m`` flips leave ``n / 2 * (1 - exp(-2 * m / n))`` of ``n`` bits set on average.
        """
        threshold = self.min_percent / 100
        flips = 2 * NUM_PERMUTATIONS * (1 - threshold)
        flips_variance = 4 * NUM_PERMUTATIONS * threshold * (1 - threshold)
        decay = math.exp(-2 * flips / SKETCH_BITS)
        sketch_variance = SKETCH_BITS / 4 * (1 - decay**2) - flips * decay**2
        stddev = math.sqrt(flips_variance * decay**2 + sketch_variance)
        return math.ceil(SKETCH_BITS / 2 * (1 - decay) + SKETCH_MARGIN_STDDEVS * stddev)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Compute a shingle set's MinHash signature using ``NUM_PERMUTATIONS`` permutations of the 32-bit integers."""
    signature = np.full(NUM_PERMUTATIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
        values = shingles[start : start + _SHINGLES_PER_CHUNK, None].astype(np.uint32)
        signature = np.minimum(signature, (values * _MULTIPLIERS).min(axis=0))
    return signature


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build a parity bitmap for each signature, packed into 64-bit words. Each signature value flips one bit."""
    bit_positions = (
        chain_hashes(signatures.astype(np.uint64), _PERMUTATION_SEEDS) % SKETCH_BITS
    )
    bits = np.zeros((len(signatures), SKETCH_BITS), np.uint8)
    for column in bit_positions.T:
        bits[np.arange(len(signatures)), column] ^= 1
    return np.packbits(bits, axis=1).view(np.int64)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count((sketch ^ others).view(np.uint64)).sum(axis=1)
