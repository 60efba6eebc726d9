"""Fuzzy keys from the (23, 12) Golay code. Fingerprints within Hamming distance 3 always share a key.

The code is perfect: every 23-bit word lies within three bits of exactly one of its 4,096 codewords,
whose index is the word's *nearest* key. Its *nearby* keys (one or six) are the nearest keys of all
words within one bit of it. Words that differ in at most two bits share a nearby key: the nearest
key of a word between them.

Each fingerprint is split into three segments. Three bit errors either leave a segment unchanged or
fall one in each segment, and there are keys for both cases:

- One exact segment combined with a nearby key of the next segment. If all three errors fall in
  that next segment, the other two are unchanged and provide the match instead.
- One key from each of the three segments. When two segments differ in one bit, one has even parity
  and the other odd parity, so the even one needs only its nearest key.

A fingerprint has about 48 keys of 33 to 38 bits. About one in eight million unrelated pairs
collide, compared with one in a few hundred for the 12-bit key of a single segment.
"""

from itertools import combinations

import numpy as np

GUARANTEED_DISTANCE = 3
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
# Bit offset and width of each segment. Segments are zero-padded to a full word.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
_ABSENT = -1


def syndrome(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    remainder = words.copy()
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        remainder ^= (remainder >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return remainder


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, lowest Hamming weight first."""
    error_bits = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_bits])
    table = np.full((1 << CHECK_BITS, 6), _ABSENT)
    counts = [0] * (1 << CHECK_BITS)
    for pattern, row in zip(patterns.tolist(), syndrome(patterns).tolist()):
        table[row, counts[row]] = pattern
        counts[row] += 1
    return table


_CORRECTION_TABLE = _build_correction_table()


def nearby_keys(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, nearest first and padded with -1."""
    corrections = _CORRECTION_TABLE[syndrome(words)]
    return np.where(
        corrections == _ABSENT, _ABSENT, (words[:, None] ^ corrections) >> CHECK_BITS
    )


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys of signed 64-bit fingerprints, as parallel arrays of input index and key."""
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    segment_keys = [nearby_keys(segment) for segment in segments]
    all_indices = np.arange(len(fingerprints))
    families = [
        _extend_keys(all_indices, segment, next_keys)
        for segment, next_keys in zip(segments, segment_keys[1:] + segment_keys[:1])
    ]
    is_even = np.bitwise_count(segments) % 2 == 0
    # One error per segment flips all three parities, so their pairwise equality is unchanged.
    indices, keys = all_indices, 2 * (is_even[0] == is_even[1]) + (
        is_even[1] == is_even[2]
    )
    for has_even_parity, suffixes in zip(is_even, segment_keys):
        suffixes[has_even_parity, 1:] = _ABSENT
        indices, keys = _extend_keys(indices, keys, suffixes)
    families.append((indices, keys))
    tagged_keys = [
        keys * len(families) + family_id for family_id, (_, keys) in enumerate(families)
    ]
    return np.concatenate([indices for indices, _ in families]), np.concatenate(
        tagged_keys
    )


def _extend_keys(
    indices: np.ndarray, keys: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each key into one key per codeword index of its fingerprint, appending that index."""
    rows, columns = np.nonzero(suffixes[indices] != _ABSENT)
    return indices[rows], keys[rows] << INDEX_BITS | suffixes[indices[rows], columns]
