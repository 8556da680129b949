"""Text shingling, MinHash signatures and exact Jaccard similarity."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payment_insights.llm.common.arrays import (
    dense_ids,
    differs_from_previous,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
)
from payment_insights.llm.common.tokens import Characters, Tokens, Words

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: the shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `size` consecutive tokens, after ASCII lowercasing. A shorter text is one shingle.
    A text without tokens has an empty set and never matches.
    """

    unit: type[Words] | type[Characters]
    size: int
    threshold: float

    def __post_init__(self) -> None:
        if self.size < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the shingle size must be positive, and the threshold in (0, 1]"
            )

    def trials(self, rows_per_band: int, miss_rate: float) -> int:
        """Return the number of LSH bands needed for near-duplicates to share a bucket.

        A pair exactly at the threshold has a false negative probability of at most `miss_rate`.
        """
        if not 0 < miss_rate < 1:
            raise ValueError("the miss rate must lie between 0 and 1")
        band_miss_rate = 1 - self.threshold**rows_per_band
        return math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1

    def signatures(self, texts: pa.Array, num_perm: int) -> np.ndarray:
        """Return a row of `num_perm` MinHash values per text, or zeros if it has no shingles."""
        tokens = self._tokens(texts)
        padded, starts, counts = self._lay_out(
            tokens, tokens.hashes().astype(np.uint32)
        )
        hashes = np.zeros(len(padded) - self.size, np.uint32)
        for offset in range(self.size):
            hashes += padded[offset : offset + len(hashes)]
            hashes *= 0x9E3779B1
        hashes = hashes[starts]
        hashes = (hashes ^ (hashes >> 16)) * 0x85EBCA6B
        hashes ^= hashes >> 13

        multipliers = (
            splitmix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        text_starts = counts_to_offsets(counts)[:-1][counts > 0]
        permuted = np.empty_like(hashes)
        min_hashes = [
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), text_starts
            )
            for multiplier in multipliers
        ]
        signatures = np.zeros((len(texts), num_perm), np.uint32)
        signatures[counts > 0] = np.stack(min_hashes, axis=1)
        return signatures

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted integer IDs.

        The IDs are not hashes, so they can't collide, but they are only comparable within one call.
        """
        tokens = self._tokens(texts)
        padded, starts, counts = self._lay_out(
            tokens, dense_ids(tokens.flat).astype(np.uint64) + 1
        )
        token_bits = int(padded.max()).bit_length()
        codes, used_bits = np.zeros(len(padded) - self.size, np.uint64), 0
        for offset in range(self.size):
            if used_bits + token_bits > 64:
                codes, used_bits = (
                    dense_ids(codes).astype(np.uint64),
                    len(codes).bit_length(),
                )
            codes <<= token_bits
            codes |= padded[offset : offset + len(codes)]
            used_bits += token_bits
        codes = codes[starts]
        ordered = (
            np.sort(codes[start:end])
            for start, end in pairwise(counts_to_offsets(counts))
        )
        return [shingles[differs_from_previous(shingles)] for shingles in ordered]

    def pairs_alike(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Return whether each element-wise pair of texts meets the similarity threshold."""
        texts = pc.dictionary_encode(pa.concat_arrays([left_texts, right_texts]))
        sets = self.sets(texts.dictionary)
        left, right = texts.indices.to_numpy().reshape(2, -1)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        overlap = np.array(
            [_intersection_size(sets[a], sets[b]) for a, b in zip(left, right)],
            np.int64,
        )
        return self._reaches_threshold(overlap, sizes[left] + sizes[right])

    def matrix_alike(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of the pairs that meet the threshold. Ignore the diagonal."""
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        shingle_ids = dense_ids(np.concatenate(sets))
        is_shared = np.bincount(shingle_ids) > 1
        rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[shingle_ids]]
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

        overlap = np.zeros((len(sets), len(sets)), np.int64)
        num_columns = int(is_shared.sum())
        block_size = _MATRIX_CELLS // len(sets)
        for start in range(0, num_columns, block_size):
            in_block = (columns >= start) & (columns < start + block_size)
            incidence = np.zeros(
                (len(sets), min(block_size, num_columns - start)), np.float32
            )
            incidence[rows[in_block], columns[in_block] - start] = 1
            overlap += (incidence @ incidence.T).astype(np.int64)
        return self._reaches_threshold(overlap, sizes[:, None] + sizes)

    def _reaches_threshold(
        self, overlap: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        union = summed_sizes - overlap
        return (overlap > 0) & (overlap * ratio.denominator >= union * ratio.numerator)

    def _tokens(self, texts: pa.Array) -> Words | Characters:
        return self.unit.of(pc.ascii_lower(texts))

    def _lay_out(self, tokens: Tokens, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Zero-pad short texts and return the values, shingle starts and shingle count per text."""
        lengths = tokens.counts
        padding = np.where(lengths > 0, np.maximum(self.size - lengths, 0), 0)
        if padding.any():
            values = np.insert(values, np.repeat(tokens.offsets[1:], padding), 0)
        counts = np.maximum(lengths + padding - self.size + 1, 0)
        starts = concat_ranges(counts_to_offsets(lengths + padding)[:-1], counts)
        return np.append(values, np.zeros(self.size, values.dtype)), starts, counts


def bucket_keys(min_hashes: np.ndarray) -> np.ndarray:
    """Return a 64-bit LSH key per text and band, from MinHash values shaped (text, band, row)."""
    keys = splitmix64(np.arange(1, min_hashes.shape[1] + 1, dtype=np.uint64))
    for row in range(min_hashes.shape[2]):
        keys = splitmix64(keys ^ min_hashes[:, :, row])
    return keys.view(np.int64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])
