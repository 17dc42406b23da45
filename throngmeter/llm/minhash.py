"""MinHash signatures, sequential Bayesian candidate pruning, and exact Jaccard verification of shingle sets.

Signatures use b-bit MinHash (Li and König 2010) with one byte per hash, so a band of eight fits in a 64-bit integer.
Candidates are pruned as in BayesLSH-Lite (Satuluri and Parthasarathy 2012).
"""

from __future__ import annotations

import functools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from throngmeter.llm.batches import (
    bounds,
    extend_hash,
    hash_words,
    to_list_array,
    positions_within_groups,
    split_words,
    to_struct_array,
)

BAND_HASHES = 8
BATCH_HASHES = 32
#: Probability that two different MinHash values map to the same byte.
COLLISION_PROBABILITY = 1 / 256
SKETCH_TYPE = "set_id binary, n_shingles bigint, signature array<bigint>"


def _match_rate(similarity):
    return similarity + (1 - similarity) * COLLISION_PROBABILITY


def min_required_matches(
    n_hashes: int, threshold: float, miss_probability: float
) -> int:
    """Return the smallest match count for which P(similarity >= ``threshold``) is at least ``miss_probability``.

    The posterior uses a uniform prior and a binomial likelihood.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    rate = _match_rate(similarity)
    matches = np.arange(n_hashes + 1)[:, None]
    log_likelihood = matches * np.log(rate) + (n_hashes - matches) * np.log1p(-rate)
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    posterior = likelihood[:, similarity >= threshold - 1 / 2000].sum(
        axis=1
    ) / likelihood.sum(axis=1)
    return int(np.argmax(posterior >= miss_probability))


def _shingles(
    words: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return all shingles as one array per word position, and the shingle count per text.

    Non-empty texts shorter than ``width`` are right-padded with zeros.
    """
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    text_offsets = bounds(padded_counts)
    padded = np.zeros(text_offsets[-1], words.dtype)
    padded[
        np.repeat(text_offsets[:-1], word_counts) + positions_within_groups(word_counts)
    ] = words
    shingle_counts = np.maximum(padded_counts - width + 1, 0)
    shingle_starts = np.repeat(
        text_offsets[:-1], shingle_counts
    ) + positions_within_groups(shingle_counts)
    return [padded[shingle_starts + offset] for offset in range(width)], shingle_counts


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


class Similarity:
    """Find pairs of texts with a Jaccard similarity of at least ``threshold``.

    There are three stages of increasing cost: LSH banding, Bayesian pruning and exact verification. Banding misses a
    pair exactly at the threshold with probability at most ``miss_probability``. A pair is pruned only when its
    posterior probability of reaching the threshold is below ``miss_probability`` divided by the number of batches.
    """

    def __init__(
        self,
        threshold: float,
        shingle_words: int,
        miss_probability: float,
        seed: int = 0,
    ):
        if not (
            0.6 <= threshold <= 1 and 0 < miss_probability < 1 and shingle_words >= 1
        ):
            raise ValueError(
                "threshold lies from 0.6 to 1, miss_probability between 0 and 1, shingle_words above 0"
            )
        self.threshold = Fraction(threshold).limit_denominator()
        self.shingle_words = shingle_words
        band_miss = max(1 - _match_rate(threshold) ** BAND_HASHES, miss_probability)
        self.bands = math.ceil(math.log(miss_probability) / math.log(band_miss))
        n_hashes = self.bands * BAND_HASHES
        self.multipliers = np.random.default_rng(seed).integers(
            1 << 32, size=n_hashes, dtype=np.uint32
        ) | np.uint32(1)
        batch_ends = [*range(BATCH_HASHES, n_hashes, BATCH_HASHES), n_hashes]
        self.least = [
            min_required_matches(end, threshold, miss_probability / len(batch_ends))
            for end in batch_ends
        ]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the 128-bit digest, size and MinHash signature of each text's shingle set."""
        words = split_words(texts)
        columns, sizes = _shingles(
            hash_words(words.vocabulary)[words.ids], words.counts, self.shingle_words
        )
        shingle_sets = [
            _sorted_unique(part)
            for part in np.split(
                functools.reduce(extend_hash, columns), bounds(sizes)[1:-1]
            )
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingle_hashes = np.concatenate(shingle_sets).astype(np.uint32)
        starts = bounds(sizes)[:-1][sizes > 0]
        min_hashes = np.empty((len(self.multipliers), len(starts)), np.uint32)
        permuted = np.empty_like(shingle_hashes)
        for row, multiplier in zip(min_hashes, self.multipliers):
            np.minimum.reduceat(
                np.multiply(shingle_hashes, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(texts), len(self.multipliers)), np.uint8)
        signatures[sizes > 0] = (min_hashes.T * np.uint32(0x9E3779B1)) >> 24
        return to_struct_array(
            set_id=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            n_shingles=sizes,
            signature=to_list_array(
                signatures.view(np.int64).ravel(), np.full(len(texts), self.bands)
            ),
        )

    def likely_pairs(
        self, signatures: pa.ListArray, sides: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that share a band and pass every pruning batch, ordered by first index.

        If ``sides`` has two distinct values, only pairs with one row from each side are considered.
        """
        bands = signatures.flatten().to_numpy().reshape(len(signatures), self.bands)
        left = np.flatnonzero(sides == sides.min())
        right = np.flatnonzero(sides == sides.max())
        shares_band = (bands[left, None] == bands[None, right]).any(axis=2)
        rows, columns = np.nonzero(
            np.triu(shares_band, 1) if len(left) == len(sides) else shares_band
        )
        first = left[rows]
        second = right[columns]
        matches = np.zeros(len(rows), np.int64)
        for batch, min_matches in enumerate(self.least):
            hashes = bands.view(np.uint8)[
                :, batch * BATCH_HASHES : (batch + 1) * BATCH_HASHES
            ]
            matches += (hashes[first] == hashes[second]).sum(axis=1)
            is_candidate = matches >= min_matches
            first = first[is_candidate]
            second = second[is_candidate]
            matches = matches[is_candidate]
        return first, second

    def linked_groups(
        self, texts: pa.Array, labels: np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        """Verify candidate pairs by exact Jaccard similarity and return the smallest label in each text's component.

        Shingles are compared by their words, not by hashes. Pairs already in the same component are skipped.
        """
        words = split_words(texts)
        columns, sizes = _shingles(words.ids + 1, words.counts, self.shingle_words)
        packed = np.stack(columns, axis=1)
        shingle_type = pa.binary(packed.itemsize * self.shingle_words)
        encoded = pa.Array.from_buffers(
            shingle_type, len(packed), [None, pa.py_buffer(packed)]
        ).dictionary_encode()
        shingle_sets = [
            _sorted_unique(part)
            for part in np.split(encoded.indices.to_numpy(), bounds(sizes)[1:-1])
        ]
        sizes, labels = (
            np.array([len(shingles) for shingles in shingle_sets]),
            labels.copy(),
        )
        last_seen_row = np.full(len(encoded.dictionary), -1, np.int32)
        rows, starts = np.unique(first, return_index=True)
        for row, candidates in zip(rows, np.split(second, starts[1:])):
            if not len(candidates := candidates[labels[candidates] != labels[row]]):
                continue
            last_seen_row[shingle_sets[row]] = row
            is_shared = (
                last_seen_row[
                    np.concatenate(
                        [shingle_sets[index] for index in candidates.tolist()]
                    )
                ]
                == row
            )
            intersection = np.add.reduceat(
                is_shared, bounds(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[row] + sizes[candidates] - intersection
            matches = candidates[
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            ]
            labels_to_merge = labels[np.append(matches, row)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels
