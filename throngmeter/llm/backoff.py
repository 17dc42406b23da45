"""Build the part of an n-gram backoff automaton reachable from one block of texts, and traverse it to score them.

The model is interpolated: ``P(w | h) = (c(h w) + a(h) P(w | h')) / (c(h) + a(h))``, where ``h'`` is ``h`` without its
first word, down to add-one smoothed unigrams. The mass ``a(h)`` reserved for unseen continuations grows as a power of
``c(h)``, as their number does. A context seen in training is a state, a seen n-gram is an arc with that probability,
and the failure arc from ``h`` to ``h'`` has weight ``a(h) / (c(h) + a(h))`` (Allauzen, Mohri and Roark 2003).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from throngmeter.llm.batches import bounds, extend_hash

#: End-of-text token. It also serves as the initial context of each text.
END = 0
#: Tokens per lane. A block is split into lanes for vectorized traversal.
LANE_TOKENS = 128


class Smoothing(NamedTuple):
    """Smoothing parameters for the backoff mass ``a(h) = strength * c(h) ** growth``."""

    strength: float = 8.0
    growth: float = 0.75


class Ngrams(NamedTuple):
    """The distinct n-grams of one length. ``context`` and ``suffix`` are indices into the (n-1)-grams."""

    hashes: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    word: np.ndarray


def distinct_ngrams(
    tokens: np.ndarray, word_hashes: np.ndarray, order: int
) -> Iterator[tuple[Ngrams, np.ndarray]]:
    """For n from 2 to ``order``, yield the distinct n-grams and the id of the one ending at each token (-1 if none)."""
    prev_ngram_ids, hashes = tokens, word_hashes
    for length in range(2, order + 1):
        context = np.roll(prev_ngram_ids, 1)
        if length > 2:
            context[np.roll(tokens, 1) == END] = -1
        positions = np.flatnonzero(context >= 0).astype(np.int32)
        keys = (
            context[positions].astype(np.int64) * len(word_hashes) + tokens[positions]
        )
        sort_order = np.argsort(keys)
        positions = positions[sort_order]
        is_new = np.diff(keys[sort_order], prepend=-1) > 0
        ngram_ids = np.full(len(tokens), -1, np.int32)
        distinct_positions = positions[is_new]
        ngram_ids[positions] = np.cumsum(is_new, dtype=np.int32) - 1
        hashes = extend_hash(
            hashes[context[distinct_positions]], word_hashes[tokens[distinct_positions]]
        )
        yield Ngrams(
            hashes,
            context[distinct_positions],
            prev_ngram_ids[distinct_positions],
            tokens[distinct_positions],
        ), ngram_ids
        prev_ngram_ids = ngram_ids


class Automaton:
    """A backoff automaton with n-grams as states, numbered shortest first. The implicit root has an arc per word."""

    def __init__(
        self,
        unigram_probs: np.ndarray,
        ngrams: Sequence[Ngrams],
        counts: Sequence[np.ndarray],
        smoothing: Smoothing,
    ):
        """Build the automaton. ``counts`` holds the unigram counts, then the counts for each level of ``ngrams``."""
        self._order = len(counts)
        self._words = len(unigram_probs)
        offsets = bounds([len(level) for level in counts])
        self._root_weights = np.log10(unigram_probs)
        self._root_targets = np.where(
            (counts[0] > 0) & bool(ngrams), np.arange(self._words, dtype=np.int32), -1
        )
        keys, weights, targets = [], [], []
        failures = [np.full(self._words, -1)]
        failure_weights = [np.zeros(0)]
        probability = unigram_probs
        target = self._root_targets
        for level, ngram in enumerate(ngrams, 1):
            backoff_mass = (
                smoothing.strength
                * np.maximum(counts[level - 1], 1) ** smoothing.growth
            )
            total = counts[level - 1] + backoff_mass
            seen = counts[level] > 0
            failure_weights.append(np.log10(backoff_mass / total))
            probability = (
                counts[level] + backoff_mass[ngram.context] * probability[ngram.suffix]
            ) / total[ngram.context]
            target = target[ngram.suffix]
            if level < len(ngrams):
                states = np.flatnonzero(seen & (ngram.word != END))
                target[states] = offsets[level] + states
                failures.append(offsets[level - 1] + ngram.suffix)
            keys.append(
                (offsets[level - 1] + ngram.context[seen].astype(np.int64))
                * self._words
                + ngram.word[seen]
            )
            weights.append(np.log10(probability[seen]))
            targets.append(target[seen])
        self._keys = np.concatenate([*keys, [np.iinfo(np.int64).max]])
        self._weights = np.concatenate([*weights, [0.0]])
        self._targets = np.concatenate([*targets, target[:0]])
        self._failures = np.concatenate(failures)
        self._failure_weights = np.concatenate(failure_weights)

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one word, following failure arcs as needed, and return log10 probabilities."""
        log_probs = np.zeros(len(words))
        pending = np.arange(len(words))
        while len(pending):
            at_root = states[pending] < 0
            root_lanes = pending[at_root]
            pending = pending[~at_root]
            log_probs[root_lanes] += self._root_weights[words[root_lanes]]
            states[root_lanes] = self._root_targets[words[root_lanes]]
            lookup_keys = states[pending] * self._words + words[pending]
            arcs = np.searchsorted(self._keys, lookup_keys)
            has_arc = self._keys[arcs] == lookup_keys
            matched_lanes = pending[has_arc]
            pending = pending[~has_arc]
            log_probs[matched_lanes] += self._weights[arcs[has_arc]]
            states[matched_lanes] = self._targets[arcs[has_arc]]
            log_probs[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failures[states[pending]]
        return log_probs

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in a single left-to-right traversal.

        A state depends only on the last ``order - 1`` tokens, so overlapping lanes by that many tokens puts each
        lane in the state where the previous lane ends.
        """
        overlap = self._order - 1
        num_lanes = -(-len(tokens) // LANE_TOKENS)
        padded = np.pad(
            tokens,
            (overlap, num_lanes * LANE_TOKENS - len(tokens)),
            constant_values=END,
        )
        states = np.full(num_lanes, -1, np.int64)
        log_probs = [
            self._step(states, padded[step::LANE_TOKENS][:num_lanes])
            for step in range(overlap + LANE_TOKENS)
        ]
        return np.stack(log_probs[overlap:], axis=1).ravel()[: len(tokens)]
