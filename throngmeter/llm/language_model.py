"""Score texts with an n-gram model of the whole corpus, represented as a weighted backoff automaton.

The model is not pruned, so it grows with the corpus and always stays distributed:

1. Texts are tokenized once into *blocks* of bounded size.
2. Each block counts its n-grams locally and sends them as compressed requests to hash-partitioned *shards*. A shard
   sums the counts and responds to each block in the key order of its request. Even the most frequent n-gram is sent
   only once per block. When there are so many shards that a request would contain only a few keys, intermediate
   relays aggregate the requests of many blocks.
3. Each block uses the responses to build its reachable states and transitions, then runs its texts through them.

Words are identified by 64-bit hashes. Longer n-grams are identified by their shard and a 40-bit fingerprint. The shard
count scales with the corpus, so at any size about one n-gram in a million collides with another and shares its count.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.llm.backoff import END, Automaton, Smoothing, distinct_ngrams
from throngmeter.llm.batches import (
    bounds,
    chunks,
    extend_hash,
    hash_words,
    to_list_array,
    split_words,
)
from throngmeter.llm.corpus import in_fold, read_corpus_table, sanitize_text
from throngmeter.operators.sizes import repartition_if_small
from throngmeter.sources.scratch import materialize

FINGERPRINT_BITS = 40
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, held_out array<boolean>, tokens binary, words binary, "
    "n_tokens bigint, n_words bigint, train_tokens bigint"
)
_REQUEST_SCHEMA = "shard bigint, block bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard bigint, block bigint, counts binary, learned bigint"
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, so that the zero high bytes of small values take almost no space."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    return (
        b"".join(
            stream.compress(plane.tobytes()) + stream.flush(flush_mode)
            for plane in planes
        )
        + stream.flush()
    )


def _unpack(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return np.stack(planes, axis=1).view("<u8").ravel()


def _to_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"], block_bytes):
            words = split_words(batch["text"][chunk])
            held_out = batch["held_out"][chunk]
            hashes = hash_words(words.vocabulary)
            # Give frequent words small ids and sort rare words by hash, so that both tokens and hashes compress well.
            ranking = np.lexsort(
                (hashes, -np.log2(np.bincount(words.ids)).astype(np.int64))
            )
            tokens = np.insert(
                np.argsort(ranking)[words.ids] + 1, bounds(words.counts)[1:], END
            )
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(batch["doc_id"][chunk], [len(held_out)]),
                    "held_out": to_list_array(held_out, [len(held_out)]),
                    "tokens": [_pack(tokens)],
                    "words": [
                        _pack(np.diff(hashes[ranking], prepend=np.zeros(2, np.uint64)))
                    ],
                    "n_tokens": [len(tokens)],
                    "n_words": [len(hashes) + 1],
                    "train_tokens": [
                        (words.counts + 1)[
                            ~held_out.to_numpy(zero_copy_only=False)
                        ].sum()
                    ],
                }
            )


class _Block(NamedTuple):
    """A decoded block: its tokens, word hashes, token count per text, and a mask of the training tokens."""

    tokens: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray
    training: np.ndarray


def _decode_block(blocks: pa.RecordBatch | pa.Table, row: int) -> _Block:
    tokens = _unpack(blocks["tokens"][row]).astype(np.int32)
    sizes = np.diff(np.flatnonzero(tokens == END), prepend=-1)
    held_out = blocks["held_out"][row].values.to_numpy(zero_copy_only=False)
    return _Block(
        tokens,
        np.cumsum(_unpack(blocks["words"][row])),
        sizes,
        np.repeat(~held_out, sizes),
    )


def _aggregate_requests(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys across requests, their summed counts, and each request's indices into those keys."""
    request_keys = [np.cumsum(_unpack(packed)) for packed in questions["keys"]]
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    counts = np.bincount(
        key_indices, np.concatenate([_unpack(packed) for packed in questions["counts"]])
    )
    return (
        keys,
        counts,
        np.split(key_indices, bounds([len(part) for part in request_keys])[1:-1]),
    )


def _build_responses(
    questions: pa.Table,
    counts: np.ndarray,
    key_indices: list[np.ndarray],
    num_seen: int,
) -> pa.Table:
    """Build one response per request. Only the first reports the number of keys seen in training, as ``learned``."""
    packed = [_pack(counts[indices]) for indices in key_indices]
    seen = [num_seen] + [0] * (len(key_indices) - 1)
    return pa.table(
        {
            "shard": questions["shard"],
            "block": questions["block"],
            "counts": packed,
            "learned": seen,
        }
    )


def _resolve_shard_requests(questions: pa.Table) -> pa.Table:
    _, counts, key_indices = _aggregate_requests(questions)
    return _build_responses(questions, counts, key_indices, np.count_nonzero(counts))


class _ShardRouter(NamedTuple):
    """Routes hashes to ``fan_out ** hops`` shards, which key their counts by the lowest ``bits`` of each hash.

    Each hop determines one base-``fan_out`` digit of the destination shard id. ``hop`` is the current hop.
    """

    fan_out: int
    hops: int
    bits: int
    hop: int = 0

    @classmethod
    def at_least(cls, min_shards: float, max_fan_out: int, bits: int) -> _ShardRouter:
        """Create a router with at least ``min_shards`` shards, using the fewest hops."""
        hops = max(1, math.ceil(math.log(max(min_shards, 1), max_fan_out)))
        return cls(math.ceil(max(min_shards, 1) ** (1 / hops)), hops, bits)

    def route(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices that sort hashes into request order, the sorted keys, and each shard digit's offsets."""
        bits = min(
            64, self.bits + (self.hops - 1 - self.hop) * self.fan_out.bit_length()
        )
        keys = hashes & np.uint64((1 << bits) - 1)
        digits = extend_hash(hashes, np.uint64(self.hop)) % np.uint64(self.fan_out)
        digits = digits.astype(np.min_scalar_type(self.fan_out))
        order = np.argsort(keys)
        order = order[np.argsort(digits[order], kind="stable")]
        return order, keys[order], bounds(np.bincount(digits, minlength=self.fan_out))

    def ask(
        self, sender: pa.Scalar, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build the count requests for a block or relay, including its local counts."""
        order, keys, offsets = self.route(hashes)
        digits = np.flatnonzero(np.diff(offsets))
        stride = self.fan_out**self.hop
        base_shard = (
            sender.as_py()
            if self.hop
            else xxhash.xxh3_64_intdigest(str(sender).encode())
            % self.fan_out**self.hops
        )
        shards = base_shard + (digits - base_shard // stride % self.fan_out) * stride
        parts = [slice(offsets[digit], offsets[digit + 1]) for digit in digits]
        key_deltas = [
            _pack(np.diff(keys[part], prepend=np.uint64(0))) for part in parts
        ]
        local_counts = [_pack(counts[order[part]]) for part in parts]
        return pa.record_batch(
            {
                "shard": shards,
                "block": pa.repeat(sender, len(parts)),
                "keys": key_deltas,
                "counts": local_counts,
            }
        )

    def read(self, responses: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Decode the responses into corpus-wide counts for the requested hashes."""
        counts = np.empty(len(hashes), np.int64)
        counts[self.route(hashes)[0]] = np.concatenate(
            [_unpack(part) for part in responses.sort_by("shard")["counts"]]
        )
        return counts


def _route_requests(questions: DataFrame, shards: _ShardRouter) -> DataFrame:
    """Route the current hop's requests through any remaining hops and return their responses."""
    if shards.hop == shards.hops - 1:
        return questions.groupBy("shard").applyInArrow(
            _resolve_shard_requests, _RESPONSE_SCHEMA
        )
    next_hop = shards._replace(hop=shards.hop + 1)
    relays = materialize(questions).groupBy("shard")

    def forward_requests(requests: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [next_hop.ask(requests["shard"][0], *_aggregate_requests(requests)[:2])]
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        keys, _, key_indices = _aggregate_requests(requests)
        return _build_responses(
            requests,
            next_hop.read(responses, keys),
            key_indices,
            sum(responses["learned"].to_pylist()),
        )

    next_hop_responses = _route_requests(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_hop
    )
    return relays.cogroup(next_hop_responses.groupBy("block")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _request_word_counts(
    batches: Iterator[pa.RecordBatch], shards: _ShardRouter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block_id in enumerate(batch["block"]):
            block = _decode_block(batch, row)
            yield shards.ask(
                block_id,
                block.hashes,
                np.bincount(block.tokens[block.training], minlength=len(block.hashes)),
            )


def _request_ngram_counts(
    batches: Iterator[pa.RecordBatch], shards: _ShardRouter, order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block_id in enumerate(batch["block"]):
            block = _decode_block(batch, row)
            hashes = []
            counts = []
            for ngrams, ngram_ids in distinct_ngrams(block.tokens, block.hashes, order):
                hashes.append(ngrams.hashes)
                counts.append(
                    np.bincount(
                        ngram_ids[block.training & (ngram_ids >= 0)],
                        minlength=len(ngrams.hashes),
                    )
                )
            yield shards.ask(block_id, np.concatenate(hashes), np.concatenate(counts))


class _Model(NamedTuple):
    """Model parameters shared by all blocks. Each block requests the counts it needs separately."""

    order: int
    smoothing: Smoothing
    train_tokens: int
    vocabulary: int
    word_shards: _ShardRouter
    gram_shards: _ShardRouter

    def _automaton(
        self,
        block: _Block,
        responses: pa.Table,
        word_counts: np.ndarray,
        unigrams: np.ndarray,
    ) -> Automaton:
        ngrams = [
            level
            for level, _ in distinct_ngrams(block.tokens, block.hashes, self.order)
        ]
        counts = self.gram_shards.read(
            responses, np.concatenate([level.hashes for level in ngrams])
        )
        counts_by_order = np.split(
            counts, bounds([len(level.hashes) for level in ngrams])[1:-1]
        )
        return Automaton(
            unigrams, ngrams, [word_counts, *counts_by_order], self.smoothing
        )

    def score(self, blocks: pa.Table, responses: pa.Table) -> pa.Table:
        """Score the texts in one block."""
        block = _decode_block(blocks, 0)
        is_word = responses["of_words"].to_numpy()
        word_counts = self.word_shards.read(responses.filter(is_word), block.hashes)
        unigrams = (word_counts + 1) / (self.train_tokens + self.vocabulary + 1)
        log_probs = self._automaton(
            block, responses.filter(~is_word), word_counts, unigrams
        ).walk(block.tokens)
        starts = bounds(block.sizes)[:-1]
        return pa.table(
            {
                "doc_id": blocks["doc_ids"][0].values,
                "held_out": blocks["held_out"][0].values,
                "n_tokens": block.sizes,
                "n_known": np.add.reduceat(
                    (word_counts > 0)[block.tokens], starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(starts), self.train_tokens),
                "base_score": np.add.reduceat(np.log10(unigrams)[block.tokens], starts),
                "score": np.add.reduceat(log_probs, starts),
            }
        )


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing | None = None,
    block_bytes: int = 8 << 20,
    shard_keys: int = 2_000_000,
    max_fan_out: int = 16_384,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row.

    Texts are split on ASCII whitespace, with ASCII letters lowercased and an end token appended. The result has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the text's
    log10 probability under add-one smoothed unigrams (``base_score``) and under the model (``score``).

    All out-of-vocabulary words are treated as a single unknown token. An empty text contains only its end token.
    Every row is counted and scored, including duplicates. A null ``held_out`` is treated as false. With no training
    data, both scores are 0. The last three arguments control task size.
    """
    if order < 2:
        raise ValueError("the order is 2 at least; base_score is the unigram model")
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = repartition_if_small(
        docs.select(
            F.col("doc_id").cast("bigint"), is_held_out, sanitize_text().alias("text")
        )
    )
    tokenized = texts.mapInArrow(
        functools.partial(_to_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    blocks = materialize(tokenized.withColumn("block", F.monotonically_increasing_id()))
    totals = blocks.agg(
        *(F.sum(name) for name in ("n_words", "n_tokens", "train_tokens"))
    ).first()
    n_words, n_tokens, train_tokens = (total or 0 for total in totals)
    word_router = _ShardRouter.at_least(n_words / shard_keys, max_fan_out, 64)
    ngram_router = _ShardRouter.at_least(
        n_tokens * (order - 1) / shard_keys, max_fan_out, FINGERPRINT_BITS
    )

    def fetch_counts(request_fn, shards: _ShardRouter) -> DataFrame:
        return _route_requests(
            blocks.mapInArrow(
                functools.partial(request_fn, shards=shards), _REQUEST_SCHEMA
            ),
            shards,
        )

    word_counts = materialize(fetch_counts(_request_word_counts, word_router))
    ngram_counts = fetch_counts(
        functools.partial(_request_ngram_counts, order=order), ngram_router
    )
    vocab_size = word_counts.agg(F.sum("learned")).first()[0] or 0
    model = _Model(
        order,
        smoothing or Smoothing(),
        train_tokens,
        vocab_size,
        word_router,
        ngram_router,
    )
    counts = word_counts.withColumn("of_words", F.lit(True)).union(
        ngram_counts.withColumn("of_words", F.lit(False))
    )
    cogrouped = blocks.groupBy("block").cogroup(counts.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, responses: model.score(block, responses), _SCORE_SCHEMA
    )


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a trigram model on six sevenths of the documents and score every document."""
    return score_texts(read_corpus_table(spark, folder, "documents"), in_fold(2, 7))
