"""Deduplicates repeated passages using a sliding window of sentences (Raffel et al. 2020).

Every span of a few consecutive sentences is hashed. Hashes are compared across the corpus: the first occurrence of each
is kept and all others are removed. Only hashes and offsets are shuffled, once. Duplicates within a batch of texts are
flagged before the shuffle to limit skew, so even a span shared by a third of the corpus sends its hash once per batch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from throngmeter.llm.batches import (
    chunks,
    hash_words,
    is_space,
    to_list_array,
    to_struct_array,
    text_bytes,
    word_starts,
)
from throngmeter.llm.corpus import (
    document_key,
    keyed_texts,
    read_corpus_table,
    sanitize_text,
)
from throngmeter.llm.joins import broadcast_if_small
from throngmeter.sources.scratch import materialize

_OCCURRENCE_SCHEMA = "key struct<doc_id: bigint, text_hash: int>, start int, end int, hash bigint, check int, settled boolean"


class SpanRule(NamedTuple):
    """Span size thresholds: a span is a minimal sequence that reaches both ``sentences`` and ``min_words``, or ``long_words``.

    The word minimum prevents chance matches on sequences such as "Yes. No. Yes.". A sentence longer than ``long_words``,
    as in an unpunctuated transcript, is split into clauses of up to ``clause_words``. With the defaults, every repeated
    50-word passage within such sentences contains a span, regardless of its offset.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    clause_words: int = 8


def _clause_starts(
    words: pa.Array, is_boundary: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the word indices at which to split long sentences: the first minimum hash in each ``clause_words`` window.

    Winnowing (Schleimer et al. 2003) depends only on nearby words, so a passage is split the same way in any context.
    """
    sentence_ids = np.cumsum(is_boundary[:-1])
    word_indices = np.flatnonzero(
        np.bincount(sentence_ids)[sentence_ids] > rule.long_words
    )
    if len(word_indices) < rule.clause_words:
        return word_indices[:0]
    dict_encoded = words.take(word_indices).dictionary_encode()
    hashes = sliding_window_view(
        hash_words(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()],
        rule.clause_words,
    )
    windows = sliding_window_view(word_indices, rule.clause_words)
    same_sentence = sentence_ids[windows[:, 0]] == sentence_ids[windows[:, -1]]
    return (windows[:, 0] + hashes.argmin(axis=1))[same_sentence]


def _find_span_ranges(
    offsets: np.ndarray, low: np.ndarray, high: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans that start or end at each sentence, as sorted, distinct ranges of sentence indices.

    ``offsets`` holds each sentence's word offset; ``low`` and ``high`` give the sentence range of its document. Building
    spans in both directions ensures that a repeated sequence of sentences is fully covered if it contains any span.
    """
    indices = np.arange(len(low))
    ends = np.maximum(
        indices + rule.sentences,
        np.searchsorted(offsets, offsets[:-1] + rule.min_words),
    )
    ends = np.minimum(ends, np.searchsorted(offsets, offsets[:-1] + rule.long_words))
    starts = np.minimum(
        indices + 1 - rule.sentences,
        np.searchsorted(offsets, offsets[1:] - rule.min_words, "right") - 1,
    )
    starts = np.maximum(
        starts, np.searchsorted(offsets, offsets[1:] - rule.long_words, "right") - 1
    )
    keys = np.concatenate(
        [
            (indices * len(offsets) + ends)[ends <= high],
            (starts * len(offsets) + indices + 1)[starts >= low],
        ]
    )
    keys.sort()
    return np.divmod(keys[np.diff(keys, prepend=-1) > 0], len(offsets))


def hash_spans(texts: pa.Array, rule: SpanRule) -> pa.Array:
    """Return each text's spans as a 96-bit hash of their words and a byte range that includes trailing whitespace."""
    data, text_offsets = text_bytes(texts)
    space_mask = is_space(data)
    starts = word_starts(space_mask, text_offsets)
    # Normalize whitespace to a single space after each word, so that a span can be hashed as one contiguous slice.
    packed = data[~space_mask]
    packed_starts = np.append(
        starts - np.searchsorted(np.flatnonzero(space_mask), starts), len(packed)
    )
    normalized = np.insert(packed, packed_starts[1:], ord(" ")).tobytes()

    is_boundary = np.append(True, np.isin(packed[packed_starts[1:] - 1], list(b".!?")))
    is_boundary[
        np.searchsorted(
            starts, np.concatenate([text_offsets, np.flatnonzero(data == ord("\n"))])
        )
    ] = True
    buffers = [None, pa.py_buffer(packed_starts), pa.py_buffer(packed)]
    is_boundary[
        _clause_starts(
            pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
            is_boundary,
            rule,
        )
    ] = True
    word_offsets = np.flatnonzero(is_boundary)
    byte_offsets = np.append(starts, len(data))[word_offsets]
    sentence_offsets = np.searchsorted(byte_offsets[:-1], text_offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(sentence_offsets))

    first, last = _find_span_ranges(
        word_offsets,
        sentence_offsets[text_indices],
        sentence_offsets[text_indices + 1],
        rule,
    )
    normalized_offsets = packed_starts[word_offsets] + word_offsets
    slices = map(
        slice, normalized_offsets[first].tolist(), normalized_offsets[last].tolist()
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, map(normalized.__getitem__, slices))),
        np.int64,
    )
    text_start = text_offsets[text_indices[first]]
    text_end = text_offsets[text_indices[first] + 1]
    spans = to_struct_array(
        hash=digests[::2],
        check=digests[1::2].astype(np.int32),
        start=(byte_offsets[first] - text_start).astype(np.int32),
        end=(np.minimum(byte_offsets[last], text_end) - text_start).astype(np.int32),
    )
    return to_list_array(spans, np.bincount(text_indices[first], minlength=len(texts)))


def _iter_span_occurrences(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield one row per span. Duplicates within a batch are flagged as ``settled`` and use their row index as the hash."""
    for input_batch in batches:
        doc_ids, text_hashes = input_batch["key"].flatten()
        keys = np.column_stack([doc_ids.is_valid(), doc_ids.fill_null(0), text_hashes])
        batch = input_batch.take(np.unique(keys, axis=0, return_index=True)[1])
        spans = pa.concat_arrays(
            [hash_spans(batch["text"][chunk], rule) for chunk in chunks(batch["text"])]
        )
        hashes, checks, starts, ends = (
            field.to_numpy() for field in spans.flatten().flatten()
        )
        hash_order = np.argsort(hashes, kind="stable")
        is_duplicate = np.zeros(len(hashes), bool)
        is_duplicate[hash_order[1:]] = (np.diff(hashes[hash_order]) == 0) & (
            np.diff(checks[hash_order]) == 0
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(spans.value_parent_indices()),
                "start": starts,
                "end": ends,
                "hash": np.where(is_duplicate, np.arange(len(hashes)), hashes),
                "check": np.where(is_duplicate, 0, checks),
                "settled": is_duplicate,
            }
        )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent. Spans are never strictly nested, so comparing neighbours is enough."""
    first_spans = F.filter(
        spans,
        lambda span, index: (index == 0) | (span.start > F.get(spans, index - 1).end),
    )
    last_spans = F.filter(
        spans,
        lambda span, index: F.coalesce(
            F.get(spans, index + 1).start > span.end, F.lit(True)
        ),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _cuts(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the ``key`` of each document that has duplicate spans, with the byte ranges to delete in ``removed``."""
    occurrences = keyed_texts(docs).mapInArrow(
        functools.partial(_iter_span_occurrences, rule=rule), _OCCURRENCE_SCHEMA
    )
    rank = F.rank().over(
        Window.partitionBy("hash", "check").orderBy(
            "key.doc_id", "key.text_hash", "start"
        )
    )
    duplicates = occurrences.withColumn("turn", rank).filter(
        F.col("settled") | (F.col("turn") > 1)
    )
    spans_by_doc = duplicates.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    return spans_by_doc.select(
        "key", _merge_overlapping_spans(F.col("spans")).alias("removed")
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule | None = None) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` without duplicate spans, and the ``removed`` UTF-8 byte ranges.

    A sentence ends at a line break or with a word that ends in ``.``, ``!`` or ``?``; see :class:`SpanRule` for how long
    sentences are split. Spans are compared word by word, ignoring differences in whitespace. The occurrence kept is the
    earliest in the document with the smallest id (nulls first); later ones in the same document are also removed.
    Null texts and texts without duplicate spans are returned unchanged, and a fully duplicated text becomes empty.
    Duplicate input rows count as one occurrence and produce identical output rows.
    """
    rule = rule or SpanRule()
    if min(rule) < 1:
        raise ValueError("a span has one sentence and one word at least")
    removals = broadcast_if_small(materialize(_cuts(docs, rule)))
    joined = docs.select(document_key(docs).alias("key"), "text").join(
        removals, "key", "left"
    )
    retained_parts = F.zip_with(
        F.array_prepend("removed.end", 0),
        F.array_append("removed.start", F.length("bytes")),
        lambda start, end: F.substring("bytes", start + 1, end - start).cast("string"),
    )
    text = F.when(F.isnull("removed"), F.col("text")).otherwise(
        F.array_join(retained_parts, "")
    )
    return joined.withColumn("bytes", sanitize_text().cast("binary")).select(
        "key.doc_id",
        text.alias("text"),
        F.coalesce("removed", F.array()).alias("removed"),
    )


def run_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages from the corpus and report the number of bytes removed per document."""
    deduplicated = remove_repeated_spans(read_corpus_table(spark, folder, "documents"))
    bytes_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduplicated.withColumns(
        {"bytes_removed": bytes_removed, "has_repeats": F.size("removed") > 0}
    )
