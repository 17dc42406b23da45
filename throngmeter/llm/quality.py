"""Score document quality using attention-based multiple-instance learning.

Labels apply to whole documents and do not locate the low-quality text. Each document is therefore a bag of passages,
and the model learns which to attend to, so one spam passage in a long clean text is not averaged out. The model is
trained on a bounded sample of labelled documents and has a few thousand weights, so scoring is one shuffle-free scan.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from throngmeter.llm import attention
from throngmeter.llm.batches import (
    bounds,
    hash_words,
    is_space,
    to_list_array,
    positions_within_groups,
    split_words,
    to_struct_array,
    text_bytes,
    make_text_udf,
    word_starts,
)
from throngmeter.llm.corpus import in_fold, read_corpus_table, sanitize_text
from throngmeter.llm.joins import broadcast_if_small
from throngmeter.operators.sizes import repartition_if_small
from throngmeter.sources.scratch import materialize

PASSAGE_WORDS = 48
WORD_BUCKETS = 64
#: Byte classes that are counted separately. Two additional classes cover control characters and non-ASCII bytes.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
FEATURES = len(BYTE_CLASSES) + 2 + WORD_BUCKETS + 5
ACCEPTANCE_THRESHOLD = 0.7


def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, len(BYTE_CLASSES), np.uint8)
    table[0x80:] += 1
    for class_id, chars in enumerate(BYTE_CLASSES):
        table[list(chars.encode())] = class_id
    return table


def _sqrt_frequencies(
    passage_ids: np.ndarray, class_ids: np.ndarray, n_passages: int, n_classes: int
) -> np.ndarray:
    """Return the square root of each class's relative frequency in each passage."""
    counts = np.bincount(
        passage_ids * n_classes + class_ids, minlength=n_passages * n_classes
    ).reshape(n_passages, n_classes)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _is_repeat(codes: np.ndarray) -> np.ndarray:
    indices = pa.array(codes).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(indices), prepend=-1) == 0


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``FEATURES`` values per passage, and the passage count per text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words is one passage.
    Features are byte class frequencies, hashed word frequencies, three repetition rates, word count and bytes per word.
    """
    (data, text_offsets), words = text_bytes(texts), split_words(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids = np.repeat(np.arange(len(texts)), bag_sizes)
    positions = positions_within_groups(bag_sizes)
    first_words = (
        bounds(words.counts)[text_ids]
        + positions * words.counts[text_ids] // bag_sizes[text_ids]
    )
    word_offsets = np.append(word_starts(is_space(data), text_offsets), len(data))
    n_bytes = np.diff(
        np.where(positions == 0, text_offsets[text_ids], word_offsets[first_words]),
        append=len(data),
    )
    n_words = np.diff(first_words, append=len(words.ids))
    passage_ids = np.arange(len(positions))

    word_passage_ids = np.repeat(passage_ids, n_words)
    word_ids = words.ids.astype(np.int64)
    vocab_size = len(words.vocabulary) + 1
    prev_word_ids = np.where(
        positions_within_groups(words.counts) > 0, np.roll(word_ids, 1), vocab_size - 1
    )
    repeat_masks = (
        word_ids == prev_word_ids,
        _is_repeat(word_passage_ids * vocab_size + word_ids),
        _is_repeat(
            (text_ids[word_passage_ids] * vocab_size + prev_word_ids) * vocab_size
            + word_ids
        ),
    )
    buckets = (hash_words(words.vocabulary) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    features = [
        3
        * _sqrt_frequencies(
            np.repeat(passage_ids, n_bytes),
            _build_byte_class_table()[data],
            len(passage_ids),
            len(BYTE_CLASSES) + 2,
        ),
        _sqrt_frequencies(
            word_passage_ids, buckets[word_ids], len(passage_ids), WORD_BUCKETS
        ),
        *(
            3
            * np.bincount(word_passage_ids, mask, len(passage_ids))
            / np.maximum(n_words, 1)
            for mask in repeat_masks
        ),
        n_words / PASSAGE_WORDS,
        np.log1p(n_bytes / np.maximum(n_words, 1)),
    ]
    return np.column_stack(features).astype(np.float32), bag_sizes


def _extract_feature_bags(texts: pa.Array) -> pa.Array:
    features, bag_sizes = passage_features(texts)
    return to_list_array(features.ravel(), bag_sizes * FEATURES)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_passages: int = 100_000,
    seed: int = 0,
) -> attention.Weights:
    """Train the document quality classifier on ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Whole documents are sampled by a hash of their ids, up to ``max_documents`` and ``max_passages``. Null labels,
    null ids and labels with no matching document are ignored. Conflicting labels are averaged, and duplicate
    documents count once. With no training data, every score is 0.5.
    """
    mean_labels = (
        labels.filter(F.isnotnull("quality"))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    hashed_labels = matched_labels.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id"))
    sampled_labels = broadcast_if_small(
        materialize(hashed_labels.orderBy("lot", "doc_id").limit(max_documents))
    )
    texts = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .distinct()
    )
    bag = make_text_udf(_extract_feature_bags, "array<float>")(F.col("text"))
    bags = materialize(texts.select("lot", "label", bag.alias("bag"))).withColumn(
        "size", F.size("bag") / FEATURES
    )
    eligible_bags = (
        bags.filter(F.col("size") <= max_passages)
        .orderBy("lot", "bag")
        .limit(max_documents)
    )
    running_total = F.sum("size").over(
        Window.orderBy("lot", "bag").rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = (
        eligible_bags.withColumn("so_far", running_total)
        .filter(F.col("so_far") <= max_passages)
        .toArrow()
        .sort_by("so_far")
    )
    features = sample["bag"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    bag_sizes = sample["size"].to_numpy().astype(np.int64)
    targets = sample["label"].to_numpy().astype(np.float32)
    return attention.fit(features, bag_sizes, targets, seed)


def predict_quality(weights: attention.Weights, text: Column | str = "text") -> Column:
    """Return a struct column with the text's ``score`` (probability of label 1) and per-passage ``attention``."""

    def predict(texts: pa.Array) -> pa.Array:
        features, bag_sizes = passage_features(texts)
        result = attention.forward(weights, features.astype(np.float64), bag_sizes)
        return to_struct_array(
            score=result.scores, attention=to_list_array(result.attention, bag_sizes)
        )

    return make_text_udf(predict, "score double, attention array<double>")(
        sanitize_text(text)
    )


def run_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on three quarters of the labels, then score every document and report its highest-attention passage."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    weights = train_quality(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    scored = repartition_if_small(docs).select(
        "doc_id", held_out.alias("held_out"), predict_quality(weights).alias("found")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= ACCEPTANCE_THRESHOLD).cast("int").alias("predicted"),
        F.size("found.attention").alias("n_passages"),
        F.array_position("found.attention", F.array_max("found.attention")).alias(
            "key_passage"
        ),
    )
