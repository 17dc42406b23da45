"""Helpers for processing Arrow batches in chunks, so that task memory scales with chunk size, not batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: indices into ``vocabulary``, flattened in text order, and the word count per text."""

    ids: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray


def bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for consecutive groups of the given sizes."""
    offsets = bounds(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(bounds(sizes).astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each about ``chunk_bytes`` and exceeding it by at most one text."""
    if not len(texts):
        return
    offsets = bounds(pc.binary_length(texts).to_numpy() + 1)
    num_chunks = -(-offsets[-1] // chunk_bytes)
    splits = np.unique(
        np.searchsorted(offsets, np.arange(num_chunks + 1) * offsets[-1] // num_chunks)
    ).tolist()
    yield from map(slice, splits, splits[1:])


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to texts one chunk at a time. The input must not contain nulls."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, in the format of :func:`bounds`."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_starts(space_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each word, given the :func:`is_space` mask and offsets of :func:`text_bytes`."""
    follows_boundary = np.concatenate([[True], space_mask])
    follows_boundary[offsets] = True
    return np.flatnonzero(follows_boundary[:-1] & ~space_mask)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    counts = words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, counts)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hash(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next word, using the SplitMix64 constants."""
    mixed = sequences * np.uint64(0x9E3779B97F4A7C15) + words
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
