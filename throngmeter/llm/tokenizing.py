"""Tokenizes texts with the ``tokenizers`` library, caching results so that each distinct word is encoded only once.

A byte-level tokenizer never merges across the positions that :func:`_token_boundaries` finds. Texts are split there,
only uncached pieces are encoded, and the pieces' ids are concatenated. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from throngmeter.llm.batches import bounds, chunks, to_list_array, text_bytes

#: An encoder clears its cache when the cached pieces and their ids exceed this many bytes.
CACHE_BYTES = 16 << 20
#: Maximum uncached pieces concatenated into one tokenizer input, since per-string overhead exceeds the cost of a word.
PIECES_PER_STRING = 256
#: Bytes of text per tokenizer call. Limits memory use, as the library needs about 100 bytes per token.
CALL_BYTES = 128 << 10


def _token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries, with one entry per byte plus one for the end of the data.

    A boundary occurs at a space or newline that follows non-whitespace, and at a full stop or comma that follows
    a-z. Outside ASCII, only two-byte characters from U+00C0 onwards are treated as non-whitespace.
    """
    prev_byte = np.roll(data, 1)
    second_prev_byte = np.roll(data, 2)
    after_non_space = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (second_prev_byte >= 0xC3) & (second_prev_byte <= 0xDF)
    )
    space_boundary = ((data == ord(" ")) | (data == ord("\n"))) & after_non_space
    punctuation_boundary = (
        ((data == ord(".")) | (data == ord(",")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    return np.append(space_boundary | punctuation_boundary, True)


def _supports_presplitting(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with the default split pattern."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            added["lstrip"]
            or added["rstrip"]
            or added["single_word"]
            or set(added["content"]) & set(" \n.,")
            for added in config["added_tokens"]
        )
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def token_sizes(tokenizer_json: str) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if the tokenizer does not support pre-splitting."""
    config = json.loads(tokenizer_json)
    if not _supports_presplitting(config):
        return None
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        added["id"]: len(added["content"].encode()) for added in config["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


class Encoder:
    """Encodes texts as token ids without adding special tokens, given a tokenizer's JSON and its :func:`token_sizes`."""

    def __init__(self, tokenizer_json: str, token_bytes: np.ndarray | None):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._token_bytes = token_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self._pieces, self._piece_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(encoding.ids, np.uint32)
            for chunk in chunks(texts, CALL_BYTES)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
        ]
        return np.concatenate([np.zeros(0, np.uint32), *encoded]), np.array(
            [len(ids) for ids in encoded], np.int64
        )

    def _learn(self, pieces: pa.Array) -> None:
        """Encode and cache new pieces, concatenating them where a token boundary is guaranteed."""
        data, offsets = text_bytes(pieces)
        split_mask = ~_token_boundaries(data)[offsets]
        split_mask[::PIECES_PER_STRING] = split_mask[-1] = True
        ids, _ = self._encode_whole(_to_string_array(data, offsets[split_mask]))
        token_counts = np.diff(np.searchsorted(bounds(self._token_bytes[ids]), offsets))
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, to_list_array(ids, token_counts)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the token count of each text."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        if self._pieces.nbytes + self._piece_ids.nbytes > CACHE_BYTES:
            self._forget()
        data, text_offsets = text_bytes(texts)
        is_boundary = _token_boundaries(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        dict_encoded = _to_string_array(data, piece_offsets).dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        self._learn(dict_encoded.dictionary.take(cache_misses))
        token_ids = self._piece_ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return token_ids.flatten().to_numpy(), np.diff(
            token_ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)]
        )
