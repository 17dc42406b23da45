"""A file format that stores token ids as directly addressable codes (Brisaboa, Ladra and Navarro 2013).

Each id is split into chunks, least significant bits first. Level 0 holds the first chunk of every id, level 1 the
second chunk of ids that need one, and so on. Each level has a bitmap of continuation bits and a rank directory that
counts the set bits before every 512th bit. The rank of an id's continuation bit is its position in the next level, so
random access to a token takes a few lookups and does not decode neighbouring tokens.

A file is a sequence of segments of complete documents. Numbers are little-endian and arrays are padded to 8 bytes:

    MAGIC, token offset in the file u64, document count u64, level count u64
    for each level: bits per chunk u64, chunk count u64
    doc_id i64 per document, doc_id null bitmap, token end offset u64 per document
    for each level: chunks, continuation bitmap, rank directory u32
    a sync marker of MARKER_BYTES, at which a reader can split the file
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from throngmeter.llm.batches import bounds

MAGIC = b"DACTOK01"
MARKER_BYTES = 32
#: Number of leading segment bytes required by :func:`read_segment_extent`.
HEADER_BYTES = 48
CHUNK_BITS = (8, 4, 4, 8, 8)
RANK_BYTES = 64
_POPCOUNT_TABLE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(
    axis=1, dtype=np.uint8
)


def _pack_bitmap(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, bitorder="little")


def _unpack_bitmap(bitmap: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(bitmap, count=count, bitorder="little").view(bool)


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def encode_segment(
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    ids: np.ndarray,
    chunk_bits: Sequence[int],
    token_offset: int = 0,
) -> bytes:
    """Encode a segment, excluding its sync marker. ``doc_lengths`` gives the number of token ``ids`` per document."""
    header, remaining = [token_offset, len(doc_ids), len(chunk_bits)], ids.astype(
        np.uint32, copy=False
    )
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    arrays = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        _pack_bitmap(is_null),
        np.cumsum(doc_lengths, dtype="<u8"),
    ]
    for bits in chunk_bits:
        header += [bits, len(remaining)]
        chunks = _pad_to_multiple(
            remaining.astype(np.uint8) & ((1 << bits) - 1), 8 // bits
        )
        packed = sum(
            chunks[slot :: 8 // bits] << (slot * bits) for slot in range(8 // bits)
        )
        has_next = remaining >= 1 << bits
        bitmap = _pad_to_multiple(_pack_bitmap(has_next), RANK_BYTES)
        directory = bounds(_POPCOUNT_TABLE[bitmap].reshape(-1, RANK_BYTES).sum(axis=1))[
            :-1
        ].astype("<u4")
        arrays += [packed, bitmap, directory]
        remaining = remaining[np.flatnonzero(has_next)] >> bits
    if len(remaining):
        raise ValueError(f"an id needs more than {sum(chunk_bits)} bits")
    return MAGIC + b"".join(
        _pad_to_multiple(array.view(np.uint8), 8)
        for array in [np.array(header, "<u8"), *arrays]
    )


class Level(NamedTuple):
    """One encoding level: ``size`` chunks of ``bits`` bits each, with a continuation bitmap and rank directory."""

    bits: int
    size: int
    packed: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each position."""
        block, bit_offset = np.divmod(positions, 8 * RANK_BYTES)
        mask_widths = np.clip(bit_offset[:, None] - 8 * np.arange(RANK_BYTES), 0, 8)
        masked_bytes = self.bitmap.reshape(-1, RANK_BYTES)[block] & (
            (1 << mask_widths) - 1
        )
        return self.directory[block] + _POPCOUNT_TABLE[masked_bytes].sum(
            axis=1, dtype=np.int64
        )


class Segment(NamedTuple):
    """Views into one segment of a file."""

    doc_ids: pa.Array
    ends: np.ndarray
    levels: list[Level]

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Look up the token ids at ``positions`` by random access."""
        ids = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            byte, bit = np.divmod(positions * level.bits, 8)
            ids[pending] |= (
                (level.packed[byte] >> bit) & ((1 << level.bits) - 1)
            ) << shift
            has_next = (level.bitmap[positions >> 3] >> (positions & 7)) & 1 == 1
            pending = pending[has_next]
            positions = level.rank(positions[has_next])
            shift = shift + level.bits
        return ids

    def decode(self) -> np.ndarray:
        """Decode all token ids in order."""
        ids = np.zeros(0, "<u4")
        for level in reversed(self.levels):
            planes = [
                (level.packed >> shift) & ((1 << level.bits) - 1)
                for shift in range(0, 8, level.bits)
            ]
            high_bits = ids
            ids = np.stack(planes, axis=1).ravel()[: level.size].astype("<u4")
            ids[np.flatnonzero(_unpack_bitmap(level.bitmap, level.size))] |= (
                high_bits << level.bits
            )
        return ids


def read_segment_extent(header: bytes) -> tuple[int, int]:
    """Return a segment's token offset within its file and its token count."""
    _, token_offset, *_, num_tokens = np.frombuffer(
        header, "<u8", HEADER_BYTES // 8
    ).tolist()
    return token_offset, num_tokens


def segments(buffer) -> Iterator[tuple[int, Segment]]:
    """Yield ``(token offset in the file, segment)`` for each segment in a buffer, such as a memory-mapped file."""
    data, byte_offset = np.frombuffer(buffer, np.uint8), 0

    def read(dtype: str, count: int) -> np.ndarray:
        nonlocal byte_offset
        values = np.frombuffer(data, dtype, count, byte_offset)
        byte_offset += values.nbytes + -values.nbytes % 8
        return values

    while byte_offset < len(data):
        if read("u1", len(MAGIC)).tobytes() != MAGIC:
            raise ValueError(f"not a token file, or damaged before byte {byte_offset}")
        token_offset, num_docs, num_levels = read("<u8", 3).tolist()
        shapes = read("<u8", 2 * num_levels).reshape(num_levels, 2).tolist()
        doc_ids = pa.array(
            read("<i8", num_docs),
            mask=_unpack_bitmap(read("u1", -(-num_docs // 8)), num_docs),
        )
        ends, levels = read("<i8", num_docs), []
        for bits, size in shapes:
            packed, num_blocks = read("u1", -(-size * bits // 8)), -(
                -size // (8 * RANK_BYTES)
            )
            levels.append(
                Level(
                    bits,
                    size,
                    packed,
                    read("u1", num_blocks * RANK_BYTES),
                    read("<u4", num_blocks),
                )
            )
        yield token_offset, Segment(doc_ids, ends, levels)
        byte_offset += MARKER_BYTES


def take_tokens(buffer, positions: np.ndarray) -> np.ndarray:
    """Return the ids at a file's token ``positions``, or -1 if outside ``buffer``. Reads only the required bytes."""
    ids = np.full(len(positions), -1, np.int64)
    for token_offset, segment in segments(buffer):
        in_segment = (positions >= token_offset) & (
            positions < token_offset + segment.levels[0].size
        )
        ids[in_segment] = segment.take(positions[in_segment] - token_offset)
    return ids
