"""Writes a corpus as a single stream of token ids, in files that allow random access without decoding other tokens.

The output folder contains ``tokens/``, :mod:`throngmeter.llm.addressable_codes` files sorted by ``doc_id``; ``marker``,
the random delimiter that terminates each segment; and ``manifest/``, a Parquet table of file and segment start
offsets. The manifest is written last. Texts are shuffled once, to range-partition them by id; the cumulative sum is
computed over files, never over documents.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.llm.addressable_codes import (
    CHUNK_BITS,
    HEADER_BYTES,
    MARKER_BYTES,
    encode_segment,
    read_segment_extent,
    segments,
    take_tokens,
)
from throngmeter.llm.batches import bounds, chunks, to_struct_array
from throngmeter.llm.binary_files import read_delimited_records, write_records
from throngmeter.llm.corpus import read_corpus_table, sanitize_text
from throngmeter.llm.joins import broadcast_if_small
from throngmeter.llm.tokenizing import Encoder, token_sizes
from throngmeter.operators.ordered import scan, sum_before
from throngmeter.sources import files
from throngmeter.sources.scratch import materialize, new_work_folder

SEGMENT_TEXT_BYTES = 1 << 20
#: Positions are shifted right by this many bits to get a page number, the equi-join key that matches them to segments.
PAGE_BITS = 18
LOOKUPS_PER_BATCH = 1 << 14
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Read each segment's ``file``, ``content`` and ``header``. The header identifies the segment within its file."""
    records = read_delimited_records(
        spark, f"{folder}/tokens", files.read_text(spark, f"{folder}/marker")
    )
    return records.withColumn("header", F.substring("content", 1, HEADER_BYTES))


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def _parse_headers(headers: pa.Array) -> pa.Array:
    offsets, token_counts = np.array(
        [read_segment_extent(header) for header in headers.to_pylist()]
    ).T
    return to_struct_array(before=offsets, n_tokens=token_counts, header=headers)


def _write_manifest(spark: SparkSession, folder: str) -> None:
    headers = _read_segments(spark, folder).select("file", "header").repartition("file")
    segment = F.arrow_udf(
        _parse_headers, "before bigint, n_tokens bigint, header binary"
    )("header")
    by_file = headers.select("file", segment.alias("segment")).groupBy("file")
    manifest = by_file.agg(
        F.sum("segment.n_tokens").alias("n_tokens"),
        F.collect_list("segment").alias("segments"),
    )
    scan(
        materialize(manifest), [], ["file"], start=sum_before("n_tokens")
    ).write.parquet(f"{folder}/manifest")


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    chunk_bits: Sequence[int] = CHUNK_BITS,
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the token ids to a new folder, sorted by ``doc_id``.

    ``tokenizer_file`` is a local ``tokenizers`` JSON file; its contents are sent to the executors. An empty text
    produces only ``end_id``. Null ids sort first, ties are broken by the CRC-32 of the text, and duplicate rows
    are preserved.
    """
    if not chunk_bits or set(chunk_bits) - {1, 2, 4, 8}:
        raise ValueError("chunks have 1, 2, 4 or 8 bits")
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_bytes = token_sizes(tokenizer_json)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, segment_offset = None, 0
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json, token_bytes)
            for chunk in chunks(batch["text"], SEGMENT_TEXT_BYTES):
                ids, token_counts = encoder.encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, bounds(token_counts)[1:], end_id)
                segment = encode_segment(
                    batch["doc_id"][chunk],
                    token_counts + 1,
                    ids_with_eos,
                    chunk_bits,
                    segment_offset,
                )
                yield pa.record_batch({"value": [segment]})
                segment_offset += len(ids_with_eos)
            # The encoder's cache arrays grow with every segment, and Arrow's pool would otherwise retain the old buffers.
            pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sort_keys = ["doc_id", F.crc32("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    delimiter = secrets.token_hex(MARKER_BYTES // 2)
    write_records(
        sorted_texts.mapInArrow(encode_batches, "value binary"),
        f"{folder}/tokens",
        ".dac",
        delimiter,
    )
    files.write_text_atomic(spark, f"{folder}/marker", delimiter)
    _write_manifest(spark, folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` token offset, ``n_tokens``, and ``ids`` as little-endian 32-bit integers."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, file_start in zip(
                batch["content"], batch["start"].to_pylist()
            ):
                for segment_offset, segment in segments(content.as_buffer()):
                    doc_offsets = np.append(0, segment.ends)
                    buffers = [
                        None,
                        pa.py_buffer(4 * doc_offsets),
                        pa.py_buffer(segment.decode()),
                    ]
                    ids = pa.Array.from_buffers(
                        pa.large_binary(), len(segment.ends), buffers
                    ).cast(pa.binary())
                    columns = [
                        segment.doc_ids,
                        file_start + segment_offset + doc_offsets[:-1],
                        np.diff(doc_offsets),
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    file_starts = broadcast_if_small(
        materialize(_read_manifest(spark, folder).select("file", "start"))
    )
    joined = _read_segments(spark, folder).join(file_starts, "file")
    return joined.mapInArrow(
        decode_batches, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token`` at each distinct ``position`` in the token stream, reading only the files that contain one.

    Null and out-of-range positions are dropped.
    """

    def lookup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, file_start, requested in zip(
                batch["content"], batch["start"].to_pylist(), batch["wanted"]
            ):
                for chunk in np.array_split(
                    requested.values.to_numpy(), len(requested) // LOOKUPS_PER_BATCH + 1
                ):
                    yield pa.record_batch(
                        {
                            "position": chunk,
                            "token": take_tokens(
                                content.as_buffer(), chunk - file_start
                            ),
                        }
                    )

    spark = positions.sparkSession
    first_position = F.col("start") + F.col("before")
    last_position = first_position + F.col("n_tokens") - 1
    page = F.explode(
        F.sequence(
            F.shiftright(first_position, PAGE_BITS),
            F.shiftright(last_position, PAGE_BITS),
        )
    )
    pages = (
        _read_manifest(spark, folder)
        .select("file", "start", F.inline("segments"))
        .withColumn("page", page)
    )
    by_segment = materialize(
        positions.select(F.col("position").cast("bigint"))
        .join(pages, F.shiftright("position", PAGE_BITS) == F.col("page"))
        .filter(F.col("position").between(first_position, last_position))
        .groupBy("file", "header", "start")
        .agg(F.collect_set("position").alias("wanted"))
    )
    file_filter = F.col("file").isin(
        [row.file for row in by_segment.select("file").distinct().collect()]
    )
    joined = (
        _read_segments(spark, folder)
        .filter(file_filter)
        .join(broadcast_if_small(by_segment), ["file", "header"])
    )
    return joined.mapInArrow(lookup_batches, "position bigint, token bigint")


def tokenize_corpus(
    docs: DataFrame, folder: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's ``start``, ``n_tokens`` and the CRC-32 of its token ids.

    ``folder`` defaults to a new work folder, and ``tokenizer_file`` to the default tokenizer in ``$TOKENIZER_DIR``.
    """
    folder = folder or new_work_folder(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        folder,
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
    )
    return (
        read_tokens(docs.sparkSession, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and return each document's offset and a checksum of its token ids."""
    return tokenize_corpus(read_corpus_table(spark, folder, "documents"))
