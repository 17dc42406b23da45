"""Read corpus tables, build document keys and filter documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.llm.joins import broadcast_if_small
from throngmeter.operators.sizes import repartition_if_small


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the table at ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key(docs: DataFrame) -> Column:
    """Build the struct key that identifies a document. It is never null and sorts by ``doc_id``, nulls first."""
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.hash(docs["text"]).alias("text_hash"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and sanitized ``text``, repartitioning small inputs for expensive processing."""
    return repartition_if_small(
        docs.select(document_key(docs).alias("key"), sanitize_text().alias("text"))
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids never match."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _join_on_document_key(docs: DataFrame, key_table: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(key_table).select("key")
    return docs.join(keys, document_key(docs) == keys["key"], how)


def semi_join_documents(docs: DataFrame, key_table: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is in the materialized ``key_table``."""
    return _join_on_document_key(docs, key_table, "left_semi")


def anti_join_documents(docs: DataFrame, key_table: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in the materialized ``key_table``."""
    return _join_on_document_key(docs, key_table, "left_anti")
