"""Read and write custom file formats through Spark's file sources.

This supports any file system that Spark can access, and failed or duplicate task attempts leave no output behind.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.sources import files

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.txt(\.gz)?")


def write_records(
    records: DataFrame,
    folder: str,
    suffix: str,
    terminator: str,
    max_records_per_file: int = 0,
) -> None:
    """Write one binary column to a new folder, with ``terminator`` after each value, gzipped for a ``.gz`` suffix.

    Files are numbered in row order. The folder is published atomically and must not already exist.
    """
    spark = records.sparkSession
    folder = files.absolute(records.sparkSession, folder)
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    staging = files.ManagedFolder(spark, folder.rpartition("/")[0], "_draft")
    writer = records.select(records[0].cast("string")).write.option(
        "maxRecordsPerFile", max_records_per_file
    )
    writer.text(
        staging.path,
        compression="gzip" if suffix.endswith(".gz") else "none",
        lineSep=terminator,
    )
    part_files = filter(
        None, map(_PART_FILE_PATTERN.fullmatch, files.children(spark, staging.path))
    )
    for index, part_file in enumerate(
        sorted(part_files, key=lambda match: (int(match[1]), int(match[2])))
    ):
        files.publish(
            spark,
            f"{staging.path}/{part_file[0]}",
            f"{staging.path}/{index:08d}{suffix}",
        )
    staging.publish_as(folder)


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the ``file`` name and ``content`` of each file in ``folder`` that matches the glob ``pattern``."""
    matched_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return matched_files.select(F.col("_metadata.file_name").alias("file"), "content")


def read_delimited_records(
    spark: SparkSession, folder: str, terminator: str
) -> DataFrame:
    """Read the ``file`` name and ``content`` of each record. Records must not contain ``terminator``.

    Files are split and streamed, and a filter on ``file`` prunes non-matching files without opening them.
    """
    records = spark.read.text(folder, lineSep=terminator)
    return records.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("value").cast("binary").alias("content"),
    )
