"""Small constant DataFrames, such as settings and model parameters, built without Python workers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def literal_array(values: Iterable, element_type: DataType) -> Column:
    """Build an array literal through JSON, since ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))


def create_df_from_json(
    spark: SparkSession, json_text: str, schema: StructType
) -> DataFrame:
    """Create a DataFrame with one row per object in a JSON array."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json_text), ArrayType(schema)))
    )


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from rows of numbers, booleans and strings."""
    return create_df_from_json(
        spark,
        json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows]),
        schema,
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty, typed DataFrame that the optimizer prunes from joins and unions."""
    return create_df_from_rows(spark, [], schema).limit(0)
