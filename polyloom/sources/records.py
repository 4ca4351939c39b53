"""Helpers for explicit schemas and small in-memory DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Schema = StructType | str


def to_struct_type(schema: Schema) -> StructType:
    """Return `schema` as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    )
    return spark.range(0).select(*null_columns).where(F.lit(False))


def from_records(
    spark: SparkSession,
    rows: Iterable[Sequence[Any] | Mapping[str, Any]],
    schema: Schema,
) -> DataFrame:
    """Create a small DataFrame, such as a rules table, from tuples or dicts.

    Uses Arrow, so the optimizer knows the DataFrame's size and scanning it needs no Python worker.
    """
    schema = to_struct_type(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
