"""Apply a user-defined Python function to each row or message, for logic that Column expressions cannot cover."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from polyloom.sources.records import Schema, to_struct_type

Record = Mapping[str, Any]
Handler = Callable[[Record], Record | Iterable[Record] | None]


def map_rows(
    df: DataFrame, handler: Handler, schema: Schema, keep: Sequence[str] = ()
) -> DataFrame:
    """Call `handler` with each row as a dict; it returns one or more dicts matching `schema`, or None for no output.

    The `keep` columns are passed through to each output row. If the handler raises or its result does not match the
    schema, one row is emitted with null result fields and the reason in `error`. Supports batch and streaming
    DataFrames. Tasks can be retried, so the handler should have no side effects.
    """
    result_schema = StructType(list(to_struct_type(schema).toNullable())).add(
        "error", "string"
    )
    arrow_schema = to_arrow_schema(result_schema)
    field_names, keep = set(result_schema.names[:-1]), list(keep)

    def process_row(row: Record, check_types: bool) -> list[Record]:
        try:
            result = handler(row)
            outputs = [result] if isinstance(result, Mapping) else list(result or ())
            if (
                unknown_fields := {name for output in outputs for name in output.keys()}
                - field_names
            ):
                raise KeyError(f"not in the output schema: {sorted(unknown_fields)}")
            if check_types:
                pa.RecordBatch.from_pylist(outputs, arrow_schema)
            return outputs
        except Exception as error:
            return [{"error": f"{type(error).__name__}: {error}"}]

    def process_batch(batch: pa.RecordBatch, check_types: bool) -> pa.RecordBatch:
        outputs_per_row = [
            process_row(row, check_types)
            for row in batch.to_pylist(maps_as_pydicts="lossy")
        ]
        result_batch = pa.RecordBatch.from_pylist(
            [output for outputs in outputs_per_row for output in outputs], arrow_schema
        )
        input_indices = pa.array(
            [index for index, outputs in enumerate(outputs_per_row) for _ in outputs],
            pa.int32(),
        )
        return pa.record_batch(
            [*(batch[name].take(input_indices) for name in keep), *result_batch],
            keep + result_schema.names,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            try:
                yield process_batch(batch, check_types=False)
            except (pa.ArrowException, OverflowError, TypeError, ValueError):
                # Row-by-row conversion is slow, so use it only to isolate the invalid rows in a failed batch.
                yield process_batch(batch, check_types=True)

    return df.mapInArrow(
        process_partition,
        StructType([df.schema[name] for name in keep] + result_schema.fields),
    )
