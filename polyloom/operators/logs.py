"""Parse application log lines into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from polyloom.functions.columns import all_of, evaluate_once, null_as_false
from polyloom.functions.text import parse_as
from polyloom.sources.records import Schema, to_struct_type

# "2025-01-05T08:00:00Z LEVEL [service] message", optionally ending in " duration_ms=12".
SERVICE_LOG_PATTERN = (
    r"([^ ]+) ([A-Za-z]+) \[([^\]]+)\] (.*?)(?: duration_ms=([0-9]{1,9}))?"
)
SERVICE_LOG_SCHEMA = "ts timestamp NOT NULL, log_level string, service string, message string, duration_ms int"


def parse_lines(
    lines: DataFrame,
    pattern: str = SERVICE_LOG_PATTERN,
    schema: Schema = SERVICE_LOG_SCHEMA,
) -> DataFrame:
    """Replace `line` with the capture groups of `pattern`, cast to the columns of `schema`, plus `raw_line`.

    A line is valid if it fully matches the pattern and every NOT NULL column gets a value. Malformed lines keep their
    text in `raw_line` and have nulls in all parsed columns.
    """
    schema = to_struct_type(schema)
    # Extract all groups with a single regex match: join them with a newline, which no line contains, then split.
    replacement = "".join(f"\n${index}" for index in range(1, len(schema) + 1))
    groups = F.split(
        F.regexp_replace("line", rf"(?s)\A(?:{pattern})\z", replacement), "\n"
    )
    with_groups = lines.withColumn("_texts", evaluate_once(groups))

    values = {}
    for index, field in enumerate(schema, 1):
        text = F.get("_texts", index)
        values[field.name] = (
            text
            if isinstance(field.dataType, StringType)
            else parse_as(text, field.dataType)
        )
    has_required_fields = all_of(
        values[field.name].isNotNull() for field in schema if not field.nullable
    )
    is_valid = null_as_false((F.array_size("_texts") > 1) & has_required_fields)
    columns = {name: F.when(is_valid, value) for name, value in values.items()}
    return with_groups.withColumns(
        columns | {"raw_line": F.when(~is_valid, F.col("line"))}
    ).drop("line", "_texts")
