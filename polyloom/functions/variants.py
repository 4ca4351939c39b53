"""Strictly typed access to schemaless JSON stored as VARIANT values.

Spark's casts are lenient: they coerce the string "5" to a number and 5 to a string. These getters return null on a
JSON type mismatch, and distinguish a missing key from a JSON null. Parse once into a column, then read from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
    VariantType,
)

from polyloom.functions.columns import ColumnOrName, as_column
from polyloom.functions.temporal import TIMESTAMP_OPTIONS

_END_SENTINEL = "end-of-document-7f3a9c51"


def parse_json(text: ColumnOrName) -> Column:
    """Parse a string as a variant; return null unless the entire string is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. The input is therefore parsed as the
    first element of an array, and is valid only if the second element is the appended sentinel.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), as_column(text), F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap(pair: Column) -> Column:
        is_complete = F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return F.when(is_complete, F.try_variant_get(pair, "$[0]", "variant"))

    return F.transform(F.array(wrapped), unwrap)[0]


def parse_object(text: ColumnOrName) -> Column:
    """Like `parse_json`, but return null unless the value is a JSON object."""
    return F.when(as_column(text).rlike(r"\A\s*\{"), parse_json(text))


def field(value: ColumnOrName, path: str = "$") -> Column:
    """Return the variant at a path such as `$.profile.tier`, or null if the path is missing."""
    return (
        as_column(value) if path == "$" else F.try_variant_get(value, path, "variant")
    )


def has_field(value: ColumnOrName, path: str) -> Column:
    """Return true if the path exists, even if its value is a JSON null."""
    return field(value, path).isNotNull()


def json_type(value: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON type at a path: number, string, boolean, array, object, null or missing."""
    types_by_prefix = {
        "STR": "string",
        "BOO": "boolean",
        "ARR": "array",
        "OBJ": "object",
        "VOI": "null",
        "": "missing",
    }
    lookup = F.create_map(
        *(F.lit(text) for entry in types_by_prefix.items() for text in entry)
    )
    type_prefix = F.coalesce(F.substring(_spark_type(value, path), 1, 3), F.lit(""))
    return F.coalesce(lookup[type_prefix], F.lit("number"))


def has_type(value: ColumnOrName, path: str, type_name: str) -> Column:
    """Return true if the `json_type` at a path equals `type_name`."""
    return json_type(value, path) == type_name


def is_object(value: ColumnOrName) -> Column:
    """Return true if the variant is a JSON object; false for null."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def get_string(value: ColumnOrName, path: str = "$") -> Column:
    """Return the value at a path if it is a JSON string, otherwise null."""
    return F.when(
        _spark_type(value, path) == "STRING", F.try_variant_get(value, path, "string")
    )


def get_boolean(value: ColumnOrName, path: str = "$") -> Column:
    """Return the value at a path if it is a JSON boolean, otherwise null."""
    return F.when(
        _spark_type(value, path) == "BOOLEAN", F.try_variant_get(value, path, "boolean")
    )


def get_integer(
    value: ColumnOrName, path: str = "$", data_type: str = "bigint"
) -> Column:
    """Return the value at a path if it is an integer literal that fits `data_type`, otherwise null."""
    return F.when(
        _spark_type(value, path) == "BIGINT", F.try_variant_get(value, path, data_type)
    )


def get_number(
    value: ColumnOrName, path: str = "$", data_type: str = "double"
) -> Column:
    """Return the JSON number at a path if it fits `data_type`, otherwise null. Decimals are rounded half up."""
    is_number = F.substring(_spark_type(value, path), 1, 3).isin("BIG", "DEC", "DOU")
    return F.when(is_number, F.try_variant_get(value, path, data_type))


def get_list(value: ColumnOrName, path: str = "$") -> Column:
    """Return the value at a path as an array of variants if it is a JSON array, otherwise null."""
    return F.try_variant_get(value, path, "array<variant>")


def conform_to_schema(
    value: ColumnOrName, schema: DataType | str, path: str = "$"
) -> Column:
    """Convert a variant to the given schema, which may be nested.

    Unknown fields are ignored. A missing or mistyped field becomes null without affecting other fields.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    if isinstance(schema, StructType):
        fields = [
            conform_to_schema(value, f.dataType, f'{path}["{f.name}"]').alias(f.name)
            for f in schema
        ]
        return F.when(is_object(field(value, path)), F.struct(*fields))
    if isinstance(schema, ArrayType):
        return F.transform(
            get_list(value, path),
            lambda element: conform_to_schema(element, schema.elementType),
        )
    if isinstance(schema, MapType):
        entries = F.try_variant_get(value, path, "map<string,variant>")
        return F.transform_values(
            entries, lambda _, element: conform_to_schema(element, schema.valueType)
        )
    if isinstance(schema, VariantType):
        return field(value, path)
    if isinstance(schema, BooleanType):
        return get_boolean(value, path)
    if isinstance(schema, IntegralType):
        return get_integer(value, path, schema.simpleString())
    if isinstance(schema, NumericType):
        return get_number(value, path, schema.simpleString())
    return get_string(value, path).try_cast(schema)


def to_json_text(*columns: ColumnOrName) -> Column:
    """Serialize columns to a JSON object with explicit nulls and microsecond-precision UTC timestamps."""
    return F.to_json(
        F.struct(*columns), {"ignoreNullFields": "false", **TIMESTAMP_OPTIONS}
    )


def _spark_type(value: ColumnOrName, path: str) -> Column:
    return F.schema_of_variant(field(value, path))
