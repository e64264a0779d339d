"""Strict JSON object parsing that rejects input ``from_json`` would tolerate or coerce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "_"


def json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with ``from_json`` and ``schema``, returning null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed as the
    first element of an array and must be followed directly by a sentinel containing a hash of the text.
    """
    checksum = F.hex(F.xxhash64(text))
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped_json,
        ArrayType(StructType([*schema, StructField("seal", StringType())])),
        _STRICT,
    )
    return F.transform(
        F.array(parsed),
        lambda elements: F.when(
            F.get(elements, 1)["seal"] == checksum, F.get(elements, 0)
        ),
    )[0]


def typed_json_object(text: Column, schema: StructType) -> Column:
    """Parse like ``json_object``, but set fields with mismatched JSON types to null. Duplicate keys use the last value.

    Supports strings, booleans, integers and finite doubles. ``"1"`` and ``1`` are indistinguishable when read
    as strings, so a marker is first inserted after the opening quote of every string literal, including keys.
    """
    marked_json = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1')
    string_schema = StructType(
        [StructField(_STRING_MARKER + field.name, StringType()) for field in schema]
    )

    def cast_fields(parsed: Column) -> Column:
        values = (
            _cast_json_value(parsed[_STRING_MARKER + field.name], field.dataType).alias(
                field.name
            )
            for field in schema
        )
        return F.when(parsed.isNotNull(), F.struct(*values))

    return F.transform(F.array(json_object(marked_json, string_schema)), cast_fields)[0]


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))
    if isinstance(data_type, BooleanType):
        return F.when(value.isin("true", "false"), value == "true")
    if isinstance(data_type, IntegralType):
        return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return F.when(
            value.rlike(r"\A-?[0-9]")
            & (F.abs(value.try_cast(data_type)) < float("inf")),
            value.try_cast(data_type),
        )
    raise ValueError(f"a JSON field cannot be read as {data_type.simpleString()}")
