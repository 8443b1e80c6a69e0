"""Strict parsing of JSON documents whose root object holds an array of records.

By default, Spark's JSON reader ignores trailing content after the first value, accepts an array as the root,
and reports a type mismatch in one field the same way as a syntax error. Documents are therefore parsed
in two steps. First, the document is validated and split into raw record strings, so no type mismatch can occur.
Then each record is cast to the schema separately, so an invalid value nulls only its own field.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from filmstrata.functions.dates import parse_iso_timestamp
from filmstrata.functions.kinds import (
    ANY_JSON,
    contains_any_json,
    mask_string_values,
    get_parse_type,
    restore_json_quotes,
)
from filmstrata.schema import struct_of

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the start of a JSON string that looks like an object or array, even if the bracket is Unicode-escaped.
_STRINGIFIED_JSON_PATTERN = r'"(?:[{\[]|\\u00[57][bB])'


def is_valid_json(body: Column) -> Column:
    """Return whether the string is exactly one valid JSON value."""
    return _parse_single_json_value(
        body, StringType(), lambda sentinel: F.get_json_object(sentinel, "$._seal")
    ).isNotNull()


def extract_json_records(body: Column, root_key: str) -> Column:
    """Return the array elements under ``root_key`` as strings, or null if the JSON is invalid or has no such array.

    Only elements that are JSON objects start with a brace.
    """
    document_type = struct_of(**{root_key: ArrayType(ANY_JSON)}, _seal=StringType())
    document = _parse_single_json_value(
        body, get_parse_type(document_type), lambda sentinel: sentinel["_seal"]
    )[0]
    return _mask_stringified_json(document, body, document_type)[root_key]


def coerce_to_json_object(text: Column) -> Column:
    """Replace an array element that is neither null nor an object with an empty JSON object."""
    return F.when(text.isNull() | text.startswith("{"), text).otherwise("{}")


def parse_json_lenient(text: Column, schema: StructType | ArrayType) -> Column:
    """Parse JSON, leaving timestamps and array elements as strings for ``cast_record``."""
    lenient_schema = _get_lenient_type(schema)
    return _mask_stringified_json(
        F.from_json(text, get_parse_type(lenient_schema), STRICT_JSON),
        text,
        lenient_schema,
    )


def cast_record(parsed: Column, schema: StructType) -> Column:
    """Cast ``parse_json_lenient`` output to the schema and lowercase the field names. Invalid values become null."""
    fields = [
        _cast_to_declared_type(parsed[field.name], field.dataType).alias(
            field.name.lower()
        )
        for field in schema
    ]
    return F.when(parsed.isNotNull(), F.struct(*fields))


def _mask_stringified_json(parsed: Column, text: Column, data_type: DataType) -> Column:
    """Re-quote strings so they are not mistaken for objects or arrays. Only the rare affected inputs are reparsed."""
    if not contains_any_json(data_type):
        return parsed
    masked = F.from_json(
        mask_string_values(text), get_parse_type(data_type), STRICT_JSON
    )
    return F.when(
        text.rlike(_STRINGIFIED_JSON_PATTERN),
        restore_json_quotes(parsed, masked, data_type),
    ).otherwise(parsed)


def _parse_single_json_value(
    body: Column, value_type: DataType, get_checksum: Callable[[Column], Column]
) -> Column:
    """Parse the array ``[body, sentinel]``; return null unless the body is exactly one value of ``value_type``.

    The sentinel holds a checksum of the body, so the body cannot spoof it. Parsing succeeds with the
    sentinel as the second element only if the body has no trailing content after its first value.
    """
    checksum = F.xxhash64(body).cast("string")
    envelope = F.concat(
        F.lit('{"values":['), body, F.lit(',{"_seal":"'), checksum, F.lit('"}]}')
    )
    parsed = F.from_json(
        envelope,
        struct_of(values=ArrayType(value_type), error=StringType()),
        {**STRICT_JSON, "columnNameOfCorruptRecord": "error"},
    )

    def is_valid_envelope(result: Column) -> Column:
        values = result["values"]
        return (
            result["error"].isNull()
            & (F.array_size(values) == 2)
            & (get_checksum(F.get(values, 1)) == checksum)
        )

    # A single-element array binds the parsed value to a lambda variable, so the body is parsed only once.
    return F.get(F.filter(F.array(parsed), is_valid_envelope), 0)["values"]


def _get_lenient_type(data_type: DataType) -> DataType:
    """Return the first-pass type. Array elements are deferred because an invalid one would null subsequent fields."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _get_lenient_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(
            ANY_JSON
            if isinstance(data_type.elementType, (StructType, ArrayType))
            else StringType()
        )
    return StringType() if isinstance(data_type, TimestampType) else data_type


def _cast_to_declared_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return cast_record(value, data_type)
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        parsed = F.transform(value, lambda text: _parse_element(text, element_type))
        return F.transform(
            parsed, lambda element: _cast_to_declared_type(element, element_type)
        )
    return parse_iso_timestamp(value) if isinstance(data_type, TimestampType) else value


def _parse_element(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return F.when(text.startswith("{"), parse_json_lenient(text, data_type))
    if isinstance(data_type, ArrayType):
        return F.when(text.startswith("["), parse_json_lenient(text, data_type))
    return text.try_cast(_get_lenient_type(data_type))
