"""Schema inference for raw records, and parsing with the inferred schema.

Spark's JSON reader rejects data with keys that differ only in case, such as ``Id`` and ``id``.
This module stores such keys under distinct names. Types are collected one nesting level at a time,
as one row per key path and type, so each task holds only its own part of the schema.
"""

from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from filmstrata.functions.documents import STRICT_JSON
from filmstrata.functions.kinds import (
    ANY_JSON,
    contains_any_json,
    infer_type_name,
    mask_string_values,
    get_parse_type,
    restore_json_quotes,
)
from filmstrata.session import materialize

_SCALAR_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}

# Metadata that marks a mixed-type field.
_JSON_FIELD_METADATA = {"comment": "JSON"}


@dataclass
class _Place:
    """Schema tree node: the types observed at one key path, and its children by key (``None`` for array elements)."""

    kinds: set[str] = field(default_factory=set)
    below: dict[str | None, "_Place"] = field(
        default_factory=lambda: defaultdict(_Place)
    )

    def data_type(self) -> DataType:
        type_names = self.kinds - {"bigint"} if "double" in self.kinds else self.kinds
        if len(type_names) > 1:
            return ANY_JSON
        [type_name] = type_names or ["string"]
        if type_name == "struct":
            # Parquet cannot store a struct without fields.
            return self.struct_type() if self.below else ANY_JSON
        return (
            ArrayType(self.below[None].data_type())
            if type_name == "array"
            else _SCALAR_TYPES[type_name]
        )

    def struct_type(self) -> StructType:
        return StructType(
            [
                StructField(key, self.below[key].data_type())
                for key in sorted(self.below)
            ]
        )


def infer_json_types(records: DataFrame) -> DataFrame:
    """Return each top-level key in the JSON ``text`` (``field_name``) with its non-null value types (``kinds``)."""
    entries = records.select(
        F.explode(_parse_json_object(mask_string_values(F.col("text")))).alias(
            "field_name", "value"
        )
    )
    field_types = entries.select(
        "field_name", infer_type_name(F.col("value")).alias("kind")
    ).distinct()
    return field_types.groupBy("field_name").agg(
        F.sort_array(F.collect_list("kind")).alias("kinds")
    )


def infer_record_type(records: DataFrame) -> StructType:
    """Infer a struct with one field per key, sorted by name. Dates are strings, and mixed types are ``ANY_JSON``."""
    root = _Place()
    level = records.select(
        F.array().cast("array<string>").alias("path"),
        mask_string_values(F.col("text")).alias("nested"),
    )
    while True:
        level = materialize(_expand_next_level(level))
        path_types = level.select("path", "kind").distinct().collect()
        for path, type_name in path_types:
            reduce(lambda node, key: node.below[key], path, root).kinds.update(
                [type_name] if type_name else []
            )
        if not any(type_name in ("struct", "array") for _, type_name in path_types):
            return root.struct_type()


def inferred_record(text: Column, record_type: StructType) -> Column:
    """Parse a record with an inferred schema, renaming its fields according to ``stored_names``.

    Mixed-type values are stored as JSON, so strings keep the quotes that distinguish them from numbers.
    """
    if not record_type.fields:
        return F.when(
            text.isNotNull(), F.struct(F.lit(None).cast("string").alias("no_fields"))
        )
    stored_type = _rename_nested_fields(record_type)

    def parse(json: Column) -> Column:
        return F.from_json(json, get_parse_type(record_type), STRICT_JSON).cast(
            get_parse_type(stored_type)
        )

    if contains_any_json(stored_type):
        # Replacing a field drops its comment metadata; the cast restores it.
        return restore_json_quotes(
            parse(text), parse(mask_string_values(text)), stored_type
        ).cast(get_parse_type(stored_type))
    return parse(text)


def stored_text(record: Column, stored: StructField) -> Column:
    """Return a field of an inferred record as a string: strings keep their source value, other types become JSON."""
    value = record[stored.name]
    if stored.metadata == _JSON_FIELD_METADATA:
        return F.get(_parse_json_array(F.concat(F.lit("["), value, F.lit("]"))), 0)
    return (
        F.to_json(value)
        if isinstance(stored.dataType, (ArrayType, StructType))
        else value.cast("string")
    )


def stored_number(record: Column, stored: StructField) -> Column:
    """Return a field of an inferred record as a double. Non-numbers, including numeric strings, become null."""
    may_be_number = stored.metadata == _JSON_FIELD_METADATA or isinstance(
        stored.dataType, NumericType
    )
    return (record[stored.name] if may_be_number else F.lit(None)).try_cast("double")


def stored_names(record_type: StructType) -> dict[str, str]:
    """Map each key to a column name, adding a numeric suffix if it would collide in a case-insensitive catalog."""
    names: dict[str, str] = {}
    lowercase_keys = {key.lower() for key in record_type.names}
    used_names: set[str] = set()
    for key in record_type.names:
        name, suffix = key, 1
        while (
            not name
            or name.lower() in used_names
            or (name != key and name.lower() in lowercase_keys)
        ):
            suffix += 1
            name = f"{key}_{suffix}"
        names[key] = name
        used_names.add(name.lower())
    return names


def _expand_next_level(level: DataFrame) -> DataFrame:
    """Explode ``nested`` by one level into each child's ``path``, ``kind`` and, for objects and arrays, its JSON."""
    nested, value = F.col("nested"), F.col("value")
    null_key = F.lit(None).cast("string").alias("key")
    elements = F.transform(
        _parse_json_array(nested),
        lambda element: F.struct(null_key, element.alias("value")),
    )
    entries = F.when(
        nested.startswith("{"), F.map_entries(_parse_json_object(nested))
    ).otherwise(elements)
    children = level.select("path", F.inline(entries)).select(
        F.concat("path", F.array("key")).alias("path"),
        infer_type_name(value).alias("kind"),
        F.when(value.startswith("{") | value.startswith("["), value).alias("nested"),
    )
    return children.distinct()


def _parse_json_object(json: Column) -> Column:
    """Parse a JSON object into a map. Values are read as strings, so any object parses, even with duplicate keys."""
    return F.from_json(json, "map<string, string>", STRICT_JSON)


def _parse_json_array(json: Column) -> Column:
    return F.from_json(json, "array<string>", STRICT_JSON)


def _rename_nested_fields(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_nested_fields(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    names = stored_names(data_type)
    return StructType(
        [
            _stored_field(names[subfield.name], subfield.dataType)
            for subfield in data_type
        ]
    )


def _stored_field(name: str, data_type: DataType) -> StructField:
    return StructField(
        name,
        _rename_nested_fields(data_type),
        metadata=_JSON_FIELD_METADATA if data_type == ANY_JSON else None,
    )
