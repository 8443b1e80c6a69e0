"""Record-level column expressions: hashing, null checks and flattening for reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from filmstrata.schema import MOVIE, RECORD, SCALAR_FIELDS


def digest(values: Mapping[str, Column], types: Mapping[str, DataType]) -> Column:
    """Return a 32-byte SHA-256 digest that matches across rows exactly when all the values are equal.

    Equality follows Spark's grouping semantics: null equals null, NaN equals NaN, 0.0 equals -0.0,
    strings must match exactly and array order matters. Shuffling the digest instead of the record moves
    about a tenth of the bytes.
    """
    fields = [
        _canonicalize(value, types[name]).alias(str(index))
        for index, (name, value) in enumerate(values.items())
    ]
    return F.unhex(
        F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}), 256)
    )


def record_digest(column: str = RECORD, record_type: StructType = MOVIE) -> Column:
    """Return the digest of a struct column. A null record has a null digest, so it never matches."""
    record = F.col(column)
    types = {field.name: field.dataType for field in record_type}
    return F.when(
        record.isNotNull(), digest({name: record[name] for name in types}, types)
    )


def is_record_not_null(column: str = RECORD, pruning_field: str = "id") -> Column:
    """Return whether the record is not null.

    Spark reads every field of a struct for a null check unless one of its fields is also referenced.
    The comparison exists only to enable nested column pruning, so ``pruning_field`` should be a small field.
    Select this expression before any join or aggregation for pruning to apply.
    """
    record = F.col(column)
    return record.isNotNull() | record[pruning_field].cast("string").eqNullSafe("")


def flat_fields() -> list[Column]:
    """Return the scalar columns of an unnested record, plus its genre count."""
    return [*map(F.col, SCALAR_FIELDS), F.array_size("genres").alias("genre_count")]


def project_array_fields(*fields: str, column: str = RECORD) -> Column:
    """Select the given fields from an array of structs, so the Parquet scan prunes the rest.

    A null element becomes a struct with all fields null.
    """
    return F.arrays_zip(*(F.col(column)[name].alias(name) for name in fields))


def genre_ids(genres: Column) -> Column:
    """Return the distinct non-null ids in a genre array, preserving order."""
    return F.array_except(genres["id"], F.array(F.lit(None).cast("bigint")))


def main_genre(genres: Column) -> Column:
    """Return the first non-null id in a genre array, or null if there is none."""
    return F.get(genre_ids(genres), 0)


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def normalize_text(text: Column) -> Column:
    """Trim and case-fold a string for case-insensitive comparison. Return null if it is blank."""
    # Applying lower and then upper also normalizes letters with two lowercase or two uppercase forms.
    # Without the trim between them, the optimizer would drop the first conversion.
    return F.when(~is_blank(text), F.upper(F.trim(F.lower(text))))


def _canonicalize(value: Column, data_type: DataType) -> Column:
    """Normalize a value so that two values serialize to the same JSON if and only if they are equal."""
    if _has_canonical_json(data_type):
        return value
    if isinstance(data_type, (DoubleType, FloatType)):
        return value + 0.0
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value)
    if isinstance(data_type, TimestampNTZType):
        return value.cast("string")
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _canonicalize(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _canonicalize(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    raise TypeError(f"values of type {data_type.simpleString()} cannot be compared")


def _has_canonical_json(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _has_canonical_json(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_has_canonical_json(field.dataType) for field in data_type)
    return not isinstance(
        data_type, (DoubleType, FloatType, TimestampType, TimestampNTZType, MapType)
    )
