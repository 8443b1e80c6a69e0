"""Type detection for values in valid JSON.

When parsing as ``StringType``, Spark returns strings unquoted and other values as raw JSON, so ``"7"`` and ``7``,
or ``"{}"`` and ``{}``, look identical. Parsing a copy with its string values masked distinguishes them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Schema placeholder for a value of any JSON type, which is read as raw JSON.
ANY_JSON = VariantType()

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}\s*+:)*+){_JSON_STRING_PATTERN}'
)


def mask_string_values(json: Column) -> Column:
    """Replace the content of every JSON string value with one double-quote character, leaving keys unchanged."""
    return F.regexp_replace(json, _NEXT_STRING_VALUE_PATTERN, r'$1"\\""')


def infer_type_name(value: Column) -> Column:
    """Infer the Spark type name of a masked JSON value that was read as a string. Return null for null input."""
    return (
        F.when(value == '"', "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+$") & value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )


def get_parse_type(data_type: DataType) -> DataType:
    """Return the type with every ``ANY_JSON`` replaced by ``StringType``."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, get_parse_type(f.dataType), metadata=f.metadata)
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(get_parse_type(data_type.elementType))
    return StringType() if data_type == ANY_JSON else data_type


def contains_any_json(data_type: DataType) -> bool:
    """Return whether the type contains ``ANY_JSON``."""
    return get_parse_type(data_type) != data_type


def restore_json_quotes(parsed: Column, masked: Column, data_type: DataType) -> Column:
    """Re-encode strings at ``ANY_JSON`` positions as JSON, using a masked copy parsed with the same schema."""
    # Single-element arrays bind both values to lambda variables, so each is parsed only once.
    return F.get(
        _quote_string_values(F.array(parsed), F.array(masked), ArrayType(data_type)), 0
    )


def _quote_string_values(value: Column, masked: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return F.zip_with(
            value,
            masked,
            lambda item, mask: _quote_string_values(item, mask, data_type.elementType),
        )
    if isinstance(data_type, StructType):
        result = value
        for field in data_type:
            if contains_any_json(field.dataType):
                name = field.name.replace("`", "``")
                result = result.withField(
                    f"`{name}`",
                    _quote_string_values(
                        value[field.name], masked[field.name], field.dataType
                    ),
                )
        return result
    return F.when(
        masked == '"', F.btrim(F.to_json(F.array(value)), F.lit("[]"))
    ).otherwise(value)
