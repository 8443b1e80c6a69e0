"""Raw file reports: inventory, document validation and drift from the declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from filmstrata.functions.dates import utc_date
from filmstrata.functions.documents import (
    STRICT_JSON,
    coerce_to_json_object,
    is_valid_json,
    extract_json_records,
)
from filmstrata.operators.joins import lookup_join
from filmstrata.schema import DECLARED_RECORD, RECORD
from filmstrata.session import materialize
from filmstrata.sources.inference import infer_json_types
from filmstrata.sources.raw import (
    extract_raw_records,
    read_documents,
    uploads_to_documents,
    with_typed_record,
)

CORRUPT = "corrupt"
NO_LIST = "no_list"
EMPTY = "empty"
OK = "ok"


def raw_inventory(raw_folder: str, uploads: DataFrame) -> DataFrame:
    """List each raw file with its size, its SHA-256 and the earliest upload with identical content.

    ``uploads`` supplies the upload timestamps, as well as the empty files, which Spark does not list.
    """
    uploaded = uploads_to_documents(uploads)
    documents = read_documents(uploads.sparkSession, raw_folder).unionByName(
        uploaded.where(F.col("body") == "")
    )
    content = F.col("body").cast("binary")
    hashed = documents.select(
        "file_id",
        "file_name",
        F.length(content).cast("bigint").alias("size_bytes"),
        F.sha2(content, 256).alias("sha256"),
        F.col("uploaded_at").alias("landed_at"),
    )
    files = materialize(
        hashed.join(uploaded.select("file_name", "uploaded_at"), "file_name", "left")
    )
    first_file_id = F.min(F.struct(F.coalesce("uploaded_at", "landed_at"), "file_id"))[
        "file_id"
    ]
    hash_groups = files.groupBy("sha256").agg(
        first_file_id.alias("first_file_id"), F.count("*").alias("files")
    )
    duplicate_hashes = hash_groups.where(F.col("files") > 1).drop("files")
    return lookup_join(files, duplicate_hashes, ["sha256"]).select(
        "file_id",
        "file_name",
        "size_bytes",
        "sha256",
        F.coalesce("first_file_id", "file_id").alias("first_file_id"),
    )


def check_documents(documents: DataFrame) -> DataFrame:
    """Add each document's validation ``outcome`` and its counts of records, null records and records without an id."""
    json_records = F.col("texts")
    outcome = (
        F.when(F.array_size(json_records) > 0, OK)
        .when(json_records.isNotNull(), EMPTY)
        .when(is_valid_json(F.col("body")), NO_LIST)
        .otherwise(CORRUPT)
    )

    def is_missing_id(text: Column) -> Column:
        return (
            text.isNotNull()
            & F.from_json(coerce_to_json_object(text), "Id bigint", STRICT_JSON)[
                "Id"
            ].isNull()
        )

    def count_elements(array: Column) -> Column:
        return F.coalesce(F.array_size(array), F.lit(0)).cast("bigint")

    validation_columns = {
        "outcome": outcome,
        "record_count": count_elements(json_records),
        "null_records": count_elements(
            F.filter(json_records, lambda text: text.isNull())
        ),
        "records_without_id": count_elements(F.filter(json_records, is_missing_id)),
    }
    return (
        documents.withColumn("texts", extract_json_records(F.col("body"), RECORD))
        .withColumns(validation_columns)
        .drop("texts")
    )


def observed_schema(
    documents: DataFrame, declared_schema: StructType = DECLARED_RECORD
) -> DataFrame:
    """List each field found in the records, its inferred type and whether it is in the declared schema."""
    types = F.col("kinds")
    dtype = (
        F.when(F.size(types) == 1, types[0])
        .when(types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    is_declared = F.col("field_name").isin(declared_schema.names)
    field_types = infer_json_types(extract_raw_records(documents))
    return field_types.select(
        "field_name", dtype.alias("data_type"), is_declared.alias("declared")
    )


def detect_schema_drift(
    documents: DataFrame, declared_schema: StructType = DECLARED_RECORD
) -> DataFrame:
    """Count the records and files where each field is ``undeclared``, ``missing`` or ``unreadable``, per upload day.

    A value is unreadable if it is non-null in the source but the loader's own parser returns null for it.
    """
    with_day = documents.withColumn("upload_day", utc_date(F.col("uploaded_at")))
    records = with_typed_record(
        extract_raw_records(with_day, keep=["upload_day", "file_name"]), declared_schema
    )
    with_members = records.withColumn(
        "members", F.from_json("text", "map<string, string>", STRICT_JSON)
    )
    actual_keys = F.map_keys("members")
    expected_keys = F.array(*map(F.lit, declared_schema.names))
    non_string_keys = [
        field.name
        for field in declared_schema
        if not isinstance(field.dataType, StringType)
    ]
    unreadable_keys = [
        F.when(
            F.col(RECORD)[key.lower()].isNull()
            & F.try_element_at("members", F.lit(key)).isNotNull(),
            key,
        )
        for key in non_string_keys
    ]
    keys_by_problem = {
        "undeclared": F.array_except(actual_keys, expected_keys),
        "missing": F.array_except(expected_keys, actual_keys),
        "unreadable": F.array_compact(F.array(*unreadable_keys)),
    }
    violations = (
        with_members.withColumns(keys_by_problem)
        .unpivot(["upload_day", "file_name"], list(keys_by_problem), "problem", "keys")
        .withColumn("field_name", F.explode("keys"))
    )
    group_keys = ["upload_day", "field_name", "problem"]
    per_file = violations.groupBy(*group_keys, "file_name").count()
    return per_file.groupBy(*group_keys).agg(
        F.sum("count").alias("record_count"), F.count("*").alias("file_count")
    )
