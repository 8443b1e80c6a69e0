"""Quarantine uploaded files that ingestion would silently skip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from filmstrata.reports.raw_files import CORRUPT, NO_LIST, check_documents
from filmstrata.schema import struct_of
from filmstrata.session import materialize
from filmstrata.sources.table import StoredTable

FILE_QUARANTINE_SCHEMA = struct_of(
    file_id=LongType(), file_name=StringType(), outcome=StringType(), body=StringType()
)


def quarantine_bad_files(documents: DataFrame, quarantine: StoredTable) -> DataFrame:
    """Overwrite the quarantine with full documents that are corrupt or lack a record array; return all check results."""
    is_invalid = F.col("outcome").isin(CORRUPT, NO_LIST)
    validated_df = materialize(
        check_documents(documents).withColumn("body", F.when(is_invalid, F.col("body")))
    )
    quarantine.overwrite(validated_df.where(is_invalid))
    return validated_df.drop("body")
