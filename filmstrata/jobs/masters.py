"""Build one master record per film by merging the records of all its ids and versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from filmstrata.functions.records import is_blank
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.nesting import unnest
from filmstrata.reports.identity import identity_clusters
from filmstrata.schema import FIELD_TYPES, FIELDS, KEY, struct_of
from filmstrata.sources.table import StoredTable

MASTERS_SCHEMA = struct_of(id_count=LongType(), row_count=LongType(), **FIELD_TYPES)
FILM_IDS_SCHEMA = struct_of(id=LongType(), film_id=LongType(), id_count=LongType())


def rebuild_masters(
    bronze: DataFrame, masters: StoredTable, film_ids: StoredTable
) -> None:
    """Overwrite the id-to-film mapping and the master record table.

    A film is a cluster of ids connected by external links, identified by its smallest id. Every other field takes
    its latest value that is not null, blank or an empty array. Each task partially aggregates its rows per film.
    """
    film_ids.overwrite(
        identity_clusters(bronze).toDF(*FILM_IDS_SCHEMA.names), clustered=True
    )
    merged_ids = film_ids.read().where(F.col("id_count") > 1)
    records = lookup_join(
        unnest(bronze).select(KEY, *FIELDS).where(F.col("id").isNotNull()),
        merged_ids,
        ["id"],
    )
    films = records.groupBy(F.coalesce("film_id", "id").alias("id")).agg(
        F.coalesce(F.max("id_count"), F.lit(1)).alias("id_count"),
        F.count("*").alias("row_count"),
        *(_latest_known_value(name).alias(name) for name in FIELDS if name != "id"),
    )
    masters.overwrite(films, clustered=True)


def _latest_known_value(field_name: str) -> Column:
    value = F.col(field_name)
    if isinstance(FIELD_TYPES[field_name], ArrayType):
        is_populated = F.array_size(value) > 0
    else:
        is_populated = (
            ~is_blank(value)
            if isinstance(FIELD_TYPES[field_name], StringType)
            else value.isNotNull()
        )
    return F.max_by(value, F.when(is_populated, F.struct("updateddate", KEY)))
