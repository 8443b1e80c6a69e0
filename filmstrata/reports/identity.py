"""Entity resolution reports: near-duplicates, id conflicts, version history and clusters of ids for the same movie."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from filmstrata.functions.records import digest, is_blank, normalize_text, record_digest
from filmstrata.operators.components import connected_components
from filmstrata.operators.duplicates import group_by_record
from filmstrata.operators.joins import lookup_join, measure
from filmstrata.operators.nesting import unnest
from filmstrata.operators.runs import collapse_runs
from filmstrata.schema import FIELD_TYPES, FIELDS, KEY, RECORD
from filmstrata.session import materialize

# Audit fields that track who edited a record and when; not part of its content.
EDIT_FIELDS = ("updatedby", "updateddate")

# Fields that link a movie to an external catalog.
LINK_FIELDS = ("imdburl", "tmdburl")


def find_near_duplicates(bronze: DataFrame) -> DataFrame:
    """Find groups of records that are not exact duplicates but match after normalization.

    Normalization ignores case, leading and trailing spaces, genre order, and null versus empty values.
    Records are grouped by their normalized digest, which avoids pairwise comparison.
    """
    normalized_strings = {
        name: normalize_text(F.col(name))
        for name in FIELDS
        if isinstance(FIELD_TYPES[name], StringType)
    }
    genres = F.when(F.array_size("genres") > 0, F.sort_array("genres"))
    normalized_digest = digest(
        {name: F.col(name) for name in FIELDS}
        | normalized_strings
        | {"genres": genres},
        FIELD_TYPES,
    )
    records = (
        unnest(bronze.where(F.col(RECORD).isNotNull()))
        .groupBy("id", normalized_digest.alias("substance"), record_digest())
        .agg(F.min(KEY).alias("first_key"), F.count("*").alias("copies"))
    )
    groups = records.groupBy("id", "substance").agg(
        F.min("first_key").alias("first_key"),
        F.count("*").alias("record_count"),
        F.sum("copies").alias("row_count"),
    )
    return groups.where(F.col("record_count") > 1).select(
        "first_key", "id", "record_count", "row_count"
    )


def find_id_conflicts(bronze: DataFrame) -> DataFrame:
    """Find movie ids with multiple distinct records and list the fields that differ."""

    def has_multiple_values(name: str) -> Column:
        non_null_count = F.count(name)
        return (F.min(name) != F.max(name)) | (
            (non_null_count > 0) & (non_null_count < F.count("*"))
        )

    # Most ids are unique. Prefiltering to duplicate ids scans one column and avoids two shuffles for most records.
    rows = bronze.select(F.col(RECORD)["id"].alias("id"), RECORD)
    duplicate_ids = measure(
        rows.groupBy("id").count().where(F.col("count") > 1).select("id"), "id"
    )
    records = unnest(
        group_by_record(duplicate_ids.join_onto(rows, ["id"], "left_semi"))
    )
    differing_fields = F.concat_ws(
        ",",
        *(F.when(has_multiple_values(name), name) for name in FIELDS if name != "id")
    )
    id_stats = records.groupBy("id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("record_count"),
        differing_fields.alias("differing_fields"),
    )
    return id_stats.where(F.col("record_count") > 1)


def version_history(bronze: DataFrame) -> DataFrame:
    """Build each movie's SCD Type 2 history, with versions numbered by update time and their validity intervals.

    Consecutive rows with the same content form one version; reverting to earlier content starts a new version.
    """
    content_digest = digest(
        {name: F.col(name) for name in FIELDS if name not in EDIT_FIELDS}, FIELD_TYPES
    )
    updates = (
        unnest(bronze)
        .where(F.col("id").isNotNull())
        .select(
            "id",
            "updateddate",
            KEY,
            "title",
            "price",
            F.coalesce("updateddate", "createddate").alias("valid_from"),
            content_digest.alias("content"),
        )
    )
    # Slicing in collapse_runs reads its input twice, so materialize it to compute the digests only once.
    versions = collapse_runs(
        materialize(updates),
        "id",
        ["updateddate", KEY],
        "content",
        carry=[KEY, "title", "price", "valid_from"],
    )
    return versions.select(
        "id",
        F.col("run_no").alias("version_no"),
        F.col("head")[KEY].alias("first_key"),
        "head.title",
        "head.price",
        "row_count",
        "head.valid_from",
        F.col("next_head.valid_from").alias("valid_to"),
        F.col("next_head").isNull().alias("is_current"),
    )


def identity_clusters(bronze: DataFrame) -> DataFrame:
    """Cluster movie ids by shared external URLs and return each id with its cluster's minimum id and size.

    Ids that share a URL are connected to the minimum id rather than pairwise, so the number
    of edges is linear in the number of ids instead of quadratic.
    """
    movies = unnest(bronze).where(F.col("id").isNotNull())
    urls = movies.select(
        "id", F.posexplode(F.array(*LINK_FIELDS)).alias("field", "url")
    )
    non_blank_urls = urls.where(~is_blank(F.col("url")))
    id_ranges = non_blank_urls.groupBy("field", "url").agg(
        F.min("id").alias("least"), F.max("id").alias("greatest")
    )
    shared_urls = id_ranges.where(F.col("least") != F.col("greatest")).drop("greatest")
    edges = lookup_join(non_blank_urls, shared_urls, ["field", "url"], "inner").select(
        "id", "least"
    )
    members = connected_components(edges).toDF("id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    with_roots = members.unionByName(
        cluster_sizes.select(F.col("cluster_id").alias("id"), "cluster_id")
    )
    clustered = lookup_join(with_roots, cluster_sizes, ["cluster_id"])
    return (
        movies.select("id")
        .distinct()
        .join(clustered, "id", "left")
        .select(
            "id", F.coalesce("cluster_id", "id").alias("cluster_id"), "cluster_size"
        )
        .fillna({"cluster_size": 1})
    )
