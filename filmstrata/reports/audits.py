"""Cross-table validation and reconciliation checks to run before or after a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.records import digest, record_digest
from filmstrata.functions.rules import is_loadable
from filmstrata.operators.joins import measure
from filmstrata.operators.nesting import explode_list, unnest
from filmstrata.operators.quality import repair_invalid_values
from filmstrata.schema import FIELD_TYPES, FIELDS, KEY, PROCESSED_STATUSES, NEW, RECORD
from filmstrata.session import materialize, run_concurrently


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile silver against bronze, returning one row per key and ``finding`` with its ``silver_rows`` count.

    - ``orphan``: in silver only.
    - ``missing``: loadable and no longer ``new``, but not in silver.
    - ``unmarked``: in silver, but still ``new`` in bronze.
    - ``repeated``: in silver more than once.
    - ``differs``: a silver row does not match the bronze record, even after both are repaired.

    Each side is reduced to one row of digests per key before the join.
    """
    content_digest = digest({name: F.col(name) for name in FIELDS}, FIELD_TYPES).alias(
        "content"
    )
    expected = repair_invalid_values(unnest(bronze)).select(
        KEY,
        (F.col("status") == NEW).alias("is_new"),
        is_loadable().alias("loadable"),
        content_digest,
    )
    actual = (
        repair_invalid_values(silver)
        .select(KEY, content_digest)
        .groupBy(KEY)
        .agg(
            F.count("*").alias("silver_rows"),
            F.min("content").alias("least"),
            F.max("content").alias("greatest"),
        )
    )
    silver_count = F.col("silver_rows")
    is_new = F.col("is_new")
    checks = {
        "orphan": is_new.isNull(),
        "missing": (silver_count == 0) & ~is_new & F.col("loadable"),
        "unmarked": (silver_count > 0) & is_new,
        "repeated": silver_count > 1,
        "differs": (F.col("least") != F.col("content"))
        | (F.col("greatest") != F.col("content")),
    }
    findings = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    joined = expected.join(actual, KEY, "full").fillna({"silver_rows": 0})
    return joined.select(
        KEY, F.explode(findings).alias("finding"), silver_count
    ).dropna(subset=["finding"])


def compare_deliveries(deliveries: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each delivered record's number of exact matches in bronze and the ``outcome`` loading it would have.

    If the set of delivered ids is small enough to broadcast, only matching bronze rows are hashed and shuffled.
    """
    movie_id = F.col(RECORD)["id"].alias("id")
    exploded = explode_list(deliveries, keep=["delivery_id"], position="record_pos")
    delivered, delivered_ids = run_concurrently(
        deliveries.sparkSession,
        lambda: materialize(
            exploded.select(
                "delivery_id", "record_pos", movie_id, record_digest().alias("record")
            ).distinct()
        ),
        lambda: measure(
            explode_list(deliveries, F.col(RECORD)["id"], "id").distinct(), "id"
        ),
    )
    existing = bronze.select(RECORD, movie_id).where(F.col(RECORD).isNotNull())
    if delivered_ids.small:
        existing = delivered_ids.join_onto(
            existing, ["id"], "left_semi", null_safe=True
        )
    digest_counts, existing_ids = run_concurrently(
        deliveries.sparkSession,
        lambda: measure(
            existing.groupBy(record_digest().alias("record")).agg(
                F.count("*").alias("bronze_copies")
            )
        ),
        lambda: measure(existing.select("id", F.lit(True).alias("known")).distinct()),
    )
    outcome = (
        F.when(F.col("record").isNull(), "null_record")
        .when(F.col("bronze_copies") > 0, "unchanged")
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("known"), "changed")
        .otherwise("new")
    )
    joined = existing_ids.join_onto(
        digest_counts.join_onto(delivered, ["record"]), ["id"]
    ).fillna({"bronze_copies": 0})
    return joined.select(
        "delivery_id", "record_pos", "id", outcome.alias("outcome"), "bronze_copies"
    )


def find_invalid_requests(requests: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the status requests that a merge would ignore or reject, each with its first ``problem``.

    Requests with the same ``issued_at`` form one merge source; ``source_rows`` counts the key's rows in that source.
    """
    keyed_requests = requests.where(F.col(KEY).isNotNull())
    source_counts = keyed_requests.groupBy(KEY, "issued_at").count()
    unmatched_keys = (
        keyed_requests.select(KEY).distinct().join(bronze.select(KEY), KEY, "left_anti")
    )
    duplicate_keys, unknown_key_flags = run_concurrently(
        requests.sparkSession,
        lambda: measure(source_counts.where(F.col("count") > 1)),
        lambda: measure(unmatched_keys.withColumn("unknown", F.lit(True))),
    )
    checked = unknown_key_flags.join_onto(
        duplicate_keys.join_onto(requests, [KEY, "issued_at"]), [KEY]
    ).select(
        "update_id",
        KEY,
        "status",
        "issued_at",
        _first_problem().alias("problem"),
        F.when(F.col(KEY).isNotNull(), F.coalesce("count", F.lit(1))).alias(
            "source_rows"
        ),
    )
    return checked.dropna(subset=["problem"]).distinct()


def _first_problem() -> Column:
    return (
        F.when(F.col(KEY).isNull(), "null_key")
        .when(F.col("unknown"), "unknown_key")
        .when(
            F.col("status").isNull() | ~F.col("status").isin(*PROCESSED_STATUSES),
            "bad_status",
        )
        .when(F.col("count") > 1, "ambiguous")
    )
