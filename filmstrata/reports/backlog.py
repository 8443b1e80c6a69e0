"""Bronze backlog reports: a dry run of the pending load and daily status transitions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.dates import utc_date
from filmstrata.functions.rules import BUDGET, RUNTIME, is_loadable
from filmstrata.operators.lineage import filter_by_status
from filmstrata.operators.lookups import distinct_values, build_entry_lookup
from filmstrata.operators.nesting import unnest
from filmstrata.schema import DAY, KEY, PROCESSED_STATUSES, NEW
from filmstrata.session import materialize

_STATUSES = [NEW, *PROCESSED_STATUSES]


def preview_load(
    bronze: DataFrame, silver: DataFrame, genres: DataFrame, languages: DataFrame
) -> DataFrame:
    """Preview loading the ``new`` bronze rows into silver and the lookups, as an ``item_count`` per ``measure``."""
    pending = unnest(filter_by_status(bronze, NEW))
    silver_keys = silver.select(KEY, F.lit(True).alias("in_silver")).distinct()
    joined = materialize(
        pending.select(KEY, "id", "runtime", "budget")
        .join(silver_keys, KEY, "left")
        .drop(KEY)
    )
    not_in_silver = F.col("in_silver").isNull()
    to_append = not_in_silver & is_loadable()
    conditions = {
        "pending": F.lit(True),
        "already_loaded": ~not_in_silver,
        "unloadable": not_in_silver & ~is_loadable(),
        "to_append": to_append,
        "runtime_repairs": to_append & RUNTIME.fails(),
        "budget_repairs": to_append & BUDGET.fails(),
    }
    counts = joined.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    new_items = {
        "new_movies": joined.where(to_append)
        .select("id")
        .dropna()
        .distinct()
        .subtract(silver.select("id").distinct()),
        "new_genres": build_entry_lookup(pending)
        .select("id", "name")
        .subtract(genres.select("id", "name")),
        "new_languages": distinct_values(pending).subtract(languages.select("name")),
    }
    new_item_counts = (
        items.agg(F.lit(name), F.count("*")) for name, items in new_items.items()
    )
    return reduce(
        DataFrame.union,
        new_item_counts,
        counts.unpivot([], list(conditions), "measure", "item_count"),
    )


def status_backlog(bronze: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the end-of-day row count, inflow and outflow for each ``status_day`` and ``status``.

    Statuses stored in bronze are ignored. A row is ``new`` from its ingest date until a request changes its status.
    Only transitions are counted, so the running sum that yields the row counts reads one row per day and status.
    """
    closing_statuses = _daily_closing_statuses(bronze, requests)
    previous_step = F.lag("step").over(Window.partitionBy(KEY).orderBy("status_day"))
    transitions = materialize(
        closing_statuses.withColumn("before", previous_step)
        .groupBy("status_day", "step", "before")
        .count()
    )
    changes = transitions.where(~F.col("step").eqNullSafe(F.col("before")))
    zero = F.lit(0)

    date_spine = transitions.agg(
        F.sequence(F.min("status_day"), F.max("status_day")).alias("days")
    ).select(F.explode("days"))
    deltas = [
        date_spine.select(
            "*", F.explode(F.lit(list(range(len(_STATUSES))))), zero, zero
        ),
        changes.select("status_day", "step", "count", zero),
        changes.dropna().select("status_day", "before", zero, "count"),
    ]
    daily = (
        reduce(DataFrame.union, deltas)
        .toDF("status_day", "step", "entered", "left")
        .groupBy("status_day", "step")
    )
    running_total = F.sum(F.col("entered_rows") - F.col("left_rows")).over(
        Window.partitionBy("step").orderBy("status_day")
    )
    status = F.lit(_STATUSES)[F.col("step")]
    return daily.agg(
        F.sum("entered").alias("entered_rows"), F.sum("left").alias("left_rows")
    ).select(
        "status_day",
        status.alias("status"),
        running_total.alias("row_count"),
        "entered_rows",
        "left_rows",
    )


def _daily_closing_statuses(bronze: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the end-of-day status index (``step``) for each key and ``status_day`` with an ingest or a request."""

    def build_request_struct(issued_at: Column, step: Column) -> Column:
        return F.struct(
            issued_at.cast("timestamp").alias("issued_at"),
            step.cast("int").alias("step"),
        )

    step = F.array_position(F.lit(_STATUSES), F.col("status")) - 1
    daily_requests = (
        requests.where(F.col("status").isin(*PROCESSED_STATUSES))
        .groupBy(KEY, utc_date(F.col("issued_at")).alias("issued_on"))
        .agg(F.max(build_request_struct(F.col("issued_at"), step)).alias("request"))
    )
    ingests = bronze.select(
        KEY, DAY, build_request_struct(F.lit(None), F.lit(0)).alias("request")
    )
    ingest_date = F.max(DAY).over(Window.partitionBy(KEY))
    events = (
        ingests.unionByName(daily_requests, allowMissingColumns=True)
        .withColumn(DAY, ingest_date)
        .dropna(subset=[DAY])
    )
    daily_events = events.groupBy(KEY, F.greatest(DAY, "issued_on").alias("status_day"))
    return daily_events.agg(F.max("request")["step"].alias("step"))
