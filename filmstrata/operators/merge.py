"""DataFrame implementation of MERGE ... WHEN MATCHED THEN UPDATE."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.joins import lookup_join

AMBIGUOUS_SOURCE_MESSAGE = "the merge source holds a matched key more than once"


def merge_update(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    join: Callable[..., DataFrame] = lookup_join,
) -> DataFrame:
    """Update ``columns`` in each matched target row with the values from its source row.

    No rows are inserted or deleted. Join keys may be structs: a null key never matches, but null fields
    inside a struct compare equal. Evaluating the result fails if a target row matches multiple
    source rows. A target with unique keys cannot be skewed, so ``join=equi_join`` is cheaper in that case.
    """
    updates = source.groupBy(*on).agg(
        F.count("*").alias("_matches"),
        *(F.any_value(name).alias(f"_new_{name}") for name in columns),
    )
    duplicate_error = F.raise_error(
        F.concat(F.lit(f"{AMBIGUOUS_SOURCE_MESSAGE}: "), F.to_json(F.struct(*on)))
    )

    def merge_column(name: str) -> Column:
        matches = F.col("_matches")
        return (
            F.when(matches == 1, F.col(f"_new_{name}"))
            .when(matches > 1, duplicate_error)
            .otherwise(F.col(name))
        )

    joined = join(target, updates, on, "left")
    return joined.select(
        *(
            merge_column(name).alias(name) if name in columns else name
            for name in target.columns
        )
    )
