"""Maintain a table with the latest record for each movie id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.nesting import explode_list
from filmstrata.operators.ranking import current_movies
from filmstrata.session import materialize
from filmstrata.sources.edits import upsert
from filmstrata.sources.table import StoredTable


def rebuild_current(table: StoredTable, bronze: DataFrame) -> None:
    """Overwrite the table with the latest version of each movie in bronze."""
    table.overwrite(current_movies(bronze), clustered=True)


def upsert_deliveries(table: StoredTable, deliveries: DataFrame) -> DataFrame:
    """Insert new movies and update existing ones when the incoming ``updateddate`` is strictly later.

    A late-arriving version therefore never overwrites a newer one. Returns the ``id`` and ``action``
    (``inserted`` or ``updated``) of each changed movie.
    """
    records = explode_list(deliveries, keep=["delivery_id"], position="record_pos")
    source_df = current_movies(records, tie_break=["delivery_id", "record_pos"])
    # Wrap the date in a struct so that null dates sort first and only an unmatched id yields a null struct.
    version = F.struct("updateddate")
    target_df = table.read().select("id", version.alias("stored_edit"))
    action = F.when(F.col("stored_edit").isNull(), "inserted").when(
        version > F.col("stored_edit"), "updated"
    )
    changes = materialize(
        source_df.join(target_df, "id", "left")
        .withColumn("action", action)
        .dropna(subset=["action"])
    )
    upsert(table, changes, "id")
    return changes.select("id", "action")
