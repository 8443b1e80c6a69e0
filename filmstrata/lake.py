"""Storage paths and catalog table names for the layers of a movie data lake."""

import json
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from filmstrata.schema import (
    DAY,
    DECLARED_RECORD,
    GENRE_LOOKUP,
    JUNCTION,
    LANGUAGE_LOOKUP,
    SILVER,
    bronze_schema,
)
from filmstrata.sources.catalog import create_database
from filmstrata.sources.filesystem import FileSystem
from filmstrata.sources.raw import read_documents
from filmstrata.sources.table import StoredTable

# Folder containing one metadata file per record field added through schema evolution.
_ADDED_FIELDS = "added_fields"


class Lake:
    """The raw folder and the five tables under ``root``. Constructing a ``Lake`` performs no I/O.

    Tables are registered in ``database``, which defaults to the session's current database.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.raw_folder = self.folder("raw")
        self.silver = self.table("silver", SILVER, DAY, "silver_runtime_clean_table")
        self.genres = self.table("genres", GENRE_LOOKUP, name="genre")
        self.junction = self.table("movie_genres", JUNCTION, name="movieGenre")
        self.languages = self.table("languages", LANGUAGE_LOOKUP, name="languageLookup")

    @property
    def bronze(self) -> StoredTable:
        """The bronze table of records as received, including all declared fields."""
        return self.table(
            "bronze", bronze_schema(self.declared_record), DAY, "movie_bronze"
        )

    @property
    def archive(self) -> StoredTable:
        """The table of rows archived from bronze."""
        return self.table("bronze_archive", bronze_schema(self.declared_record), DAY)

    @cached_property
    def declared_record(self) -> StructType:
        """The lake's JSON record schema: the default fields followed by those added with ``declare_fields``."""
        fs = FileSystem(self.spark, self.root)
        folder = self.folder(_ADDED_FIELDS)
        field_specs = (
            json.loads(fs.read_text(f"{folder}/{name}")) for name in fs.names_in(folder)
        )
        return StructType([*DECLARED_RECORD, *map(StructField.fromJson, field_specs)])

    def declare_fields(self, fields: StructType) -> None:
        """Permanently add fields to the record schema. Existing files are not rewritten and return null for them.

        Redeclaring a field is a no-op, but raises ``ValueError`` if its type or the case of its name differs.
        """
        fs = FileSystem(self.spark, self.root)
        folder = self.folder(_ADDED_FIELDS)
        for field in fields.toNullable():
            existing_fields = {
                existing.name.lower(): existing for existing in self.declared_record
            }
            if field.name.lower() not in existing_fields:
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                fs.write_text(temp_path, field.json())
                fs.rename(temp_path, f"{folder}/{len(existing_fields):06d}.json")
                del self.declared_record
            elif existing_fields[field.name.lower()] != field:
                raise ValueError(
                    f"{field.simpleString()} clashes with {existing_fields[field.name.lower()].simpleString()}"
                )

    def folder(self, name: str) -> str:
        """Return the path of a folder in this lake."""
        return f"{self.root}/{name}"

    def has_folder(self, path: str) -> bool:
        """Return whether a path in this lake exists."""
        return FileSystem(self.spark, self.root).exists(path)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return self.folder(f"checkpoints/{stream_name}")

    def catalog_name(self, name: str) -> str:
        """Return a table's catalog name, qualified with the lake's database if one is set."""
        return f"{self.database}.{name}" if self.database else name

    def table(
        self,
        folder: str,
        schema: StructType,
        partition_column: str | None = None,
        name: str | None = None,
    ) -> StoredTable:
        """Return a ``StoredTable`` backed by a folder in this lake."""
        catalog_name = self.catalog_name(name) if name else None
        return StoredTable(
            self.spark, self.folder(folder), schema, partition_column, catalog_name
        )

    def documents(self) -> DataFrame:
        """Read the raw folder as one row per file."""
        return read_documents(self.spark, self.raw_folder)

    def count_raw_files(self) -> int:
        """Count the files in the raw folder, including empty ones."""
        return FileSystem(self.spark, self.root).count_files(self.raw_folder)

    def create_database(self) -> None:
        """Create the lake's database if one is configured and does not exist yet.

        The database has its own location so that dropping it cannot delete the table data.
        """
        if self.database:
            location = FileSystem(self.spark, self.root).qualified(
                self.folder("database")
            )
            create_database(self.spark, self.database, location)
