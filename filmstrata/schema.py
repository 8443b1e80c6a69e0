"""Schemas for the movie record and the stored tables, and status values for bronze rows."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "surrogatekey"
RECORD = "movie"
DAY = "p_ingestdate"

NEW = "new"
LOADED = "loaded"
QUARANTINED = "quarantined"
DUPLICATED = "duplicated"
NON_DUPLICATED = "non_duplicated"

# The statuses that follow "new", in the order a refresh sets them.
PROCESSED_STATUSES = (LOADED, QUARANTINED, DUPLICATED, NON_DUPLICATED)


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def stored_type(data_type: DataType) -> DataType:
    """Convert a declared type to its stored form by recursively lowercasing field names."""
    if isinstance(data_type, StructType):
        return struct_of(
            **{field.name.lower(): stored_type(field.dataType) for field in data_type}
        )
    return (
        ArrayType(stored_type(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )


def bronze_schema(declared_schema: StructType) -> StructType:
    """Build the bronze table schema for a declared record schema."""
    lineage = {"ingesttime": TimestampType(), "status": StringType(), DAY: DateType()}
    return struct_of(
        surrogatekey=LongType(), movie=stored_type(declared_schema), **lineage
    )


GENRE_ENTRY = struct_of(id=LongType(), name=StringType())

# The JSON keys and types of an exported movie. Field order determines the sort order of records.
DECLARED_RECORD = struct_of(
    BackdropUrl=StringType(),
    Budget=DoubleType(),
    CreatedBy=StringType(),
    CreatedDate=TimestampType(),
    Id=LongType(),
    ImdbUrl=StringType(),
    OriginalLanguage=StringType(),
    Overview=StringType(),
    PosterUrl=StringType(),
    Price=DoubleType(),
    ReleaseDate=TimestampType(),
    Revenue=DoubleType(),
    RunTime=LongType(),
    Tagline=StringType(),
    Title=StringType(),
    TmdbUrl=StringType(),
    UpdatedBy=StringType(),
    UpdatedDate=TimestampType(),
    genres=ArrayType(GENRE_ENTRY),
)

FIELD_TYPES = {field.name.lower(): field.dataType for field in DECLARED_RECORD}
FIELDS = tuple(FIELD_TYPES)
SCALAR_FIELDS = tuple(name for name in FIELDS if name != "genres")

MOVIE = struct_of(**FIELD_TYPES)

BRONZE = bronze_schema(DECLARED_RECORD)
SILVER = struct_of(surrogatekey=LongType(), p_ingestdate=DateType(), **FIELD_TYPES)
GENRE_LOOKUP = struct_of(entry=GENRE_ENTRY, id=LongType(), name=StringType())
JUNCTION = struct_of(moviegenre_id=LongType(), movie_id=LongType(), genre_id=LongType())
LANGUAGE_LOOKUP = struct_of(originallanguage_id=LongType(), name=StringType())

UPLOADS = struct_of(file_id=LongType(), uploaded_at=TimestampType(), body=StringType())
DELIVERIES = struct_of(
    delivery_id=LongType(), sent_at=TimestampType(), movie=ArrayType(MOVIE)
)
STATUS_REQUESTS = struct_of(
    update_id=LongType(),
    surrogatekey=LongType(),
    status=StringType(),
    issued_at=TimestampType(),
)
