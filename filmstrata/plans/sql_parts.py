"""DuckDB SQL fragments shared by the reference queries of several plans."""

from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, TimestampType

from filmstrata.schema import DECLARED_RECORD, FIELD_TYPES, SCALAR_FIELDS


def utc_timestamp(timestamp_expr: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def flat_columns(prefix: str = "movie.", **overrides: str) -> str:
    """Build a select list of the scalar fields and ``genre_count``, applying per-field expression ``overrides``."""
    columns = []
    for name in SCALAR_FIELDS:
        expr = overrides.get(name, prefix + name)
        columns.append(
            f"{utc_timestamp(expr) if isinstance(FIELD_TYPES[name], TimestampType) else expr} AS {name}"
        )
    return ", ".join([*columns, f"len({prefix}genres)::INT AS genre_count"])


def floored_budget(budget_expr: str = "movie.budget") -> str:
    """Return SQL that repairs a budget by raising it to the minimum allowed value."""
    return f"CASE WHEN {budget_expr} < 1000000 THEN 1000000 ELSE {budget_expr} END"


def normalize_text(text_expr: str) -> str:
    """Return SQL that trims and uppercases a string, or null if blank. DuckDB doesn't expand the sharp s to SS itself."""
    return f"nullif(replace(upper(trim({text_expr}, ' ')), 'ẞ', 'SS'), '')"


def json_field(json_expr: str, key: str, data_type: DataType) -> str:
    """Return SQL that extracts ``key`` from a JSON object as ``data_type``, or null on a type mismatch."""
    text_expr = f"({json_expr} ->> '{key}')"
    type_expr = f"json_type({json_expr} -> '{key}')"
    if isinstance(data_type, LongType):
        return f"CASE WHEN {type_expr} IN ('BIGINT', 'UBIGINT') THEN try_cast({text_expr} AS BIGINT) END"
    if isinstance(data_type, DoubleType):
        return f"CASE WHEN {type_expr} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast({text_expr} AS DOUBLE) END"
    if isinstance(data_type, TimestampType):
        return rf"CASE WHEN regexp_matches({text_expr}, '^\d{{4}}-\d\d-\d\d') THEN try_cast({text_expr} AS TIMESTAMP) END"
    if isinstance(data_type, ArrayType):
        fields = ", ".join(
            f"{f.name} := {json_field('e', f.name, f.dataType)}"
            for f in data_type.elementType
        )
        entry = f"CASE WHEN json_type(e) = 'OBJECT' THEN struct_pack({fields}) END"
        elements = f"json_extract({json_expr}, '$.{key}[*]')"
        return f"CASE WHEN {type_expr} = 'ARRAY' THEN list_transform({elements}, lambda e: {entry}) END"
    return text_expr


INGEST_METADATA_COLUMNS = "TIMESTAMP '2024-03-19 06:00:00' AS ingesttime, 'new' AS status, DATE '2024-03-19' AS p_ingestdate"

LOADABLE = "(movie.runtime IS NOT NULL AND movie.budget IS NOT NULL)"

VALID_STATUSES = "['loaded', 'quarantined', 'duplicated', 'non_duplicated']"

DUPLICATE_MARK = "CASE WHEN count(*) OVER (PARTITION BY movie) > 1 THEN 'duplicated' ELSE 'non_duplicated' END"

# DuckDB sorts nulls last inside lists and structs, so null ordering is explicit down to the genre entries.
RECORD_ORDER = ", ".join(
    [
        "movie IS NOT NULL",
        *(f"movie.{name} NULLS FIRST" for name in SCALAR_FIELDS),
        """list_transform(movie.genres, lambda g: row(
            g IS NOT NULL, g.id IS NOT NULL, coalesce(g.id, 0), g.name IS NOT NULL, coalesce(g.name, '')
        )) NULLS FIRST""",
    ]
)

RAW_LISTS = """raw_lists AS (
    SELECT file_id, uploaded_at, document,
           CASE WHEN json_type(document -> 'movie') = 'ARRAY' THEN document -> '$.movie[*]' END AS elements
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM movie_files)
)"""

RAW_ELEMENTS = f"""{RAW_LISTS},
raw_elements AS (
    SELECT file_id, uploaded_at, record_pos::INT AS record_pos,
           CASE json_type(element) WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN element ELSE '{{}}' END AS element
    FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS record_pos FROM raw_lists)
)"""

_TYPED_FIELDS = ", ".join(
    f"{f.name.lower()} := {json_field('element', f.name, f.dataType)}"
    for f in DECLARED_RECORD
)

RAW_RECORDS = f"""{RAW_ELEMENTS},
raw_records AS (
    SELECT *, CASE WHEN element IS NOT NULL THEN struct_pack({_TYPED_FIELDS}) END AS movie FROM raw_elements
)"""

DISTINCT_DELIVERIES = (
    "deliveries AS (SELECT DISTINCT ON (delivery_id) * FROM movie_deliveries)"
)

DELIVERED_RECORDS = f"""{DISTINCT_DELIVERIES},
delivered AS (
    SELECT delivery_id, sent_at, generate_subscripts(d.movie, 1)::INT AS record_pos, unnest(d.movie) AS movie
    FROM deliveries d
)"""

GENRE_ENTRIES = """entries AS (
    SELECT surrogatekey, movie.id AS movie_id, unnest(movie.genres) AS entry,
           generate_subscripts(movie.genres, 1)::INT AS genre_pos
    FROM bronze_movies
)"""

CURRENT_MOVIES = """movies AS (
    SELECT movie FROM bronze_movies WHERE movie.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie.id ORDER BY movie.updateddate DESC NULLS LAST, surrogatekey DESC) = 1
)"""

CURRENT_MOVIE_GENRES = f"""{CURRENT_MOVIES},
movie_genres AS (
    SELECT movie, unnest(list_distinct(list_transform(movie.genres, lambda g: g.id))) AS genre_id FROM movies
)"""

LATEST_REQUESTS = f"""winners AS (
    SELECT * FROM status_updates WHERE status IN {VALID_STATUSES}
    QUALIFY row_number() OVER (
        PARTITION BY surrogatekey ORDER BY issued_at DESC, list_position({VALID_STATUSES}, status) DESC
    ) = 1
)"""
