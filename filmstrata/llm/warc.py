"""Write web pages as WARC 1.1 archives and read WARC archives record by record.

Spark serializes the records and identifies revisits. The Python tasks only compress and write them,
one gzip member per record and one archive per task. Reading uses at most one task per archive.
"""

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filmstrata.llm.corpus import join_annotations, deduplicate_by_key
from filmstrata.llm.tasks import TaskFolder, get_part_file_name, ship_library
from filmstrata.llm.warc_records import RECORD_SCHEMA, read_record_batches
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.sizing import get_shuffle_partitions
from filmstrata.session import materialize
from filmstrata.sources.filesystem import FileSystem

_ID_PREFIX = "urn:page:"
_COMPRESSION_LEVEL = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> int:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response, and the others as revisits that refer to it and contain only the HTTP headers.

    Null html becomes an empty payload, and payloads are never truncated. A null or empty url falls back to
    the record id, and control characters are stripped from urls. Null and duplicate ids are handled by
    ``deduplicate_by_key``. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    ship_library(spark)
    target = TaskFolder.new(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        if first := next(records, None):
            with target.create(get_part_file_name(".warc.gz")) as stream:
                for count, record in enumerate(chain([first], records), 1):
                    stream.write(gzip.compress(record, _COMPRESSION_LEVEL, mtime=0))
            yield pa.record_batch({"records": [count]})

    deduped = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    payloads = deduped.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    captures = join_annotations(
        payloads, _find_revisits(payloads, min_revisit_bytes), "page_id"
    )
    counts = _serialize_records(
        captures, captured_at or datetime.now(timezone.utc)
    ).mapInArrow(write_partition, "records bigint")
    return counts.agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Recursively read all records from the ``*.warc.gz`` files in a folder, including third-party archives.

    Returns the relative ``file`` path, the ``offset`` of the record's gzip member, ``headers`` and
    ``http_headers`` keyed by lowercase name, the ``payload`` with any chunked transfer encoding decoded, and
    ``fault``. A record with invalid framing or a bad digest raises an error. If ``strict`` is false, the error
    is reported in ``fault`` instead and reading resumes at the next valid member.
    """
    ship_library(spark)
    source = TaskFolder.existing(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with source.open(name) as stream:
                yield from read_record_batches(stream, name, strict)

    archives = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    root = f"{FileSystem(spark, folder).qualified(folder).rstrip('/')}/"
    num_tasks = max(min(len(archives.inputFiles()), get_shuffle_partitions(spark)), 1)
    names = archives.select(
        F.substr("path", F.lit(len(root) + 1)).alias("name")
    ).repartitionByRange(num_tasks, "name")
    return names.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract page columns from records written by ``write_archives``.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (both for the full payload),
    ``record_type``, ``refers_to`` (the original page id, for revisits) and ``html`` (for responses).
    """
    headers = F.col("headers")

    def parse_page_id(record_id: Column) -> Column:
        return F.regexp_extract(record_id, rf"^<{_ID_PREFIX}(-?\d+)>$", 1).try_cast(
            "bigint"
        )

    return records.select(
        parse_page_id(headers["warc-record-id"]).alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        F.col("http_headers")["content-length"]
        .try_cast("bigint")
        .alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        F.when(
            headers["warc-type"] == "response", F.col("payload").cast("string")
        ).alias("html"),
    )


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Fill in each revisit's ``html`` from the response it refers to, or null if that response is missing.

    ``pages`` is the output of ``extract_archived_pages``. Only referenced responses are shuffled or broadcast,
    and a response shared by many revisits is spread across several tasks to avoid skew.
    """
    is_revisit = F.col("refers_to").isNotNull()
    responses = pages.where(~is_revisit)
    revisits = materialize(pages.where(is_revisit).drop("html"))
    candidates = responses.select(F.col("page_id").alias("refers_to"), "html").dropna()
    originals = join_annotations(
        candidates, revisits.select("refers_to").distinct(), "refers_to", "inner"
    )
    return responses.unionByName(lookup_join(revisits, originals, ["refers_to"]))


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``page_id`` and ``refers_to`` of each revisit. Only digests are shuffled."""
    eligible = payloads.where(F.length("payload") >= min_bytes)
    digests = materialize(
        eligible.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("pages")
    )
    duplicates = lookup_join(
        digests, groups.where(F.col("pages") > 1), ["digest"], "inner"
    )
    return duplicates.where(F.col("page_id") != F.col("refers_to")).select(
        "page_id", "refers_to"
    )


def _serialize_records(captures: DataFrame, captured_at: datetime) -> DataFrame:
    """Serialize each capture to WARC bytes in a ``record`` column."""
    is_revisit = F.col("refers_to").isNotNull()
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    blocks = captures.withColumn(
        "block", F.concat(_format_header_block("HTTP/1.1 200 OK", http_fields), body)
    )

    def build_urn(id_col: str) -> Column:
        return F.concat(F.lit(_ID_PREFIX), F.col(id_col).cast("string"))

    url = F.nullif(F.trim(F.regexp_replace("url", r"\p{Cntrl}", "")), F.lit(""))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<"), build_urn("page_id"), F.lit(">")),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce(url, build_urn("page_id")),
        "WARC-Refers-To": F.concat(F.lit("<"), build_urn("refers_to"), F.lit(">")),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.sha2("payload", 256)),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2("block", 256)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    return blocks.select(
        F.concat(
            _format_header_block("WARC/1.1", fields), "block", F.lit(b"\r\n\r\n")
        ).alias("record")
    )


def _format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block from the first line, the non-null fields and a terminating blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")
