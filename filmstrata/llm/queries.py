"""Queries that run each operator on a directory of tables with production settings, plus their reference SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.llm.classifier import score_quality
from filmstrata.llm.corpus import read_table
from filmstrata.llm.decontamination import compute_benchmark_overlap
from filmstrata.llm.encoding import TokenizerFile
from filmstrata.llm.jaccard import similarity_components
from filmstrata.llm.line_templates import drop_recurring_lines
from filmstrata.llm.mixing import Mix, cycled_weights, mix_sources
from filmstrata.llm.pii import RECOGNIZERS, detect_pii
from filmstrata.llm.quality_rules import (
    REPETITIVE,
    STOP_WORDS,
    TOO_SHORT,
    evaluate_quality_rules,
    stop_word_forms,
)
from filmstrata.llm.token_counts import count_document_tokens, build_length_histogram
from filmstrata.llm.token_files import read_token_files, write_token_files
from filmstrata.llm.warc import extract_archived_pages, read_archives, write_archives
from filmstrata.session import scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def standard_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, cycling source weights 3, 1, 2, with at most two epochs per source."""
    return mix_sources(docs, cycled_weights(3, 1, 2), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    allocation_df = standard_mix(read_table(spark, data_dir, "documents")).words_taken()
    return allocation_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 13-grams, and a digest of the matched item ids."""
    overlap_df = compute_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_count = F.size("item_ids").cast("bigint").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", item_count, digest, "contaminated"
    )


_LOWER_CASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_BARE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD_SQL = r"'[^\x20\x09-\x0D]+'"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_BARE_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_BARE_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i + 1:i + 13], ' ') FOR i IN range(greatest(len(words) - 12, 1))]) AS wording
    FROM items WHERE len(words) > 0
),
stretches AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS wording
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT *, unnest(range(start, start + width)) AS place FROM stretches JOIN windows USING (wording))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: base span counts by kind, a digest of the base spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.format_string("%s:%d:%d", span.kind, span.start, span.end),
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(recognizer.kind)
            for recognizer in RECOGNIZERS
            if recognizer.base
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it is too short or repetitive, and whether it passes all rules."""
    base_failed = F.arrays_overlap(
        "failed", F.lit([TOO_SHORT.name, REPETITIVE.name])
    ).alias("base_failed")
    return evaluate_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed,
        "kept",
    )


QUALITY_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, lang, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_SQL}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_SQL})] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
        unnest([words[i + 1:i + 3] FOR i IN range(len(words) - 2)]) AS wording
    FROM parts
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND word_chars BETWEEN 2 * n_words AND 15 * n_words AND 10 * n_symbols <= n_words
        AND 2 * len(regexp_extract_all(body, '!')) <= n_words AND 2 * n_dup_lines <= len(lines)
        AND (100 * len([word FOR word IN words IF word IN {tuple(stop_word_forms())}]) >= n_words
            OR coalesce(lang NOT IN {tuple(STOP_WORDS)}, false))
        AND 10 * len([line FOR line IN lines IF regexp_matches(line, '^ *[•‣◦*-]')]) <= 9 * len(lines)
        AND 10 * len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \r]*$')]) <= 3 * len(lines) AS kept
FROM parts LEFT JOIN repeats USING (doc_id)
"""


def write_standard_tokens(docs: DataFrame, folder: str) -> None:
    """Write token files to a new folder using the standard tokenizer and end-of-document token id."""
    write_token_files(docs, folder, TokenizerFile.load(TOKENIZER), END_ID)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files in a folder and return each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to a scratch folder and return each document's offset, length and token id checksum."""
    folder = scratch_folder(spark, "tokens")
    write_standard_tokens(read_table(spark, data_dir, "documents"), folder)
    return token_checksums(spark, folder)


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with quantiles and the tokens retained at each context limit."""
    return build_length_histogram(
        count_document_tokens(
            read_table(spark, data_dir, "documents"), TokenizerFile.load(TOKENIZER)
        )
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in three or more documents."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, based on its text, its metadata and both."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read each back as a response record, or a revisit record for a duplicate."""
    folder = scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return extract_archived_pages(read_archives(spark, folder)).drop("url", "html")


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linked by five-word shingle Jaccard similarity of at least 0.8."""
    return similarity_components(read_table(spark, data_dir, "documents"))


JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWER_CASE_SQL}, {_WORD_SQL}) AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM texts
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS one, other.doc_id AS other FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id AND origin < other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
