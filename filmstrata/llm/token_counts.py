"""Exact token statistics from a single histogram of document lengths.

The corpus is tokenized once. Totals, quantiles and truncation loss at any context limit are derived from
reverse cumulative sums over the histogram. A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths,
a few million for the largest corpora, so unpartitioned windows over the histogram stay small.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.llm.encoding import TokenizerFile
from filmstrata.llm.tasks import limit_batch_size, ship_library


def count_document_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each row's ``doc_id`` and the ``n_tokens`` of its full text, excluding special tokens.

    Rows with null or duplicate ids are included. Null and empty texts have zero tokens.
    """
    ship_library(docs.sparkSession)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches):
            _, lengths = tokenizer.encoder().encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": lengths})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count_tokens, "doc_id bigint, n_tokens bigint"
    )


def build_length_histogram(lengths_df: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct ``n_tokens``. Empty input gives empty output.

    - ``n_docs``: the number of documents of this length.
    - ``docs_at_least``, ``tokens_at_least``: the number of documents at least this long, and their total tokens.
    - ``truncated_tokens``: the corpus token count if every document is truncated to this length.
    - ``quantile``: the fraction of documents at most this long.
    """
    cumulative_window = Window.orderBy(F.desc("n_tokens"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    length = F.col("n_tokens")
    bin_tokens = F.col("n_tokens") * F.col("n_docs")
    docs_at_least, total_docs = (
        F.sum("n_docs").over(window) for window in (cumulative_window, full_window)
    )
    tokens_at_least, total_tokens = (
        F.sum(bin_tokens).over(window) for window in (cumulative_window, full_window)
    )
    cumulative_stats = {
        "docs_at_least": docs_at_least,
        "tokens_at_least": tokens_at_least,
        "truncated_tokens": total_tokens - tokens_at_least + length * docs_at_least,
        "quantile": (total_docs - docs_at_least + F.col("n_docs")) / total_docs,
    }
    return (
        lengths_df.groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
        .withColumns(cumulative_stats)
    )


def compute_corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return a single row with the corpus totals ``n_docs`` and ``n_tokens``, both zero for an empty corpus."""
    total_docs, total_tokens = _totals_above_length(-1)
    return histogram.agg(total_docs.alias("n_docs"), total_tokens.alias("n_tokens"))


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents (null if empty)."""
    total_docs = F.first("docs_at_least").over(Window.orderBy("n_tokens"))
    docs_at_most = F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")

    def build_quantile_struct(probability: float) -> Column:
        reaches_quantile = docs_at_most >= F.col("all_docs") * Decimal(str(probability))
        return F.struct(
            F.lit(float(probability)).alias("share"),
            F.min(F.when(reaches_quantile, F.col("n_tokens"))).alias("n_tokens"),
        )

    return _aggregate_to_rows(
        histogram.withColumn("all_docs", total_docs),
        [build_quantile_struct(p) for p in probabilities],
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each context ``limit``, return ``docs_cut`` (truncated documents), ``tokens_kept`` and ``tokens_lost``."""
    _, total_tokens = _totals_above_length(-1)

    def build_truncation_struct(limit: int) -> Column:
        long_doc_count, long_doc_tokens = _totals_above_length(limit)
        tokens_lost = long_doc_tokens - limit * long_doc_count
        return F.struct(
            F.lit(limit).cast("bigint").alias("limit"),
            long_doc_count.alias("docs_cut"),
            (total_tokens - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )

    return _aggregate_to_rows(
        histogram, [build_truncation_struct(limit) for limit in limits]
    )


def _totals_above_length(limit: int) -> list[Column]:
    """Return aggregates for the number of documents longer than ``limit`` and their total tokens.

    The cumulative sums decrease with length, so ``max`` selects the first bin above the limit.
    """
    exceeds_limit = F.col("n_tokens") > limit
    return [
        F.coalesce(F.max(F.when(exceeds_limit, F.col(name))), F.lit(0))
        for name in ("docs_at_least", "tokens_at_least")
    ]


def _aggregate_to_rows(histogram: DataFrame, agg_structs: list[Column]) -> DataFrame:
    return histogram.agg(F.array(*agg_structs).alias("answers")).select(
        F.inline("answers")
    )
