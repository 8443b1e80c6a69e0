"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled and concatenated once per epoch, then split into blocks with a fixed
word count. The mix is a sequence of slots. Slot n is assigned to the source whose cumulative weight range
contains the n-th point of the golden-ratio sequence, and a source's k-th slot holds its k-th block. Unlike
random sampling, this keeps every contiguous range of slots within a few blocks of the target weights.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.llm.corpus import join_annotations, deduplicate_by_key
from filmstrata.llm.words import split_words
from filmstrata.operators.joins import measure
from filmstrata.operators.sizing import get_shuffle_partitions
from filmstrata.session import materialize

# Bin size used to turn the point-to-source range join into an equi-join.
_POINTS_PER_BIN = 256


@dataclass(frozen=True)
class Mix:
    """The document spans selected for a data mix, and their order."""

    docs: DataFrame
    """The input documents, deduplicated by id."""

    sizes: DataFrame
    """Per document: ``doc_id``, ``source``, its ``size`` in words, and its source's ``source_size`` and ``target``."""

    pieces: DataFrame
    """Per span: ``doc_id``, ``epoch``, zero-based ``first_word``, ``n_words``, and offset ``place`` within ``slot``."""

    def words_taken(self) -> DataFrame:
        """Return ``sizes`` with the number of words ``taken`` from each document, including repeats."""
        word_counts = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.sizes.join(word_counts, "doc_id", "left").fillna(0, "taken")

    def blocks(self, separator: str = "\n\n") -> DataFrame:
        """Assemble the mix into one block per ``slot``, with its ``n_words`` and ``text``.

        Words are joined by single spaces, and spans from different documents by ``separator``.
        """
        span_refs = F.collect_list(
            F.struct("slot", "place", "first_word", "n_words")
        ).alias("wanted")
        selected_docs = join_annotations(
            self.docs.select("doc_id", "text"),
            self.pieces.groupBy("doc_id").agg(span_refs),
            how="inner",
        )
        spans = selected_docs.select(
            split_words(F.col("text")).alias("words"), "wanted"
        ).select("words", F.inline("wanted"))
        text = F.array_join(F.slice("words", F.col("first_word") + 1, "n_words"), " ")
        sorted_texts = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
        slots = (
            spans.select("slot", "place", "n_words", text.alias("text"))
            .repartition("slot")
            .groupBy("slot")
        )
        return slots.agg(
            F.sum("n_words").alias("n_words"),
            F.array_join(sorted_texts, separator).alias("text"),
        )

    def whole_documents(self) -> DataFrame:
        """Return full document rows, repeated once per epoch that includes at least half of the document.

        Only a source's last document can be partially included, so each target is off by at most half its length.
        """
        num_copies = F.round(F.try_divide("taken", "size")).cast("int")
        copy_counts = (
            self.words_taken()
            .select("doc_id", num_copies.alias("copies"))
            .where(F.col("copies") > 0)
        )
        selected_docs = join_annotations(
            self.docs.select("doc_id", F.struct("*").alias("row")),
            copy_counts,
            how="inner",
        )
        return selected_docs.select(F.inline(F.array_repeat("row", F.col("copies"))))


def named_weights(weights: Mapping[str | None, float], default: float = 0) -> Column:
    """Return an expression that looks up weights by source name. The ``None`` key matches a null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def cycled_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to sources sorted by code point, with nulls last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.array(*map(F.lit, weights))[rank % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget`` times the total word count across sources by ``weight``, an expression over ``source``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources by weight. Each source contributes exactly its target, rounded to a whole word. The result depends
    only on the ids, the sizes and ``seed``, not on row order or partitioning.

    Null is treated as a separate source. Null or empty texts and sources without a positive weight are
    excluded. A very long text spans multiple blocks. Null and duplicate ids are handled by
    ``deduplicate_by_key``. Empty input returns an empty mix.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs and block_words must be at least 1"
        )
    docs = deduplicate_by_key(docs)
    word_count = F.size(split_words(F.col("text"))).cast("bigint")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count.alias("size")))
    source_totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
    )
    sources = measure(
        _with_block_ranges(
            _with_target_word_counts(source_totals, budget, max_epochs), block_words
        )
    )
    sized_docs = sources.join_onto(doc_sizes, ["source"], "inner", null_safe=True)
    spans = _split_into_blocks(sized_docs, block_words, seed).join(
        _build_block_schedule(sources.rows), ["source_no", "block"]
    )
    return Mix(
        docs,
        sized_docs.select("doc_id", "source", "size", "source_size", "target"),
        spans.select("slot", "place", "doc_id", "epoch", "first_word", "n_words"),
    )


def _with_target_word_counts(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    A shared level (words per unit of weight) rises until the budget is allocated, with each source capped.
    Assuming that exactly the sources before a given row are capped can only underestimate the level, so the
    true level is the maximum over all rows. The unpartitioned windows process only one row per source.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    saturation_order = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_words = F.sum("source_size").over(full_window) * budget - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    levels = sources.withColumn(
        "level", F.when(weight > 0, remaining_words / remaining_weight).otherwise(0.0)
    )
    target = F.least(cap.cast("double"), weight * F.max("level").over(full_window))
    return levels.select("source", "source_size", target.alias("target"))


def _with_block_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and its cumulative block range ``[low, high)``."""
    running_window = Window.orderBy("source").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    quota = F.round("target").cast("bigint")
    num_blocks = F.ceil(quota / block_words)
    high = F.sum(num_blocks).over(running_window)
    source_no = F.row_number().over(running_window)
    return sources.withColumns(
        {"source_no": source_no, "quota": quota, "low": high - num_blocks, "high": high}
    )


def _build_block_schedule(sources: DataFrame) -> DataFrame:
    """Map each used ``slot`` to a ``source_no`` and a ``block`` of that source.

    The golden ratio is approximated by a ratio of Fibonacci numbers, so the points are exact at any scale and
    cover each block exactly once. Points beyond the last block leave their slot unused.
    """
    spark = sources.sparkSession
    num_blocks = sources.agg(F.max("high")).first()[0] or 0
    stride, num_slots = 1, 1
    while num_slots < num_blocks:
        stride, num_slots = num_slots, stride + num_slots
    point = (F.col("slot").cast("decimal(19)") * stride % num_slots).cast("bigint")
    points = (
        spark.range(num_slots)
        .toDF("slot")
        .withColumns({"point": point, "bin": F.floor(point / _POINTS_PER_BIN)})
    )
    bins = F.sequence(
        F.floor(F.col("low") / _POINTS_PER_BIN),
        F.floor((F.col("high") - 1) / _POINTS_PER_BIN),
    )
    source_ranges = sources.where(F.col("quota") > 0).select(
        "source_no", "low", "high", F.explode(bins).alias("bin")
    )
    matched_points = points.join(source_ranges.hint("merge"), "bin").where(
        F.col("point").between(F.col("low"), F.col("high") - 1)
    )
    chunk = F.floor(F.col("slot") / num_slots * get_shuffle_partitions(spark))
    assigned_slots = matched_points.select("source_no", chunk.alias("chunk"), "slot")
    return _with_exclusive_prefix_sum(
        assigned_slots, "block", F.lit(1), order_by=["slot"]
    ).drop("chunk")


def _split_into_blocks(sized_docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents at ``block`` boundaries and return one row per span, up to each source's quota."""
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("quota") / F.col("source_size")).cast("int") - 1
    )
    eligible_docs = sized_docs.where((F.col("size") > 0) & (F.col("quota") > 0))
    doc_epochs = eligible_docs.select(
        "source_no", "quota", "doc_id", "size", F.explode(epochs).alias("epoch")
    )
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id", "epoch", F.lit(seed)), 1)
    chunk_bits = get_shuffle_partitions(sized_docs.sparkSession).bit_length()
    chunk = F.shiftleft(F.col("epoch").cast("bigint"), chunk_bits) + F.shiftright(
        sort_key, 63 - chunk_bits
    )
    keyed_docs = doc_epochs.withColumns({"draw": sort_key, "chunk": chunk})
    with_offsets = _with_exclusive_prefix_sum(
        keyed_docs, "start", F.col("size"), order_by=["draw", "doc_id"]
    )

    start = F.col("start")
    end = F.least(F.col("start") + F.col("size"), F.col("quota"))
    blocks = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    span_end = F.least(end, block_start + block_words)
    spans = with_offsets.where(start < end).withColumn("block", F.explode(blocks))
    return spans.withColumns(
        {
            "place": span_start - block_start,
            "first_word": span_start - start,
            "n_words": span_end - span_start,
        }
    )


def _with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, value: Column, order_by: list[str]
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of the same source, ordered by ``chunk`` and then ``order_by``.

    Only the per-chunk totals are shuffled to a single task, so this scales to sources of any size.
    """
    keys = ["source_no", "chunk"]
    chunk_window = Window.partitionBy("source_no").orderBy("chunk")
    row_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = df.groupBy(*keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *keys, (F.sum("total").over(chunk_window) - F.col("total")).alias("offset")
    )
    with_offsets = df.join(offsets.hint("merge"), keys)
    return with_offsets.withColumn(
        output_col, F.col("offset") + F.sum(value).over(row_window) - value
    ).drop("offset")
