"""Detect benchmark passages in documents with a prefix-filtered set join, using only native Spark expressions.

Each sliding window of a benchmark item is a set of shingles with offsets. A document span matches the
window if enough of these shingles (by default all) occur at the same offsets. Any match must include one of
the window's rarest shingles, its prefix. Only the prefix is therefore joined with the corpus, and a common
phrase generates no candidates as long as the window has a rarer one. The offset of the joined shingle
identifies the single span to verify word by word.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.llm.corpus import deduplicate_by_key, only_ids, without_ids
from filmstrata.llm.words import split_normalized_words
from filmstrata.operators.bitmaps import sieve
from filmstrata.operators.joins import JoinSide
from filmstrata.operators.sizing import measure_size_bytes
from filmstrata.session import materialize

SHINGLE_WORDS = 3

# Higher than the session's broadcast threshold, because the fallback needs extra scans of the corpus.
BROADCAST_BYTES = 64 * 1024 * 1024


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    contaminated_share: float = 0.05,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Compute each document's overlap with sliding windows of the ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any window match), ``spans`` (the matches,
    as ``start`` and exclusive ``end`` word offsets), ``item_ids`` (distinct, sorted as strings) and
    ``contaminated`` (``n_hit`` is positive and at least ``contaminated_share`` of ``n_words``).

    Words come from ``split_normalized_words``; null and empty texts have none, and texts are never truncated.
    An item shorter than ``window_words`` forms one window. Items that share an id count once, and an item with
    a null id can match but is not listed. Null and duplicate document ids are handled by ``deduplicate_by_key``.
    An empty benchmark gives no matches. Tables derived from the benchmark are broadcast if their size is at most
    ``broadcast_bytes``. Otherwise a bounded-size prefilter (``sieve``) prunes the corpus before the shuffle.
    """
    if not 0 < containment <= 1 or window_words < 1:
        raise ValueError(
            "containment must be above 0 and at most 1, and window_words at least 1"
        )
    doc_words = deduplicate_by_key(docs.select("doc_id", "text")).select(
        "doc_id", split_normalized_words(F.col("text")).alias("words")
    )
    window_shingles = materialize(
        _build_window_shingles(benchmark, window_words, Fraction(str(containment)))
    )
    widths = [
        row.width for row in window_shingles.select("width").distinct().collect()
    ] or [SHINGLE_WORDS]
    doc_shingles = _build_positional_shingles(doc_words, widths)

    benchmark_shingles = _prepare_join_side(
        window_shingles.select("shingle").distinct(), broadcast_bytes
    )
    prefixes = _prepare_join_side(
        _select_prefix_shingles(
            window_shingles,
            _count_shingle_frequencies(
                doc_shingles.select("shingle"), benchmark_shingles
            ),
        ),
        broadcast_bytes,
    )
    return _aggregate_overlap_by_document(
        _find_window_matches(doc_words, doc_shingles, prefixes),
        Fraction(str(contaminated_share)),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop documents that ``compute_benchmark_overlap`` flags as contaminated, preserving all columns."""
    docs = deduplicate_by_key(docs)
    return without_ids(
        docs, compute_benchmark_overlap(docs, benchmark, **kwargs).where("contaminated")
    )


def _build_window_shingles(
    benchmark: DataFrame, window_words: int, containment: Fraction
) -> DataFrame:
    """Return one row per shingle of each distinct ``window``, with its ``item_ids`` and ``needed`` match count."""
    items = benchmark.select(
        F.col("item_id").cast("string"),
        split_normalized_words(F.col("text")).alias("words"),
    )
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    with_starts = items.where(F.size("words") > 0).withColumn(
        "first", F.explode(window_starts)
    )
    windows = with_starts.groupBy(
        F.slice("words", "first", window_words).alias("window")
    ).agg(F.collect_set("item_id").alias("item_ids"))
    width = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    num_shingles = F.size("window") - width + 1
    min_matches = F.ceil(
        num_shingles.cast("bigint") * containment.numerator / containment.denominator
    )
    with_sizes = windows.withColumns(
        {
            "width": width,
            "needed": min_matches,
            "prefix_length": num_shingles - min_matches + 1,
        }
    )
    exploded = with_sizes.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), num_shingles - 1))
    )
    return exploded.withColumn("shingle", _hash_shingle_at("window", F.col("offset")))


def _build_positional_shingles(doc_words: DataFrame, widths: list[int]) -> DataFrame:
    """Return the ``shingle`` hash for each width and ``position``. A document with no words still gets position 0."""
    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))
    exploded = doc_words.withColumn("width", F.explode(F.lit(widths))).withColumn(
        "position", F.explode(positions)
    )
    return exploded.select(
        "doc_id",
        "words",
        "position",
        _hash_shingle_at("words", F.col("position")).alias("shingle"),
    )


def _hash_shingle_at(words_col: str, position: Column) -> Column:
    return F.xxhash64(
        *(
            F.when(F.col("width") > i, F.get(words_col, position + i))
            for i in range(SHINGLE_WORDS)
        )
    )


def _count_shingle_frequencies(
    doc_shingles: DataFrame, benchmark_shingles: JoinSide
) -> DataFrame:
    """Return exact counts of the benchmark shingles found in the corpus, plus any prefilter false positives."""
    filtered = (
        benchmark_shingles.join_onto(doc_shingles, ["shingle"], "left_semi")
        if benchmark_shingles.small
        else sieve(doc_shingles, benchmark_shingles.rows)
    )
    return filtered.groupBy("shingle").count()


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles. Those absent from the corpus count toward the prefix but are omitted."""
    rarest_first = Window.partitionBy("window").orderBy(
        F.col("count").asc_nulls_first(), "offset"
    )
    with_counts = window_shingles.join(frequencies.hint("merge"), "shingle", "left")
    ranked = with_counts.withColumn("rank", F.row_number().over(rarest_first))
    prefixes = ranked.where(
        (F.col("rank") <= F.col("prefix_length")) & F.col("count").isNotNull()
    )
    return prefixes.select("shingle", "offset", "window", "width", "needed", "item_ids")


def _find_window_matches(
    doc_words: DataFrame, doc_shingles: DataFrame, prefixes: JoinSide
) -> DataFrame:
    """Run ``_verify_candidates`` at positions that match a prefix shingle, returning at least one row per document."""
    if prefixes.small:
        is_candidate_or_first = F.col("offset").isNotNull() | (F.col("position") == 0)
        return _verify_candidates(
            prefixes.join_onto(doc_shingles, ["shingle"]).where(is_candidate_or_first)
        )
    prefiltered = materialize(
        sieve(doc_shingles.drop("words"), prefixes.rows.select("shingle"))
    )
    candidates = materialize(prefixes.join_onto(prefiltered, ["shingle"], "inner"))
    candidate_ids = candidates.select("doc_id").distinct()
    # Verification must directly follow the join, or the document's words are copied for every candidate.
    verified = _verify_candidates(
        only_ids(doc_words, candidate_ids).join(candidates.hint("merge"), "doc_id")
    )
    unmatched = without_ids(doc_words, candidate_ids).select(
        "doc_id", F.size("words").cast("bigint").alias("n_words")
    )
    return verified.unionByName(unmatched, allowMissingColumns=True)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Set ``found`` to the span and item ids of each candidate that is in bounds and matches its window."""
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    in_bounds = (start >= 0) & (start + length <= F.size("words"))
    required_fields = F.struct(
        F.size("words").cast("bigint").alias("n_words"),
        F.when(in_bounds, F.slice("words", start + 1, length)).alias("stretch"),
    )
    # The generator acts as a codegen boundary: it keeps the comparison out of the compiled loop over all
    # positions, and keeps the document's words out of that loop's output.
    with_slices = candidates.select("*", F.inline(F.array(required_fields)))

    def shingle_matches_at(index: Column) -> Column:
        return F.slice("stretch", index, "width") == F.slice("window", index, "width")

    is_match = F.size(
        F.filter(F.sequence(F.lit(1), length - F.col("width") + 1), shingle_matches_at)
    ) >= F.col("needed")
    span = F.struct(start.alias("start"), (start + length).alias("end"))
    window_match = F.when(is_match, F.struct(span.alias("span"), "item_ids"))
    return with_slices.select("doc_id", "n_words", window_match.alias("found"))


def _aggregate_overlap_by_document(
    matches: DataFrame, threshold: Fraction
) -> DataFrame:
    doc_matches = matches.groupBy("doc_id", "n_words").agg(
        F.sort_array(F.collect_set("found.span")).alias("spans"),
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("found.item_ids")))
        ).alias("item_ids"),
    )
    overlap = doc_matches.select(
        "doc_id",
        "n_words",
        _count_covered_words("spans").alias("n_hit"),
        "spans",
        "item_ids",
    )
    meets_threshold = (
        F.col("n_hit") * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return overlap.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def _count_covered_words(spans_col: str) -> Column:
    """Count the words in the union of the spans, which must be sorted by start offset."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        covered = acc["covered"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(covered.alias("covered"), max_end.alias("reach"))

    initial_state = F.struct(
        F.lit(0).cast("bigint").alias("covered"), F.lit(0).alias("reach")
    )
    return F.aggregate(spans_col, initial_state, merge_span)["covered"]


def _prepare_join_side(df: DataFrame, broadcast_bytes: int) -> JoinSide:
    materialized = materialize(df)
    return JoinSide(
        materialized, small=measure_size_bytes(materialized) <= broadcast_bytes
    )
