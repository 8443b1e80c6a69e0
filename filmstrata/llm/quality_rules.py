"""Threshold-based document quality rules, compiled to Spark expressions: one scan, no shuffle, no Python UDFs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.words import split_words

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au dans de des du en est et il la le les par pas pour que qui sur un une",
}

REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Threshold:
    """Inclusive lower and upper bounds on a metric, or on the ratio of two metrics.

    A zero denominator, or a metric that does not apply to the document, never counts as a violation.
    """

    name: str
    measure: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")

    def broken(self) -> Column:
        """Return a condition that is true for documents outside the bounds."""
        value = (
            F.try_divide(self.measure, self.per) if self.per else F.col(self.measure)
        )
        return ~value.between(self.least, self.most)


TOO_SHORT = Threshold("too_short", "n_words", least=50)
REPETITIVE = Threshold("repetitive", "n_repeat_words", "n_words", most=0.5)

THRESHOLDS = (
    TOO_SHORT,
    REPETITIVE,
    Threshold("word_length", "word_chars", "n_words", least=2, most=15),
    Threshold("symbols", "n_symbols", "n_words", most=0.1),
    Threshold("exclamations", "n_exclamations", "n_words", most=0.5),
    Threshold("stop_words", "n_stop_words", "n_words", least=0.01),
    Threshold("duplicate_lines", "n_dup_lines", "n_lines", most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def evaluate_quality_rules(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Return each row's ``doc_id``, the metrics below, the names of its ``failed`` thresholds and a ``kept`` flag.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total length in code points.
    - ``n_symbols``, ``n_exclamations``: occurrences of the characters ``#*$%&|<>`` and of ``!``, respectively.
    - ``n_stop_words``: stop words from any supported language; null if ``lang`` names an unsupported one.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``n_lines``: non-blank lines. Of these, ``n_dup_lines`` duplicate an earlier line, ``n_bullet_lines`` start
      with a bullet and ``n_ellipsis_lines`` end with an ellipsis.

    Rows are evaluated independently, so null and duplicate ids pass through and empty input gives empty output.
    Null text is treated as empty, so its counts are zero. Runtime is O(n log n) for a text of n words.
    """
    return _with_threshold_results(
        _compute_quality_metrics(docs, F.col("doc_id")), thresholds
    ).withColumnRenamed("carried", "doc_id")


def filter_by_quality_rules(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality_rules``, with all their original columns."""
    return (
        _with_threshold_results(
            _compute_quality_metrics(docs, F.struct("*")), thresholds
        )
        .where("kept")
        .select("carried.*")
    )


def stop_word_forms() -> list[str]:
    """Return all stop words in both lowercase and capitalized form."""
    words = " ".join(STOP_WORDS.values()).split()
    return sorted({*words, *map(str.capitalize, words)})


def _with_threshold_results(
    metrics_df: DataFrame, thresholds: Sequence[Threshold]
) -> DataFrame:
    names = F.array(
        *(F.when(threshold.broken(), threshold.name) for threshold in thresholds)
    )
    failed_names = F.array_compact(names.cast("array<string>"))
    return metrics_df.withColumn("failed", failed_names).withColumn(
        "kept", F.size("failed") == 0
    )


def _compute_quality_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    tokenized_df = docs.select(
        passthrough_col.alias("carried"),
        "lang",
        text.alias("text"),
        split_words(text).alias("words"),
        lines.alias("lines"),
    )
    tokenized_df = tokenized_df.withColumn(
        "windows", _sorted_ngrams("words")
    ).withColumn("repeats", _repeated_ngram_starts("windows"))
    supports_stop_words = F.col("lang").isNull() | F.col("lang").isin(*STOP_WORDS)
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_exclamations": F.regexp_count("text", F.lit("!")),
        "n_stop_words": F.when(
            supports_stop_words,
            F.size(F.filter("words", lambda word: word.isin(stop_word_forms()))),
        ),
        "n_repeat_words": _count_covered_words("repeats"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_bullet_lines": F.size(
            F.filter(
                "lines", lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"•‣◦-*")
            )
        ),
        "n_ellipsis_lines": F.size(F.filter("lines", _ends_with_ellipsis)),
    }
    # Emit the metrics through a generator to block predicate pushdown. With plain columns, Spark would push
    # a filter below this projection and then re-sort the n-grams for every word.
    metrics_struct = F.struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )
    return tokenized_df.select("carried", F.inline(F.array(metrics_struct)))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _sorted_ngrams(words_col: str) -> Column:
    """Return n-grams as structs of numbered word fields and a ``start`` index, sorted so duplicates are adjacent."""
    ngram_count = F.greatest(F.size(words_col) - REPEAT_WINDOW + 1, F.lit(0))
    shifted_words = (
        F.slice(words_col, offset + 1, ngram_count).alias(str(offset))
        for offset in range(REPEAT_WINDOW)
    )
    starts = F.slice(F.sequence(F.lit(0), ngram_count), 1, ngram_count)
    return F.sort_array(F.arrays_zip(*shifted_words, starts.alias("start")))


def _repeated_ngram_starts(ngrams_col: str) -> Column:
    """Return the start indices of repeated n-grams in ascending order. The input n-grams must be sorted."""

    def ngrams_equal(left: Column, right: Column) -> Column:
        return (
            left["2"].eqNullSafe(right["2"])
            & (left["1"] == right["1"])
            & (left["0"] == right["0"])
        )

    def is_repeated(ngram: Column, index: Column) -> Column:
        return ngrams_equal(ngram, F.get(ngrams_col, index - 1)) | ngrams_equal(
            ngram, F.get(ngrams_col, index + 1)
        )

    return F.sort_array(F.filter(ngrams_col, is_repeated)["start"])


def _count_covered_words(starts_col: str) -> Column:
    """Count the words covered by the n-grams, clipping each at the next start to avoid double counting."""
    word_counts = F.transform(
        starts_col,
        lambda start, index: F.least(
            F.get(starts_col, index + 1) - start, F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
