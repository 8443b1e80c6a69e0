import random
import re
from collections import Counter

from pyspark.sql import functions as F

from filmstrata.llm.corpus import read_table
from filmstrata.llm.quality_rules import (
    Threshold,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from tests.compare import physical_plan, rows_of, shuffle_count
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    words,
)


def reference_metrics(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "c\n", "\n", " \n", "#", "é", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 50))) for _ in range(500)),
    ]

    evaluated_df = evaluate_quality_rules(
        with_clashing_columns(documents(spark, texts))
    )

    metrics = evaluated_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert rows_of(metrics) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [prose(seed, 8) for seed in range(10)]
    expected = {
        prose(1, 50): (),
        prose(1, 49): ("too_short",),
        f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}": (),
        f"{prose(1, 26)} {prose(2, 50)} {prose(1, 26)}": ("repetitive",),
        f"{prose(1)} {'x' * 2_000}": ("word_length",),
        f"{prose(1)} {'#' * 9}": ("symbols",),
        f"{prose(1)}{'!' * 41}": ("exclamations",),
        re.sub(r" (the|of|and)\b", "", prose(1)): ("stop_words",),
        prose(1) + "\nMenu" * 4: ("duplicate_lines",),
        "\n".join(f" • {line}" for line in lines): ("bullet_lines",),
        "... \r\n".join(lines): ("ellipsis_lines",),
        None: ("too_short",),
    }

    results = rows_of(
        evaluate_quality_rules(documents(spark, list(expected))).select(
            "doc_id", "failed", "kept"
        )
    )

    assert [row[1:] for row in results] == [
        (failed_rules, not failed_rules) for failed_rules in expected.values()
    ]


def test_stop_word_rule_is_skipped_for_unsupported_languages(spark):
    docs = documents(spark, [re.sub(r" (the|of|and)\b", "", prose(1))])

    counts = [
        filter_by_quality_rules(
            docs.withColumn("lang", F.lit(lang).cast("string"))
        ).count()
        for lang in ("fi", None)
    ]

    assert counts == [1, 0]


def test_custom_thresholds_replace_defaults(spark):
    docs = documents(spark, ["a", "a b c"])

    assert rows_of(
        filter_by_quality_rules(docs, [Threshold("long", "n_words", most=2)]).select(
            "text"
        )
    ) == [("a",)]
    assert filter_by_quality_rules(docs, []).count() == 2


def test_filter_preserves_passing_rows_including_long_documents(spark):
    long_text = prose(1, 100_000)
    docs = with_clashing_columns(
        documents(
            spark,
            [(None, prose(1)), (1, long_text), (1, long_text), (2, "la " * 100_000)],
        )
    )

    filtered_df = filter_by_quality_rules(docs)

    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df.select("doc_id", "kept")) == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]
    assert filter_by_quality_rules(documents(spark, [])).isEmpty()


def test_rules_agree_with_labels_without_python_udfs_or_shuffle(spark, medium_snapshot):
    evaluated_df = evaluate_quality_rules(
        spark.read.parquet(f"{medium_snapshot}/documents.parquet")
    )
    labeled_df = evaluated_df.where("n_words >= 50").join(
        read_table(spark, medium_snapshot, "labels"), "doc_id"
    )

    assert (
        labeled_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.99
    )
    assert shuffle_count(evaluated_df) == 0
    assert not re.search("Python|Pandas|InArrow", physical_plan(evaluated_df))
