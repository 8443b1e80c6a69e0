import random
import re

import pytest

from filmstrata.llm.decontamination import (
    BROADCAST_BYTES,
    compute_benchmark_overlap,
    decontaminate,
)
from filmstrata.operators import joins
from tests.compare import physical_plan, rows_of, shuffle_count
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    lower_ascii,
    prose,
    with_clashing_columns,
)
from tests.rows import make_df

PASSAGE = prose(1, 20)
ITEMS = [
    (10, PASSAGE),
    (9, PASSAGE),
    (9, prose(2, 13)),
    (3, "Two words"),
    (4, "école"),
    (None, "a b c d"),
    (5, None),
]
ITEMS += [(6, "?!"), (7, "la " * 15)]
TEXTS = [
    *EDGE_CASE_TEXTS,
    PASSAGE,
    f"{prose(3)} {PASSAGE.upper().replace(' ', ', ')}-{prose(2, 13)} {PASSAGE}",
    f"{prose(4, 247)} {prose(2, 13)}",
    f"{prose(4, 248)} {prose(2, 13)}",
    prose(2, 12),
    replace_words(PASSAGE, 10),
    "ÉCOLE a b c d_a b c",
    "la " * 20_000,
]


def reference_overlap(texts, items, window_words=13):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    windows = [
        (item_id, item_tokens[start : start + window_words])
        for item_id, item_tokens in (
            (item_id, tokenize(text)) for item_id, text in items
        )
        for start in range(max(len(item_tokens) - window_words + 1, bool(item_tokens)))
    ]
    for doc_id, tokens in enumerate(map(tokenize, texts)):
        matches = [
            (item_id, range(start, start + len(window)))
            for item_id, window in windows
            for start in range(len(tokens))
            if tokens[start : start + len(window)] == window
        ]
        n_hit = len({position for _, span in matches for position in span})
        item_ids = tuple(
            sorted({str(item_id) for item_id, _ in matches if item_id is not None})
        )
        yield doc_id, len(tokens), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(
            tokens
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 0], ids=["broadcast", "shuffle"]
)
def test_overlap_matches_reference(spark, no_broadcast, broadcast_bytes):
    docs, benchmark = map(
        with_clashing_columns,
        (documents(spark, TEXTS), make_df(spark, ITEMS, BENCHMARK_SCHEMA)),
    )

    overlap = compute_benchmark_overlap(
        docs, benchmark, broadcast_bytes=broadcast_bytes
    )

    assert rows_of(overlap.drop("spans")) == list(reference_overlap(TEXTS, ITEMS))


@pytest.mark.parametrize("window_words", [2, 6])
def test_overlap_matches_reference_when_all_shingles_are_frequent(spark, window_words):
    rng = random.Random(window_words)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(150)]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(2, 9))))
        for item_id in range(12)
    ]

    overlap = compute_benchmark_overlap(
        documents(spark, texts), make_df(spark, items, BENCHMARK_SCHEMA), window_words
    )

    assert rows_of(overlap.drop("spans")) == list(
        reference_overlap(texts, items, window_words)
    )


def test_lower_containment_threshold_matches_window_with_one_changed_word(spark):
    item = prose(2, 13)
    docs = documents(
        spark,
        [
            *(f"before {replace_words(item, i)}" for i in range(13)),
            replace_words(item, 3, 9),
        ],
    )

    overlap = compute_benchmark_overlap(
        docs, make_df(spark, [(1, item)], BENCHMARK_SCHEMA), containment=0.7
    )

    assert rows_of(overlap.select("doc_id", "spans")) == [
        *((doc_id, ((1, 14),)) for doc_id in range(13)),
        (13, ()),
    ]


def test_only_contaminated_documents_are_dropped(spark):
    docs = with_clashing_columns(
        documents(
            spark, [(1, PASSAGE), (2, prose(5)), (2, prose(5)), (3, None), (None, "a")]
        )
    )

    cleaned_df = decontaminate(docs, make_df(spark, ITEMS, BENCHMARK_SCHEMA))

    assert cleaned_df.columns == docs.columns
    assert rows_of(cleaned_df.select("doc_id")) == [(2,), (3,)]


@pytest.mark.parametrize(
    "settings", [{}, {"broadcast_bytes": -1}], ids=["broadcast", "shuffle"]
)
def test_empty_inputs_have_no_overlap(spark, settings):
    overlap = compute_benchmark_overlap(
        documents(spark, ["a b"]), make_df(spark, [], BENCHMARK_SCHEMA), **settings
    )

    assert rows_of(overlap) == [(0, 2, 0, (), (), False)]
    assert compute_benchmark_overlap(
        documents(spark, []), make_df(spark, ITEMS, BENCHMARK_SCHEMA), **settings
    ).isEmpty()


def test_overlap_plan_has_no_python_udfs_and_one_shuffle(spark):
    overlap = compute_benchmark_overlap(
        documents(spark, [PASSAGE]), make_df(spark, ITEMS, BENCHMARK_SCHEMA)
    )

    assert not re.search("Python|Pandas|InArrow", physical_plan(overlap))
    assert shuffle_count(overlap) == 1


def test_corpus_is_prefiltered_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch
):
    salted_join = joins.salted_join
    shuffled_row_counts = []

    def salted_join_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    docs = documents(spark, [PASSAGE, prose(6, 10_000)])

    overlap = compute_benchmark_overlap(
        docs, make_df(spark, ITEMS, BENCHMARK_SCHEMA), broadcast_bytes=0
    )

    assert rows_of(overlap.select("doc_id", "n_hit")) == [(0, 20), (1, 0)]
    assert 0 < sum(shuffled_row_counts) < 500
