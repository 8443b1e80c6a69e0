"""Test the metric-space similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filmstrata.llm.jaccard import (
    drop_near_duplicates,
    regions,
    similar_pairs,
    similarity_components,
)
from filmstrata.llm.jaccard.cells import join_cells
from filmstrata.llm.jaccard.neighbourhoods import assign_candidate_cells
from filmstrata.llm.jaccard.regions import PIVOTS, RegionJoin
from filmstrata.llm.tasks import ship_library
from tests.compare import rows_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    lower_ascii,
    prose,
    with_clashing_columns,
    words,
)

THRESHOLD = Fraction(4, 5)


def shingles_by_hand(text, width=5):
    tokens = words(lower_ascii(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_pairs(sets, threshold=THRESHOLD):
    pairs = combinations(
        [(doc_id, shingles) for doc_id, shingles in enumerate(sets) if shingles], 2
    )
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if len(left & right) >= threshold * len(left | right)
    ]


def reference_components(n_docs, pairs):
    labels = list(range(n_docs))
    for src, dst in pairs:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def make_mutated_sets(seed, count=300):
    """Generate clusters of sets by slightly mutating earlier ones, to cover the full range of Jaccard distances."""
    rng = random.Random(seed)
    sets = [
        set(rng.sample(range(150), rng.randint(15, 40))) for _ in range(1 + seed % 7)
    ]
    while len(sets) < count:
        parent = sorted(rng.choice(sets[-rng.choice([3, 20, count]) :]))
        n_mutations = rng.randint(0, 5)
        sets.append(
            {
                *rng.sample(parent, len(parent) - min(n_mutations, 3)),
                *rng.sample(range(900), n_mutations),
            }
        )
    return sets


def make_cell_table(sets):
    role_flags = [True] * len(sets)
    typicality = [random.Random(doc_id).random() for doc_id in range(len(sets))]
    columns = [
        range(len(sets)),
        list(map(sorted, sets)),
        typicality,
        role_flags,
        role_flags,
    ]
    return pa.table(columns, ["doc_id", "shingles", "typicality", "home", "guest"])


def corpus():
    base_words = prose(1, 400).split()
    footer = prose(2, 60)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(base_words[start : start + 60]) for start in range(200, 0, -4)),
        *(
            replace_words(
                prose(3, 100), position, position * 7 % 100, word=f"w{position}"
            )
            for position in range(60)
        ),
        *(f"{prose(seed, seed % 25)} {footer}" for seed in range(10, 60)),
        prose(3, 100),
        prose(3, 100).upper().replace(" ", "\n "),
        *(prose(4, length) for length in (14, 12, 9)),
        *(f"{prose(6, 44)} {prose(seed, 5)}" for seed in (7, 8)),
        "a b c d",
        "a b d c",
        "la " * 7,
        "LA " * 5,
        prose(5, 30_000),
        replace_words(prose(5, 30_000), 29_999),
    ]


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize("threshold", [THRESHOLD, Fraction(1, 2), Fraction(9, 10)])
def test_recursive_join_within_task_matches_reference(seed, threshold):
    sets = make_mutated_sets(seed)
    expected = reference_pairs(sets, threshold)

    edges, spanning_edges = (
        RegionJoin(threshold, flag).links_within(make_cell_table(sets)).tolist()
        for flag in (False, True)
    )

    assert sorted({tuple(sorted(edge)) for edge in edges}) == expected
    assert reference_components(len(sets), spanning_edges) == reference_components(
        len(sets), expected
    )


@pytest.mark.parametrize("families", [1, 10])
def test_pivots_avoid_pairwise_comparison_of_near_duplicates(monkeypatch, families):
    sets = [
        {*range(100 * (i % families), 100 * (i % families) + 50), -i}
        for i in range(1, 3_001)
    ]
    comparison_counts = []
    overlaps = regions._overlaps
    monkeypatch.setattr(
        regions,
        "_overlaps",
        lambda *args: comparison_counts.append(len(args[0])) or overlaps(*args),
    )

    edges = RegionJoin(THRESHOLD, spanning=True).links_within(make_cell_table(sets))

    assert len(edges) == len(sets) - families
    assert sum(comparison_counts) * PIVOTS < 50 * len(sets)


@pytest.mark.parametrize("spanning", [False, True])
def test_recursive_join_across_tasks_matches_reference(spark, spanning):
    ship_library(spark)
    sets = make_mutated_sets(5)
    expected = reference_pairs(sets)
    cell_df = spark.createDataFrame(make_cell_table(sets)).withColumn(
        "cell", F.lit(0).cast("bigint")
    )

    edges = rows_of(
        join_cells(
            cell_df, RegionJoin(THRESHOLD, spanning), task_load=12_000
        ).distinct()
    )

    assert spanning or edges == expected
    assert reference_components(len(sets), edges) == reference_components(
        len(sets), expected
    )


def test_mutually_dissimilar_variants_are_compared_only_with_original(spark):
    original = set(range(40))
    sets = [
        original,
        *({*original, *range(100 * i, 100 * i + 8)} for i in range(1, 30)),
        {1, 2, -1},
    ]

    members = assign_candidate_cells(
        spark.createDataFrame(make_cell_table(sets)).select("doc_id", "shingles"),
        THRESHOLD,
    )

    assert rows_of(members.select("doc_id", "cell", "home")) == [
        (doc_id, 0, doc_id == 0) for doc_id in range(30)
    ]


def test_shingle_shared_by_all_sets_does_not_merge_candidate_cells(spark):
    shingles_df = spark.range(4_000).selectExpr(
        "id AS doc_id", "array(-1L, id div 2) AS shingles"
    )

    members = assign_candidate_cells(shingles_df, THRESHOLD).select(
        "doc_id", "cell", "typicality"
    )

    assert rows_of(members) == [
        (doc_id, doc_id // 2 * 2, (4_000 + 2) / 2) for doc_id in range(4_000)
    ]


def test_connected_components_match_reference(spark, either_join):
    sets = list(map(shingles_by_hand, corpus()))
    labels = reference_components(len(sets), reference_pairs(sets))

    components = similarity_components(
        with_clashing_columns(documents(spark, corpus())), task_load=10_000
    )

    assert rows_of(components) == [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in enumerate(sets)
    ]


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (2, 0.4)])
def test_pairs_members_and_link_counts_match_reference(spark, width, threshold):
    sets = [shingles_by_hand(text, width) for text in corpus()]
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]

    result = similar_pairs(documents(spark, corpus()), width, threshold)

    assert rows_of(result.members.drop("n_shingles")) == list(enumerate(canonical_ids))
    expected_pairs = reference_pairs(sets, Fraction(str(threshold)))
    assert rows_of(result.pairs) == [
        pair for pair in expected_pairs if {*pair} <= {*canonical_ids}
    ]
    expected_degrees = Counter(doc_id for pair in expected_pairs for doc_id in pair)
    degrees = result.link_counts().select("doc_id", "n_links")
    assert rows_of(degrees) == [
        (doc_id, expected_degrees[doc_id]) for doc_id in range(len(sets))
    ]


def test_drop_near_duplicates_keeps_one_document_per_component_and_preserves_columns(
    spark,
):
    rows = [
        (-5, prose(1)),
        (-5, prose(1)),
        (2**40, replace_words(prose(1), 40)),
        (None, prose(2)),
        (3, None),
        (4, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df.select("doc_id")) == [(-5,), (3,), (4,)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_no_similar_pairs(spark, texts):
    components = similarity_components(documents(spark, texts))

    assert rows_of(components) == [(doc_id, 0, doc_id) for doc_id in range(len(texts))]
