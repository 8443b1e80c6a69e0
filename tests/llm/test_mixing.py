from collections import Counter, defaultdict

import pytest

from filmstrata.llm.mixing import cycled_weights, mix_sources, named_weights
from filmstrata.llm.queries import standard_mix
from tests.compare import rows_of
from tests.llm.samples import documents, prose, with_clashing_columns, words

SOURCE_DOCUMENTS = {"B": 3, "a": 300, "b": 40, "é": 60, "": 1, None: 25}
SOURCES = [source for source, count in SOURCE_DOCUMENTS.items() for _ in range(count)]
ROWS = [
    (doc_id, prose(doc_id, 1 + doc_id * 7 % 40), source)
    for doc_id, source in enumerate(SOURCES)
]
ROWS += [(1000, None, "a"), (1001, "", "only empty"), (1002, prose(0, 5_000), "b")]


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = [name for name in names if name not in capped]
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 2.0 * sizes[name]
            for name in uncapped
            if weights[name] * scale > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: weights[name] * scale for name in uncapped}
        capped |= newly_capped


def test_sampled_words_match_capped_target_per_source(spark, either_join):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(words(text))
    targets = reference_targets(sizes)
    sampled_words = Counter()

    result = standard_mix(documents(spark, ROWS)).words_taken().collect()

    assert {row.doc_id: row.size for row in result} == {
        doc_id: len(words(text)) for doc_id, text, _ in ROWS
    }
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_sources_are_interleaved_by_weight_in_fixed_size_blocks(spark):
    rows = [
        (doc_id, prose(doc_id, 30 + doc_id % 9), "abc"[doc_id % 3])
        for doc_id in range(450)
    ]
    mix = mix_sources(
        documents(spark, rows), named_weights({"a": 5, "b": 3, "c": 2}), block_words=16
    )

    blocks = defaultdict(list)
    for slot, offset, doc_id, _, _, n_words in rows_of(mix.pieces):
        assert offset == len(blocks[slot])
        blocks[slot] += "abc"[doc_id % 3] * n_words

    assert sum(len(block) != 16 for block in blocks.values()) <= 3
    counts = Counter()
    for block in blocks.values():
        [source] = set(block)
        counts[source] += 1
        assert all(
            abs(counts[name] - share * counts.total()) < 4
            for name, share in zip("abc", (0.5, 0.3, 0.2))
        )


def test_single_epoch_blocks_contain_every_word_once_in_order(spark):
    texts = [prose(1, 25), prose(2, 3).replace(" ", "\n"), prose(3, 14)]

    blocks = rows_of(
        mix_sources(documents(spark, texts), cycled_weights(1), block_words=10).blocks()
    )

    concatenated = " ".join(word for _, _, text in blocks for word in words(text))
    assert [(size, len(words(text))) for _, size, text in blocks] == [(10, 10)] * 4 + [
        (2, 2)
    ]
    assert all(" ".join(words(text)) in concatenated for text in texts)


def test_mix_depends_on_seed_but_not_partitioning(spark, setting):
    def collect_pieces(docs, seed=0):
        return rows_of(
            mix_sources(
                docs, cycled_weights(3, 1), 0.7, block_words=50, seed=seed
            ).pieces
        )

    baseline = collect_pieces(documents(spark, ROWS))
    with setting("spark.sql.shuffle.partitions", "3"):
        assert collect_pieces(documents(spark, ROWS[::-1]).repartition(5)) == baseline
    assert collect_pieces(documents(spark, ROWS), seed=1) != baseline


def test_whole_documents_repeats_upsampled_rows_and_preserves_columns(spark):
    rows = [
        (1, "a b", "twice"),
        (1, "a b", "twice"),
        (2, None, "twice"),
        (None, "c", "twice"),
        (3, "d e f", "never"),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    mixed_df = mix_sources(
        docs, named_weights({"twice": 1}), budget=9
    ).whole_documents()

    assert mixed_df.columns == docs.columns
    assert (
        rows_of(mixed_df.select("doc_id", "text", "copies"))
        == [(1, "a b", "extra")] * 2
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mix = standard_mix(documents(spark, texts))

    assert rows_of(mix.words_taken().select("target", "taken")) == [(0.0, 0)] * len(
        texts
    )
