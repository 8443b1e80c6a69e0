"""Tests for encoding, token files and token counts, using per-text tokenization as the reference."""

import math
import pickle
import random
import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from filmstrata.llm import encoding
from filmstrata.llm.encoding import TokenizerFile, CachedWordEncoder
from filmstrata.llm.mapped import MemoryMappedCorpus, MemoryMappedSequences
from filmstrata.llm.token_counts import (
    count_document_tokens,
    build_length_histogram,
    compute_length_quantiles,
    compute_corpus_totals,
    compute_truncation_totals,
)
from filmstrata.llm.token_files import read_token_files, write_token_files
from tests.compare import rows_of
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(seed, seed % 30) for seed in range(120)),
    prose(0, 20_000),
]


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.load(WORD_LEVEL)


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    return make_reference_encoder(tokenizer)


def make_reference_encoder(tokenizer):
    reference = Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]]


@given(
    st.lists(
        st.none() | st.text() | st.text(" \t\n\x0b\x1c\x85\xa0'sΣé́<|>1.,!A"),
        max_size=6,
    )
)
@settings(deadline=None, max_examples=300)
def test_cached_word_encoder_matches_reference(tokenizer, ids_of, texts):
    assert isinstance(tokenizer.encoder(), CachedWordEncoder)
    assert encode_texts(tokenizer.encoder(), texts) == list(map(ids_of, texts))


def test_full_word_cache_does_not_change_token_ids(tokenizer, ids_of, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 50)
    encoder = CachedWordEncoder(tokenizer.definition)

    assert (
        encode_texts(encoder, TEXTS)
        == encode_texts(encoder, TEXTS)
        == list(map(ids_of, TEXTS))
    )


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer = TokenizerFile.load(BYTE_LEVEL)

    assert encode_texts(tokenizer.encoder(), TEXTS) == list(
        map(make_reference_encoder(tokenizer), TEXTS)
    )


@pytest.mark.parametrize(
    ("end_id", "sequence_length"), [(1, 2048), (1, 7), (70_000, 1)]
)
def test_token_files_round_trip_in_document_order(
    spark, setting, tmp_path, tokenizer, ids_of, end_id, sequence_length
):
    rows = [(3 * i - 9, text) for i, text in enumerate(TEXTS)]
    docs = with_clashing_columns(
        documents(spark, random.Random(0).sample(rows, len(rows)))
    )
    expected = [[*ids_of(text), end_id] for text in TEXTS]

    with (
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5"),
    ):
        manifest = write_token_files(
            docs, str(tmp_path), tokenizer, end_id, sequence_length
        )

    assert manifest.count() > 1
    assert rows_of(read_token_files(spark, str(tmp_path))) == [
        (doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        for (doc_id, _), ids, start in zip(
            rows, expected, accumulate(map(len, expected), initial=0)
        )
    ]


def test_sequences_are_fixed_length_and_zero_copy(spark, tmp_path, tokenizer, ids_of):
    ids = [*ids_of(prose(1, 5_000)), 1]
    [entry] = write_token_files(
        documents(spark, [prose(1, 5_000)]), str(tmp_path), tokenizer, 1, 64
    ).collect()

    allocated_before = pa.total_allocated_bytes()
    sequences = MemoryMappedSequences(str(tmp_path / entry.file))
    (third, full_mask), (last, last_mask) = sequences[2], sequences[-1]

    assert pa.total_allocated_bytes() <= allocated_before and not third.flags.owndata
    assert len(sequences) == entry.n_sequences == math.ceil(len(ids) / 64)
    assert (third.tolist(), full_mask.true_count) == (ids[128:192], 64)
    assert (len(last), pa.array(last).filter(last_mask).to_pylist()) == (
        64,
        ids[64 * (len(sequences) - 1) :],
    )


def test_corpus_indexes_sequences_across_files(
    spark, setting, tmp_path, tokenizer, ids_of
):
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        manifest = write_token_files(
            documents(spark, TEXTS), str(tmp_path), tokenizer, 1, 64
        )

    corpus = MemoryMappedCorpus(str(tmp_path))
    unpadded = [ids[mask.to_pylist()] for ids, mask in corpus]

    assert manifest.count() > 1
    assert np.concatenate(unpadded).tolist() == [
        token for text in TEXTS for token in [*ids_of(text), 1]
    ]
    assert len(corpus) == len(unpadded) and len(pickle.dumps(corpus)) < 1_000
    assert (
        pickle.loads(pickle.dumps(corpus))[-1][0].tolist()
        == corpus[len(corpus) - 1][0].tolist()
    )


def test_writes_rows_with_null_or_duplicate_ids(spark, tmp_path, tokenizer):
    write_token_files(
        documents(spark, [(5, "a"), (None, None), (5, "a")]),
        str(tmp_path / "some"),
        tokenizer,
        1,
    )
    write_token_files(documents(spark, []), str(tmp_path / "none"), tokenizer, 1)

    assert rows_of(read_token_files(spark, str(tmp_path / "some")).drop("ids")) == [
        (None, 0, 1),
        (5, 1, 2),
        (5, 3, 2),
    ]
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()
    assert list(MemoryMappedCorpus(str(tmp_path / "none"))) == []


def test_truncated_token_file_raises(spark, tmp_path, tokenizer):
    [entry] = write_token_files(
        documents(spark, [prose(1)]), str(tmp_path), tokenizer, 1, 16
    ).collect()
    full_table = pa.ipc.open_stream((tmp_path / entry.file).read_bytes()).read_all()
    with pa.ipc.new_stream(str(tmp_path / entry.file), full_table.schema) as writer:
        writer.write_table(full_table[:2])

    with pytest.raises(PythonException, match="lacks"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(OSError, match="lacks"):
        list(MemoryMappedCorpus(str(tmp_path)))


def test_histogram_statistics_match_raw_lengths(spark, tokenizer, ids_of):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "one")]
    lengths = sorted(len(ids_of(text)) for _, text in rows)
    quantiles = [0, 0.1, 0.25, 0.5, 0.99, 1]
    limits = [0, 1, 17, 2048, 10**9]

    histogram = build_length_histogram(
        count_document_tokens(with_clashing_columns(documents(spark, rows)), tokenizer)
    )

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    assert rows_of(histogram) == [
        (
            n,
            lengths.count(n),
            len(tail),
            sum(tail),
            count_retained(n),
            sum(length <= n for length in lengths) / len(lengths),
        )
        for n in sorted(set(lengths))
        for tail in [lengths[lengths.index(n) :]]
    ]
    assert rows_of(compute_corpus_totals(histogram)) == [(len(lengths), sum(lengths))]
    assert rows_of(compute_length_quantiles(histogram, quantiles)) == [
        (quantile, lengths[max(math.ceil(quantile * len(lengths)) - 1, 0)])
        for quantile in quantiles
    ]
    assert rows_of(compute_truncation_totals(histogram, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            count_retained(limit),
            sum(lengths) - count_retained(limit),
        )
        for limit in limits
    ]


def test_empty_corpus_has_no_tokens(spark, tokenizer):
    histogram = build_length_histogram(
        count_document_tokens(documents(spark, []), tokenizer)
    )

    assert rows_of(compute_corpus_totals(histogram)) == [(0, 0)]
    assert rows_of(compute_length_quantiles(histogram, [0.5])) == [(0.5, None)]
    assert rows_of(compute_truncation_totals(histogram, [8])) == [(8, 0, 0, 0)]
