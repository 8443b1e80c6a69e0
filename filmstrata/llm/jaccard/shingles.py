"""Convert documents to sorted sets of 64-bit shingle hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from filmstrata.llm.tasks import limit_batch_size
from filmstrata.llm.words import hash_words, lengths_to_offsets, split_batch

# Odd 64-bit base of the polynomial hash that combines a shingle's word hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    """Return the distinct word n-gram hashes of each text, after ASCII lowercasing.

    A non-blank text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words = split_batch(pc.ascii_lower(texts))
    num_words = len(words.codes)
    word_hashes = np.pad(hash_words(words.vocabulary)[words.codes], (0, shingle_size))
    remaining_words = np.repeat(np.cumsum(words.counts), words.counts) - np.arange(
        num_words
    )
    ngram_hashes = np.zeros(num_words, np.uint64)
    for shift in range(shingle_size):
        ngram_hashes = ngram_hashes * _HASH_MULTIPLIER + word_hashes[
            shift : shift + num_words
        ] * (remaining_words > shift)
    shingles = ngram_hashes[
        remaining_words
        >= np.repeat(np.minimum(words.counts, shingle_size), words.counts)
    ].view(np.int64)

    offsets = lengths_to_offsets(
        np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    )
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_new = np.append(np.diff(shingles, prepend=0) != 0, True)
    is_new[offsets] = True
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_new)[offsets].astype(np.int32), shingles[is_new[:-1]]
    )


def compute_set_fingerprints(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each ``doc_id`` with its shingle set's ``size`` and 128-bit ``fingerprint``, identical for equal sets."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            shingles_per_doc = np.split(
                shingle_sets.values.to_numpy(), shingle_sets.offsets.to_numpy()[1:-1]
            )
            fingerprints = list(map(xxhash.xxh3_128_digest, shingles_per_doc))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": shingle_sets.value_lengths(),
                    "fingerprint": fingerprints,
                }
            )

    return texts.mapInArrow(
        fingerprint_batches, "doc_id bigint, size int, fingerprint binary"
    )


def with_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each document's ``doc_id`` and ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": build_shingle_sets(batch["text"], shingle_size),
                }
            )

    return texts.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")
