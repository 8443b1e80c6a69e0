"""The two document feature views used for co-training, each a packed sparse vector of hashed features.

The text view contains only word features. The metadata view contains only features of the page's
source and layout.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.linear import NUM_FEATURES, pack_rows
from filmstrata.llm.tasks import limit_batch_size, ship_library
from filmstrata.llm.words import hash_words, split_batch

VIEWS = ("text", "metadata")

# Feature index for a word that repeats the previous word.
_REPEATED_WORD_FEATURE = 0


def build_feature_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return each row's ``doc_id`` and a binary column holding the feature vector for each of the ``VIEWS``."""
    ship_library(docs.sparkSession)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches):
            hashes = batch["tags"]
            metadata_vectors = _pack_sqrt_frequencies(
                hashes.value_parent_indices().to_numpy(),
                hashes.flatten().to_numpy(),
                len(batch),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _extract_text_features(batch["text"]),
                    "metadata": metadata_vectors,
                }
            )

    hashed_df = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        _hash_metadata_features(metadata_cols).alias("tags"),
    )
    return hashed_df.mapInArrow(
        extract_features, "doc_id bigint, text binary, metadata binary"
    )


def _hash_metadata_features(metadata_cols: Sequence[str]) -> Column:
    """Hash the metadata columns and the log2-bucketed page size and layout metrics."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text) + 1

    def count_per_1000_bytes(char_class: str) -> Column:
        return 1000.0 * F.regexp_count(text, F.lit(f"[{char_class}]")) / size

    layout_metrics = {
        "size": size,
        "line_breaks": count_per_1000_bytes(r"\n"),
        "markup": count_per_1000_bytes("#*$%&|<>{}=_~"),
        "capitals": count_per_1000_bytes("A-Z"),
        "sentence_ends": count_per_1000_bytes(".!?"),
    }
    log_buckets = {
        name: F.floor(F.log2(value + 1)) for name, value in layout_metrics.items()
    }
    features = [*log_buckets.items(), *((name, F.col(name)) for name in metadata_cols)]
    return F.array(*(F.xxhash64(F.lit(name), value) for name, value in features))


def _extract_text_features(texts: pa.Array) -> pa.BinaryArray:
    """Extract hashed features for lowercased words, their two-byte suffixes and consecutive word repeats."""
    words = split_batch(pc.ascii_lower(texts))
    row_indices = np.repeat(np.arange(len(texts)), words.counts)
    repeat_rows = row_indices[1:][
        (np.diff(words.codes) == 0) & (np.diff(row_indices) == 0)
    ]
    word_hashes = hash_words(words.vocabulary)[words.codes]
    suffix_hashes = hash_words(pc.binary_slice(words.vocabulary, -2))[words.codes]
    features = np.concatenate(
        [
            word_hashes,
            suffix_hashes,
            np.full(len(repeat_rows), _REPEATED_WORD_FEATURE, np.uint64),
        ]
    )
    return _pack_sqrt_frequencies(
        np.concatenate([row_indices, row_indices, repeat_rows]), features, len(texts)
    )


def _pack_sqrt_frequencies(
    row_indices: np.ndarray, hashes: np.ndarray, row_count: int
) -> pa.BinaryArray:
    """Pack the square root of each feature's relative frequency in its row, giving each row unit L2 norm."""
    flat_indices, counts = np.unique(
        row_indices * NUM_FEATURES + (hashes % NUM_FEATURES).astype(np.int64),
        return_counts=True,
    )
    rows, features = np.divmod(flat_indices, NUM_FEATURES)
    frequencies = counts / np.bincount(row_indices, minlength=row_count)[rows]
    return pack_rows(
        np.bincount(rows, minlength=row_count), features, np.sqrt(frequencies)
    )
