"""Cutting texts into words, as column expressions and for Arrow batches. A null text has no words."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_NOT_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return _split_on_spaces(F.regexp_replace(text, r"[\t\n\x0B\f\r]", " "))


def split_normalized_words(text: Column) -> Column:
    """The runs of ASCII letters, digits and any other than ASCII characters, with A to Z in lower case."""
    spaces = " " * len(_NOT_ALPHANUMERIC)
    spaced = F.translate(
        text,
        string.ascii_uppercase + _NOT_ALPHANUMERIC,
        string.ascii_lowercase + spaces,
    )
    return _split_on_spaces(spaced)


def _split_on_spaces(text: Column) -> Column:
    # Splitting at one plain character bypasses the regular expression engine, which is several times slower.
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


class BatchWords(NamedTuple):
    """The words of a batch of texts, so that work on a word is done once however often it occurs."""

    counts: np.ndarray
    """How many words each text has."""

    codes: np.ndarray
    """For all words in turn, their place in the vocabulary."""

    vocabulary: pa.BinaryArray
    """The distinct words, in UTF-8."""


def split_batch(texts: pa.Array) -> BatchWords:
    """The same words as ``words_of`` finds."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten().cast(pa.binary())
    is_word = pc.greater(pc.binary_length(flat), 0)
    counts = np.bincount(
        pieces.value_parent_indices().filter(is_word), minlength=len(texts)
    )
    coded = flat.filter(is_word).dictionary_encode()
    return BatchWords(counts, coded.indices.to_numpy(), coded.dictionary)


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    """An unsigned 64-bit hash of each word, the same on every machine."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
