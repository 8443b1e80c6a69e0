"""Encode batches of text as token ids using the ``tokenizers`` library.

If a tokenizer discards whitespace, encoding a text is equivalent to encoding its words in sequence. A corpus
has far fewer distinct words than total words, so each word is encoded once and its ids are cached.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from filmstrata.llm.words import BatchWords, lengths_to_offsets, split_batch

# Limits the word cache to about 50 MB per Python worker. Frequent words appear early, so entries are never evicted.
_REMEMBERED_WORDS = 340_000
_LONGEST_REMEMBERED = 40

_WORDS_PER_TEXT = 16

# Limit the batch size, as the tokenizer's output takes about 100 bytes per token.
_TEXTS_PER_CALL = 64

# Trailing punctuation is encoded separately, so a word is cached once rather than once per punctuation suffix.
_PUNCTUATION = "!#$%&*,.:;?"

# Normalizers that neither operate across whitespace nor remove it.
_WORD_NORMALIZERS = (
    *(
        {"type": name}
        for name in ("Lowercase", "NFC", "NFD", "NFKC", "NFKD", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Pre-tokenizers that split on and discard all whitespace, and also split between letters and punctuation.
_WORD_SPLITTERS = (
    *({"type": name} for name in ("BertPreTokenizer", "Whitespace")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialized with tasks so executors do not need a local copy."""

    definition: str

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def encoder(self) -> "Encoder":
        """Return the per-process encoder, whose word cache persists across tasks."""
        return _create_encoder(self.definition)


class Encoder:
    """Encodes whole texts without special tokens, truncation or padding. Null text is treated as empty."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count for each text."""
        return self._run(texts.fill_null("").cast(pa.binary()).to_pylist())

    def _run(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for batch in batched(
                (text.decode(errors="replace") for text in texts), _TEXTS_PER_CALL
            )
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )


class CachedWordEncoder(Encoder):
    """Encodes with a per-word cache, producing the same ids as ``Encoder`` for tokenizers that discard whitespace."""

    def __init__(self, definition: str):
        super().__init__(definition)
        # Add space as a separator token, so many words can be encoded in one call and split apart afterwards.
        self._tokenizer.add_tokens([AddedToken(" ", normalized=False)])
        self._space = self._tokenizer.token_to_id(" ")
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count for each text."""
        words = split_batch(texts)
        spaced_vocabulary = pc.replace_substring_regex(
            words.vocabulary, f"([A-Za-z])([{_PUNCTUATION}]+)$", r"\1 \2"
        )
        word_parts = split_batch(spaced_vocabulary.view(pa.string()))
        packed_ids = self._packed_ids(
            word_parts.vocabulary.to_numpy(zero_copy_only=False)
        )
        ids = np.frombuffer(b"".join(packed_ids), np.uint32)
        lengths = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // ids.itemsize
        )
        return _expand_word_token_ids(
            words, *_expand_word_token_ids(word_parts, ids, lengths)
        )

    def _packed_ids(self, words: np.ndarray) -> np.ndarray:
        """Return each word's token ids packed as bytes, encoding only cache misses."""
        packed_ids = np.fromiter(map(self._known.get, words), object, len(words))
        is_cache_miss = np.equal(packed_ids, None)
        ids, _ = self._run(
            [
                b" ".join(batch) + b" "
                for batch in batched(words[is_cache_miss], _WORDS_PER_TEXT)
            ]
        )
        end_offsets = (np.flatnonzero(ids == self._space) * ids.itemsize).tolist()
        id_bytes = ids.tobytes()
        new_ids = [
            id_bytes[prev_end + ids.itemsize : end]
            for prev_end, end in zip([-ids.itemsize, *end_offsets], end_offsets)
        ]
        packed_ids[is_cache_miss] = np.fromiter(new_ids, object, len(new_ids))
        cacheable = (
            entry
            for entry in zip(words[is_cache_miss], new_ids)
            if len(entry[0]) <= _LONGEST_REMEMBERED
        )
        self._known.update(islice(cacheable, _REMEMBERED_WORDS - len(self._known)))
        return packed_ids


def _expand_word_token_ids(
    words: BatchWords, ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand token ids and counts per vocabulary word into token ids and counts per text."""
    ids_per_word = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
        words.codes
    )
    return ids_per_word.flatten().to_numpy(), np.diff(
        ids_per_word.offsets.to_numpy()[lengths_to_offsets(words.counts)]
    )


@lru_cache(maxsize=1)
def _create_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (
        CachedWordEncoder(definition)
        if _supports_per_word_encoding(json.loads(definition))
        else Encoder(definition)
    )


def _supports_per_word_encoding(config: dict) -> bool:
    def get_steps(component: dict | None, name: str) -> list[dict]:
        return component.get(name, [component]) if component else []

    first_step, *remaining_steps = get_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [None]
    return (
        first_step in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _WORD_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and not any(
            re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
