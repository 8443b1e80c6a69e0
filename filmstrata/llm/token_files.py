"""Store token ids as fixed-length sequences in Arrow stream files that a trainer can memory-map.

Documents are concatenated and split into sequences; only the last sequence of a file is padded. Each row has:

- ``input_ids``, ``attention_mask``: fixed-size lists. The mask is false for padding.
- ``documents``: the documents that start in the sequence, each with ``doc_id``, ``offset`` and ``n_tokens``.

The Parquet table ``manifest`` in the same folder lists the files. It is committed only after all are written.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmstrata.llm.encoding import TokenizerFile
from filmstrata.llm.tasks import (
    TaskFolder,
    limit_batch_size,
    get_part_file_name,
    ship_library,
)
from filmstrata.llm.words import lengths_to_offsets

_MANIFEST_SCHEMA = "file string, n_sequences bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    eos_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and write the token ids to a new folder in ``doc_id`` order.

    Returns the manifest. Token ids are stored as uint16 if the vocabulary fits, otherwise as uint32. Each task
    sorts and writes one range of document ids, a few megabytes at a time.

    Every row is written: null ids sort first, and rows with duplicate ids are adjacent, ordered by text hash.
    A null or empty text produces only ``eos_id``, and a long text spans multiple sequences. Empty input
    produces an empty manifest.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    spark = docs.sparkSession
    ship_library(spark)
    output_folder = TaskFolder.new(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_batches = _pack_sequences(
            limit_batch_size(batches), tokenizer, eos_id, sequence_length
        )
        first_batch = next(sequence_batches, None)
        if first_batch is None:
            return
        entry = {"file": get_part_file_name(".arrows"), "n_sequences": 0, "n_tokens": 0}
        with output_folder.create(entry["file"]) as stream, pa.ipc.new_stream(
            stream, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], sequence_batches):
                writer.write_batch(batch)
                entry["n_sequences"] += len(batch)
                entry["n_tokens"] += batch["attention_mask"].flatten().true_count
        yield pa.RecordBatch.from_pylist([entry])

    # Range partitioning never splits equal keys, so salt with the input partition id to avoid skew from duplicates.
    salted_df = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.spark_partition_id().alias("origin")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = salted_df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` with ``n_sequences``, ``n_tokens``, zero-based ``file_no`` and ``start`` token offset."""
    file_window = Window.orderBy("file")
    start_offset = F.sum("n_tokens").over(file_window) - F.col("n_tokens")
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest_df.withColumns(
        {"file_no": F.row_number().over(file_window) - 1, "start": start_offset}
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. A truncated file raises an error.
    """
    ship_library(spark)
    input_folder = TaskFolder.existing(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            remaining_tokens = entry["n_tokens"]
            with input_folder.open(entry["file"]) as stream:
                for documents in _unpack_documents(
                    pa.ipc.open_stream(stream), entry["start"]
                ):
                    remaining_tokens -= pc.sum(
                        documents["n_tokens"], min_count=0
                    ).as_py()
                    yield documents
            if remaining_tokens:
                raise OSError(
                    f"{entry['file']} lacks {remaining_tokens} of the tokens that the manifest lists"
                )

    manifest_df = read_manifest(spark, folder)
    partitioned_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), F.col("file_no")
    )
    return partitioned_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _pack_sequences(
    batches: Iterable[pa.RecordBatch],
    tokenizer: TokenizerFile,
    eos_id: int,
    sequence_length: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts and pack them into fixed-length sequences, carrying leftover tokens over to the next batch."""
    encoder = tokenizer.encoder()
    id_dtype = np.uint16 if max(encoder.greatest_id, eos_id) < 2**16 else np.uint32
    ids = np.empty(0, id_dtype)
    doc_ids = pa.array([], pa.int64())
    counts = np.empty(0, np.int64)
    for batch in batches:
        new_ids, new_counts = encoder.encode(batch["text"])
        ids = np.concatenate(
            [ids, np.insert(new_ids.astype(id_dtype), np.cumsum(new_counts), eos_id)]
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        counts = np.concatenate([counts, new_counts + 1])
        starts = _compute_start_offsets(len(ids), counts)
        if n_packed := len(ids) // sequence_length * sequence_length:
            n_docs = np.searchsorted(starts, n_packed)
            yield _build_sequence_batch(
                ids[:n_packed],
                doc_ids[:n_docs],
                starts[:n_docs],
                counts[:n_docs],
                sequence_length,
            )
            ids = ids[n_packed:]
            doc_ids = doc_ids[n_docs:]
            counts = counts[n_docs:]
    if len(ids):
        yield _build_sequence_batch(
            ids,
            doc_ids,
            _compute_start_offsets(len(ids), counts),
            counts,
            sequence_length,
        )


def _compute_start_offsets(end_offset: int, counts: np.ndarray) -> np.ndarray:
    """Compute document start offsets from token counts, given that the last document ends at ``end_offset``."""
    return end_offset - np.cumsum(counts[::-1])[::-1]


def _build_sequence_batch(
    ids: np.ndarray,
    doc_ids: pa.Array,
    starts: np.ndarray,
    counts: np.ndarray,
    sequence_length: int,
) -> pa.RecordBatch:
    padding = (0, -len(ids) % sequence_length)
    padded_ids = np.pad(ids, padding)
    mask = np.pad(np.ones(len(ids), bool), padding)
    documents = pa.StructArray.from_arrays(
        [doc_ids, starts % sequence_length, counts], ["doc_id", "offset", "n_tokens"]
    )
    list_offsets = np.searchsorted(
        starts, np.arange(0, len(padded_ids) + 1, sequence_length)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "documents": pa.ListArray.from_arrays(list_offsets, documents),
        }
    )


def _unpack_documents(
    sequence_batches: Iterable[pa.RecordBatch], start_offset: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from packed sequences, carrying any incomplete document over to the next batch."""
    ids = np.empty(0, "<u4")
    doc_ids = pa.array([], pa.int64())
    counts = np.empty(0, np.int64)
    for batch in sequence_batches:
        new_docs = batch["documents"].flatten()
        ids = np.concatenate(
            [
                ids,
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten()),
            ],
            dtype="<u4",
        )
        doc_ids = pa.concat_arrays([doc_ids, new_docs.field("doc_id")])
        counts = np.concatenate([counts, new_docs.field("n_tokens")])
        n_complete = np.searchsorted(np.cumsum(counts), len(ids), side="right")
        offsets = lengths_to_offsets(counts[:n_complete])
        buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
        binary_ids = pa.Array.from_buffers(pa.large_binary(), n_complete, buffers).cast(
            pa.binary()
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[:n_complete],
                "start": start_offset + offsets[:-1],
                "n_tokens": counts[:n_complete],
                "ids": binary_ids,
            }
        )
        start_offset += offsets[-1]
        ids = ids[offsets[-1] :]
        doc_ids = doc_ids[n_complete:]
        counts = counts[n_complete:]
