"""Partition a corpus into cells so that no similar pair spans two cells. Neither step compares documents pairwise.

At a Jaccard threshold t, a document shares at least a fraction t of its shingles with each document it matches.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filmstrata.llm.jaccard.shingles import build_shingle_sets
from filmstrata.llm.tasks import limit_batch_size
from filmstrata.operators.components import connected_components
from filmstrata.operators.joins import compute_salt_counts
from filmstrata.operators.sizing import get_shuffle_partitions
from filmstrata.session import materialize

_PROBES_PER_BUCKET = 2_000_000


def estimate_unique_shingles(
    texts: DataFrame, shingle_size: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return ``n_own``, a lower bound on the number of shingles unique to each ``doc_id``, omitting zero counts.

    If more than 1 - t of a document's shingles are unique, it cannot have a match, which rules out most documents.
    Sampling twice that fraction of the hash space, with hashes truncated to 32 bits, finds enough unique shingles;
    an undercount only passes the document on to later stages. Each batch emits a shingle at most twice, so very
    common shingles do not cause skew.
    """
    sample_fraction = min(2 * (1 - threshold), 1)
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        int(total_shingles * sample_fraction) // _PROBES_PER_BUCKET,
    )

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            shingles = shingle_sets.values.to_numpy().view(np.uint64)
            indices = np.flatnonzero(shingles >> 32 < int(sample_fraction * 2**32))
            indices = indices[np.argsort(shingles[indices])]
            indices = np.delete(
                indices,
                np.flatnonzero(shingles[indices[2:]] == shingles[indices[:-2]]) + 2,
            )
            # Sort by bucket, then position, so each bucket's document ids form runs that compress well.
            bucket_ids = (shingles[indices] >> 32).astype(np.int64) % num_buckets
            bucket_ids, indices = np.divmod(np.sort(bucket_ids << 32 | indices), 2**32)
            unique_buckets, starts = np.unique(bucket_ids, return_index=True)
            offsets = np.append(starts, len(indices)).astype(np.int32)
            doc_ids = batch["doc_id"].take(
                shingle_sets.value_parent_indices().take(indices)
            )
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (shingles[indices].astype(np.int32), doc_ids)
            )
            yield pa.record_batch(
                [unique_buckets, *list_arrays], ["bucket", "probes", "owners"]
            )

    def find_unique_probe_owners(bucket: pa.Table) -> pa.Table:
        probes, doc_ids = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("probes", "owners")
        )
        order = np.argsort(probes)
        is_boundary = np.concatenate([[True], np.diff(probes[order]) != 0, [True]])
        return pa.table(
            {"owners": [np.sort(doc_ids[order[is_boundary[:-1] & is_boundary[1:]]])]}
        )

    bucketed_probes = texts.mapInArrow(
        emit_probes, "bucket bigint, probes array<int>, owners array<bigint>"
    )
    probe_owners = bucketed_probes.groupBy("bucket").applyInArrow(
        find_unique_probe_owners, "owners array<bigint>"
    )
    return (
        probe_owners.select(F.explode("owners").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )


def assign_candidate_cells(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that may have a match, with their ``cell``, ``typicality`` and roles. Matches share a cell.

    Uses prefix filtering: with shingles ordered rarest first, two matching sets share a shingle that has at least
    a fraction t of each set at or after it. Each set gets an edge to the lowest ``doc_id`` containing each such
    shingle, and the connected components are the cells. ``typicality`` is the mean document frequency of a set's
    shingles, which peaks at the centre of a near-duplicate cluster.

    Every set is a ``guest``. The smaller set of a matching pair shares at least 2t / (1 + t) of its shingles, so
    only sets meeting that bound are also a ``home``. This avoids comparing many variants of one text that are all
    too dissimilar to match.
    """
    sized_sets = shingle_sets.withColumn("size", F.size("shingles"))
    postings = sized_sets.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    shared_postings = _with_document_frequency(postings).where(F.col("holders") > 1)
    posting_counts = shared_postings.groupBy(
        "doc_id", "size", "holders", "first_holder"
    ).count()

    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("first_holder")
    )
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def has_min_overlap(window: WindowSpec, min_fraction: Fraction) -> Column:
        return (
            F.sum("count").over(window) * min_fraction.denominator
            >= F.col("size").cast("bigint") * min_fraction.numerator
        )

    scored = posting_counts.select(
        "doc_id",
        "first_holder",
        (
            F.sum(F.col("count") * F.col("holders")).over(doc_window) / F.col("size")
        ).alias("typicality"),
        has_min_overlap(doc_window, 2 * threshold / (1 + threshold)).alias("home"),
        has_min_overlap(frequency_window, threshold).alias("ties"),
    )
    edges = materialize(scored.where("ties").drop("ties"))
    cells = connected_components(edges.select("doc_id", "first_holder")).toDF(
        "doc_id", "cell"
    )
    members = edges.drop("first_holder").distinct().join(cells, "doc_id", "left")
    assignments = members.withColumns(
        {"cell": F.coalesce("cell", "doc_id"), "guest": F.lit(True)}
    )
    return shingle_sets.join(assignments.hint("merge"), "doc_id")


def _with_document_frequency(postings: DataFrame) -> DataFrame:
    """Add each shingle's exact document frequency (``holders``) and lowest id (``first_holder``) in one shuffle.

    Postings of hot shingles (at most four such shingles per partition) bypass the shuffle to avoid skew:
    they are pre-aggregated in each task and the totals are broadcast.
    """
    aggregations = {"holders": F.count("*"), "first_holder": F.min("doc_id")}
    window_columns = {
        name: agg.over(Window.partitionBy("shingle"))
        for name, agg in aggregations.items()
    }
    hot_keys = list(compute_salt_counts(postings, F.col("shingle")))
    if not hot_keys:
        return postings.withColumns(window_columns)
    hot_shingles = F.broadcast(
        postings.sparkSession.createDataFrame(pa.table({"shingle": hot_keys}))
    )
    hot_postings, other_postings = (
        postings.join(hot_shingles, "shingle", how)
        for how in ("left_semi", "left_anti")
    )
    hot_stats = hot_postings.groupBy("shingle").agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )
    return other_postings.withColumns(window_columns).unionByName(
        postings.join(F.broadcast(hot_stats), "shingle")
    )
