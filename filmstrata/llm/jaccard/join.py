"""Find similar document pairs and the connected components of the similarity graph.

Shingle sets come from ``build_shingle_sets`` on the full text. Null and empty texts have an empty set
and match nothing, not even each other. Documents with identical sets form one group, represented by its
smallest id, and only representatives are joined. Null and duplicate ids are handled by ``deduplicate_by_key``,
and empty input gives empty output.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.corpus import deduplicate_by_key, only_ids, without_ids
from filmstrata.llm.jaccard.cells import join_cells
from filmstrata.llm.jaccard.neighbourhoods import (
    assign_candidate_cells,
    estimate_unique_shingles,
)
from filmstrata.llm.jaccard.regions import RegionJoin
from filmstrata.llm.jaccard.shingles import compute_set_fingerprints, with_shingle_sets
from filmstrata.llm.tasks import ship_library
from filmstrata.operators.components import connected_components
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize

# Approximate number of shingles a task joins in memory at a time. Does not affect results.
SHINGLES_PER_TASK = 500_000

_EDGE_DIRECTIONS = [("one", "other"), ("other", "one")]


class SimilarPairs(NamedTuple):
    """The similarity graph of a corpus, with edges between identical shingle sets left implicit."""

    pairs: DataFrame
    """Distinct pairs of similar representatives, with ``one`` less than ``other``."""

    members: DataFrame
    """One row per document: ``doc_id``, ``n_shingles`` and the ``representative`` of its group."""

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents similar to each, including duplicates."""
        group_sizes = materialize(
            self.members.groupBy("representative").agg(F.count("*").alias("n_links"))
        )
        edge_structs = [
            F.struct(F.col(src).alias("representative"), F.col(dst).alias("partner"))
            for src, dst in _EDGE_DIRECTIONS
        ]
        directed_edges = materialize(self.pairs).select(
            F.inline(F.array(*edge_structs))
        )
        cross_group_counts = lookup_join(
            directed_edges, group_sizes.toDF("partner", "n_links"), ["partner"], "inner"
        ).drop("partner")
        within_group_counts = group_sizes.withColumn("n_links", F.col("n_links") - 1)
        totals = (
            cross_group_counts.unionByName(within_group_counts)
            .groupBy("representative")
            .agg(F.sum("n_links").alias("n_links"))
        )
        with_counts = lookup_join(
            self.members, totals.where(F.col("n_links") > 0), ["representative"]
        )
        return with_counts.select(*self.members.columns, "n_links").fillna(0, "n_links")


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    task_load: int = SHINGLES_PER_TASK,
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``."""
    fingerprints, groups, edges = _run_similarity_join(
        docs, width, threshold, task_load, spanning=False
    )
    duplicate_groups = groups.where(F.col("copies") > 1).select(
        "fingerprint", F.col("doc_id").alias("representative")
    )
    return SimilarPairs(
        edges.distinct(),
        _map_ids_by_fingerprint(fingerprints, duplicate_groups, "representative"),
    )


def similarity_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    task_load: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component).

    Documents already known to be connected are not compared, so a near-duplicate cluster's cost is linear in its size.
    """
    fingerprints, groups, edges = _run_similarity_join(
        docs, width, threshold, task_load, spanning=True
    )
    with_components = groups.join(
        connected_components(edges).toDF("doc_id", "component"), "doc_id", "left"
    )
    non_singletons = with_components.where(
        (F.col("copies") > 1) | F.col("component").isNotNull()
    )
    components = non_singletons.select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return _map_ids_by_fingerprint(fingerprints, components, "component_id")


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the document with the smallest id in each of the ``similarity_components``, preserving all columns."""
    docs = deduplicate_by_key(docs)
    return without_ids(
        docs,
        similarity_components(docs, **kwargs).where(
            F.col("doc_id") != F.col("component_id")
        ),
    )


def _run_similarity_join(
    docs: DataFrame, width: int, threshold: float, task_load: int, spanning: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document fingerprints, groups of identical shingle sets, and edges between group representatives."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    ship_library(docs.sparkSession)
    min_similarity = Fraction(threshold).limit_denominator()
    texts = deduplicate_by_key(docs.select(F.col("doc_id").cast("bigint"), "text"))
    fingerprints = materialize(compute_set_fingerprints(texts, width))
    groups = fingerprints.where(F.col("size") > 0).groupBy("fingerprint", "size")
    groups = groups.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))

    unique_counts = estimate_unique_shingles(
        texts, width, min_similarity, fingerprints.agg(F.sum("size")).first()[0] or 0
    )
    max_overlap = F.col("size") - F.coalesce("n_own", F.lit(0))
    is_candidate = (
        max_overlap * min_similarity.denominator
        >= F.col("size").cast("bigint") * min_similarity.numerator
    )
    shingle_sets = materialize(
        with_shingle_sets(
            only_ids(
                texts, groups.join(unique_counts, "doc_id", "left").where(is_candidate)
            ),
            width,
        )
    )
    return (
        fingerprints,
        groups,
        join_cells(
            assign_candidate_cells(shingle_sets, min_similarity),
            RegionJoin(min_similarity, spanning),
            task_load,
        ),
    )


def _map_ids_by_fingerprint(
    fingerprints: DataFrame, id_mapping: DataFrame, id_col: str
) -> DataFrame:
    """Look up each document's ``id_col`` by fingerprint, falling back to its own ``doc_id``."""
    joined = lookup_join(fingerprints, id_mapping, ["fingerprint"])
    num_shingles = F.col("size").cast("bigint").alias("n_shingles")
    return joined.select(
        "doc_id", num_shingles, F.coalesce(id_col, "doc_id").alias(id_col)
    )
