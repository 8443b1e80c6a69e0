"""An exact Jaccard similarity self-join on document word shingles, implemented as a metric-space join.

Pivots partition the documents into Voronoi regions, the triangle inequality determines which documents near a
boundary must be replicated across it, and each region is joined recursively (``regions`` within a task,
``cells`` across tasks). See Jacox and Samet, "Metric Space Similarity Joins" (2008).

Unrelated documents are all at distance 1 from each other, so pivots cannot separate them. A blocking step
(``neighbourhoods``) therefore first partitions the corpus so that no similar pair can span two blocks.
"""

from filmstrata.llm.jaccard.join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)

__all__ = ["drop_near_duplicates", "similar_pairs", "similarity_components"]
