"""Recursive partitioning of the metric-space join, for cells too large for a single task.

Each partition of a large cell is split around the same pivots, and the resulting regions become the next cells.
When splitting no longer helps, because few ``home`` rows remain or the pivots fail to separate them, the cell
is tiled instead. Each tile joins a subset of ``home`` and ``guest`` rows, and together the tiles cover all pairs.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.jaccard.regions import PIVOTS, RegionJoin
from filmstrata.operators.joins import measure
from filmstrata.session import materialize

# Fixed cost added to each document's shingle count, so the task load also bounds the documents per task.
_OVERHEAD_PER_DOCUMENT = 250

# A region is split again only if it has at most this fraction of its parent's pairs.
_SPLIT_PROGRESS_RATIO = 0.75

_MEMBER_COLUMNS = ["doc_id", "shingles", "typicality", "home", "guest"]
_EDGES_SCHEMA = "one bigint, other bigint"
_SPLIT_RESULT_SCHEMA = (
    f"{_EDGES_SCHEMA}, doc_id bigint, shingles array<bigint>, typicality double, home boolean, guest boolean, "
    "cell bigint, pairs double, region bigint"
)


def join_cells(
    shingle_sets: DataFrame, region_join: RegionJoin, task_load: int
) -> DataFrame:
    """Find similarity edges (``one``, ``other``) within each ``cell``, with about ``task_load`` shingles per task."""
    members = materialize(shingle_sets.withColumn("parent_pairs", F.lit(float("inf"))))
    edge_dfs = []
    while True:
        plans = measure(_plan_cell_partitions(members, task_load))
        with_plan = plans.join_onto(members, ["cell"], "inner")
        edge_dfs.append(_join_tiles(with_plan.where(~F.col("divide")), region_join))
        if not plans.rows.where("divide").count():
            return reduce(DataFrame.union, edge_dfs)
        split_result = materialize(_split_cells(with_plan.where("divide"), region_join))
        edge_dfs.append(
            split_result.where(F.col("one").isNotNull()).select("one", "other")
        )
        members = split_result.where(F.col("one").isNull()).select(
            *_MEMBER_COLUMNS,
            F.xxhash64("cell", "region").alias("cell"),
            F.col("pairs").alias("parent_pairs"),
        )


def _plan_cell_partitions(members: DataFrame, task_load: int) -> DataFrame:
    """Compute total, home and guest partition counts and the ``divide`` flag for each cell with candidate pairs."""
    doc_load = F.size("shingles") + _OVERHEAD_PER_DOCUMENT
    home_load, guest_load = (
        F.sum(F.when(F.col(role), doc_load)) for role in ("home", "guest")
    )
    cell_stats = members.groupBy("cell", "parent_pairs").agg(
        F.ceil(F.sum(doc_load) / task_load).alias("parts"),
        F.least(F.ceil(2 * home_load / task_load), F.count_if("home")).alias(
            "home_parts"
        ),
        F.least(F.ceil(2 * guest_load / task_load), F.count_if("guest")).alias(
            "guest_parts"
        ),
        (home_load.cast("double") * guest_load).alias("pairs"),
    )
    both_sides_large = (F.col("parts") > 1) & (F.least("home_parts", "guest_parts") > 1)
    should_split = both_sides_large & (
        F.col("pairs") <= _SPLIT_PROGRESS_RATIO * F.col("parent_pairs")
    )
    return (
        cell_stats.where(F.col("pairs").isNotNull())
        .withColumn("divide", should_split)
        .drop("parent_pairs")
    )


def _join_tiles(members: DataFrame, region_join: RegionJoin) -> DataFrame:
    """Join by tile, replicating ``home`` along a grid row and ``guest`` along a column. Small cells use one tile."""

    def make_tile(
        row: Column, column: Column, is_home: Column, is_guest: Column
    ) -> Column:
        return F.struct(
            row.alias("row"),
            column.alias("column"),
            is_home.alias("home"),
            is_guest.alias("guest"),
        )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _edges_to_table(region_join.links_within(tile.select(_MEMBER_COLUMNS)))

    is_home = F.col("home")
    is_guest = F.col("guest")
    false_lit = F.lit(False)
    zero_lit = F.lit(0).cast("bigint")
    home_tiles = F.transform(
        _all_partition_ids("guest_parts"),
        lambda column: make_tile(
            _hash_partition_id("home_parts"), column, is_home, false_lit
        ),
    )
    guest_tiles = F.transform(
        _all_partition_ids("home_parts"),
        lambda row: make_tile(
            row, _hash_partition_id("guest_parts"), false_lit, is_guest
        ),
    )
    tiles = (
        F.when(
            F.col("parts") == 1,
            F.array(make_tile(zero_lit, zero_lit, is_home, is_guest)),
        )
        .when(is_home & is_guest, F.concat(home_tiles, guest_tiles))
        .when(is_home, home_tiles)
        .otherwise(guest_tiles)
    )
    tile_members = members.select(
        "cell", "doc_id", "shingles", "typicality", F.inline(tiles)
    )
    return tile_members.groupBy("cell", "row", "column").applyInArrow(
        find_tile_edges, _EDGES_SCHEMA
    )


def _split_cells(members: DataFrame, region_join: RegionJoin) -> DataFrame:
    """Split cells around pivots, returning both pivot edges and region members (rows where ``one`` is null)."""

    def split_partition(partition: pa.Table, pivots: pa.Table) -> pa.Table:
        non_pivots = partition.select([*_MEMBER_COLUMNS, "cell", "pairs"]).filter(
            pc.invert(pc.is_in(partition["doc_id"], pivots["doc_id"]))
        )
        edges, regions = region_join.divide(non_pivots, pivots.sort_by("lane"))
        region_tables = (
            rows.append_column("region", [np.full(len(rows), region_id)])
            for region_id, rows in regions
        )
        empty_table = non_pivots[:0].append_column("region", [np.empty(0, np.int64)])
        return pa.concat_tables(
            [_edges_to_table(edges), empty_table, *region_tables],
            promote_options="default",
        )

    # Use each hash bucket's most typical home row: one aggregation gives well-spread, locally central pivots.
    bucket = F.pmod(F.xxhash64("cell", "doc_id"), F.lit(PIVOTS)).alias("lane")
    most_typical = F.max_by(
        F.struct("doc_id", "shingles"), F.struct("typicality", "doc_id")
    ).alias("best")
    pivots = (
        members.where("home")
        .groupBy(F.col("cell").alias("of_cell"), "parts", bucket)
        .agg(most_typical)
    )
    replicated_pivots = pivots.select(
        "of_cell",
        F.explode(_all_partition_ids("parts")).alias("part"),
        "lane",
        "best.*",
    )
    partitions = members.withColumn("part", _hash_partition_id("parts")).groupBy(
        "cell", "part"
    )
    return partitions.cogroup(
        replicated_pivots.groupBy("of_cell", "part")
    ).applyInArrow(split_partition, _SPLIT_RESULT_SCHEMA)


def _all_partition_ids(num_partitions_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_partitions_col) - 1)


def _hash_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_partitions_col))


def _edges_to_table(edges: np.ndarray) -> pa.Table:
    return pa.table({"one": edges.min(axis=1), "other": edges.max(axis=1)})
