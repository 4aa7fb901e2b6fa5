"""Exact k-nearest-neighbour search over low-dimensional vectors, using joins on a tree of cells.

The space is split at quantiles until every cell is small, regardless of skew. The neighbours in a
vector's own cell set its search radius, and only the other cells that intersect that radius are
searched. The tree is a set of DataFrames, and no step holds the vectors of more than two cells at once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.functions.columns import to_one_based, sum_of
from tourledger.operators.joins import lookup, union_all
from tourledger.operators.ordering import top_per_group
from tourledger.operators.partitioning import repartition_across_cores
from tourledger.scratch import checkpoint_and_count, materialize

CELL_SIZE = 4096

_FAN_OUT = 16
_QUERY_BATCH_SIZE = 256
_QUANTILE_ACCURACY = 200
# Relative to the vectors' squared norms; well above the floating-point error of a matrix product.
_ROUNDING_TOLERANCE = 1e-12


def _describe_cells(points: DataFrame, dimensions: int, cell_size: int) -> DataFrame:
    """Compute each cell's bounding box (`low`, `high`), split `axis` and whether it is oversized (`crowded`)."""
    coordinates = [F.col("vector")[axis] for axis in range(dimensions)]
    lows = [F.min(value) for value in coordinates]
    highs = [F.max(value) for value in coordinates]
    variances = F.array(
        *(
            F.when(low < high, F.var_pop(value))
            for low, high, value in zip(lows, highs, coordinates)
        )
    )
    return points.groupBy("parent", "cell").agg(
        F.array(*lows).alias("low"),
        F.array(*highs).alias("high"),
        F.count("*").alias("size"),
        (F.count("*") > cell_size).alias("crowded"),
        (F.array_position(variances, F.array_max(variances)) - 1)
        .cast("int")
        .alias("axis"),
    )


def _split_cells(
    points: DataFrame, oversized_cells: DataFrame, cell_size: int
) -> DataFrame:
    """Assign the points of oversized cells to child cells, skipping splits that would make those needlessly small."""
    cell_points = points.join(oversized_cells.drop("parent"), "cell").withColumn(
        "value", F.get("vector", "axis")
    )
    quantiles = F.percentile_approx(
        "value", [step / _FAN_OUT for step in range(1, _FAN_OUT)], _QUANTILE_ACCURACY
    )
    stride = F.greatest(F.floor(0.9 * _FAN_OUT * cell_size / F.col("size")), F.lit(1))
    # Splitting at the maximum has no effect. If no other split remains, the maximum gets its own cell.
    valid_splits = F.filter(
        "quantiles",
        lambda split, i: ((i + 1) % stride == 0) & (split < F.col("greatest")),
    )
    splits = (
        cell_points.groupBy("cell", "size")
        .agg(quantiles.alias("quantiles"), F.max("value").alias("greatest"))
        .select(
            "cell",
            "greatest",
            F.when(F.size(valid_splits) > 0, valid_splits).alias("cuts"),
        )
    )
    value = F.col("value")
    splits_below = F.array_size(F.filter("cuts", lambda split: value > split))
    child_index = F.coalesce(splits_below, (value == F.col("greatest")).cast("int"))
    return lookup(cell_points, splits, ["cell"]).select(
        "id",
        "vector",
        "place",
        F.col("cell").alias("parent"),
        F.concat_ws("/", "cell", child_index).alias("cell"),
    )


def _build_tree(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf `cell`, and the cells and bounding boxes of each tree level."""
    points = points.withColumns({"parent": F.lit(""), "cell": F.lit("root")})
    leaf_points, levels = [], []
    while True:
        points = materialize(points, "cell-points")
        cells, oversized_count = checkpoint_and_count(
            _describe_cells(points, dimensions, cell_size), flag="crowded"
        )
        levels.append(cells)
        if not oversized_count:
            return union_all([*leaf_points, points]).drop("parent"), levels
        leaf_points.append(points.join(cells.filter("crowded"), "cell", "left_anti"))
        points = _split_cells(points, cells.filter("crowded"), cell_size)


def _find_cells_in_radius(
    queries: DataFrame, levels: list[DataFrame], dimensions: int
) -> DataFrame:
    """Traverse the tree, pairing each query with the other leaves whose box is within its squared radius (`reach`)."""
    query = F.col("query")
    low = F.col("low")
    high = F.col("high")
    gaps = (
        F.greatest(low[axis] - query[axis], query[axis] - high[axis], F.lit(0.0))
        for axis in range(dimensions)
    )
    within_radius = sum_of(gap**2 for gap in gaps) <= F.col("reach") * (
        1 + _ROUNDING_TOLERANCE
    )
    query_cells = []
    frontier = queries.withColumn("parent", F.substring_index("own_cell", "/", 1))
    for cells in levels[1:]:
        matched = frontier.join(cells, "parent").filter(within_radius)
        query_cells.append(
            matched.filter("NOT crowded AND cell != own_cell").select(
                *queries.columns, "cell"
            )
        )
        frontier = matched.filter("crowded").select(
            *queries.columns, F.col("cell").alias("parent")
        )
    return union_all(query_cells)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _find_nearest(
    query_batch: pa.StructArray, candidates: pa.StructArray, count: int
) -> pa.RecordBatch:
    """Return each query's `count` nearest candidates within its search radius, including ties."""
    queries = _to_matrix(query_batch.field("query"))
    vectors = _to_matrix(candidates.field("vector"))
    # Prefilter with a matrix product, then compute exact distances for the few remaining pairs.
    squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(vectors).sum(
        axis=1
    )
    approx_squared = squared_norms - 2 * queries @ vectors.T
    kth = min(count, len(vectors)) - 1
    cutoff = np.minimum(
        np.partition(approx_squared, kth)[:, kth], query_batch.field("reach").to_numpy()
    )
    query_idx, candidate_idx = np.nonzero(
        approx_squared <= cutoff[:, None] + _ROUNDING_TOLERANCE * squared_norms.max()
    )
    return pa.record_batch(
        {
            "query": query_batch.field("query").take(query_idx),
            "own_cell": query_batch.field("own_cell").take(query_idx),
            "squared": np.square(queries[query_idx] - vectors[candidate_idx]).sum(
                axis=1
            ),
            "id": candidates.field("id").take(candidate_idx),
        }
    )


def _find_nearest_in_cells(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Apply `_find_nearest` to each row's queries and candidates, in chunks that keep the distance matrix small."""
    for batch in batches:
        for queries, candidates in zip(batch["visitors"], batch["residents"]):
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                yield _find_nearest(
                    queries.values.slice(start, _QUERY_BATCH_SIZE),
                    candidates.values,
                    count,
                )


def _search_cells(query_cells: DataFrame, leaves: DataFrame, count: int) -> DataFrame:
    """Search the cell of each (query, own_cell, reach, cell) row, returning (query, own_cell, squared, id).

    Queries are also grouped by `own_cell`, so groups stay small even for a hot cell that every query searches.
    """
    query_struct = F.struct("query", "own_cell", "reach")
    query_groups = query_cells.groupBy("cell", "own_cell").agg(
        F.collect_list(query_struct).alias("visitors")
    )
    candidates = leaves.groupBy("cell").agg(
        F.collect_list(F.struct("id", "vector")).alias("residents")
    )
    schema = f"query array<double>, own_cell string, squared double, id {dict(leaves.dtypes)['id']}"
    return lookup(query_groups, candidates, ["cell"]).mapInArrow(
        partial(_find_nearest_in_cells, count=count), schema
    )


def _collect_nearest(count: int) -> Column:
    return F.slice(
        F.sort_array(F.collect_list(F.struct("squared", "id"))), 1, count
    ).alias("found")


def nearest_neighbours(
    points: DataFrame, dimensions: int, count: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the `count` nearest neighbours of each (id, vector) row, excluding the row itself.

    Returns (id, place, neighbour_id, distance). Distances are Euclidean, and ties go to the smaller id.
    """
    # Duplicate vectors share one search, and only the first few by id can ever be returned as neighbours.
    k = count + 1
    leaves, levels = _build_tree(
        top_per_group(points, ["vector"], ["id"], k), dimensions, max(cell_size, k)
    )
    infinity = F.lit(float("inf"))
    queries = leaves.filter("place = 1").select(
        F.col("vector").alias("query"),
        F.col("cell").alias("own_cell"),
        infinity.alias("reach"),
        "cell",
    )
    nearest = materialize(
        _search_cells(queries, leaves, k)
        .groupBy("query", "own_cell")
        .agg(_collect_nearest(k)),
        "nearby",
    )

    if len(levels) > 1:
        squared_radius = F.coalesce(F.get("found", count)["squared"], infinity)
        bounded_queries = repartition_across_cores(
            nearest.select("query", "own_cell", squared_radius.alias("reach")), "query"
        )
        cross_cell_matches = _search_cells(
            _find_cells_in_radius(bounded_queries, levels, dimensions), leaves, k
        )
        nearest = (
            union_all([nearest.select("query", F.inline("found")), cross_cell_matches])
            .groupBy("query")
            .agg(_collect_nearest(k))
        )

    neighbours = F.slice(
        F.filter("found", lambda candidate: candidate["id"] != F.col("id")), 1, count
    )
    return (
        lookup(points, nearest.withColumnRenamed("query", "vector"), ["vector"])
        .select("id", F.posexplode(neighbours).alias("position", "other"))
        .select(
            "id",
            to_one_based("position").alias("place"),
            F.col("other.id").alias("neighbour_id"),
            F.sqrt("other.squared").alias("distance"),
        )
    )
