"""Exact top-k vector search that prunes candidates using per-segment statistics.

For a segment of n components with means m and standard deviations s, the squared distance between
two vectors is at least n((m1 - m2)^2 + (s1 - s2)^2), and the bound tightens as segments shrink
(Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012). Since
the vector norms are known, the same statistics give an upper bound on the inner product.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from driftwatch.llm.arrays import from_lists
from driftwatch.llm.staging import stage
from driftwatch.llm.tasks import arrow_schema, prepare_tasks, record_batch

METRICS = ("inner_product", "squared_distance")

# Relative tolerance that loosens the bounds, well above any floating-point rounding error.
_SLACK = 1e-9
_CANDIDATES_PER_STEP = 256
_COMPONENTS_PER_STEP = 1 << 18


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    block_components: int = 1 << 19,
) -> DataFrame:
    """Find each query's top ``k`` candidates by highest inner product or lowest squared distance.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each is hash-partitioned
    into blocks of about ``block_components`` values, and a task searches one candidate block for
    one query block, so nothing is broadcast and memory use does not grow with the input size.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, which is an exact long if all
    components are integers and their sums do not overflow. Ties go to the smaller ``vec_id``.
    Self-matches are excluded, and a query gets all candidates if there are fewer than ``k``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated, and an id with several vectors gets its best
    score. If either input is empty, the result is empty.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive, and the metric one of {METRICS}")
    spark = queries.sparkSession
    prepare_tasks(spark)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "long" if is_integral else "double"
    queries, candidates = (
        stage(_select_valid_vectors(df, element_type)) for df in (queries, candidates)
    )

    shapes = [
        df.agg(
            F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")
        ).first()
        for df in (queries, candidates)
    ]
    width = max(shape.width or 1 for shape in shapes)
    num_query_blocks, num_candidate_blocks = (
        max(math.ceil(shape.rows * width / block_components), 1) for shape in shapes
    )
    queries = queries.withColumn("query_block", _assign_block(num_query_blocks))
    queries = queries.withColumn(
        "candidate_block", _explode_block_ids(num_candidate_blocks)
    )
    candidates = candidates.withColumn(
        "candidate_block", _assign_block(num_candidate_blocks)
    )
    candidates = candidates.withColumn(
        "query_block", _explode_block_ids(num_query_blocks)
    )

    schema = f"query_id long, vec_id long, cost {element_type}"
    result_schema = arrow_schema(schema)

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not (query_rows.num_rows and candidate_rows.num_rows):
            return result_schema.empty_table()
        query_block = _VectorBlock(query_rows, width)
        candidate_block = _VectorBlock(candidate_rows, width)
        query_idx, vec_id, cost = _search_top_k(query_block, candidate_block, k, metric)
        matches = {
            "query_id": query_block.ids[query_idx],
            "vec_id": vec_id,
            "cost": cost,
        }
        return pa.table(record_batch(matches, result_schema))

    keys = ["query_block", "candidate_block"]
    matches = (
        queries.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInArrow(search_block_pair, schema)
    )
    rank_window = Window.partitionBy("query_id").orderBy("cost", "vec_id")
    return (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("cost").alias("cost"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .withColumn(
            "score",
            F.try_multiply("cost", F.lit(-1 if metric == "inner_product" else 1)),
        )
        .select("query_id", "rank", "vec_id", "score")
    )


def segment_statistics(vectors: np.ndarray, size: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so their dot product is the upper bound."""
    segments = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % size)]).astype(
        np.float64
    )
    segments = segments.reshape(len(vectors), -1, size)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(size)


def segment_sizes(width: int) -> list[int]:
    """Return segment sizes from ``width`` down to 2, each about a quarter of the previous one."""
    sizes = [width]
    while sizes[-1] > 2:
        sizes.append(max(math.ceil(sizes[-1] / 4), 2))
    return sizes


class _VectorBlock:
    """Vectors sorted by id, with segment statistics from coarse to fine resolution."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by("vec_id")
        values, offsets = from_lists(rows["embedding"].combine_chunks())
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = np.zeros((len(self.ids), width), values.dtype)
        self.vectors[np.arange(width) < np.diff(offsets)[:, None]] = values
        self.squares = np.square(self.vectors, dtype=np.float64).sum(axis=1)
        slack = np.sqrt(_SLACK * self.squares)[:, None]
        self.levels = [
            np.hstack([segment_statistics(self.vectors, size), slack])
            for size in segment_sizes(width)
        ]


def _search_top_k(
    queries: _VectorBlock, candidates: _VectorBlock, k: int, metric: str
) -> list[np.ndarray]:
    """Return the query index, candidate id and cost of each query's ``k`` lowest-cost candidates."""
    top_k = [
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.vectors.dtype),
    ]
    thresholds = np.full(len(queries.ids), np.inf)
    for start in range(0, len(candidates.ids), _CANDIDATES_PER_STEP):
        batch = np.arange(start, min(start + _CANDIDATES_PER_STEP, len(candidates.ids)))
        query_idx, candidate_idx = _prune_candidates(
            queries, candidates, batch, thresholds, metric
        )
        cost = _costs(
            queries.vectors, query_idx, candidates.vectors, candidate_idx, metric
        )
        vec_id = candidates.ids[candidate_idx]
        is_eligible = ~(cost > thresholds[query_idx]) & (
            vec_id != queries.ids[query_idx]
        )
        matches = query_idx[is_eligible], vec_id[is_eligible], cost[is_eligible]
        query_idx, vec_id, cost = (
            np.concatenate(arrays) for arrays in zip(top_k, matches)
        )

        pair_order = np.lexsort((cost, vec_id, query_idx))
        is_duplicate = (np.diff(query_idx[pair_order]) == 0) & (
            np.diff(vec_id[pair_order]) == 0
        )
        unique_idx = np.delete(pair_order, np.flatnonzero(is_duplicate) + 1)
        order = unique_idx[np.lexsort((cost[unique_idx], query_idx[unique_idx]))]
        rank = (
            np.arange(len(order))
            - np.searchsorted(query_idx[order], query_idx[order])
            + 1
        )
        top_k = [values[order[rank <= k]] for values in (query_idx, vec_id, cost)]
        thresholds[query_idx[order[rank == k]]] = cost[order[rank == k]]
    return top_k


def _prune_candidates(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    columns: np.ndarray,
    thresholds: np.ndarray,
    metric: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs whose cost lower bound is within the query's threshold at every resolution."""
    rows = np.arange(len(queries.ids))
    pair_mask = np.ones((len(rows), len(columns)), bool)
    for query_level, candidate_level in zip(queries.levels, candidates.levels):
        lower_bound = -query_level[rows] @ candidate_level[columns].T
        if metric == "squared_distance":
            squared_norms = queries.squares[rows, None] + candidates.squares[columns]
            lower_bound = squared_norms * (1 - _SLACK) + 2 * lower_bound
        pair_mask &= ~(lower_bound > thresholds[rows, None])
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        pair_mask = pair_mask[row_mask].compress(column_mask, axis=1)
    row_idx, column_idx = np.nonzero(pair_mask)
    return rows[row_idx], columns[column_idx]


def _costs(
    queries: np.ndarray,
    query: np.ndarray,
    vectors: np.ndarray,
    vector: np.ndarray,
    metric: str,
) -> np.ndarray:
    costs = np.empty(len(query), queries.dtype)
    batch_size = max(_COMPONENTS_PER_STEP // queries.shape[1], 1)
    for start in range(0, len(query), batch_size):
        batch = slice(start, start + batch_size)
        left = queries[query[batch]]
        right = vectors[vector[batch]]
        if metric == "inner_product":
            costs[batch] = -np.einsum("ij,ij->i", left, right)
        else:
            costs[batch] = np.square(left - right).sum(axis=1)
    return costs


def _select_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    all_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return typed.filter(F.isnotnull("vec_id") & all_finite).distinct()


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id", "embedding"), F.lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
