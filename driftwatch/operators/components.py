"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.joins import lookup_join
from driftwatch.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` linked by an edge ``a``-``b`` to its ``component``, a member node's ID.

    Each iteration relabels every node to the lowest-hashing of itself and its neighbours, then
    contracts the edges (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). The graph shrinks by a constant factor per iteration, so even long chains converge
    quickly. A node's neighbours are only aggregated, never collected into a list.
    """
    edges = stage(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = _lowest_neighbours(edges, seed=len(mappings))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, mapping)
        edges = stage(_normalize_edges(edges))

    if not mappings:
        return edges.selectExpr("a AS node", "b AS component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("to")
    )
    return candidates.groupBy("node").agg(F.min("to")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    targets = mapping.selectExpr(f"node AS {column}", "component AS target")
    joined = lookup_join(df, targets, [column], "left")
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")
