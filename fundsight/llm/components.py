"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Uses only DataFrame operations and never collects adjacency lists. Each step computes a minimum per node, with
map-side aggregation, then joins it back. The join broadcasts the minima if they are few enough and otherwise salts
high-degree nodes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsight.operators.joins import Lookup
from fundsight.sources.scratch import temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node reachable from it as its ``component``.

    ``edges`` has two columns of the same orderable type. Direction, duplicate edges, self-loops and edges with a null
    endpoint are ignored. The number of steps grows with the logarithm of component size, regardless of diameter.
    """
    with temporary_tables(edges.sparkSession) as materialize:
        edges = _store_canonical_edges(edges.toDF("a", "b"), materialize)
        while True:
            symmetric_edges = edges.selectExpr(
                "inline(array(struct(high, low), struct(low AS high, high AS low)))"
            )
            nodes = (
                symmetric_edges.toDF("node", "other")
                .groupBy("node")
                .agg(
                    F.least("node", F.min("other")).alias("component"),
                    F.count("*").alias("degree"),
                )
            )
            component_lookup = Lookup(nodes, ["node"])
            if component_lookup.rows.filter(
                "component < node AND degree > 1"
            ).isEmpty():
                return component_lookup.rows.drop("degree")

            # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
            large_star = component_lookup.join_to(
                edges.withColumnRenamed("low", "node")
            )
            edges = _store_canonical_edges(
                large_star.selectExpr("high AS a", "component AS b"), materialize
            )

            # Small-star: connect each node and its smaller neighbours to the minimum of those neighbours.
            small_star = Lookup(
                edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
            ).join_to(edges)
            edges = _store_canonical_edges(
                small_star.selectExpr(
                    "IF(low = lowest, high, low) AS a", "lowest AS b"
                ),
                materialize,
            )


def _store_canonical_edges(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
