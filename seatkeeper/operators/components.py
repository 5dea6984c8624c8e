"""Connected components, based on the FastSV algorithm of Zhang, Azad and Hu (2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, xxhash64

from seatkeeper.operators.combine import unpivot_rows
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import (
    MaterializedTable,
    stored,
    iterate_until_converged,
)


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return every edge from `source` to `target` and its reverse, preserving `extra_cols`."""
    source, target = col("source"), col("target")
    return edges.select(
        unpivot_rows(
            [{"source": source, "target": target}, {"source": target, "target": source}]
        ),
        *extra_cols
    )


def connected_components(links: DataFrame) -> Lookup:
    """Map each `node` that has an edge to `root`, the minimum node id in its component.

    Each iteration hooks a node and its current parent onto the minimum grandparent of its neighbours.
    Trees therefore merge and flatten at the same time, and a chain of n nodes takes O(log n) iterations.
    Intermediate tables stay linear in the number of edges.
    """
    edges = stored(symmetrize_edges(links).distinct()).rows

    def update_parents(forest: MaterializedTable) -> DataFrame:
        parents = Lookup(forest.rows, ["node"], forest.n_bytes)
        joined = parents.renamed(node="source", root="own_root").attach(
            edges, spread_by="target"
        )
        joined = parents.renamed(node="target", root="their_root").attach(
            joined, spread_by="source", counted_on=edges
        )
        joined = joined.withColumn("edge", xxhash64("source", "target"))
        joined = parents.renamed(node="their_root").attach(joined, spread_by="edge")
        candidates = joined.select(
            explode(array("source", "own_root", "target")).alias("node"), "root"
        )
        return candidates.groupBy("node").agg(F.min("root").alias("root"))

    initial_forest = edges.groupBy(col("source").alias("node")).agg(
        F.min(least("source", "target")).alias("root")
    )
    forest = iterate_until_converged(initial_forest, update_parents)
    return Lookup(forest.rows, ["node"], forest.n_bytes)
