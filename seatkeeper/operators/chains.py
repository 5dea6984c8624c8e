"""Shortest paths to terminal nodes in a directed graph, supporting chains of any length, branches and cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from seatkeeper.functions.columns import reverse_integer_order
from seatkeeper.operators.best import top_n_per_key
from seatkeeper.operators.combine import union_all
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import MaterializedTable, stored
from seatkeeper.session import run_concurrently


def find_reachable_terminals(
    links: DataFrame, within: Sequence[str] = (), nearest: int | None = None
) -> DataFrame:
    """Return each `source` with every reachable terminal `target` and the minimum `hops` to it.

    `links` holds distinct edges from `source` to `target`, and `arrived` marks those whose target is a terminal.
    The `within` columns identify independent graphs. If set, `nearest` limits the terminals per source,
    ranked by fewest hops and then by highest `target`.

    In each iteration a node inherits the terminals newly found by its successors, and only new or shorter paths
    are written. Pointer jumping also bypasses nodes with a single outgoing edge. This doubles the span of the
    edges without adding any, whereas a transitive closure would hold all pairs along a chain.
    """
    node_keys = [*within, "source"]
    path_cols = [*node_keys, "target", "hops"]
    edges = stored(
        links.select(
            *node_keys, "target", lit(1).cast("bigint").alias("hops"), "arrived"
        )
    )
    frontiers = [edges._replace(rows=edges.rows.filter("arrived").select(*path_cols))]
    pending = edges._replace(rows=edges.rows.filter("not arrived").select(*path_cols))
    # This many doublings cover any chain. Without a limit, pointer jumping could loop forever on a cycle.
    jumps_left = edges.n_rows.bit_length()

    def expand() -> MaterializedTable:
        return stored(_expand_frontier(pending, frontiers, node_keys, nearest))

    def compress() -> MaterializedTable:
        if not jumps_left:
            return pending._replace(totals={"n_moved": 0})
        return stored(_compress_paths(pending, node_keys), n_moved=count_if("moved"))

    while frontiers[-1].n_rows and pending.n_rows:
        frontier, pending = run_concurrently(links.sparkSession, expand, compress)
        frontiers.append(frontier)
        jumps_left = max(jumps_left - 1, 0) if pending.totals["n_moved"] else 0
    shortest = (
        union_all(paths.rows for paths in frontiers)
        .groupBy(*node_keys, "target")
        .agg(F.min("hops").alias("hops"))
    )
    return _keep_nearest_terminals(shortest, node_keys, nearest)


def _extend_paths(links: DataFrame, suffixes: Lookup, node: Sequence[str]) -> DataFrame:
    """Join each edge to the paths in `suffixes` that start at its target, summing their hops."""
    prefixes = links.select(*node, col("target").alias("via"), "hops")
    joined = suffixes.renamed(source="via", hops="further").attach(
        prefixes, "inner", spread_by="source"
    )
    return joined.withColumn("hops", col("hops") + col("further"))


def _expand_frontier(
    pending: MaterializedTable,
    frontiers: list[MaterializedTable],
    node: Sequence[str],
    nearest: int | None,
) -> DataFrame:
    """Return new or shorter paths. Newly redirected edges need all frontiers; otherwise the latest suffices."""
    known = union_all(paths.rows for paths in frontiers)
    to_join = frontiers if pending.totals.get("n_moved") else frontiers[-1:]
    suffixes = Lookup(
        union_all(paths.rows for paths in to_join),
        node,
        sum(paths.n_bytes for paths in to_join),
        unique=False,
    )
    candidates = _extend_paths(pending.rows, suffixes, node).select(
        *node, "target", "hops"
    )
    shortest = union_all([candidates, known.withColumn("before", col("hops"))]).groupBy(
        *node, "target"
    )
    shortest = _keep_nearest_terminals(
        shortest.agg(F.min("hops").alias("hops"), F.min("before").alias("before")),
        node,
        nearest,
    )
    return shortest.filter(~col("hops").eqNullSafe(col("before"))).drop("before")


def _compress_paths(pending: MaterializedTable, node: Sequence[str]) -> DataFrame:
    """Redirect edges past targets with a single outgoing edge, and drop edges whose target has none."""
    has_one_successor = count("*") == 1
    shortcuts = pending.rows.groupBy(*node).agg(
        when(has_one_successor, F.min("target"))
        .otherwise(col("source"))
        .alias("target"),
        when(has_one_successor, F.min("hops")).otherwise(0).alias("hops"),
    )
    extended = _extend_paths(
        pending.rows, Lookup(shortcuts, node, pending.n_bytes), node
    )
    by_edge = extended.filter(col("source") != col("target")).groupBy(*node, "target")
    return by_edge.agg(
        F.min("hops").alias("hops"), bool_or(col("further") > 0).alias("moved")
    )


def _keep_nearest_terminals(
    paths: DataFrame, node: Sequence[str], nearest: int | None
) -> DataFrame:
    """Keep each node's `nearest` terminals. The rest cannot be among the nearest on any path through that node."""
    if nearest is None:
        return paths
    return top_n_per_key(
        paths, node, struct(reverse_integer_order("hops"), "target"), nearest
    ).drop("position")
