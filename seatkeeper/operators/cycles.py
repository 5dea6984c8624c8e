"""Detection of the edges that lie on a cycle in a directed graph.

The graph is first contracted while preserving its cycles: source and sink nodes are pruned, and edges
bypass nodes with a single successor. Chains are removed and simple cycles collapse into self-loops in a
logarithmic number of iterations. Only subgraphs in which every node has several successors remain to be
searched hop by hop. The contractions are then reversed to recover the original edges of each cycle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, struct, when

from seatkeeper.functions.columns import deterministic_uniform
from seatkeeper.operators.combine import unpivot_rows
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import (
    MaterializedTable,
    stored,
    iterate_until_converged,
)

EDGE_KEY = ["source", "target"]
# If every node were bypassed in every iteration, a cycle would only rotate and never get shorter.
CONTRACTION_FRACTION = 0.85


def find_cycle_edges(links: DataFrame) -> DataFrame:
    """Return the edges whose `source` is reachable from their `target`. Each edge must join two different nodes."""
    contractions = []
    remaining = stored(links.select(*EDGE_KEY))
    while remaining.n_rows:
        contracted = stored(
            _contract_edges(remaining, len(contractions)),
            skippable=count_if("skippable"),
        )
        if contracted.n_rows == remaining.n_rows and not contracted.totals["skippable"]:
            break
        contractions.append(contracted.rows)
        remaining = contracted

    cycle_edges = remaining.rows.select(*EDGE_KEY)
    if remaining.n_rows:
        cycle_edges = iterate_until_converged(
            cycle_edges, _prune_cross_component_edges
        ).rows
    for contraction in reversed(contractions):
        cycle_edges = _expand_cycle_edges(contraction, cycle_edges)
    return cycle_edges


def _contract_edges(graph: MaterializedTable, number: int) -> DataFrame:
    """Keep edges that may be on a cycle, redirecting each from its old target `via` to a new `target` if possible."""
    source, target = col("source"), col("target")
    edges = graph.rows.filter(source != target).select(*EDGE_KEY)
    endpoints = unpivot_rows(
        [{"node": source, "exit": target}, {"node": target, "exit": None}]
    )
    node_stats = (
        edges.select(endpoints)
        .groupBy("node")
        .agg(
            F.min("exit").alias("exit"),
            (F.min("exit") == F.max("exit")).alias("skippable"),
            count("exit").between(1, count("*") - 1).alias("passable"),
        )
    )
    nodes = Lookup(
        node_stats.filter("passable").drop("passable"), ["node"], 2 * graph.n_bytes
    )

    pruned = nodes.renamed(node="source").attach(
        edges.distinct(), "semi", spread_by="target", counted_on=edges
    )
    with_successors = nodes.renamed(node="target").attach(
        pruned, "inner", spread_by="source", counted_on=edges
    )
    should_bypass = col("skippable") & (
        deterministic_uniform(f"pass {number}", target) < CONTRACTION_FRACTION
    )
    new_target = when(should_bypass, col("exit")).otherwise(target)
    return with_successors.select(
        source, target.alias("via"), new_target.alias("target"), "skippable"
    )


def _expand_cycle_edges(contraction: DataFrame, cycle_edges: DataFrame) -> DataFrame:
    """Reverse one contraction, expanding its self-loops and known `cycle_edges` into the edges they replaced."""
    source = col("source")
    via = col("via")
    target = col("target")
    on_cycle = contraction.filter(source == target).unionByName(
        contraction.join(cycle_edges, EDGE_KEY, "semi")
    )
    expanded = on_cycle.select(
        unpivot_rows(
            [{"source": source, "target": via}, {"source": via, "target": target}]
        )
    )
    return expanded.filter(source != target).distinct()


def _prune_cross_component_edges(links: MaterializedTable) -> DataFrame:
    """Drop edges that cannot be within a strongly connected component.

    Nodes on one cycle share their minimum ancestor id and minimum descendant id, so an edge between nodes
    that differ in either is not on a cycle. Once no such edge remains, the minimum node of each component
    reaches, and is reachable from, all the others.
    """
    source_label = col("at_source")
    target_label = col("at_target")

    def attach_labels(labels: MaterializedTable) -> DataFrame:
        lookup = Lookup(labels.rows, ["node"], labels.n_bytes)
        with_source_labels = lookup.renamed(node="source", lowest="at_source").attach(
            links.rows, spread_by="target"
        )
        target_lookup = lookup.renamed(node="target", lowest="at_target")
        return target_lookup.attach(
            with_source_labels, spread_by="source", counted_on=links.rows
        )

    def propagate(edges: DataFrame) -> DataFrame:
        messages = [
            {
                "node": col("source"),
                "above": source_label["above"],
                "below": least(source_label["below"], target_label["below"]),
            },
            {
                "node": col("target"),
                "above": least(source_label["above"], target_label["above"]),
                "below": target_label["below"],
            },
        ]
        min_labels = struct(
            F.min("above").alias("above"), F.min("below").alias("below")
        )
        return (
            edges.select(unpivot_rows(messages))
            .groupBy("node")
            .agg(min_labels.alias("lowest"))
        )

    initial_labels = {
        f"at_{side}": struct(col(side).alias("above"), col(side).alias("below"))
        for side in EDGE_KEY
    }
    labels = iterate_until_converged(
        propagate(links.rows.withColumns(initial_labels)),
        lambda current: propagate(attach_labels(current)),
    )
    return attach_labels(labels).filter(source_label == target_label).select(*EDGE_KEY)
