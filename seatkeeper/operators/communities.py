"""Community detection in a weighted graph by modularity-based label propagation (Barber and Clark, 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, when

from seatkeeper.errors import ConvergenceError
from seatkeeper.functions.columns import deterministic_uniform, reverse_integer_order
from seatkeeper.operators.best import deduplicate_by_preference
from seatkeeper.operators.combine import sum_by_key
from seatkeeper.operators.components import symmetrize_edges
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import MaterializedTable, stored

# Update only a fraction of the nodes per iteration, to prevent labels from oscillating between neighbours.
LABEL_UPDATE_FRACTION = 0.8
# The unconverged node count drops by about a third per iteration, so even a billion nodes should need a quarter of this.
MAX_ITERATIONS = 200
_EXPECTED_ITERATIONS = MAX_ITERATIONS // 4


def propagate_labels(links: DataFrame, max_passes: int = MAX_ITERATIONS) -> Lookup:
    """Return the community `label` of each `node`, given edges with `source`, `target` and `weight`.

    Nodes repeatedly move to the community with the highest modularity gain until the labels converge.
    Raises `ConvergenceError` if they have not converged after `max_passes`. The result is deterministic.
    """
    edges = stored(
        sum_by_key([symmetrize_edges(links, "weight")], ["source", "target"]),
        weight=F.sum("weight"),
    )
    degrees = edges.rows.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("size")
    )
    labels = stored(degrees.withColumn("label", col("node")))
    source_degrees = Lookup(
        labels.rows.select("node", "size").toDF("source", "size"),
        ["source"],
        labels.n_bytes,
    )
    edges = edges._replace(
        rows=stored(source_degrees.attach(edges.rows, spread_by="target")).rows
    )
    for iteration in range(max_passes):
        should_update = (
            deterministic_uniform(f"pass {iteration}", "node") < LABEL_UPDATE_FRACTION
        )
        updated = _propose_labels(edges, labels).withColumn(
            "label", when(should_update, col("wanted")).otherwise(col("held"))
        )
        labels = stored(updated, restless=count_if(col("wanted") != col("held")))
        if not labels.totals["restless"]:
            return Lookup(labels.rows.select("node", "label"), ["node"], labels.n_bytes)
    raise ConvergenceError(f"the communities are not settled after {max_passes} passes")


def _propose_labels(edges: MaterializedTable, labels: MaterializedTable) -> DataFrame:
    """Return each `node` with its weighted degree (`size`), current label (`held`) and best label (`wanted`).

    The best label maximizes modularity gain. Subtracting the edge weight expected by chance keeps a hub from absorbing
    all nodes. Edges carry their source's degree and labels their community's volume, so edges are joined only once.
    """
    members = labels.rows.select("node", "size", col("label").alias("wanted"))
    volumes = members.groupBy("wanted").agg(F.sum("size").alias("volume"))
    members = Lookup(
        volumes, ["wanted"], labels.n_bytes, n_versions=_EXPECTED_ITERATIONS
    ).attach(members, spread_by="node")
    target_labels = members.selectExpr("node as target", "wanted", "volume")
    neighbours = Lookup(
        target_labels, ["target"], labels.n_bytes, n_versions=_EXPECTED_ITERATIONS
    )
    labelled_edges = neighbours.attach(edges.rows, spread_by="source")

    current_labels = members.withColumns({"weight": lit(0), "stays": lit(True)})
    neighbour_labels = labelled_edges.selectExpr(
        "source as node", "size", "wanted", "volume", "weight", "false as stays"
    )
    by_candidate = current_labels.unionByName(neighbour_labels).groupBy(
        "node", "size", "wanted", "volume"
    )
    candidates = by_candidate.agg(
        F.sum("weight").alias("weight"), bool_or("stays").alias("stays")
    )

    is_current = col("stays")
    volume_without_node = col("volume") - when(is_current, col("size")).otherwise(0)
    gain = col("weight") - volume_without_node / lit(edges.totals["weight"]) * col(
        "size"
    )
    preference = struct(gain, is_current, reverse_integer_order("wanted"))
    return deduplicate_by_preference(
        candidates,
        ["node"],
        preference,
        ["size", "wanted"],
        held=F.max(when(is_current, col("wanted"))),
    )
