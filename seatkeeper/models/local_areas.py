"""Local school areas inferred from student transfers, since the records contain no addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from seatkeeper.models.linkage import find_placeholder_ids
from seatkeeper.operators.combine import sum_by_key
from seatkeeper.operators.communities import MAX_ITERATIONS, propagate_labels
from seatkeeper.operators.components import symmetrize_edges
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import checkpoint_with_metrics, stored
from seatkeeper.reports.mobility import detect_transfers
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source, read_table


def transfer_communities(
    spark: SparkSession,
    source: Source,
    rules: Rules = RULES_2019,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Detect communities of schools in the transfer graph; a school without transfers forms its own community.

    Returns one row per school. `community_rbd` is the lowest school id in its community and `n_schools` the community
    size. `n_moves` counts transfers from or to the school, and `n_local_moves` those within the community.
    """
    enrollments = read_table(spark, source, "enrollments")
    # Consecutive records with a placeholder id are different children, not transfers.
    transfers = find_placeholder_ids(enrollments, rules).attach(
        detect_transfers(enrollments), "anti", spread_by="to_rbd"
    )
    edges = stored(
        transfers.groupBy("from_rbd", "to_rbd")
        .count()
        .toDF("source", "target", "weight")
    ).rows
    labels = propagate_labels(edges, max_passes)

    labelled_edges = labels.renamed(node="source").attach(
        symmetrize_edges(edges, "weight"), spread_by="target"
    )
    labelled_edges = labels.renamed(node="target", label="other_label").attach(
        labelled_edges, spread_by="source"
    )
    transfer_counts = labelled_edges.select(
        col("source").alias("rbd"),
        col("weight").alias("n_moves"),
        when(col("label") == col("other_label"), col("weight")).alias("n_local_moves"),
    )
    schools = sum_by_key([enrollments.select("rbd"), transfer_counts], ["rbd"]).join(
        labels.renamed(node="rbd").rows, "rbd", "left"
    )
    members = checkpoint_with_metrics(
        schools.withColumn("label", coalesce("label", "rbd"))
    )
    communities = members.rows.groupBy("label").agg(
        F.min("rbd").alias("community_rbd"), count("*").alias("n_schools")
    )
    with_communities = Lookup(communities, ["label"], members.n_bytes).attach(
        members.rows, spread_by="rbd"
    )
    return with_communities.select(
        "rbd", "community_rbd", "n_schools", "n_moves", "n_local_moves"
    )
