"""Clustering of schools by the levels they teach and their enrollment outcomes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seatkeeper.operators.combine import sum_by_key
from seatkeeper.operators.scratch import checkpoint_with_metrics
from seatkeeper.plans.roster import RosterPlan
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source

LAST_PRESCHOOL_LEVEL = 0
FIRST_SECONDARY_LEVEL = 9
SHARES = ("share_withdrawn", "share_seated", "share_preschool", "share_secondary")
SCHOOLS_PER_TASK = 200_000


def school_shares(plan: RosterPlan) -> DataFrame:
    """Compute each school's shares of withdrawn, seated, preschool and secondary records."""
    indicators = plan.levelled().select(
        "rbd",
        lit(1).alias("n_records"),
        (~col("active")).cast("int").alias("withdrawn"),
        (col("cod_nivel") <= LAST_PRESCHOOL_LEVEL).cast("int").alias("preschool"),
        (col("cod_nivel") >= FIRST_SECONDARY_LEVEL).cast("int").alias("secondary"),
    )
    counts = sum_by_key(
        [indicators, plan.winners("rbd").select("rbd", lit(1).alias("seated"))], ["rbd"]
    )
    shares = (
        (col(share.removeprefix("share_")) / col("n_records")).alias(share)
        for share in SHARES
    )
    return counts.select("rbd", *shares)


def school_profile_clusters(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019, n_clusters: int = 6
) -> DataFrame:
    """Cluster schools with k-means on their four share features."""
    schools = checkpoint_with_metrics(school_shares(RosterPlan(spark, source, rules)))
    if not schools.n_rows:
        return schools.rows.withColumn("cluster_id", lit(0))
    # K-means samples its initial centers per partition. Deterministic partitioning and sorting
    # make the result reproducible on any Spark cluster.
    repartitioned = schools.rows.repartition(
        schools.n_rows // SCHOOLS_PER_TASK + 1, "rbd"
    ).sortWithinPartitions("rbd")
    assembler = VectorAssembler(inputCols=list(SHARES), outputCol="features")
    # Spark's block solver fails when there are fewer distinct feature vectors than clusters.
    kmeans = KMeans(
        k=n_clusters,
        seed=2019,
        maxIter=50,
        tol=1e-3,
        solver="row",
        predictionCol="cluster_id",
    )
    model = kmeans.fit(assembler.transform(repartitioned))
    return model.transform(assembler.transform(schools.rows)).drop("features")
