"""Stratified sampling of the roster for manual audits of seat assignments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor

from seatkeeper.functions.columns import deterministic_uniform
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import stored
from seatkeeper.operators.sequence import add_group_positions
from seatkeeper.plans.roster import ROSTER_COLUMNS, RosterPlan
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source, requires_columns

STRATUM = ("cod_region", "cod_nivel_2019")
HISTOGRAM_BINS = 64


@requires_columns("enrollments", "cod_region")
def roster_audit_sample(
    spark: SparkSession,
    source: Source,
    rules: Rules = RULES_2019,
    one_in: int = 100,
    draw: str = "audit",
) -> DataFrame:
    """Draw a deterministic roster sample, stratified by region and level, with weights that sum to the roster size.

    A stratum of n students contributes exactly ceil(n / `one_in`): those with the lowest pseudorandom
    `ticket` values. `draw` is the seed; change it to get a different sample.
    """
    roster = (
        RosterPlan(spark, source, rules).winners("cod_region").dropna(subset="sal_run")
    )
    students = stored(roster).rows.withColumn(
        "ticket", deterministic_uniform(draw, "sal_run")
    )
    quotas = Lookup.computed(_compute_stratum_quotas(students, one_in), STRATUM)
    below_threshold = quotas.attach(students, spread_by="sal_run").filter(
        col("ticket") < col("ticket_limit")
    )
    sampled = add_group_positions(
        below_threshold, STRATUM, ["ticket", "sal_run"]
    ).filter(col("position") <= col("quota"))
    return sampled.select(
        *ROSTER_COLUMNS,
        "cod_region",
        (col("n_students") / col("quota")).alias("weight")
    )


def _compute_stratum_quotas(students: DataFrame, one_in: int) -> DataFrame:
    """Return each stratum's size, its `quota` and a threshold `ticket_limit` with at least `quota` students below it.

    The threshold comes from a histogram of `ticket` values, so only the few students below it need sorting.
    """
    bin_end = ((floor(col("ticket") * HISTOGRAM_BINS) + 1) / HISTOGRAM_BINS).alias(
        "bin_end"
    )
    stratum_window = Window.partitionBy(*STRATUM)
    histogram = (
        students.groupBy(*STRATUM, bin_end)
        .count()
        .withColumn("n_students", F.sum("count").over(stratum_window))
    )
    bins_meeting_quota = histogram.withColumns(
        {
            "quota": ceil(col("n_students") / one_in),
            "n_below": F.sum("count").over(stratum_window.orderBy("bin_end")),
        }
    ).filter(col("n_below") >= col("quota"))
    return bins_meeting_quota.groupBy(*STRATUM, "n_students", "quota").agg(
        F.min("bin_end").alias("ticket_limit")
    )
