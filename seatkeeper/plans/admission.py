"""Build the offer and roster plans together for jobs that need both."""

from pyspark.sql import SparkSession

from seatkeeper.plans.offer import OfferPlan
from seatkeeper.plans.roster import RosterPlan
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.session import run_concurrently
from seatkeeper.sources.tables import Source


def build_plans(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> tuple[OfferPlan, RosterPlan]:
    """Build both plans concurrently, validating every lookup that requires unique keys."""
    return tuple(
        run_concurrently(
            spark,
            lambda: OfferPlan(spark, source, rules),
            lambda: RosterPlan(spark, source, rules),
        )
    )
