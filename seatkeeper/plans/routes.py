"""Map each school to the schools where its students can continue next year, given the mergers and the offer.

Mergers are joined to the offer at school level, before any student data is involved. The enrollment
table then needs a single many-to-one join, regardless of how many principal schools a large school maps to.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lag, lit, when

ROUTE_KEY = ("rbd", "cod_nivel_2019")


def get_offered_levels(offer: DataFrame) -> DataFrame:
    """Return one row per offered school and level, with `n_courses`. Seats, shift and specialty are ignored."""
    keys = ["rbd", "cod_nivel"]
    return offer.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("n_courses"))


def find_consecutive_level_runs(offer: DataFrame) -> DataFrame:
    """Return each offered level with the `last_level` of its consecutive run and, at a run's end, the `next_level` offered."""
    descending_window = Window.partitionBy("rbd").orderBy(desc("cod_nivel"))
    next_offered_level = lag("cod_nivel").over(descending_window)
    is_run_end = ~(next_offered_level - 1).eqNullSafe(col("cod_nivel"))
    run_end_columns = {
        "last_level": when(is_run_end, col("cod_nivel")),
        "next_level": when(is_run_end, next_offered_level),
    }
    return (
        get_offered_levels(offer)
        .withColumns(run_end_columns)
        .withColumn("last_level", F.min("last_level").over(descending_window))
    )


def get_merger_destinations(mergers: DataFrame) -> DataFrame:
    """Return each merged school's destinations `rbd_2019` (one hop only), with their row counts as `n_candidates`.

    A row with a null principal maps the school to itself.
    """
    destination = coalesce("rbd_principal", "rbd").alias("rbd_2019")
    return mergers.groupBy("rbd", destination).agg(count("*").alias("n_candidates"))


def build_routes(mergers: DataFrame, offer: DataFrame) -> DataFrame:
    """For each school and next level, return every destination that offers that level."""
    offered_levels = get_offered_levels(offer).select(
        col("rbd").alias("rbd_2019"), col("cod_nivel").alias("cod_nivel_2019")
    )
    # Both sides are reshuffled for this join, so AQE can split the skewed partition of a principal with many schools.
    merger_routes = get_merger_destinations(mergers).join(offered_levels, "rbd_2019")
    same_school_routes = offered_levels.withColumns(
        {"rbd": col("rbd_2019"), "n_candidates": lit(1)}
    )
    return merger_routes.unionByName(
        same_school_routes.join(mergers.select("rbd").distinct(), "rbd", "anti")
    )


def select_best_routes(routes: DataFrame) -> DataFrame:
    """For each school and next level, return the destination with the highest id and the total candidate count."""
    return routes.groupBy(*ROUTE_KEY).agg(
        F.max("rbd_2019").alias("rbd_2019"), F.sum("n_candidates").alias("n_candidates")
    )
