"""Expected declared seats per school and level, used to detect likely data entry errors.

Seats scale with class size and errors are multiplicative, so the model is a log-log ridge
regression with an intercept per level.
"""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, exp, least, log, log1p

from seatkeeper.models.split import held_out
from seatkeeper.operators.combine import unpivot_rows, union_all
from seatkeeper.operators.scratch import checkpoint_with_metrics
from seatkeeper.plans.admission import build_plans
from seatkeeper.reports.capacity import (
    SCHOOL_LEVEL,
    compute_seat_balance,
    get_guaranteed_demand,
)
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source

SUSPICIOUS_FACTOR = 3
# Size features: students with a seat at the level, this year's records at the level, and records one level below.
SIZES = ("guaranteed", "n_present", "n_rising")


def declared_seats_model(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Predict the seat count of each school level that has seats and students, and flag outliers."""
    offer_plan, roster_plan = build_plans(spark, source, rules)
    class_sizes = (
        roster_plan.levelled()
        .filter("regular")
        .groupBy("rbd", "cod_nivel", "cod_nivel_2019")
        .count()
    )
    level_counts = unpivot_rows(
        [
            {"cod_nivel": col("cod_nivel"), "n_present": col("count"), "n_rising": 0},
            {
                "cod_nivel": col("cod_nivel_2019"),
                "n_present": 0,
                "n_rising": col("count"),
            },
        ]
    )
    demand = union_all(
        [get_guaranteed_demand(roster_plan), class_sizes.select("rbd", level_counts)]
    )
    levels = compute_seat_balance(offer_plan.offer(), demand).filter(
        least("seats", "guaranteed") > 0
    )
    levels = checkpoint_with_metrics(
        levels.withColumn("held_out", held_out("rbd")),
        n_training=count_if(~col("held_out")),
    )

    if levels.totals["n_training"]:
        predictions = _predict_expected_seats(levels.rows)
    else:
        predictions = levels.rows.withColumn(
            "expected_seats", col("guaranteed").cast("double")
        )
    seats = col("seats")
    expected = col("expected_seats")
    is_outlier = (seats > expected * SUSPICIOUS_FACTOR) | (
        seats < expected / SUSPICIOUS_FACTOR
    )
    return predictions.select(
        *SCHOOL_LEVEL,
        seats,
        "guaranteed",
        "held_out",
        expected,
        is_outlier.alias("suspicious"),
    )


def _predict_expected_seats(levels: DataFrame) -> DataFrame:
    log_scaled = levels.withColumns(
        {"label": log("seats"), **{f"log_{size}": log1p(size) for size in SIZES}}
    )
    hasher = FeatureHasher(
        inputCols=["cod_nivel"],
        categoricalCols=["cod_nivel"],
        outputCol="level",
        numFeatures=128,
    )
    assembler = VectorAssembler(
        inputCols=["level", *(f"log_{size}" for size in SIZES)], outputCol="features"
    )
    encoded = assembler.transform(hasher.transform(log_scaled))
    model = LinearRegression(regParam=1e-3).fit(encoded.filter(~col("held_out")))
    return model.transform(encoded).withColumn("expected_seats", exp("prediction"))
