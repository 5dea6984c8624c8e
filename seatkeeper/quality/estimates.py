"""Approximate statistics on the raw enrollments. Tasks shuffle fixed-size sketches instead of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    datediff,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from seatkeeper.functions.columns import first_match
from seatkeeper.plans.roster import ATTRIBUTES, read_records_with_levels
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.session import run_concurrently
from seatkeeper.sources.tables import Source, read_table, requires_columns

# 2^15 registers give a standard error of 0.6%.
HLL_PRECISION = 15
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# A percentile's rank error is at most the level's row count divided by this value.
PERCENTILE_ACCURACY = 5_000


@requires_columns("enrollments", "cod_region", "tipo_dependencia")
def approx_students_by_area(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct students per region and administration code, with region and national subtotals."""
    records = read_table(spark, source, "enrollments").dropna(subset="sal_run")
    sketches = records.groupBy(*ATTRIBUTES).agg(
        count("*").alias("n"),
        hll_sketch_agg("sal_run", HLL_PRECISION).alias("students"),
    )
    areas = sketches.rollup(*ATTRIBUTES).agg(
        first_match(
            {"cell": grouping_id() == 0, "region": grouping_id() == 1}, "total"
        ).alias("grain"),
        F.sum("n").alias("n_records"),
        hll_sketch_estimate(hll_union_agg("students")).alias("estimate"),
    )
    return areas.select(
        "grain",
        *ATTRIBUTES,
        "n_records",
        least("estimate", "n_records").alias("est_students"),
    )


def approx_age_quantiles(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Estimate percentiles of age in days per level, to set validation bounds for birth dates."""
    age = datediff(lit(str(rules.age_cutoff)), "born").alias("age")
    records = (
        read_records_with_levels(spark, source, rules)
        .select("cod_nivel", age)
        .dropna(subset="cod_nivel")
    )
    fractions = [percentile / 100 for percentile in PERCENTILES]
    level_stats = records.groupBy("cod_nivel").agg(
        count("age").alias("n_records"),
        percentile_approx("age", fractions, PERCENTILE_ACCURACY).alias("ages"),
    )
    estimates = level_stats.select(
        "cod_nivel", "n_records", posexplode("ages").alias("index", "age_days")
    )
    percentile = get(lit(list(PERCENTILES)), "index").alias("percentile")
    return estimates.select(
        "cod_nivel", percentile, "n_records", col("age_days").cast("bigint")
    )


def approx_heavy_keys(
    spark: SparkSession, source: Source, inverse_support: int = 1_000
) -> DataFrame:
    """Detect oversized schools and placeholder student IDs.

    Returns the keys that account for at least `1 / inverse_support` of their column's non-null values.
    """
    enrollments = read_table(spark, source, "enrollments")
    schools, students = run_concurrently(
        spark,
        lambda: _find_heavy_hitters(enrollments, "rbd", inverse_support),
        lambda: _find_heavy_hitters(enrollments, "sal_run", inverse_support),
    )
    return schools.withColumn(
        "value", col("value").cast(students.schema["value"].dataType)
    ).union(students)


def _find_heavy_hitters(df: DataFrame, column: str, inverse_support: int) -> DataFrame:
    """Return the values that account for at least `1 / inverse_support` of the non-null values in `column`.

    A frequent-items sketch yields at most `2 * inverse_support` candidates with no false negatives.
    A second pass counts them exactly.
    """
    values = df.select(col(column).alias("value")).dropna()
    candidates = values.freqItems(["value"], 1 / (2 * inverse_support)).select(
        explode("value_freqItems").alias("suspect")
    )
    counts = (
        values.join(broadcast(candidates), col("value") == col("suspect"), "left")
        .groupBy("suspect")
        .count()
    )
    value_count = struct(
        col("suspect").alias("value"), col("count").alias("est_records")
    )
    summary = counts.select(
        collect_list(value_count).alias("tallies"), F.sum("count").alias("n_total")
    )
    report = summary.select(
        lit(column).alias("column_name"), inline("tallies"), "n_total"
    )
    return report.filter(
        col("value").isNotNull()
        & (col("est_records") * inverse_support >= col("n_total"))
    )
