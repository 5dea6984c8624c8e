"""Withdrawal risk model for enrollment records.

A logistic regression on record features gives the log-odds, adjusted by a per-school intercept estimated
from the training residuals. All features are categorical, so the regression is fitted on counts per feature
combination: its iterations cost the same for a million records as for a billion.
"""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    month,
    pmod,
    when,
    xxhash64,
    year,
)

from seatkeeper.models.split import held_out
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import checkpoint_with_metrics
from seatkeeper.plans.roster import read_records_with_levels
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source, requires_columns

FEATURE_COLUMNS = (
    "cod_nivel",
    "cod_ens",
    "tipo_dependencia",
    "years_behind",
    "join_month",
)
# Age at the cutoff date minus level, for a student who never repeated a year.
USUAL_AGE_ABOVE_LEVEL = 6
# Prior precision (inverse variance) of the school effects in log-odds. Shrinks small schools toward the mean.
SCHOOL_SHRINKAGE = 5.0
# Pseudocount added to both outcomes of every combination, to keep the log-odds finite when nobody withdrew.
PRIOR_WEIGHT = 1e-3
# Feature values are hashed into this many buckets, the solver's limit, so every value maps to a coefficient.
N_COEFFICIENTS = 4_096


@requires_columns("enrollments", "tipo_dependencia")
def withdrawal_risk_model(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Score every regular record of an identified student with its probability of withdrawal."""
    records = _with_features(
        read_records_with_levels(spark, source, rules)
        .filter("regular")
        .dropna(subset="sal_run"),
        rules,
    )
    with_log_odds = Lookup.computed(_fit_log_odds(records), FEATURE_COLUMNS).attach(
        records
    )

    # Estimate each school effect with one Newton step on that school's likelihood, using a normal prior.
    expected = _probability(col("log_odds"))
    residual_sum = F.sum(col("withdrawn").cast("int") - expected)
    effect = residual_sum / (F.sum(expected * (1 - expected)) + SCHOOL_SHRINKAGE)
    school_effects = (
        with_log_odds.filter(~col("held_out")).groupBy("rbd").agg(effect.alias("shift"))
    )

    scored = Lookup.computed(school_effects, ["rbd"]).attach(
        with_log_odds, counted_on=records
    )
    risk = _probability(col("log_odds") + coalesce("shift", lit(0.0)))
    return scored.select(
        "src_order", "sal_run", "withdrawn", "held_out", risk.alias("risk")
    )


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _clamp(value: Column, lower: int, upper: int) -> Column:
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _with_features(records: DataFrame, rules: Rules) -> DataFrame:
    return records.withColumns(
        {
            "withdrawn": ~col("active"),
            "held_out": held_out("sal_run"),
            "years_behind": _clamp(
                col("age_2019") - col("cod_nivel") - USUAL_AGE_ABOVE_LEVEL, -2, 7
            ),
            "join_month": _clamp(
                (year("joined") - rules.school_year) * 12 + month("joined"), -1, 13
            ),
        }
    )


def _fit_log_odds(records: DataFrame) -> DataFrame:
    """Fit on the training records and return the log-odds of every observed feature combination."""
    is_training = ~col("held_out")
    counts = records.groupBy(*FEATURE_COLUMNS).agg(
        (count_if(is_training & col("withdrawn")) + PRIOR_WEIGHT).alias("n_left"),
        (count_if(is_training) + 2 * PRIOR_WEIGHT).alias("weight"),
    )
    tokens = array(
        *(
            pmod(xxhash64(lit(name), name), N_COEFFICIENTS).cast("string")
            for name in FEATURE_COLUMNS
        )
    )
    combinations = checkpoint_with_metrics(
        counts.withColumns({"tokens": tokens, "label": col("n_left") / col("weight")})
    )
    if not combinations.n_rows:
        return combinations.rows.select(*FEATURE_COLUMNS, lit(0.0).alias("log_odds"))

    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=N_COEFFICIENTS
    )
    encoded = vectorizer.fit(combinations.rows).transform(combinations.rows)
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        linkPredictionCol="log_odds",
        regParam=1e-4,
        tol=1e-2,
    )
    return (
        regression.fit(encoded).transform(encoded).select(*FEATURE_COLUMNS, "log_odds")
    )
