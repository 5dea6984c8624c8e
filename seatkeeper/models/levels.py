"""Level imputation for records whose grade does not map to a level.

The model is a frequency table with back-off: it predicts the most frequent level among training records with
the same education type and age, falling back to the next broader context when support is too low.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from seatkeeper.functions.columns import reverse_integer_order
from seatkeeper.models.split import held_out
from seatkeeper.operators.best import deduplicate_by_preference
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import checkpoint_with_metrics
from seatkeeper.plans.roster import read_records_with_levels
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source

# Back-off contexts from most to least specific, each mapped to its minimum number of training records.
CONTEXTS = {("cod_ens", "age_2019"): 3, ("age_2019",): 1, ("cod_ens",): 1}


def level_imputation_model(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Predict the level of every regular record with a student id and a birth date, without using its grade."""
    records_df = (
        read_records_with_levels(spark, source, rules)
        .filter("regular")
        .dropna(subset=["sal_run", "born"])
    )
    records_df = records_df.withColumn("held_out", held_out("sal_run"))
    training_df = records_df.filter(~col("held_out")).dropna(subset="cod_nivel")
    counts = checkpoint_with_metrics(
        training_df.groupBy("cod_ens", "age_2019", "cod_nivel").count()
    )

    def get_most_frequent_level(context: tuple[str, ...]) -> DataFrame:
        level_counts_df = counts.rows.groupBy(*context, "cod_nivel").agg(
            F.sum("count").alias("n")
        )
        return deduplicate_by_preference(
            level_counts_df,
            context,
            struct("n", reverse_integer_order("cod_nivel")),
            ["cod_nivel"],
            support=F.sum("n"),
        )

    prediction_cols = []
    for context, min_support in CONTEXTS.items():
        prediction_col = f"by_{'_'.join(context)}"
        supported_levels_df = (
            get_most_frequent_level(context)
            .filter(col("support") >= min_support)
            .drop("support")
        )
        records_df = (
            Lookup(supported_levels_df, context, counts.n_bytes)
            .renamed(cod_nivel=prediction_col)
            .attach(records_df)
        )
        prediction_cols.append(prediction_col)
    prediction = coalesce(
        *prediction_cols, get_most_frequent_level(()).select("cod_nivel").scalar()
    )
    return records_df.select(
        "src_order",
        "sal_run",
        "cod_nivel",
        "held_out",
        prediction.alias("predicted_nivel"),
    )
