"""Jobs that write cleaned, typed copies of the two large inputs for downstream jobs and ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seatkeeper.plans.lookups import load_validated_lookups
from seatkeeper.plans.offer import parse_course_lines, with_campus
from seatkeeper.plans.roster import read_records_with_levels
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.schemas import DATE_COLUMNS
from seatkeeper.sources.sinks import resolve_output_folder, write_table
from seatkeeper.sources.tables import Source, read_table, requires_columns


@requires_columns("enrollments", "cod_region")
def enrollment_typed_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Write every enrollment record with its parsed dates, exact age and level."""
    records_df = read_records_with_levels(spark, source, rules).select(
        "src_order",
        "sal_run",
        "rbd",
        "cod_region",
        *DATE_COLUMNS,
        "age_2019",
        "active",
        "regular",
        "cod_nivel",
    )
    return write_table(
        records_df, f"{resolve_output_folder(spark, output)}/typed_enrollments.parquet"
    )


def course_line_cleanup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Write every course line with its campus, cleaned specialty, parsed seat count and catalog course."""
    annexes, catalog = load_validated_lookups(
        spark, source, "annexes", "course_catalog"
    )
    lines_df = with_campus(
        parse_course_lines(read_table(spark, source, "course_lines"), rules),
        annexes,
        rules,
    )
    cleaned_df = catalog.attach(lines_df).select(
        "src_order",
        "id_log_cupo",
        "rbd",
        "cod_sede",
        col("specialty").alias("cod_esp"),
        "cod_genero",
        "cod_jor",
        "seats",
        "cod_curso",
        "cod_nivel",
    )
    return write_table(
        cleaned_df,
        f"{resolve_output_folder(spark, output)}/cleaned_course_lines.parquet",
    )
