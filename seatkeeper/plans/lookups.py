"""Load the lookup tables, each projected to its join key and the columns it contributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from seatkeeper.functions.numbers import parse_number
from seatkeeper.operators.keys import KeyConstraint
from seatkeeper.operators.lookup import Lookup
from seatkeeper.sources.tables import Source, read_table

COURSE_KEYS = ("cod_gra", "cod_ens", "specialty", "cod_sede", "cod_genero", "cod_jor")

LOOKUP_KEYS = {
    "annexes": ("id_sede_anexo",),
    "course_catalog": COURSE_KEYS,
    "schools": ("rbd",),
    "level_codes": ("cod_ens", "cod_gra"),
    "mergers": ("rbd",),
    "supplied_offer": ("rbd", "cod_nivel"),
}
# A duplicate key in these lookups would silently fan out the join, so it fails the job.
UNIQUE_KEY_LOOKUPS = ("annexes", "course_catalog", "schools", "level_codes")


def read_keyed_input(
    spark: SparkSession, source: Source, table_name: str
) -> KeyConstraint:
    """Read a lookup table, renaming and normalizing its join key to match the tables that reference it."""
    return KeyConstraint(
        table_name,
        _normalize_lookup_keys(read_table(spark, source, table_name), table_name),
        LOOKUP_KEYS[table_name],
    )


def load_validated_lookups(
    spark: SparkSession, source: Source, *table_names: str
) -> list[Lookup]:
    """Load the named tables as lookups, raising `IntegrityError` if any has a duplicate key."""
    return Lookup.checked(
        *(read_keyed_input(spark, source, table_name) for table_name in table_names)
    )


def _normalize_lookup_keys(df: DataFrame, table_name: str) -> DataFrame:
    match table_name:
        case "annexes":
            return df.withColumnRenamed("id_anexo", "id_sede_anexo")
        case "course_catalog":
            # Placeholder codes are normalized only on course lines, so a catalog row that has one never matches.
            specialty = coalesce(parse_number("cod_esp").cast("bigint"), lit(0))
            return df.withColumn("specialty", specialty).drop("cod_esp")
        case "schools":
            return df.select("rbd")
    return df
