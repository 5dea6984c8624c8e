"""Incrementally update the stored course offer as new course lines arrive."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from seatkeeper.plans.offer import (
    OFFER_COLUMNS,
    OFFER_KEY,
    OfferPlan,
    line_priority,
    winning_lines,
)
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.sinks import resolve_output_folder
from seatkeeper.sources.stored_tables import KeyedTable
from seatkeeper.sources.tables import Source


def build_offer_schema(catalog: DataFrame) -> StructType:
    """Build the schema for a course, its seats and its source line. Course codes use the catalog's types."""
    names = (*OFFER_COLUMNS, "id_log_cupo", "src_order")
    fields = [
        (
            catalog.schema[name]
            if name in catalog.columns
            else StructField(name, LongType())
        )
        for name in names
    ]
    return StructType(fields)


def get_offer_table(catalog: DataFrame, folder: str) -> KeyedTable:
    """Return the offer table stored in `folder`."""
    return KeyedTable(
        catalog.sparkSession, f"{folder}/offer", build_offer_schema(catalog), OFFER_KEY
    )


def upsert_course_lines(
    table: KeyedTable, best_lines: DataFrame, batch_id: int | None = None
) -> None:
    """Upsert lines that outrank the stored line for their course. Late-arriving older lines and replays are no-ops."""
    table.upsert(table.improvements(best_lines, line_priority(), batch_id), batch_id)


def update_offer(
    spark: SparkSession,
    source: Source,
    batches: Iterable[DataFrame],
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Merge batches of course lines into the stored offer sequentially and return the updated offer.

    `source` provides the log and lookup tables. Invalid lines never delete stored rows.
    """
    plan = OfferPlan(spark, source, rules)
    offer_table = get_offer_table(
        plan.lookups.catalog.rows, resolve_output_folder(spark, output)
    )
    for lines in batches:
        upsert_course_lines(offer_table, winning_lines(plan.valid(lines)))
    return offer_table.read()
