"""Parse and query the declaration log, which has one row per saved version of a seat declaration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, struct

from seatkeeper.functions.dates import parse_timestamp
from seatkeeper.operators.best import deduplicate_by_preference
from seatkeeper.operators.lookup import Lookup
from seatkeeper.rules import RULES_2019, Rules

VERSION_KEY = ("rbd", "id_log_cupo")


def is_published(rules: Rules = RULES_2019) -> Column:
    """Return whether a log row marks its declaration as published; never null."""
    return col("cargado_vitrina").eqNullSafe(rules.published_flag)


def parse_log(log: DataFrame, rules: Rules = RULES_2019) -> DataFrame:
    """Add `updated_at` (null if the timestamp is unparseable) and the `published` flag."""
    updated_at = parse_timestamp("fecha_ultima_actualizacion", *rules.log_time_formats)
    return log.withColumns({"updated_at": updated_at, "published": is_published(rules)})


def filter_published(log: DataFrame, rules: Rules = RULES_2019) -> DataFrame:
    """Return published log rows that have a declaration id. A later unpublished version does not revoke publication."""
    return log.filter(is_published(rules) & col("id_log_cupo").isNotNull())


def get_published_ids(log: DataFrame, rules: Rules = RULES_2019) -> Lookup:
    """Return a lookup of the declaration ids that were ever published, regardless of school."""
    return Lookup.computed(
        filter_published(log, rules).select("id_log_cupo").distinct(), ["id_log_cupo"]
    )


def recency_sort_key(timestamp_column: str = "updated_at") -> Column:
    """Return a sort key that treats null timestamps as the latest and breaks ties in favor of the later source row."""
    return struct(
        col(timestamp_column).isNull().alias("undated"),
        col(timestamp_column).alias("time"),
        "src_order",
    )


def get_latest_versions(log: DataFrame, rules: Rules = RULES_2019) -> DataFrame:
    """Return the latest published version per school and declaration, with the published version count `n_published`."""
    published = parse_log(log, rules).filter("published")
    return deduplicate_by_preference(
        published,
        VERSION_KEY,
        recency_sort_key(),
        ["updated_at", "src_order"],
        n_published=count("*"),
    )
