"""Streaming jobs for course lines and the declaration log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from seatkeeper.jobs.offer_updates import (
    upsert_course_lines,
    get_offer_table,
    build_offer_schema,
)
from seatkeeper.operators.best import deduplicate_by_preference
from seatkeeper.operators.combine import unpivot_rows, union_all
from seatkeeper.operators.scratch import checkpoint_with_metrics
from seatkeeper.plans.declarations import (
    VERSION_KEY,
    get_latest_versions,
    filter_published,
    parse_log,
)
from seatkeeper.plans.offer import (
    OFFER_KEY,
    CourseLookups,
    line_priority,
    winning_lines,
)
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.session import run_concurrently
from seatkeeper.sources.stored_tables import Arrivals, KeyedTable
from seatkeeper.sources.tables import Source
from seatkeeper.streaming.job import StreamJob, deduplicate_stream, build_upsert_job


def offer_stream(
    course_lines: DataFrame,
    declaration_log: DataFrame,
    source: Source,
    output: str,
    rules: Rules = RULES_2019,
) -> StreamJob:
    """Maintain the offer table. A line takes effect once its declaration is published, regardless of arrival order.

    The job also maintains two state tables: `published` holds the published declaration IDs, and `waiting` holds
    the highest-priority line per course for each unpublished declaration until that declaration is published.
    """
    spark = course_lines.sparkSession
    join_keys = ["id_log_cupo"]
    lookups = CourseLookups.checked(spark, source)
    offer = get_offer_table(lookups.catalog.rows, output)
    schema = build_offer_schema(lookups.catalog.rows)
    pending = KeyedTable(spark, f"{output}/waiting", schema, [*join_keys, *OFFER_KEY])
    publish_events = filter_published(declaration_log, rules).select(*join_keys)
    published = KeyedTable(
        spark, f"{output}/published", publish_events.schema, join_keys
    )

    def process_batch(events: DataFrame, batch: int) -> None:
        incoming = Arrivals.of(
            events.groupBy(*join_keys).agg(F.max("publishes").alias("publishes")),
            join_keys,
        )
        existing_ids = published.read(batch, incoming)
        new_ids = (
            incoming.rows.filter("publishes")
            .join(existing_ids, join_keys, "anti")
            .select(*join_keys)
        )
        new_lines = winning_lines(
            lookups.publishable(events, rules).dropna(subset=join_keys),
            per_declaration=True,
        )
        lines = union_all(
            [
                new_lines,
                pending.read(batch, incoming).withColumn("held", col("src_order")),
            ]
        )
        latest = deduplicate_by_preference(
            lines,
            pending.keys,
            col("src_order"),
            ["total_cupos", "src_order"],
            held=F.max("held"),
        )
        latest = latest.join(
            new_ids.union(existing_ids).withColumn("public", lit(True)),
            join_keys,
            "left",
        ).fillna(False)
        latest, is_published = checkpoint_with_metrics(latest).rows, col("public")

        offer_lines = deduplicate_by_preference(
            latest.filter(is_published),
            OFFER_KEY,
            line_priority(),
            schema.names[len(OFFER_KEY) :],
        )
        has_changed = when(is_published, col("held").isNotNull()).otherwise(
            ~col("held").eqNullSafe(col("src_order"))
        )
        run_concurrently(
            events.sparkSession,
            lambda: upsert_course_lines(offer, offer_lines, batch),
            lambda: pending.upsert(
                latest.filter(has_changed), batch, delete_where=is_published
            ),
            lambda: published.upsert(new_ids, batch),
        )

    events = union_all(
        [course_lines, publish_events.withColumn("publishes", lit(True))]
    )
    return StreamJob(
        events, "append", process_batch, output, lambda: offer.read().drop("src_order")
    )


def latest_version_stream(
    declaration_log: DataFrame, output: str, rules: Rules = RULES_2019
) -> StreamJob:
    """Maintain the latest published version of each declaration, even if log rows arrive out of order."""
    return build_upsert_job(
        get_latest_versions(declaration_log, rules), VERSION_KEY, output, "versions"
    )


def publication_activity_stream(
    declaration_log: DataFrame, output: str, rules: Rules = RULES_2019
) -> StreamJob:
    """Maintain daily counts of log events, publications and publishing schools, ignoring duplicate rows.

    Streaming aggregations do not support distinct counts, so each row is unpivoted into an event row and a
    school row, which are deduplicated per day and then counted.
    """
    log_df = parse_log(declaration_log, rules)
    event = struct(
        "rbd", "id_log_cupo", "fecha_ultima_actualizacion", "cargado_vitrina"
    )
    unpivoted_df = log_df.select(
        "src_order",
        "published",
        col("updated_at").cast("date").alias("event_day"),
        unpivot_rows(
            [
                {"event": event, "school": None},
                {"event": None, "school": when(col("published"), col("rbd"))},
            ]
        ),
    ).dropna(how="all", subset=["event", "school"])
    by_day = deduplicate_stream(
        unpivoted_df, ["event_day", "event", "school"], "src_order"
    ).groupBy("event_day")
    activity = by_day.agg(
        count("event").alias("n_events"),
        count_if(col("published") & col("event").isNotNull()).alias("n_published"),
        count("school").alias("n_schools"),
    )
    return build_upsert_job(activity, ["event_day"], output, "activity")
