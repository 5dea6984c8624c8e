"""Streaming jobs for enrollment records. `source` provides the static tables and `output` is the job's folder.

Roster rules are applied to each micro-batch as to a static table, using only the routes for that batch's schools.
Each batch reads the stored tables as they were before it, so replaying it after a restart does not double count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit
from pyspark.sql.types import DateType, LongType, StructField, StructType

from seatkeeper.operators.combine import sum_by_key
from seatkeeper.operators.scratch import checkpoint_with_metrics, stored
from seatkeeper.plans.roster import SEAT, RosterPlan, seat_priority, typed_records
from seatkeeper.reports.funnels import RECORD_COUNTS, record_count_exprs
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.session import run_concurrently
from seatkeeper.sources.schemas import RECORD_COLUMNS
from seatkeeper.sources.stored_tables import Arrivals, BatchTable, KeyedTable
from seatkeeper.sources.tables import Source
from seatkeeper.streaming.job import StreamJob


def roster_stream(
    enrollments: DataFrame, source: Source, output: str, rules: Rules = RULES_2019
) -> StreamJob:
    """Maintain the roster table. A student's seat changes only when a higher-priority record arrives."""
    plan = RosterPlan(enrollments.sparkSession, source, rules)
    roster = _open_roster_table(enrollments, output)

    def process_batch(records: DataFrame, batch: int) -> None:
        roster.upsert(_get_roster_updates(plan, roster, records, batch), batch)

    return StreamJob(
        _needed(enrollments),
        "append",
        process_batch,
        output,
        lambda: roster.read().drop("joined"),
    )


def funnel_stream(
    enrollments: DataFrame, source: Source, output: str, rules: Rules = RULES_2019
) -> StreamJob:
    """Maintain running counts of raw, active, eligible and continuing records per region."""
    spark = enrollments.sparkSession
    plan = RosterPlan(spark, source, rules)
    funnel = KeyedTable(
        spark,
        f"{output}/funnel",
        _long_schema("cod_region", *RECORD_COUNTS),
        ["cod_region"],
    )

    def process_batch(records: DataFrame, batch: int) -> None:
        funnel.add(
            plan.narrowed_to(records)
            .assessed()
            .groupBy("cod_region")
            .agg(*record_count_exprs()),
            batch,
        )

    return StreamJob(
        _needed(enrollments, "cod_region"), "append", process_batch, output, funnel.read
    )


def double_enrollment_stream(enrollments: DataFrame, output: str) -> StreamJob:
    """Write an alert as soon as a student is active at a second school, and update it for each additional school.

    Each student's schools are tracked in a stored table, so memory use does not grow with the number of students.
    """
    spark = enrollments.sparkSession
    active = (
        typed_records(enrollments)
        .filter(col("active") & col("sal_run").isNotNull())
        .select("sal_run", "rbd")
    )
    attendance = BatchTable(spark, f"{output}/attendance", active.schema)
    schema = _build_multi_school_alerts(active.withColumn("known", lit(False))).schema
    alerts = KeyedTable(spark, f"{output}/alerts", schema, ["sal_run"])

    def process_batch(records: DataFrame, batch: int) -> None:
        student_schools = stored(_get_attended_schools(attendance, records, batch)).rows
        run_concurrently(
            records.sparkSession,
            lambda: attendance.append(student_schools.filter("not known"), batch),
            lambda: alerts.upsert(_build_multi_school_alerts(student_schools), batch),
        )

    return StreamJob(active, "append", process_batch, output, alerts.read)


def seat_demand_stream(
    enrollments: DataFrame, source: Source, output: str, rules: Rules = RULES_2019
) -> StreamJob:
    """Maintain guaranteed seat counts per school and level, releasing the old seat when a student is reassigned."""
    spark = enrollments.sparkSession
    plan = RosterPlan(spark, source, rules)
    roster = _open_roster_table(enrollments, output)
    demand = KeyedTable(
        spark, f"{output}/demand", _long_schema(*SEAT, "n_students"), SEAT
    )

    def process_batch(records: DataFrame, batch: int) -> None:
        updates = checkpoint_with_metrics(
            _get_roster_updates(plan, roster, records, batch)
        ).rows
        deltas = sum_by_key(
            [
                _seat_count_deltas(updates, 1),
                _seat_count_deltas(updates.dropna(subset="held").select("held.*"), -1),
            ],
            SEAT,
        )
        run_concurrently(
            records.sparkSession,
            lambda: roster.upsert(updates, batch),
            lambda: demand.add(
                deltas.filter(col("n_students") != 0),
                batch,
                delete_where=col("n_students") == 0,
            ),
        )

    return StreamJob(_needed(enrollments), "append", process_batch, output, demand.read)


def _needed(enrollments: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the required columns explicitly, since Spark cannot prune columns through `foreachBatch`."""
    return enrollments.select("src_order", *RECORD_COLUMNS, *extra_columns)


def _long_schema(*names: str) -> StructType:
    return StructType([StructField(name, LongType()) for name in names])


def _get_attended_schools(
    attendance: BatchTable, records: DataFrame, batch: int
) -> DataFrame:
    """Return distinct student-school pairs for the batch's students, flagging those from earlier batches as `known`."""
    pairs = records.withColumn("known", lit(False))
    if commits := attendance.commits(batch):
        students = Arrivals.of(records.select("sal_run").distinct(), ["sal_run"])
        pairs = pairs.unionByName(
            students.matching(attendance.read(commits)).withColumn("known", lit(True))
        )
    return pairs.groupBy("sal_run", "rbd").agg(bool_or("known").alias("known"))


def _build_multi_school_alerts(student_schools: DataFrame) -> DataFrame:
    """Return students enrolled at multiple schools, at least one of which is new."""
    students = student_schools.groupBy("sal_run").agg(
        count("rbd").alias("n_schools"),
        F.min("rbd").alias("lowest_rbd"),
        F.max("rbd").alias("highest_rbd"),
        bool_and("known").alias("known"),
    )
    return students.filter("n_schools > 1 and not known").drop("known")


def _open_roster_table(enrollments: DataFrame, output: str) -> KeyedTable:
    """Open the roster table, including the columns needed to rank stored rows against later candidates."""
    fields = [
        enrollments.schema["sal_run"],
        *_long_schema(*SEAT, "src_order"),
        StructField("joined", DateType()),
    ]
    return KeyedTable(
        enrollments.sparkSession, f"{output}/roster", StructType(fields), ["sal_run"]
    )


def _get_roster_updates(
    plan: RosterPlan, roster: KeyedTable, records: DataFrame, batch: int
) -> DataFrame:
    return roster.improvements(
        plan.narrowed_to(records).winners("src_order", "joined"), seat_priority(), batch
    )


def _seat_count_deltas(students: DataFrame, delta: int) -> DataFrame:
    return students.select(*SEAT, lit(delta).cast("bigint").alias("n_students"))
