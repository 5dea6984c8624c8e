"""Test that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import inspect
import os
from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seatkeeper import IntegrityError, RosterPlan
from seatkeeper.catalog import stream_jobs
from seatkeeper.errors import MissingColumnsError
from seatkeeper.sources.schemas import SCHEMAS
from seatkeeper.sources.stored_tables import BatchTable, KeyedTable
from seatkeeper.statements import load_statement
from seatkeeper.streaming.job import StreamJob, read_stream
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.example import RAW_FILES, write_example
from tests.tables import make_arrow_table, make_df


def get_stream_inputs(job_name: str) -> list[str]:
    return [
        table
        for table in inspect.signature(stream_jobs()[job_name]).parameters
        if table in SCHEMAS
    ]


def build_stream_job(spark, job_name: str, source, base_dir: Path) -> StreamJob:
    kwargs = {
        table: read_stream(spark, f"{base_dir}/landing", table)
        for table in get_stream_inputs(job_name)
    }
    if "source" in inspect.signature(stream_jobs()[job_name]).parameters:
        kwargs["source"] = source
    return stream_jobs()[job_name](**kwargs, output=f"{base_dir}/output")


def land(base_dir: Path, table: str, rows: list[tuple]) -> None:
    landing_dir = base_dir / "landing" / table
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows), landing_dir / f"{file_index}.parquet"
    )
    # Backdate every file after the first to the epoch to simulate worst-case late arrival.
    if file_index:
        os.utime(landing_dir / f"{file_index}.parquet", (0, 0))


def record(
    src_order: int, student_id: int, rbd: int, joined: str, withdrawn: str | None = None
) -> tuple:
    return (
        src_order,
        student_id,
        rbd,
        joined,
        withdrawn,
        110,
        1,
        "2011-05-05",
        13,
        1,
        None,
    )


def with_crash_after_save(job: StreamJob) -> StreamJob:
    def save_then_crash(batch_df, batch_id):
        job.save(batch_df, batch_id)
        raise RuntimeError("stopped before the progress was saved")

    return replace(job, save=save_then_crash)


@pytest.mark.parametrize("name", stream_jobs())
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    crowded_spark, awkward, tmp_path, name
):
    rows_by_table = {}
    for table in get_stream_inputs(name):
        rows_by_table[table] = [
            tuple(row.values())
            for row in pq.read_table(f"{awkward}/{table}.parquet").to_pylist()
        ]
        Random(2).shuffle(rows_by_table[table])

    def prepare_batch(batch_index: int) -> StreamJob:
        for table, rows in rows_by_table.items():
            land(tmp_path, table, rows[batch_index::3])
        return build_stream_job(crowded_spark, name, awkward, tmp_path)

    prepare_batch(0).catch_up()
    with pytest.raises(StreamingQueryException, match="before the progress was saved"):
        with_crash_after_save(prepare_batch(1)).catch_up()
    assert_matches_sql(prepare_batch(2).catch_up(), load_statement(name), awkward)


def test_alert_is_written_in_the_batch_that_triggers_it(spark, tmp_path):
    batches = [
        (
            [
                record(1, 7, 100, "2018-03-01"),
                record(2, 7, 100, "2018-04-01"),
                record(3, 7, 50, "", "2018-05-01"),
            ],
            [],
        ),
        ([record(4, 7, 200, "2018-06-01")], [(7, 2, 100, 200)]),
        ([record(5, 7, 300, "2018-07-01")], [(7, 3, 100, 300)]),
    ]
    for records, expected_alerts in batches:
        land(tmp_path, "enrollments", records)
        assert_rows_equal(
            build_stream_job(
                spark, "double_enrollment_stream", None, tmp_path
            ).catch_up(),
            expected_alerts,
        )


@pytest.fixture
def plain_spark(spark):
    """Return a session with no state store provider configured."""
    session = spark.newSession()
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    return session


def get_state_operators(job: StreamJob) -> list:
    query = job.start(availableNow=True)
    query.awaitTermination()
    return query.lastProgress["stateOperators"]


def test_alert_stream_deduplicates_attendance_without_state_operators(
    plain_spark, tmp_path
):
    for schools in ([100, 100, 200], [200, 100]):
        land(
            tmp_path,
            "enrollments",
            [record(n, 7, rbd, "2018-03-01") for n, rbd in enumerate(schools)],
        )
        job = build_stream_job(plain_spark, "double_enrollment_stream", None, tmp_path)
        assert get_state_operators(job) == []
    assert_rows_equal(job.result(), [(7, 2, 100, 200)])
    for table, n_rows in {"attendance": [2, 0], "alerts": [1, 0]}.items():
        assert [
            commit.n_rows
            for commit in BatchTable(
                plain_spark, f"{job.folder}/{table}", None
            ).commits()
        ] == n_rows


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    plain_spark, tmp_path
):
    land(tmp_path, "declaration_log", [(1, 100, 5, None, 1)])
    (state_operator,) = get_state_operators(
        build_stream_job(plain_spark, "latest_version_stream", None, tmp_path)
    )
    assert "rocksdbSstFileSize" in state_operator["customMetrics"]
    assert (
        plain_spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def test_seat_is_released_after_crash_between_writes(spark, tmp_path, monkeypatch):
    land(tmp_path, "enrollments", [record(1, 7, 100, "2018-03-01")])
    job = build_stream_job(
        spark, "seat_demand_stream", write_example(tmp_path), tmp_path
    )
    assert_rows_equal(job.catch_up(), [(100, 2, 1)])

    land(tmp_path, "enrollments", [record(2, 7, 200, "2018-08-01")])
    original_upsert = KeyedTable.upsert

    def fail_on_demand_upsert(table, *args, **kwargs):
        if "n_students" in table.columns:
            raise RuntimeError("stopped between the writes")
        original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="between the writes"
    ):
        patch.setattr(KeyedTable, "upsert", fail_on_demand_upsert)
        job.catch_up()
    assert_rows_equal(job.catch_up(), [(200, 2, 1)])


@pytest.mark.parametrize(
    ("name", "table"), [("roster_stream", "level_codes"), ("offer_stream", "schools")]
)
def test_lookup_keys_are_validated_before_stream_starts(spark, tmp_path, name, table):
    for input_table in get_stream_inputs(name):
        land(tmp_path, input_table, [])
    csv_with_duplicate = RAW_FILES[table] + RAW_FILES[table].splitlines()[-1]
    with pytest.raises(IntegrityError, match=table):
        build_stream_job(
            spark,
            name,
            write_example(tmp_path, **{table: csv_with_duplicate}),
            tmp_path,
        )


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("roster_stream", "enrollments", "fecha_retiro"),
        ("funnel_stream", "enrollments", "cod_region"),
        ("latest_version_stream", "declaration_log", "cargado_vitrina"),
        ("delivery_stream", "deliveries", "content"),
    ],
)
def test_missing_column_fails_stream_until_file_is_replaced(
    spark, awkward, tmp_path, name, table, column
):
    full_table = pq.read_table(f"{awkward}/{table}.parquet")
    landing_path = tmp_path / "landing" / table / "short.parquet"
    landing_path.parent.mkdir(parents=True)
    pq.write_table(full_table.drop_columns(column), landing_path)
    with pytest.raises(
        MissingColumnsError, match=f"{table}: .*short.parquet lacks the column {column}"
    ):
        build_stream_job(spark, name, awkward, tmp_path).catch_up()

    unused_columns = {"note", "tipo_dependencia"} & set(full_table.column_names)
    pq.write_table(full_table.drop_columns(unused_columns), landing_path)
    assert_matches_sql(
        build_stream_job(spark, name, awkward, tmp_path).catch_up(),
        load_statement(name),
        awkward,
    )


def test_routes_are_filtered_to_schools_in_batch(crowded_spark, awkward):
    plan = RosterPlan(crowded_spark, awkward)
    batch_plan = plan.narrowed_to(
        make_df(
            crowded_spark, [record(1, 7, 1, "2018-03-01")], **SCHEMAS["enrollments"]
        )
    )
    assert_rows_equal(
        batch_plan.routes.rows, plan.routes.rows.filter("rbd = 1").collect()
    )
    assert batch_plan.routes.n_bytes < plan.routes.n_bytes / 10


def test_only_top_ranked_lines_of_unpublished_declarations_are_buffered(
    spark, tmp_path
):
    def get_commit_row_counts(table: str) -> list[int]:
        return [
            commit.n_rows
            for commit in BatchTable(
                spark, f"{tmp_path}/output/{table}", None
            ).commits()
        ]

    for batch_id, flags in enumerate([[0], [1, 1], [0, 1]]):
        src_orders = range(100 * batch_id, 100 * batch_id + 100)
        land(
            tmp_path,
            "course_lines",
            [(n, 5, 100, None, 110, 1, "0", 3, 1, str(n + 1)) for n in src_orders],
        )
        land(
            tmp_path,
            "declaration_log",
            [(n, 100, 5, None, flag) for n, flag in zip(src_orders, flags)],
        )
        if not batch_id:
            job = build_stream_job(
                spark, "offer_stream", write_example(tmp_path), tmp_path
            )
        assert_rows_equal(
            job.catch_up(), [(100, 1, 9001, src_orders.stop, 5)] if batch_id else []
        )
    # One line is buffered, then deleted when its declaration is published. Later lines are not buffered.
    assert (get_commit_row_counts("waiting"), get_commit_row_counts("published")) == (
        [1, 1, 0],
        [0, 1, 0],
    )
