"""Test published files and stored tables under reruns, replays and failures."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from seatkeeper import RosterPlan
from seatkeeper.filesystem import Location
from seatkeeper.jobs.corrections import enrollment_corrections_merge
from seatkeeper.jobs.offer_updates import update_offer
from seatkeeper.jobs.outcomes import course_line_outcomes, enrollment_outcomes
from seatkeeper.jobs.roster_updates import (
    roster_refresh_on_offer_change,
    roster_upsert_corrections,
    get_or_create_roster_table,
)
from seatkeeper.operators.combine import join_matching_nulls
from seatkeeper.quality.duplicates import lookup_key_audit
from seatkeeper.sources.sinks import read_delimited, write_delimited, write_table
from seatkeeper.sources.stored_tables import Arrivals, BatchTable, KeyedTable
from seatkeeper.sources.tables import read_table
from seatkeeper.statements import compose_sql, load_statement
from tests.compare import assert_matches_sql, assert_rows_equal, physical_plan
from tests.example import read_output_text
from tests.tables import make_df, override_tables


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, key="bigint", value="string")


def make_failing_df(spark):
    """Return a DataFrame that fails a task after some of its rows have been written."""
    value = when(col("id") < 90, "new").otherwise(raise_error("lost midway"))
    return spark.range(100, numPartitions=4).select(
        col("id").alias("key"), value.alias("value")
    )


def count_last_batch_rows(spark, table_path) -> int:
    return spark.read.parquet(str(max((table_path / "batches").iterdir()))).count()


def test_delimited_output_is_sorted_across_part_files_and_round_trips(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [
        (None, " Ñ "),
        (10, 'a|"b"'),
        (9, "x\ny"),
        (-1, None),
        (11, "C:\\"),
        (12, "x\r\ny"),
    ]
    write_delimited(make_key_value_df(session, *rows), f"{tmp_path}/out.csv", ["key"])
    assert len(list((tmp_path / "out.csv").glob("part-*"))) > 1
    assert read_output_text(tmp_path / "out.csv").startswith(
        'key|value\n-1|\n9|"x\ny"\n10|"a|""b"""\n11|C:\\\n'
    )
    assert_rows_equal(
        read_delimited(session, f"{tmp_path}/out.csv", "key bigint, value string"), rows
    )


def test_rerun_overwrites_output_and_failed_write_preserves_it(spark, tmp_path):
    path = f"{tmp_path}/table.parquet"
    write_table(make_key_value_df(spark, (1, "first")), path)
    write_table(make_key_value_df(spark, (2, "second")), path)
    with pytest.raises(Exception, match="lost midway"):
        write_table(make_failing_df(spark), path)
    assert_rows_equal(spark.read.parquet(path), [(2, "second")])
    (superseded_path,) = (tmp_path / "_superseded").iterdir()
    assert_rows_equal(spark.read.parquet(str(superseded_path)), [(1, "first")])


def test_previous_output_is_restored_if_staging_rename_fails(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/table.parquet"
    original_move_to = Location.move_to
    write_table(make_key_value_df(spark, (1, "first")), path)

    def fail_on_staging_move(location, target):
        if "_staging" in str(location):
            raise OSError("the store is away")
        original_move_to(location, target)

    monkeypatch.setattr(Location, "move_to", fail_on_staging_move)
    with pytest.raises(OSError, match="away"):
        write_table(make_key_value_df(spark, (2, "second")), path)
    assert_rows_equal(spark.read.parquet(path), [(1, "first")])


def test_small_batches_avoid_full_table_rewrite_and_scan(spark, tmp_path):
    table, state = (
        KeyedTable(
            spark,
            str(tmp_path),
            make_key_value_df(spark).schema,
            ["key"],
            compact_after=3,
        ),
        {},
    )
    for changes in [
        dict.fromkeys(range(100), "old"),
        {1: "a"},
        {2: None},
        {1: "b"},
        {None: "c"},
        {3: None},
        {2: "d"},
    ]:
        table.upsert(
            make_key_value_df(spark, *changes.items()),
            delete_where=col("value").isNull(),
        )
        state |= changes
    assert_rows_equal(
        table.read(), [(key, value) for key, value in state.items() if value]
    )
    assert (
        max(
            commit.n_rows
            for commit in BatchTable(spark, str(tmp_path), None).commits()[1:]
        )
        == 4
    )
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3

    filtered_df = table.read(
        only=Arrivals.of(make_key_value_df(spark, (1, ""), (3, ""), (7, "")), ["key"])
    )
    assert_rows_equal(filtered_df, [(1, "b"), (7, "old")])
    assert "GreaterThanOrEqual(key,1), LessThanOrEqual(key,7)" in physical_plan(
        filtered_df, "formatted"
    )


def test_most_unchanged_rows_skip_join_after_large_upsert(spark, tmp_path, monkeypatch):
    def make_range_df(step: int, value: str):
        return spark.range(0, 500_000, step, 2).selectExpr(
            "nullif(id, 0) as key", f"'{value}' as value"
        )

    def join_spy(left_df, *args):
        join_row_counts.append(left_df.count())
        return join_matching_nulls(left_df, *args)

    table = KeyedTable(spark, str(tmp_path), make_key_value_df(spark).schema, ["key"])
    join_row_counts = []
    table.upsert(make_range_df(1, "old"))
    table.upsert(make_range_df(5, "new"), delete_where=col("key") == 5)
    monkeypatch.setattr(
        "seatkeeper.sources.stored_tables.join_matching_nulls", join_spy
    )
    counts_df = table.read().groupBy("value", col("key") % 5 == 0).count()
    assert_rows_equal(
        counts_df, [("old", False, 400_000), ("new", True, 99_998), ("new", None, 1)]
    )
    assert 100_000 <= sum(join_row_counts) < 140_000


def test_keyed_table_matches_dict_across_upserts_deletes_and_compaction(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), make_key_value_df(spark).schema, ["key"], compact_after=3
    )
    batches = [
        {1: "a", None: "b", 2: "c"},
        {1: None, 3: "d"},
        {None: "e"},
        {1: "f", 2: None},
        {None: None},
        {2: "g"},
    ]
    snapshots = [{}]
    for changes in batches:
        table.upsert(
            make_key_value_df(spark, *changes.items()),
            delete_where=col("value").isNull(),
        )
        snapshots.append(
            {key: value for key, value in (snapshots[-1] | changes).items() if value}
        )
    for batch_id, snapshot in enumerate(snapshots):
        assert_rows_equal(table.read(before=batch_id), snapshot.items())
    assert not any("0000000000-" in file for file in table.read().inputFiles())


def test_keyed_table_ignores_failed_and_replayed_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), make_key_value_df(spark).schema, ["key"])
    table.upsert(make_key_value_df(spark, (1, "kept")), batch=0)
    table.upsert(make_key_value_df(spark, (1, "replayed")), batch=0)
    with pytest.raises(Exception, match="lost midway"):
        table.upsert(make_failing_df(spark), batch=1)
    assert_rows_equal(table.read(), [(1, "kept")])
    table.upsert(make_key_value_df(spark, (2, "retried")), batch=1)
    assert_rows_equal(table.read(), [(1, "kept"), (2, "retried")])


def test_update_offer_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    lines_df = read_table(spark, awkward, "course_lines")
    early_df = lines_df.filter("src_order < 2000")
    late_df = lines_df.filter("src_order >= 2000")
    assert_matches_sql(
        update_offer(spark, awkward, [late_df, early_df, late_df], tmp_path),
        load_statement("winning_lines"),
        awkward,
    )
    assert count_last_batch_rows(spark, tmp_path / "offer") == 0


def test_corrections_merge_is_order_independent_and_idempotent(
    spark, awkward, tmp_path
):
    deliveries_df = read_table(spark, awkward, "deliveries")
    is_recent = col("sent_at") >= "2019-01-03"
    for batch_df in (
        deliveries_df.filter(is_recent),
        deliveries_df.filter(~is_recent),
        deliveries_df,
    ):
        merged_df = enrollment_corrections_merge(
            spark, override_tables(awkward, deliveries=batch_df), tmp_path
        )
    assert_matches_sql(
        merged_df, load_statement("enrollment_corrections_merge"), awkward
    )
    assert count_last_batch_rows(spark, tmp_path / "enrollments") == 0
    quarantined_sql = compose_sql(
        "-- uses: loaded_records\nFROM loaded_records WHERE sal_run IS NULL OR rbd IS NULL"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/quarantined_records.parquet"),
        quarantined_sql,
        awkward,
    )


def test_prefiltering_records_preserves_all_corrections(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr("seatkeeper.operators.sieve.MIN_KEYS", 1)
    merged_df = enrollment_corrections_merge(spark, awkward, tmp_path)
    assert_matches_sql(
        merged_df, load_statement("enrollment_corrections_merge"), awkward
    )


@pytest.mark.parametrize("order", [1, -1])
def test_roster_corrections_are_applied_exactly_once_across_runs(
    spark, awkward, tmp_path, order
):
    deliveries_df = read_table(spark, awkward, "deliveries")
    for condition in ["sent_at < '2019-01-03'", "sent_at >= '2019-01-03'"][::order]:
        roster_upsert_corrections(
            spark,
            override_tables(awkward, deliveries=deliveries_df.filter(condition)),
            tmp_path,
        )
    quarantined_sql = compose_sql(
        "-- uses: csv_load_audit\nSELECT file_id FROM csv_load_audit WHERE status <> 'loaded'"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/quarantined_files.parquet").select("file_id"),
        quarantined_sql,
        awkward,
    )
    assert_rows_equal(
        roster_upsert_corrections(spark, awkward, tmp_path).select("change").distinct(),
        [("same",)],
    )
    expected_sql = """-- uses: roster_upsert_corrections
        SELECT sal_run, rbd_2019, cod_nivel_2019 FROM roster_upsert_corrections WHERE change <> 'delete'"""
    assert_matches_sql(
        get_or_create_roster_table(RosterPlan(spark, awkward), str(tmp_path)).read(),
        compose_sql(expected_sql),
        awkward,
    )


def test_refresh_updates_roster_to_match_computed_offer(spark, awkward, tmp_path):
    roster_refresh_on_offer_change(spark, awkward, tmp_path)
    roster = get_or_create_roster_table(RosterPlan(spark, awkward), str(tmp_path))
    assert_matches_sql(roster.read(), load_statement("chained_offer_roster"), awkward)


@pytest.mark.parametrize(
    ("job", "table", "rejects", "kept"),
    [
        (enrollment_outcomes, "enrollments", "rejected_records", "seated"),
        (course_line_outcomes, "course_lines", "rejected_lines", "offered"),
    ],
)
def test_rejected_rows_are_written_with_raw_values(
    spark, awkward, tmp_path, job, table, rejects, kept
):
    job(spark, awkward, tmp_path)
    expected_sql = f"""-- uses: {job.__name__}
        SELECT raw.*, outcome FROM {table} raw JOIN {job.__name__} USING (src_order) WHERE outcome <> '{kept}'"""
    rejected_df = spark.read.parquet(f"{tmp_path}/{rejects}.parquet").drop(
        "stage", "winner_src_order"
    )
    assert_matches_sql(rejected_df, compose_sql(expected_sql), awkward)


def test_key_audit_reports_fatal_duplicates_without_raising(spark, awkward, tmp_path):
    source = override_tables(
        awkward,
        schools=make_df(spark, [(5, "a"), (5, "b")], rbd="bigint", nombre="string"),
    )
    assert_rows_equal(
        lookup_key_audit(spark, source, tmp_path).filter("stops_job"),
        [("schools", 2, 1, 1, 1, True)],
    )
    duplicates_df = spark.read.parquet(f"{tmp_path}/repeated_keys.parquet")
    assert_rows_equal(
        duplicates_df.filter("table_name = 'schools'"), [("schools", '{"rbd":5}', 2)]
    )
