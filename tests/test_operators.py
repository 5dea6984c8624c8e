"""Test the DataFrame operators against brute-force results on skewed data, where one key has a third of the rows."""

import re
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from seatkeeper import IntegrityError
from seatkeeper.operators.best import deduplicate_by_preference, top_n_per_key
from seatkeeper.operators.keys import (
    KeyConstraint,
    require_unique,
    materialize_validated,
)
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import checkpoint_with_metrics, stored
from seatkeeper.operators.sequence import add_group_positions
from seatkeeper.session import broadcast_limit, run_concurrently
from tests.compare import assert_rows_equal, largest_partition_fraction, physical_plan
from tests.tables import make_df

N_ROWS = 6000


def make_skewed_rows(hot_key: int | None) -> list[tuple]:
    rng = Random(1)
    keys = [hot_key if i % 3 == 0 else rng.randrange(1, 2000) for i in range(N_ROWS)]
    return [
        (key, rng.choice([None, 1, 2]), i, rng.randint(1, 3))
        for i, key in enumerate(keys)
    ]


def make_skewed_df(session, hot_key: int | None):
    return make_df(
        session,
        make_skewed_rows(hot_key),
        key="bigint",
        grade="bigint",
        src_order="bigint",
        copies="bigint",
    )


def nulls_first_key(*values):
    return [(value is not None, value) for value in values]


def groups(hot_key: int | None, descending: bool) -> list[list[tuple]]:
    sorted_rows = sorted(
        make_skewed_rows(hot_key),
        key=lambda row: nulls_first_key(*row),
        reverse=descending,
    )
    return [list(rows) for _, rows in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.fixture
def wide_spark(spark):
    """Return a session that does not coalesce shuffle partitions, so partition skew can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.seatkeeper.hotKeyRows", "50")
    return session


@pytest.mark.parametrize("session_name", ["spark", "crowded_spark"])
@pytest.mark.parametrize(("hot_key", "descending"), [(0, False), (None, True)])
def test_group_positions_match_brute_force(request, session_name, hot_key, descending):
    expected = []
    for group in groups(hot_key, descending):
        position = 0
        previous = None
        group_size = sum(row[3] for row in group)
        for row in group:
            position += row[3]
            expected.append((*row, position, group_size, previous))
            previous = row[2]

    df = make_skewed_df(request.getfixturevalue(session_name), hot_key)
    order_by = ["grade", "src_order"]
    result_df = add_group_positions(
        df,
        ["key"],
        order_by,
        descending=descending,
        previous=["src_order"],
        weight="copies",
    )
    assert_rows_equal(
        result_df.withColumn("previous", col("previous.src_order")), expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_group_positions_spread_skewed_group_across_partitions(wide_spark, keys):
    assert (
        largest_partition_fraction(
            add_group_positions(
                make_skewed_df(wide_spark, 0), keys, ["grade", "src_order"]
            )
        )
        < 0.1
    )


@pytest.mark.parametrize("session_name", ["spark", "crowded_spark"])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_null_keys_whether_broadcast_or_salted(
    request, session_name, how
):
    session = request.getfixturevalue(session_name)
    names = {key: f"name {key}" for key in [None, *range(0, 2000, 2)]}
    expected = {
        "left": [(*row, names.get(row[0])) for row in make_skewed_rows(None)],
        "inner": [
            (*row, names[row[0]]) for row in make_skewed_rows(None) if row[0] in names
        ],
        "semi": [row for row in make_skewed_rows(None) if row[0] in names],
        "anti": [row for row in make_skewed_rows(None) if row[0] not in names],
    }
    lookup = Lookup.computed(
        make_df(session, list(names.items()), key="bigint", name="string"), ["key"]
    )
    assert_rows_equal(lookup.attach(make_skewed_df(session, None), how), expected[how])


def test_lookup_spreads_hot_key_across_partitions(wide_spark):
    lookup = Lookup.computed(wide_spark.range(2000).toDF("key"), ["key"])
    assert (
        largest_partition_fraction(
            lookup.attach(make_skewed_df(wide_spark, 0), "inner")
        )
        < 0.1
    )


@pytest.mark.parametrize(
    ("width", "join"),
    [(10, "BroadcastHash"), (10_000, "ShuffledHash"), (100_000, "SortMerge")],
)
def test_join_strategy_depends_on_lookup_bytes_not_row_count(spark, width, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    names_df = make_df(
        session, [(0, "x" * width), (-1, "y" * width)], key="bigint", name="string"
    )
    joined_df = Lookup.computed(names_df, ["key"]).attach(
        make_skewed_df(session, 0), "inner"
    )
    assert re.search(r"(\w+)Join", physical_plan(joined_df))[1] == join
    assert joined_df.count() == N_ROWS / 3


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("512", 512), ("10485760b", 10 << 20), ("2GB", 2 << 30)],
)
def test_broadcast_limit_reads_session_config(spark, setting, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert broadcast_limit(session) == limit


def test_deduplicate_and_top_n_keep_highest_ranked_rows(spark):
    df = make_skewed_df(spark, None)
    preference = struct("grade", "src_order")
    deduplicated_df = deduplicate_by_preference(
        df, ["key"], preference, ["src_order"], n=count("*")
    )
    assert_rows_equal(
        deduplicated_df,
        [(group[0][0], group[0][2], len(group)) for group in groups(None, True)],
    )
    expected = [
        (*row, position)
        for group in groups(None, True)
        for position, row in enumerate(group[:2], start=1)
    ]
    assert_rows_equal(top_n_per_key(df, ["key"], preference, 2), expected)


def test_require_unique_reports_duplicate_count_and_example_key(spark):
    df = make_df(spark, [(1,), (None,), (None,), (None,)], key="bigint")
    with pytest.raises(
        IntegrityError,
        match=r"pupils repeats 1 key\(s\) in 2 surplus row\(s\), such as {'key': None}",
    ):
        require_unique(
            KeyConstraint("fine", df.distinct(), ["key"]),
            KeyConstraint("pupils", df, ["key"]),
        )


def test_materialize_validated_rejects_duplicate_keys_and_null_required_values(spark):
    df = make_df(
        spark, [(1, 5), (None, 5), (None, 5), (2, None)], key="bigint", seat="bigint"
    )
    with pytest.raises(IntegrityError, match="list repeats its key in 2 row"):
        materialize_validated(KeyConstraint("list", df, ["key"]), ["seat"])
    with pytest.raises(IntegrityError, match="list has no seat in 1 row"):
        materialize_validated(KeyConstraint("list", df.distinct(), ["key"]), ["seat"])
    assert_rows_equal(
        materialize_validated(KeyConstraint("list", df.distinct(), ["key"]), []).rows,
        [(1, 5), (None, 5), (2, None)],
    )


def test_intermediate_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    table = stored(session.range(10), total=F.sum("id"))
    assert (table.n_rows, table.totals) == (10, {"total": 45})
    assert all(str(tmp_path) in file for file in table.rows.inputFiles())
    assert checkpoint_with_metrics(table.rows.filter("id > 99")).n_rows == 0


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "done") == [5, "done"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
