"""Tests comparing sketch estimates and the audit sample with exact results."""

from math import ceil, sqrt

import pytest

from seatkeeper.quality.audit_sample import STRATUM, roster_audit_sample
from seatkeeper.quality.estimates import (
    PERCENTILES,
    approx_age_quantiles,
    approx_heavy_keys,
    approx_students_by_area,
)
from seatkeeper.sources.tables import read_table
from seatkeeper.statements import load_statement
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    expected_table,
    collect_rows,
)
from tests.tables import override_tables


@pytest.fixture(params=["given", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_student_counts_are_within_two_percent(spark, folder):
    exact_counts = connect_duckdb(folder).sql("""
        SELECT ['cell', 'region', NULL, 'total'][grouping(cod_region, tipo_dependencia) + 1],
               cod_region, tipo_dependencia, count(*), count(DISTINCT sal_run)
        FROM enrollments WHERE sal_run IS NOT NULL GROUP BY ROLLUP (cod_region, tipo_dependencia)
    """)
    estimates = {
        row[:-1]: row[-1]
        for row in collect_rows(approx_students_by_area(spark, folder))
    }
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in exact_counts.fetchall()}, rel=0.02
    )


def test_age_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    ages_sql = f"""
        SELECT cod_nivel, list(DATE '2019-03-31' - born ORDER BY born DESC) FROM ({load_statement("typed_records")})
        WHERE born IS NOT NULL AND cod_nivel IS NOT NULL GROUP BY cod_nivel
    """
    ages_by_level = dict(connect_duckdb(folder).sql(ages_sql).fetchall())
    estimates = collect_rows(approx_age_quantiles(spark, folder))
    assert sorted(row[:3] for row in estimates) == [
        (level, percentile, len(ages_by_level[level]))
        for level in sorted(ages_by_level)
        for percentile in PERCENTILES
    ]
    for level, percentile, n, estimated_age in estimates:
        ranks = [
            rank
            for rank, age in enumerate(ages_by_level[level], start=1)
            if age == estimated_age
        ]
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.001 * n + 1


def test_heavy_hitters_are_exact_after_merging_sketches(spark, folder):
    exact_sql = """
        SELECT column_name, value, count(*) AS est_records,
               sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS n_total
        FROM (UNPIVOT (SELECT rbd, sal_run FROM enrollments) ON rbd, sal_run INTO NAME column_name VALUE value)
        GROUP BY column_name, value QUALIFY est_records * 1000 >= n_total
    """
    source = {"enrollments": read_table(spark, folder, "enrollments").repartition(5)}
    assert_matches_sql(approx_heavy_keys(spark, source), exact_sql, folder)


def test_audit_sample_has_exact_size_and_is_unbiased_and_deterministic(
    spark, crowded_spark, folder
):
    sample_df = roster_audit_sample(spark, folder)
    roster = (
        expected_table("roster_with_attributes", folder)
        .dropna(subset="sal_run")
        .set_index("sal_run")
        .sort_index()
    )
    strata = roster.groupby(list(STRATUM), dropna=False)
    roster = roster.assign(
        stratum=strata.ngroup(),
        n=strata.rbd_2019.transform("size"),
        rank=strata.cumcount() + 0.5,
    )
    sample_pdf = sample_df.toPandas().join(
        roster, on="sal_run", rsuffix="_roster", validate="one_to_one"
    )

    assert (sample_pdf.rbd_2019 == sample_pdf.rbd_2019_roster).all()
    stratum_sizes = roster.stratum.value_counts()
    assert sample_pdf.stratum.value_counts().to_dict() == {
        stratum: ceil(n / 100) for stratum, n in stratum_sizes.items()
    }
    assert sample_pdf.groupby("stratum").weight.sum().to_dict() == pytest.approx(
        stratum_sizes.to_dict()
    )
    assert (sample_pdf["rank"] / sample_pdf.n).mean() == pytest.approx(
        0.5, abs=1 / sqrt(len(sample_pdf))
    )

    repartitioned = override_tables(
        folder,
        enrollments=read_table(crowded_spark, folder, "enrollments").repartition(3),
    )
    assert_rows_equal(
        roster_audit_sample(crowded_spark, repartitioned), collect_rows(sample_df)
    )
