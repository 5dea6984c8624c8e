"""Evaluate the models on held-out data and against simple baselines."""

from collections import Counter
from datetime import date, timedelta
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from seatkeeper.functions.columns import deterministic_uniform
from seatkeeper.models.levels import level_imputation_model
from seatkeeper.models.linkage import (
    unidentified_children_seats,
    unidentified_record_linkage,
)
from seatkeeper.models.local_areas import transfer_communities
from seatkeeper.models.school_profiles import SHARES, school_profile_clusters
from seatkeeper.models.seats import declared_seats_model
from seatkeeper.models.split import held_out
from seatkeeper.models.withdrawal import withdrawal_risk_model
from seatkeeper.sources.schemas import SCHEMAS
from seatkeeper.sources.tables import read_table
from seatkeeper.statements import load_statement
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    expected_table,
    collect_rows,
)
from tests.example import write_example
from tests.tables import PLACEHOLDER_STUDENT_ID, make_df, override_tables


def area_under_roc(score: pd.Series, label: pd.Series) -> float:
    n_positive = label.sum()
    return (score.rank()[label].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~label).sum()
    )


def assert_holdout_fraction(pdf: pd.DataFrame, split_key: str) -> None:
    flags = pdf.groupby(split_key).held_out.agg(["min", "max"])
    assert flags["min"].equals(flags["max"])
    assert 0.15 <= flags["min"].mean() <= 0.25


def regular_records(data_dir: str) -> pd.DataFrame:
    return (
        expected_table("typed_records", data_dir)
        .query("regular and sal_run.notna()")
        .set_index("src_order")
    )


def test_withdrawal_risk_is_calibrated_and_beats_per_level_baseline(spark, given):
    scored = withdrawal_risk_model(spark, given).toPandas().set_index("src_order")
    records = regular_records(given)
    assert sorted(scored.index) == sorted(records.index)
    assert_holdout_fraction(scored, "sal_run")

    scored["level"] = records.cod_nivel.fillna(-99)
    test = scored[scored.held_out]
    train = scored[~scored.held_out]
    baseline = test.level.map(train.groupby("level").withdrawn.mean())
    assert test.risk.mean() == pytest.approx(test.withdrawn.mean(), abs=0.01)
    assert (
        area_under_roc(test.risk, test.withdrawn)
        > area_under_roc(baseline, test.withdrawn) + 0.05
    )


def test_withdrawal_risk_does_not_leak_holdout_labels(spark, awkward):
    relabeled_df = read_table(spark, awkward, "enrollments").withColumn(
        "fecha_retiro",
        when(held_out("sal_run"), "2018-06-01").otherwise(col("fecha_retiro")),
    )
    before, after = (
        dict(
            collect_rows(
                withdrawal_risk_model(spark, source).select("src_order", "risk")
            )
        )
        for source in (awkward, override_tables(awkward, enrollments=relabeled_df))
    )
    assert all(0 < risk < 1 for risk in before.values())
    assert after == pytest.approx(before)


def test_withdrawal_risk_uses_rare_values_of_high_cardinality_feature(spark, awkward):
    outcomes = (
        [(code, None) for code in range(1050) for _ in range(12)]
        + [(-1, "2018-06-01")] * 10
        + [(-2, None)] * 10
    )
    rows = [
        (n, n, 1, None, withdrawn, 110, 1, None, 13, code, None)
        for n, (code, withdrawn) in enumerate(outcomes)
    ]
    source = override_tables(
        awkward, enrollments=make_df(spark, rows, **SCHEMAS["enrollments"])
    )
    risk = dict(
        collect_rows(withdrawal_risk_model(spark, source).select("src_order", "risk"))
    )
    assert risk[len(rows) - 11] > 100 * risk[len(rows) - 1]


def test_level_imputation_beats_age_baseline(spark, given):
    predicted = level_imputation_model(spark, given).toPandas().set_index("src_order")
    records = regular_records(given).query("born.notna()")
    assert sorted(predicted.index) == sorted(records.index)
    assert_holdout_fraction(predicted, "sal_run")

    labeled = predicted.assign(age=records.age_2019).dropna(subset="cod_nivel")
    test = labeled[labeled.held_out]
    train = labeled[~labeled.held_out]
    baseline = test.age.map(
        train.groupby("age").cod_nivel.agg(lambda levels: levels.mode().min())
    )
    assert set(predicted.predicted_nivel) <= set(train.cod_nivel)
    assert (test.predicted_nivel == test.cod_nivel).mean() > (
        baseline == test.cod_nivel
    ).mean()


def test_expected_seats_beat_fixed_ratio_baseline(spark, given):
    result_df = declared_seats_model(spark, given)
    expected_sql = f"SELECT * EXCLUDE (vacancies, overbooked) FROM ({load_statement('seat_balance')}) WHERE seats * guaranteed > 0"
    assert_matches_sql(
        result_df.select("rbd", "cod_nivel", "seats", "guaranteed"), expected_sql, given
    )

    levels = result_df.toPandas()
    assert_holdout_fraction(levels, "rbd")
    log_error = np.log(levels.seats / levels.expected_seats)
    log_ratio = np.log(levels.seats / levels.guaranteed)
    baseline_error = log_ratio - log_ratio[~levels.held_out].mean()
    assert (log_error[levels.held_out] ** 2).mean() < (
        baseline_error[levels.held_out] ** 2
    ).mean()
    assert levels.suspicious.equals(log_error.abs() > np.log(3))


def test_predictions_are_not_null_for_edge_cases(crowded_spark, awkward):
    assert (
        level_imputation_model(crowded_spark, awkward)
        .toPandas()
        .predicted_nivel.notna()
        .all()
    )
    assert np.isfinite(
        np.log(declared_seats_model(crowded_spark, awkward).toPandas().expected_seats)
    ).all()


# Schools in the `awkward` dataset differ only by random noise, so clustering explains less of their variance.
@pytest.mark.parametrize(("tables", "unexplained"), [("given", 0.4), ("awkward", 0.6)])
def test_school_clusters_are_compact_and_deterministic(
    request, spark, crowded_spark, tables, unexplained
):
    data_dir = request.getfixturevalue(tables)
    result_df = school_profile_clusters(spark, data_dir)
    assert_matches_sql(
        result_df.drop("cluster_id"), load_statement("school_shares"), data_dir
    )
    assert_rows_equal(
        school_profile_clusters(crowded_spark, data_dir), collect_rows(result_df)
    )

    schools = result_df.toPandas()
    points = schools[list(SHARES)].to_numpy()
    centroids = schools.groupby("cluster_id")[list(SHARES)].mean()
    assert list(centroids.index) == list(range(6))
    sq_dists = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (sq_dists.argmin(axis=1) == schools.cluster_id).mean() >= 0.98
    assert (
        sq_dists[schools.index, schools.cluster_id].sum()
        <= unexplained * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("grades", [[4, 4], [4, 4, 9]])
def test_one_cluster_per_profile_when_fewer_profiles_than_clusters(
    spark, tmp_path, grades
):
    rows = [
        (n, n, n, None, None, 310, grade, None, None, None, None)
        for n, grade in enumerate(grades)
    ]
    source = write_example(tmp_path) | {
        "enrollments": make_df(spark, rows, **SCHEMAS["enrollments"])
    }
    cluster_by_rbd = dict(
        collect_rows(school_profile_clusters(spark, source).select("rbd", "cluster_id"))
    )
    assert cluster_by_rbd[0] == cluster_by_rbd[1]
    assert len(set(cluster_by_rbd.values())) == len(set(grades))


def test_communities_predict_transfers_of_held_out_students(spark, given):
    enrollments_df = read_table(spark, given, "enrollments")
    communities = transfer_communities(
        spark, {"enrollments": enrollments_df.where(~held_out("sal_run"))}
    ).toPandas()
    assert communities.rbd.is_unique
    assert communities.community_rbd.equals(
        communities.groupby("community_rbd").rbd.transform("min")
    )
    assert communities.n_schools.max() < len(communities) / 8

    community_by_rbd = dict(zip(communities.rbd, communities.community_rbd))
    holdout_df = (
        enrollments_df.where(held_out("sal_run"))
        .groupBy("sal_run")
        .agg(F.min("rbd"), F.max("rbd"))
    )
    same_community = [
        community_by_rbd.get(a, a) == community_by_rbd.get(b, b)
        for _, a, b in collect_rows(holdout_df)
        if a != b
    ]
    assert np.mean(same_community) > 0.5


def test_communities_ignore_placeholder_and_null_ids(crowded_spark):
    edges = [(1, 2), (2, 3), (3, 1), (11, 12), (12, 13), (13, 11)]
    histories = [
        *enumerate(edges * 3),
        (50, (3, 11)),
        (51, (20, 20)),
        (None, (1, 11) * 20),
        (PLACEHOLDER_STUDENT_ID, (2, 12) * 20),
    ]
    rows = [
        (
            100 * i + position,
            student_id,
            rbd,
            "2018-03-01",
            None,
            110,
            1,
            f"{1970 + position}-01-01",
            None,
            None,
            None,
        )
        for i, (student_id, schools) in enumerate(histories)
        for position, rbd in enumerate(schools)
    ]
    communities_df = transfer_communities(
        crowded_spark,
        {"enrollments": make_df(crowded_spark, rows, **SCHEMAS["enrollments"])},
    )
    first_community = [(1, 1, 3, 6, 6), (2, 1, 3, 6, 6), (3, 1, 3, 7, 6)]
    second_community = [(11, 11, 3, 7, 6), (12, 11, 3, 6, 6), (13, 11, 3, 6, 6)]
    assert_rows_equal(
        communities_df, [*first_community, *second_community, (20, 20, 1, 0, 0)]
    )


# Masking three times as many IDs triples the coincidental matches per true pair.
@pytest.mark.parametrize(
    ("hidden_share", "precision", "recall"), [(0.1, 0.8, 0.65), (0.3, 0.6, 0.6)]
)
def test_linkage_matches_records_with_masked_ids(
    spark, given, hidden_share, precision, recall
):
    enrollments_df = read_table(spark, given, "enrollments")
    true_ids = dict(collect_rows(enrollments_df.select("src_order", "sal_run")))
    (placeholder_id, _), *_ = Counter(filter(None, true_ids.values())).most_common(1)
    masked_df = enrollments_df.withColumn(
        "sal_run",
        when(deterministic_uniform("hide", "sal_run") >= hidden_share, col("sal_run")),
    )

    linked_df = unidentified_record_linkage(spark, {"enrollments": masked_df}).select(
        "src_order", "child_id", "chance"
    )
    linked_rows = [
        row
        for row in collect_rows(linked_df)
        if true_ids[row[0]] not in (None, placeholder_id)
    ]

    def count_pairs(max_chance: float) -> list[int]:
        labels = [
            (true_ids[src_order], child_id)
            for src_order, child_id, chance in linked_rows
            if chance <= max_chance
        ]
        return [
            sum(comb(n, 2) for n in Counter(keys).values())
            for keys in (*zip(*labels), labels)
        ]

    true_pairs, predicted_pairs, correct_pairs = count_pairs(1)
    assert correct_pairs / predicted_pairs > precision
    assert correct_pairs / true_pairs > recall
    _, confident_pairs, correct_confident_pairs = count_pairs(0.03)
    assert correct_confident_pairs / confident_pairs > max(
        0.8, correct_pairs / predicted_pairs
    )


def test_links_are_stable_while_false_match_probability_grows_with_population(spark):
    def make_enrollment(
        rbd: int, birth_date: object, joined: str = "2018-03-01"
    ) -> tuple:
        return None, rbd, joined, None, 110, 1, str(birth_date), 13, 1, None

    duplicate_and_transfer = [make_enrollment(100, "2011-01-01")] * 2 + [
        make_enrollment(100, "2011-01-02"),
        make_enrollment(99, "2011-01-02", "2018-08-01"),
    ]
    probabilities = []
    for n_unrelated in (10, 100, 10_000):
        unrelated = [
            make_enrollment(100 + n // 360, date(2011, 1, 3) + timedelta(n % 360))
            for n in range(n_unrelated)
        ]
        rows = [(n, *row) for n, row in enumerate(duplicate_and_transfer + unrelated)]
        source = {"enrollments": make_df(spark, rows, **SCHEMAS["enrollments"])}
        linked_rows = sorted(
            unidentified_record_linkage(spark, source).where("n_records > 1").collect()
        )
        assert [(row.src_order, row.child_id) for row in linked_rows] == [
            (0, 0),
            (1, 0),
            (2, 2),
            (3, 2),
        ]
        probabilities.append([row.chance for row in linked_rows])
    assert (
        (np.diff(probabilities, axis=0) > 0).all()
        and max(probabilities[0]) < 0.05
        and min(probabilities[-1]) > 0.5
    )


def test_linkage_resolves_concurrent_transfers_with_same_birth_date(spark):
    # Synthetic transfers: withdrawal day, enrollment day, and (region, education type) before and after.
    transfers = [
        (1 + n % 7, 20 - n % 11, *[(1 + n // 2, (110, 310)[n % 2])] * 2)
        for n in range(20)
    ]
    transfers += [
        (2, 21, (11, 110), (11, 310)),
        (3, 19, (12, 410), (13, 410)),
        (4, 18, (14, 510), (15, 610)),
    ]
    transfers += [(1, 16, (16, 110), (16, 110)), (15, 30, (16, 110), (16, 110))]
    rows = []
    for withdrawal_day, enrollment_day, *attributes in transfers:
        periods = ("2018-03-01", f"2018-06-{withdrawal_day:02}"), (
            f"2018-06-{enrollment_day:02}",
            "2018-12-01",
        )
        for dates, (region, education_type) in zip(periods, attributes):
            rows.append(
                (
                    len(rows),
                    None,
                    100 + len(rows),
                    *dates,
                    education_type,
                    1,
                    "2011-01-01",
                    region,
                    1,
                    None,
                )
            )
    linked_df = unidentified_record_linkage(
        spark, {"enrollments": make_df(spark, rows, **SCHEMAS["enrollments"])}
    )
    assert_rows_equal(
        linked_df.select("src_order", "child_id"),
        [(n, n - n % 2) for n in range(len(rows))],
    )


def test_linkage_assigns_separate_seats_to_distinct_children(crowded_spark, tmp_path):
    placeholder_id = 1
    cases = [
        (None, 100, "2018-03-01", None, "2011-01-01", 0),
        (placeholder_id, 100, "01/03/2018", None, "2011-1-1", 0),
        (placeholder_id, 100, "2018-03-01", "2018-06-10", "2011-02-02", 2),
        (None, 200, "2018-06-08", None, "2011-02-02", 2),
        (placeholder_id, 100, "2018-03-01", None, "2011-03-03", 4),
        (placeholder_id, 200, "2018-08-01", None, "2011-03-03", 4),
        (placeholder_id, 100, "2018-03-01", None, "2011-04-04", 6),
        (placeholder_id, 200, "2018-03-05", None, "2011-04-04", 7),
        (placeholder_id, 100, "2018-03-01", "2018-04-01", "2011-05-05", 8),
        (None, 200, "2018-10-01", None, "2011-05-05", 9),
        (None, 100, "2018-03-01", None, None, 10),
        (None, 100, "2018-03-01", None, None, 11),
        (77, 100, "2018-03-01", None, "2011-01-01", None),
    ]
    rows = [
        (src_order, *case[:4], 110, 1, case[4], 13, 1, None)
        for src_order, case in enumerate(cases)
    ]
    source = write_example(tmp_path) | {
        "enrollments": make_df(crowded_spark, rows, **SCHEMAS["enrollments"])
    }

    linked_df = unidentified_record_linkage(crowded_spark, source).select(
        "src_order", "child_id"
    )
    assert_rows_equal(
        linked_df, [(src_order, case[-1]) for src_order, case in enumerate(cases[:-1])]
    )
    seats_df = unidentified_children_seats(crowded_spark, source).select(
        "child_id", "rbd_2019"
    )
    assert_rows_equal(
        seats_df, [(0, 100), (2, 200), (4, 200), (6, 100), (7, 200), (9, 200)]
    )
