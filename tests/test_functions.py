"""Tests for column expressions on individual values. The malformed values are synthetic."""

from datetime import date, datetime

import pytest

from seatkeeper import Rules
from seatkeeper.functions.dates import (
    age_in_years,
    date_form,
    month_ends,
    parse_date,
    parse_timestamp,
    normalize_date_text,
)
from seatkeeper.functions.delimited import ends_within_quotes
from seatkeeper.functions.labels import ADMINISTRATIONS, label
from seatkeeper.functions.numbers import (
    group_thousands,
    parse_integer,
    parse_number,
    truncate_to_integer,
)
from tests.compare import collect_rows
from tests.tables import make_df


@pytest.fixture(params=["spark", "crowded_spark"])
def check(request):
    """Return a helper asserting that an expression maps each dict key to its value, with and without ANSI mode."""
    session = request.getfixturevalue(request.param)

    def assert_expression(expression, expected, data_type="string"):
        df = make_df(session, [(value,) for value in expected], value=data_type)
        assert dict(collect_rows(df.select("value", expression(df.value)))) == expected

    return assert_expression


def test_parse_date_accepts_only_year_month_day_within_bounds(check):
    malformed = [
        None,
        "",
        "2018",
        "2018-03",
        "2018-03-05 ",
        "2018-03-05\n",
        "2018-03-05 08:00",
        "05/03/2018",
    ]
    out_of_range = [
        "2018-02-30",
        "2019-02-29",
        "9999-12-31",
        "1677-09-21",
        "2262-04-12",
        "0000-01-01",
    ]
    valid = {
        "2018-03-05": date(2018, 3, 5),
        "2018-3-5": date(2018, 3, 5),
        "1677-09-22": date(1677, 9, 22),
        "2262-4-11": date(2262, 4, 11),
    }
    check(parse_date, valid | dict.fromkeys(malformed + out_of_range))


def test_normalize_date_text_supports_additional_formats(check):
    repairable = [
        "05/03/2018",
        "20180305",
        " 2018-3-5 ",
        "2018-03-05 a las 8\nen punto",
    ]
    unparseable = [
        "5/3/2018",
        "31/02/2018",
        "2018-3-5 08:00",
        "2018-03-05T08:00",
        "99991231",
    ]
    expected = dict.fromkeys(repairable, date(2018, 3, 5)) | dict.fromkeys(unparseable)
    check(lambda text: parse_date(normalize_date_text(text)), expected)


def test_date_form_classifies_date_strings(check):
    expected = {
        None: "missing",
        "  ": "missing",
        "\t": "other_format",
        "0000-01-01": "impossible",
        "1500-02-29": "impossible",
        "1582-10-10": "out_of_range",
        "2018-03-5": "unpadded",
        "2018-03-05": "standard",
    }
    check(date_form, expected)


def test_parse_timestamp_ignores_daylight_saving_gaps(check):
    santiago_dst_gap_time = datetime(2018, 8, 12, 0, 30)
    expected = dict.fromkeys(
        ["2018-08-12 00:30:00", "12/08/2018 00:30"], santiago_dst_gap_time
    ) | dict.fromkeys(
        [
            "2018-08-12",
            "2018-08-12T00:30:00",
            "2018-08-12 24:00:00",
            "2262-01-01 00:00:00",
            "sin fecha",
        ]
    )
    check(lambda text: parse_timestamp(text, "dd/MM/yyyy HH:mm"), expected)


def test_age_increments_on_march_first_for_leap_day_births(check):
    expected_ages = {"2012-02-28": 7, "2012-02-29": 6, "2019-03-01": -1, None: None}
    check(lambda text: age_in_years(parse_date(text), date(2019, 2, 28)), expected_ages)
    assert Rules(age_cutoff=date(2020, 2, 29), min_age=5).latest_birth_date == date(
        2015, 2, 28
    )


def test_month_ends_cross_year_boundary():
    assert month_ends(2020, 0, 3) == [
        date(2019, 12, 31),
        date(2020, 1, 31),
        date(2020, 2, 29),
    ]


def test_parse_number_accepts_only_plain_literals_in_int64_range(check):
    valid = {
        " 35 ": 35.0,
        "1.200": 1.2,
        "-.5": -0.5,
        "+1e2": 100.0,
        "9e9": 9e9,
        "-9223372036854775808": -(2.0**63),
    }
    check(
        parse_number,
        valid
        | dict.fromkeys(
            [None, "", ".", "NaN", "inf", "2f", "1d", "35,5", "\t35", "1e19"]
        ),
    )
    check(
        parse_number,
        {"007": 7.0, "1e2": 100.0} | dict.fromkeys(["35\t", "3 5", "0x1p3", "9" * 20]),
    )
    check(
        lambda text: truncate_to_integer(parse_number(text), "it"),
        {"9223372036854775807": 2**63 - 1},
    )


def test_parse_integer_preserves_precision(check):
    valid = {"9223372036854775807": 2**63 - 1, " +017.0 ": 17, "-3": -3}
    check(
        parse_integer,
        valid
        | dict.fromkeys(
            ["9223372036854775808", "17.5", "17.00", "17-K", "1e3", "7\n", ""]
        ),
    )


def test_truncate_to_integer_drops_fraction_and_rejects_null_or_non_finite(check):
    def to_seat_count(text):
        return truncate_to_integer(text.cast("double"), "the seat count")

    check(to_seat_count, {"40.9": 40, "-0.5": 0})
    for invalid_value in (None, "inf", "NaN"):
        with pytest.raises(Exception, match="the seat count is missing or not finite"):
            check(to_seat_count, {invalid_value: None})


def test_group_thousands_uses_dot_separator(check):
    check(
        group_thousands,
        {0: "0", 999: "999", 2525539: "2.525.539", 2**62: "4.611.686.018.427.387.904"},
        "bigint",
    )


def test_label_is_null_for_unknown_codes(check):
    labels = {1: "Municipal", 2: "Municipal", 2**32 + 1: None, None: None}
    check(lambda code: label(code, ADMINISTRATIONS), labels, "bigint")


def test_ends_within_quotes_detects_only_unclosed_quoted_fields(check):
    expected = {
        'a;"b': True,
        '"a;""b""': True,
        '"a";"b;': True,
        'a;"b"': False,
        'a;5" tall': False,
        '"a;""b"""': False,
    }
    check(lambda line: ends_within_quotes(line, ";"), expected)
