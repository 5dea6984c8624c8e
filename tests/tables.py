"""Builders for small test input tables. All IDs, names and malformed values are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import pairwise, product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seatkeeper.sources.schemas import RECORD_COLUMNS, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

HOT_SCHOOL_ID = 1
PLACEHOLDER_STUDENT_ID = 999
SCHOOLS = range(1, 41)
GRADES = [
    (10, 3),
    (10, 4),
    (10, 5),
    (110, 1),
    (110, 2),
    (110, 3),
    (310, 3),
    (310, 4),
    (165, 1),
    (110, 0),
]
LEVELS = [-2, -1, 0, 1, 2, 3, 11, 12, 7, None]
EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "sin fecha",
    "2018-3-5",
    "2018-03-05 ",
    " 2018-3-5",
    "2018-03-05\n",
    "2018-03-05T08:00",
    "2018-03-05 08:00:00",
    "05/03/2018",
    "5/3/2018",
    "31/02/2018",
    "20180305",
    "20110505",
    "2018-02-30",
    "2018-13-01",
    "0000-01-01",
    "9999-12-31",
    "1900-01-01",
    "1677-09-21",
    "1677-9-22",
    "2262-04-11",
    "2262-4-12",
    "٢٠١٨-03-05",
    "+2018-03-05",
    "2012-02-29",
    "2015-03-31",
    "2015-04-01",
    "2014-12-31",
    "2015-06-30",
    "2019-01-01",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "0",
    "-5",
    "0.5",
    ".5",
    "5.",
    "40.9",
    " 35 ",
    "\t35",
    "35,5",
    "NaN",
    "inf",
    "2f",
    "1d",
    "+12",
    "1e2",
    "1e30",
    "1e400",
    "0x10",
    "99",
    "099",
    "99.0",
    "99.5",
    "9999",
    "x",
]
EDGE_CASE_TIMES = [
    None,
    "sin fecha",
    "2018-07-20",
    "2018-07-20T09:00:00",
    "2018-07-20 24:00:00",
    "2018-07-20 09:00:60",
    "2018-02-30 09:00:00",
    "1677-12-31 09:00:00",
    "2262-01-01 00:00:00",
    "2018-08-12 00:30:00",
    "2018-06-30 23:59:59",
]
EDGE_CASE_FILES = [
    b"",
    b"\r\n\n",
    b"rbd\n1\n",
    b"sal_run\trbd\n1\t2\n",
    b'"a|b";c\n1;2',
    b'a,b\n \n,\n""\n1,2,3,4\n',
    b'\n\n A\xd1O\xa0|"x\ny"|x|x\r\n"1""2"|"NA"|a\\|"\r\n"\r\n',
    b"n;m;k\n9223372036854775807;9223372036854775808;.5\n -1 ;1;1e3\n",
    "|".join(RECORD_COLUMNS).encode(),
]


def make_arrow_table(schema: Mapping[str, str], rows: Sequence[Sequence]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.table(
        {
            name: pa.array(values, ARROW_TYPES[schema[name]])
            for name, values in zip(schema, columns)
        }
    )


def make_df(spark: SparkSession, rows: Sequence[Sequence], **schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def override_tables(
    input_dir: str, **overrides: DataFrame
) -> dict[str, str | DataFrame]:
    """Map each source table to its Parquet path in `input_dir`, or to its DataFrame in `overrides`."""
    return {name: f"{input_dir}/{name}.parquet" for name in SCHEMAS} | overrides


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all ten inputs with many nulls, ties, malformed values and cycles, and a third of rows on a hot key."""
    rng = Random(seed)
    catalog_keys = product(
        zip(GRADES[:8], LEVELS), ["0", "99", "41"], [1, 2], [1, None]
    )
    return {
        "enrollments": _add_duplicates_and_src_order(
            rng, [_random_enrollment(rng) for _ in range(1500)]
        ),
        "course_lines": _add_duplicates_and_src_order(
            rng, [_random_course_line(rng) for _ in range(1500)]
        ),
        "declaration_log": _add_duplicates_and_src_order(
            rng, [_random_log_row(rng) for _ in range(400)]
        ),
        "course_catalog": [
            (
                9000 + i // 2,
                level,
                grade,
                education_type,
                _random_empty_specialty(rng) if specialty == "0" else specialty,
                campus,
                3,
                shift,
            )
            for i, (
                ((education_type, grade), level),
                specialty,
                campus,
                shift,
            ) in enumerate(catalog_keys)
        ],
        "annexes": [(7, 2), (8, None), (9, 4)],
        "schools": [
            (
                rbd,
                rng.choice(
                    [
                        None,
                        "",
                        ' Liceo "Ñandú" ',
                        "A|B",
                        "dos\nlíneas",
                        "C:\\",
                        "Río Claro",
                    ]
                ),
            )
            for rbd in SCHOOLS[:30]
        ],
        "level_codes": [(*grade, level) for grade, level in zip(GRADES, LEVELS)],
        "mergers": _random_mergers(rng),
        "supplied_offer": [(HOT_SCHOOL_ID, level) for level in (0, 1, 2, 2, 4, 12, 13)]
        + [
            (
                _maybe_replace(rng, rng.choice(SCHOOLS)),
                _maybe_replace(rng, rng.choice([0, 1, 2, 3, 4, 12])),
            )
            for _ in range(130)
        ],
        "deliveries": _random_deliveries(rng),
    }


def _maybe_replace(
    rng: Random,
    value: object,
    replacements: Sequence = (None,),
    probability: float = 0.08,
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _random_empty_specialty(rng: Random) -> str | None:
    return rng.choice(["0", "0.0", None])


def _add_duplicates_and_src_order(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Add 10% duplicate rows, then prepend a `src_order` that has gaps and differs from the physical row order."""
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return [
        (src_order, *row)
        for src_order, row in zip(rng.sample(range(3 * len(rows)), len(rows)), rows)
    ]


def _random_school_id(rng: Random) -> int:
    return _maybe_replace(rng, rng.choice(SCHOOLS), [HOT_SCHOOL_ID], 1 / 3)


def _random_enrollment(rng: Random) -> tuple:
    def random_date() -> str:
        return f"2018-{rng.randint(1, 12):02}-{rng.choice([1, 30]):02}"

    education_type, grade = _maybe_replace(
        rng, rng.choice(GRADES), [(None, 1), (110, None), (110, 9)]
    )
    return (
        _maybe_replace(
            rng,
            _maybe_replace(rng, rng.randrange(450)),
            [PLACEHOLDER_STUDENT_ID],
            1 / 3,
        ),
        _random_school_id(rng),
        _maybe_replace(rng, random_date(), EDGE_CASE_DATES, 0.2),
        _maybe_replace(
            rng, None, [random_date(), random_date(), rng.choice(EDGE_CASE_DATES)], 0.3
        ),
        education_type,
        grade,
        _maybe_replace(rng, f"{rng.randint(2008, 2013)}-05-05", EDGE_CASE_DATES, 0.2),
        rng.choice([13, 13, 13, 5, 8, 16, 99, None]),
        rng.choice([1, 2, 3, 4, 5, 6, 9, None]),
        _maybe_replace(
            rng, None, ["", "NA", 'señala; "a|b"', "dos\nlíneas", "dos\r\nlíneas", "🙂"]
        ),
    )


def _random_declaration_id(rng: Random) -> int | None:
    return _maybe_replace(rng, _maybe_replace(rng, rng.randrange(90)), [50], 1 / 3)


def _random_course_line(rng: Random) -> tuple:
    return (
        _random_declaration_id(rng),
        _maybe_replace(rng, _random_school_id(rng)),
        _maybe_replace(rng, None, [7, 8, 9, 55], 0.2),
        *_maybe_replace(rng, rng.choice(GRADES), [(110, 1)], 1 / 3),
        _maybe_replace(
            rng, _random_empty_specialty(rng), [*EDGE_CASE_NUMBERS, "41", "41.7"], 0.3
        ),
        _maybe_replace(rng, 3),
        _maybe_replace(rng, 1),
        _maybe_replace(rng, str(rng.randint(1, 9)), EDGE_CASE_NUMBERS, 0.3),
    )


def _random_log_row(rng: Random) -> tuple:
    saved_at = f"2018-{rng.randint(6, 11):02}-{rng.randint(1, 3):02} 09:00:00"
    flag = rng.choice([1, 1, 1, 0, 0, 2, None])
    return (
        _maybe_replace(rng, _random_school_id(rng)),
        _random_declaration_id(rng),
        _maybe_replace(rng, saved_at, EDGE_CASE_TIMES, 0.2),
        flag,
    )


def _random_mergers(rng: Random) -> list[tuple]:
    chain = pairwise(range(10, 20))
    cycle = [(20, 21), (21, 22), (22, 20), (23, 21)]
    cycle_with_exit = [(24, 25), (25, 26), (26, 27), (27, 24), (26, 12)]
    edge_cases = [
        (HOT_SCHOOL_ID, 2),
        (HOT_SCHOOL_ID, None),
        (HOT_SCHOOL_ID, HOT_SCHOOL_ID),
        (None, 3),
        (None, None),
        (4, 5),
        (4, 5),
    ]
    random_pairs = [(rng.choice(SCHOOLS[28:]), rng.choice(SCHOOLS)) for _ in range(12)]
    return [*chain, *cycle, *cycle_with_exit, *edge_cases, (6, 777), *random_pairs]


def _random_delivery_content(rng: Random) -> bytes:
    delimiter = rng.choice("|;,")
    line_end = rng.choice(["\n", "\r\n"])
    columns = [*RECORD_COLUMNS, "note", "rbd"]
    columns = rng.sample(columns, _maybe_replace(rng, len(columns), [7], 0.2))
    records = [[rng.choice([name, name.upper(), f" {name} "]) for name in columns]]
    for _ in range(rng.randrange(12)):
        values = dict(zip(list(SCHEMAS["enrollments"])[1:], _random_enrollment(rng)))
        texts = [
            "NULL" if values[name] is None else str(values[name]) for name in columns
        ]
        fields = [
            _maybe_replace(
                rng, text, [f"{text}.0", f"{text}-K", f" {text} ", "", "#N/A N/A"]
            )
            for text in texts
        ]
        records.append(
            _maybe_replace(rng, fields, [fields[:4], [*fields, "surplus"], []], 0.2)
        )

    def format_csv_field(field: str) -> str:
        needs_quotes = (
            any(char in field for char in (delimiter, '"', "\n")) or rng.random() < 0.1
        )
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    text = line_end.join(
        delimiter.join(map(format_csv_field, record)) for record in records
    ) + rng.choice(["", line_end])
    return text.encode("latin-1", "replace")


def _random_deliveries(rng: Random) -> list[tuple]:
    contents = [_random_delivery_content(rng) for _ in range(40)] + EDGE_CASE_FILES
    contents += [contents[0]] * 20 + [b"", contents[1]]
    rng.shuffle(contents)
    return [
        (
            delivery_id,
            "nómina.csv",
            datetime(2019, 1, 1) + timedelta(days=rng.randrange(5)),
            content,
        )
        for delivery_id, content in enumerate(contents)
    ]
