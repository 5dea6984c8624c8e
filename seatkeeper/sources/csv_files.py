"""Reader for raw CSV exports whose delimiter and header spelling are not known in advance."""

import csv
import logging
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    lit,
    lower,
    min_by,
    octet_length,
    row_number,
    rtrim,
    shiftleft,
    size,
    when,
)

from seatkeeper.errors import MissingColumnsError, SourceError
from seatkeeper.filesystem import Location
from seatkeeper.functions.columns import quoted
from seatkeeper.functions.delimited import (
    DELIMITERS,
    RAW_ENCODING,
    null_if_token,
    split_fields,
)
from seatkeeper.functions.inference import infer_narrowest_type
from seatkeeper.functions.numbers import parse_integer
from seatkeeper.operators.combine import single_row
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import (
    MaterializedTable,
    checkpoint_with_metrics,
    stored,
)
from seatkeeper.sources.csv_records import (
    find_files_with_skipped_lines,
    joined_lines,
    has_unclosed_quote,
    read_lines,
)
from seatkeeper.sources.schemas import Schema

log = logging.getLogger(__name__)

_SPARK_TYPES = {
    "empty": "string",
    "integer": "bigint",
    "number": "double",
    "text": "string",
}


class Header(NamedTuple):
    """A CSV header's delimiter, parsed fields and raw text."""

    delimiter: str
    fields: list[str]
    record: str

    @property
    def names(self) -> list[str]:
        """The column names, trimmed and lowercased."""
        return [field.strip().lower() for field in self.fields]


class IngestResult(NamedTuple):
    """The parsed, materialized rows of a source and their data quality metrics.

    `n_short` and `n_long` count records with fewer and more fields than the header, `n_unreadable` counts values
    nulled by a failed type conversion, and `n_null` counts all nulls in the columns that were read.
    """

    rows: DataFrame
    n_records: int
    n_short: int
    n_long: int
    n_unreadable: int
    n_null: int


@dataclass(frozen=True)
class CsvSource:
    """A CSV file, or a directory of part files that share one header and are ordered by name.

    Short records are padded, extra fields are dropped and unparseable numbers become null. All three cases are
    logged, or raise `SourceError` if `strict`. An unclosed quote always raises. `text_columns` remain strings
    regardless of the schema. LF and CRLF line endings may be mixed, and `encoding` must encode them as ASCII does.
    """

    path: str
    encoding: str = RAW_ENCODING
    strict: bool = False
    text_columns: Collection[str] = ()

    def header(self, spark: SparkSession) -> Header:
        """Detect the delimiter and column names without scanning the data."""
        return self._header(spark, self._parts(spark))

    def read(
        self,
        spark: SparkSession,
        schema: Schema | None = None,
        optional: Collection[str] = (),
    ) -> DataFrame:
        """Return the DataFrame from `load`, without the metrics."""
        return self.load(spark, schema, optional).rows

    def load(
        self,
        spark: SparkSession,
        schema: Schema | None = None,
        optional: Collection[str] = (),
    ) -> IngestResult:
        """Parse and materialize the columns in `schema`, matched by normalized name, or all columns as strings.

        Scans the files once, and again only if a line inside a quoted field looks like a record. A duplicate column
        name resolves to its first occurrence, and `optional` columns missing from the header are null. If `src_order`
        is in the schema but not the header, it is generated from the record order across files.
        """
        parts = self._parts(spark)
        header = self._header(spark, parts)
        schema = schema or dict.fromkeys(header.names, "string")
        if missing := set(schema) - {*header.names, *optional, "src_order"}:
            raise MissingColumnsError(
                f"{self.path} lacks the column(s) {', '.join(sorted(missing))}"
            )

        read_schema = {
            name: dtype for name, dtype in schema.items() if name in header.names
        }
        lines = read_lines(spark, self.path, self.encoding)
        parsed = self._parsed(lines, header, read_schema)
        if parsed.totals["n_open"]:
            reassembled = self._rejoined(parsed.rows, lines, header, read_schema)
            metric_exprs = _parse_metric_exprs(len(read_schema))
            parsed = parsed._replace(
                rows=reassembled,
                totals=dict(
                    zip(metric_exprs, reassembled.agg(*metric_exprs.values()).first())
                ),
            )
        parsed = parsed._replace(rows=parsed.rows.filter("not blank"))
        self._require_headers(parsed, parts.n_rows if parts else 1)

        value_columns = {
            name: col(f"value{index}") for index, name in enumerate(read_schema)
        }
        null_defaults = {name: lit(None).cast(dtype) for name, dtype in schema.items()}
        columns = null_defaults | {"src_order": col("place")} | value_columns
        records = _assign_global_order(parsed.rows.filter("not is_header"), parts)
        output = records.select(*(columns[name].alias(name) for name in schema))
        result = IngestResult(
            output, *(parsed.totals[name] or 0 for name in IngestResult._fields[1:])
        )
        self._report(result, parsed.rows)
        return result

    def infer_schema(self, spark: SparkSession) -> dict[str, str]:
        """Infer the narrowest Spark type of each column from all its values."""
        df = self.read(spark)
        inferred_types = df.select(
            *(infer_narrowest_type(quoted(name)) for name in df.columns)
        ).first()
        return {
            name: _SPARK_TYPES[inferred_type]
            for name, inferred_type in zip(df.columns, inferred_types)
        }

    def preview(self, spark: SparkSession, n_rows: int = 1) -> DataFrame:
        """Return the first `n_rows` records of the first file as strings, to check parsing without a full scan."""
        parts = self._parts(spark)
        header = self._header(spark, parts)
        with self._first_file(spark, parts).lines(self.encoding) as lines:
            records = list(
                islice(iter(lambda: _read_next_record(lines), ""), 1, n_rows + 1)
            )
        df = single_row(spark).select(
            explode(lit(records).cast("array<string>")).alias("record")
        )
        fields = split_fields("record", lit(header.delimiter))
        unique_names = dict.fromkeys(header.names)
        return df.select(
            *(
                null_if_token(get(fields, header.names.index(name))).alias(name)
                for name in unique_names
            )
        )

    def _parts(self, spark: SparkSession) -> MaterializedTable | None:
        """List each `file` in the directory with its `rank` in path order, or return None for a single file."""
        location = Location(spark, self.path)
        if not location.size():
            raise SourceError(f"{self.path} is missing or empty")
        if not location.is_folder():
            return None
        files = (
            spark.read.format("binaryFile")
            .load(self.path)
            .selectExpr("path", "_metadata.file_path as file")
        )
        # A single-partition window is acceptable because Spark already holds the full file listing on the driver.
        parts = checkpoint_with_metrics(
            files.withColumn("rank", row_number().over(Window.orderBy("path"))),
            first=F.min("path"),
        )
        if not parts.n_rows:
            raise SourceError(f"{self.path} is missing or empty")
        return parts

    def _first_file(
        self, spark: SparkSession, parts: MaterializedTable | None
    ) -> Location:
        return Location(spark, parts.totals["first"] if parts else self.path)

    def _header(self, spark: SparkSession, parts: MaterializedTable | None) -> Header:
        file = self._first_file(spark, parts)
        with file.lines(self.encoding) as lines:
            record = _read_next_record(lines)
        unquoted = re.sub(r'"[^"]*"', "", record)
        for delimiter in DELIMITERS:
            if delimiter in unquoted:
                return Header(
                    delimiter, next(csv.reader([record], delimiter=delimiter)), record
                )
        raise SourceError(
            f"{file} has no header with one of the delimiters {' '.join(DELIMITERS)}"
        )

    def _rejoined(
        self, parsed: DataFrame, lines: DataFrame, header: Header, schema: Schema
    ) -> DataFrame:
        """Return `parsed` with its multiline records reassembled and reparsed.

        Only a line containing a quote can open or close a quoted field, so only irregular lines are merged. If a
        regular line turns out to be inside a quoted field, that file is reassembled from all its `lines`.
        """
        multiline_files = Lookup.computed(
            parsed.filter("open").select("file").distinct(), ["file"]
        )
        flagged = multiline_files.flag(parsed, "spanning", spread_by="place")
        needs_reparse = col("spanning") & col("irregular").isNotNull()
        irregular_lines = flagged.filter(needs_reparse).select(
            "file", "split", "place", col("irregular").alias("record")
        )
        unchanged, reassembled = (
            flagged.filter(~needs_reparse),
            stored(joined_lines(irregular_lines, header.delimiter)).rows,
        )

        files_with_gaps = checkpoint_with_metrics(
            find_files_with_skipped_lines(reassembled, parsed)
        )
        if files_with_gaps.n_rows:
            gap_lookup = Lookup(files_with_gaps.rows, ["file"], files_with_gaps.n_bytes)
            unchanged, reassembled = (
                gap_lookup.attach(df, "anti", spread_by="place")
                for df in (unchanged, reassembled)
            )
            reassembled = reassembled.union(
                joined_lines(
                    gap_lookup.attach(lines, "semi", spread_by="place"),
                    header.delimiter,
                )
            )
        return unchanged.drop("spanning").unionByName(
            self._parsed(reassembled, header, schema).rows
        )

    def _parsed(
        self, records: DataFrame, header: Header, schema: Schema
    ) -> MaterializedTable:
        """Parse and materialize records with a `valueN` column per `schema` column, and collect parse metrics.

        Records that contain a quote or whose field count differs from the header keep their raw text in `irregular`.
        """
        record = col("record")
        trimmed = when(record.endswith("\r"), rtrim(record, lit("\r"))).otherwise(
            record
        )
        matches_header_length = octet_length(record) == len(header.record.encode())
        tokenized = records.withColumns(
            {"irregular": record, "record": trimmed}
        ).select(
            "file",
            "split",
            "place",
            "irregular",
            (record == "").alias("blank"),
            (
                matches_header_length & (lower(record) == lower(lit(header.record)))
            ).alias("is_header"),
            has_unclosed_quote(header.delimiter).alias("open"),
            split_fields(record, lit(header.delimiter)).alias("fields"),
        )
        raw_fields = {name: get("fields", header.names.index(name)) for name in schema}
        value_columns = {
            f"value{index}": self._typed(raw_fields[name], name, schema[name])
            for index, name in enumerate(schema)
        }
        cast_errors = [
            when(
                col(value_name).isNull(),
                concat(
                    lit(f"{name} is not a {dtype}: "), null_if_token(raw_fields[name])
                ),
            )
            for value_name, (name, dtype) in zip(value_columns, schema.items())
            if dtype != "string"
        ]
        typed = tokenized.withColumns(value_columns).withColumns(
            {
                "surplus": size("fields") - len(header.fields),
                "n_unreadable": sum(
                    (error.isNotNull().cast("int") for error in cast_errors), lit(0)
                ),
                "fault": coalesce(*cast_errors * self.strict, lit(None).cast("string")),
            }
        )
        raw_text = col("irregular")
        typed = typed.withColumn(
            "irregular", when(raw_text.contains('"') | (col("surplus") != 0), raw_text)
        )
        return stored(
            typed.drop("fields"),
            n_open=count_if("open"),
            **_parse_metric_exprs(len(schema)),
        )

    def _typed(self, field: Column, name: str, dtype: str) -> Column:
        if dtype == "string" or name in self.text_columns:
            return null_if_token(field)
        return (
            parse_integer(field)
            if dtype == "bigint"
            else null_if_token(field).try_cast(dtype)
        )

    def _require_headers(self, parsed: MaterializedTable, n_files: int) -> None:
        if parsed.totals["n_headers"] != n_files:
            first_records = parsed.rows.groupBy("file").agg(
                min_by("is_header", "place").alias("is_header")
            )
            if mismatch := first_records.filter("not is_header").first():
                raise SourceError(
                    f"{mismatch.file} does not start with the header of {self.path} and a line feed"
                )

    def _report(self, result: IngestResult, parsed: DataFrame) -> None:
        if not (result.n_short or result.n_long or result.n_unreadable):
            return
        summary = f"{result.n_short} short and {result.n_long} long record(s), {result.n_unreadable} unreadable value(s)"
        if self.strict:
            example = parsed.filter("not is_header").agg(F.min("fault")).first()[0]
            raise SourceError(
                f"{self.path} has {summary}" + (f"; {example}" if example else "")
            )
        log.warning("%s has %s", self.path, summary)


def _parse_metric_exprs(n_columns: int) -> dict[str, Column]:
    """Return aggregate expressions that count the headers, records, parse errors and nulls in parsed rows."""
    is_data = ~col("is_header") & ~col("blank")
    n_null = sum(
        col(f"value{index}").isNull().cast("int") for index in range(n_columns)
    )
    return {
        "n_headers": count_if("is_header"),
        "n_records": count_if(is_data),
        "n_short": count_if(~col("blank") & (col("surplus") < 0)),
        "n_long": count_if(col("surplus") > 0),
        "n_unreadable": F.sum(when(is_data, col("n_unreadable"))),
        "n_null": F.sum(when(is_data, n_null)),
    }


def _read_next_record(lines: Iterator[str]) -> str:
    """Read one record by concatenating lines until the quotes balance.

    Returns an empty string if the input ends or the CSV field size limit is exceeded first.
    """
    record = ""
    for line in lines:
        record = f"{record}\n{line}" if record else line.removeprefix("\ufeff")
        if record and record.count('"') % 2 == 0:
            return record
        if len(record) > csv.field_size_limit():
            break
    return ""


def _assign_global_order(
    records: DataFrame, parts: MaterializedTable | None
) -> DataFrame:
    """Make `place` increase monotonically across files by encoding the file's rank in its high bits."""
    if parts is None or parts.n_rows == 1:
        return records
    ranked = Lookup(parts.rows.select("file", "rank"), ["file"], parts.n_bytes).attach(
        records, spread_by="place"
    )
    high_bits = shiftleft(col("rank").cast("bigint"), 63 - parts.n_rows.bit_length())
    return ranked.withColumn("place", high_bits + col("place"))
