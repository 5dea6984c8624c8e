"""Run the jobs from a shell or through spark-submit."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from seatkeeper.catalog import batch_jobs, stream_jobs
from seatkeeper.errors import IntegrityError, SourceError
from seatkeeper.jobs.intake import RawSource, land_sources
from seatkeeper.rules import RULES_2019
from seatkeeper.session import build_session
from seatkeeper.sources.csv_files import CsvSource
from seatkeeper.sources.deliveries import read_inbox
from seatkeeper.sources.schemas import SCHEMAS, TEXT_OR_NUMBER_IDS, to_ddl
from seatkeeper.sources.sinks import write_delimited, write_table
from seatkeeper.sources.tables import Source, is_parquet
from seatkeeper.streaming.job import file_reader, read_stream

log = logging.getLogger("seatkeeper")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except (SourceError, IntegrityError) as error:
        log.error("%s", error)
        return 1
    return 0


def _list_jobs(_: Namespace) -> None:
    for name, job in (batch_jobs() | stream_jobs()).items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _preview_source(options: Namespace) -> None:
    spark = build_session("seatkeeper peek")
    csv_source = CsvSource(options.path)
    print(f"delimiter: {csv_source.header(spark).delimiter}")
    if options.types:
        print(f"types: {to_ddl(csv_source.infer_schema(spark))}")
    csv_source.preview(spark, options.rows).show(options.rows, truncate=False)


def _land_sources(options: Namespace) -> None:
    sources = [RawSource(name, name, path) for name, path in options.input]
    status_df = land_sources(build_session("seatkeeper land"), sources, options.output)
    status_df.show(len(sources), truncate=False)
    if not status_df.filter(col("status") != "loaded").isEmpty():
        raise SourceError("not every source was loaded")


def _run_batch_job(options: Namespace) -> None:
    spark = build_session(f"seatkeeper {options.job}")
    job = batch_jobs()[options.job]
    result_df = job(spark, **_shared_arguments(spark, job, options))
    if options.save is None:
        result_df.show(options.rows, truncate=False)
    elif is_parquet(options.save):
        write_table(result_df, options.save)
    else:
        json_columns = {
            name: to_json(name)
            for name, dtype in result_df.dtypes
            if dtype.startswith("array")
        }
        write_delimited(result_df.withColumns(json_columns), options.save)


def _run_stream_job(options: Namespace) -> None:
    spark = build_session(f"seatkeeper {options.job}")
    build_job = stream_jobs()[options.job]
    tables = [
        name for name in inspect.signature(build_job).parameters if name in SCHEMAS
    ]
    streams = {name: _read_input_stream(spark, name, options) for name in tables}
    job = build_job(**streams, **_shared_arguments(spark, build_job, options))
    if options.every is None:
        job.catch_up().show(options.rows, truncate=False)
    else:
        job.run(processingTime=options.every)


def _read_input_stream(
    spark: SparkSession, table: str, options: Namespace
) -> DataFrame:
    if table == "deliveries" and options.inbox:
        return read_inbox(file_reader(spark, options.files_per_batch), options.inbox)
    if options.landing is None:
        raise SourceError(f"cannot stream {table}: no --landing folder was given")
    return read_stream(spark, options.landing, table, options.files_per_batch)


def _shared_arguments(
    spark: SparkSession, job: Callable, options: Namespace
) -> dict[str, object]:
    formats = tuple(options.log_time_format)
    rules = replace(
        RULES_2019,
        age_cutoff=options.age_cutoff,
        min_age=options.min_age,
        log_time_formats=formats,
    )
    available_kwargs = {
        "source": _source(spark, options),
        "output": options.output,
        "rules": rules,
    }
    return {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }


def _source(spark: SparkSession, options: Namespace) -> Source:
    source = (
        {name: f"{options.data}/{name}.parquet" for name in SCHEMAS}
        if options.data
        else {}
    )
    text_columns = TEXT_OR_NUMBER_IDS if options.text_ids else ()
    for name, path in options.input:
        source[name] = (
            path
            if is_parquet(path)
            else CsvSource(path, strict=options.strict, text_columns=text_columns)
        )
    if options.inbox:
        source["deliveries"] = read_inbox(spark.read, options.inbox)
    return source


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise ArgumentTypeError(
            f"expected TABLE=PATH, with TABLE one of {', '.join(SCHEMAS)}"
        )
    return name, path


def _build_parser() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument(
        "--data",
        metavar="FOLDER",
        help="folder that holds TABLE.parquet for each input",
    )
    shared.add_argument(
        "--input",
        metavar="TABLE=PATH",
        type=_parse_named_path,
        action="append",
        default=[],
        help="one input, CSV or Parquet",
    )
    shared.add_argument(
        "--inbox",
        metavar="FOLDER",
        help="raw files from schools, to use as the deliveries table",
    )
    shared.add_argument(
        "--strict",
        action="store_true",
        help="fail on ragged records and unreadable numbers in CSV",
    )
    shared.add_argument(
        "--text-ids",
        action="store_true",
        help="keep student ids and course codes in CSV as text",
    )
    shared.add_argument(
        "--age-cutoff",
        metavar="YYYY-MM-DD",
        type=date.fromisoformat,
        default=RULES_2019.age_cutoff,
    )
    shared.add_argument(
        "--min-age", metavar="YEARS", type=int, default=RULES_2019.min_age
    )
    shared.add_argument(
        "--log-time-format",
        metavar="PATTERN",
        action="append",
        default=[],
        help="such as 'dd/MM/yyyy HH:mm'",
    )
    shared.add_argument(
        "--rows",
        metavar="N",
        type=int,
        default=20,
        help="how many rows of the result to print",
    )

    parser = ArgumentParser(prog="seatkeeper", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name and describe every job").set_defaults(
        command=_list_jobs
    )

    peek = commands.add_parser("peek", help="check that a raw CSV file parses")
    peek.add_argument("path", metavar="PATH")
    peek.add_argument(
        "--rows", metavar="N", type=int, default=1, help="how many records to print"
    )
    peek.add_argument(
        "--types",
        action="store_true",
        help="also infer the column types, from all values",
    )
    peek.set_defaults(command=_preview_source)

    land = commands.add_parser(
        "land", help="store raw CSV inputs as typed tables, to use with --data"
    )
    land.add_argument("input", metavar="TABLE=PATH", type=_parse_named_path, nargs="+")
    land.add_argument("--output", metavar="FOLDER", required=True)
    land.set_defaults(command=_land_sources)

    run = commands.add_parser("run", parents=[shared], help="run a batch job or report")
    run.add_argument("job", metavar="JOB", choices=batch_jobs())
    run.add_argument(
        "--output",
        metavar="FOLDER",
        help="where the job publishes its files and keeps its tables",
    )
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write the result, as Parquet or pipe-separated, by the extension",
    )
    run.set_defaults(command=_run_batch_job)

    stream = commands.add_parser("stream", parents=[shared], help="run a streaming job")
    stream.add_argument("job", metavar="JOB", choices=stream_jobs())
    stream.add_argument(
        "--landing", metavar="FOLDER", help="has a subfolder per streamed table"
    )
    stream.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="for the job's tables and its progress",
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )
    stream.add_argument("--files-per-batch", metavar="N", type=int)
    stream.set_defaults(command=_run_stream_job)
    return parser
