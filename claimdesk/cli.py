"""The command line. A command ends with status 1 if a quality check fails, and 2 on any other error."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimdesk.ingest.deliveries import (
    PUBLISHED_TABLES,
    append_publication,
    land_raw_downloads,
    land_sources,
)
from claimdesk.jobs import JOBS
from claimdesk.maintenance.compaction import compact
from claimdesk.operators.profile import count_missing_values, count_duplicates
from claimdesk.operators.quality import (
    QualityError,
    enforce,
    log_report,
    maximum,
    raise_on_failure,
)
from claimdesk.plans.audit import star_check_report, verify_star
from claimdesk.plans.downloads import load_raw_downloads
from claimdesk.plans.star import Sources, load_star
from claimdesk.plans.star_versions import STAR_STORE
from claimdesk.plans.tables import LOSS_FACT, STAR_TABLES
from claimdesk.profiling.raw_sources import PREVIEW_ROWS
from claimdesk.reports.headline import print_ranking, star_rankings, stored_rankings
from claimdesk.session import create_session
from claimdesk.sinks.console import show_and_return
from claimdesk.sinks.versions import VersionStore
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.feeds import CODE_LABELS, SOURCE_FILES, Extensions
from claimdesk.sources.files import explore_csv, read_json
from claimdesk.sources.landing import Landing

log = logging.getLogger("claimdesk")

_DATA_HELP = "folder of the landing tables"
_WAREHOUSE_HELP = "folder of the stored tables"
_DEFAULT_HELP = "default: %(default)s"
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    with _configure_logging(options.log_file):
        try:
            options.run(SparkSession.getActiveSession() or create_session(), options)
        except QualityError as error:
            log.error("%s failed: %s", options.command, error)
            return 1
        except Exception:
            log.exception("%s stopped", options.command)
            return 2
    return 0


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn the four source files into the four checked tables of the star schema."""
    sources = Sources.from_files(
        spark, options.input, _get_source_names(options), _get_extensions(options)
    )
    result = load_star(sources, Warehouse(spark, options.output), options.load_id)
    result.to_frame(spark).show(truncate=False)
    result.raise_on_failure()


def land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take the four source files into a landing folder, which the profiles, reports and models read."""
    landing = Landing(spark, options.data)
    land_sources(
        landing,
        options.input,
        options.export_date,
        _get_source_names(options),
        _get_extensions(options),
    )


def land_publication(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a loss export, found-object updates, temperature revisions or a register edition to a landing folder."""
    append_publication(
        Landing(spark, options.data),
        options.table,
        options.file,
        options.published,
        _get_extensions(options),
    )


def land_downloads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take unparsed downloads, in one subfolder per source, into a landing folder."""
    land_raw_downloads(Landing(spark, options.data), options.input)


def load_downloads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take unparsed downloads, in one subfolder per source, all the way to the star schema."""
    data_dir = f"{options.output}/downloads"
    land_raw_downloads(Landing(spark, data_dir), options.input)
    load_raw_downloads(spark, data_dir, options.output)


def explore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take a first look at any CSV or JSON file: inferred types, first rows, missing values and repeats."""
    if options.file.endswith(".json"):
        rows = read_json(spark, options.file, select=options.select)
    else:
        rows = explore_csv(spark, options.file, CODE_LABELS).selectExpr(*options.select)
    rows.printSchema()
    rows.show(PREVIEW_ROWS)
    count_missing_values(rows).show(len(rows.columns), truncate=False)
    count_duplicates(rows, options.key or rows.columns).show()


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all checks of the load on the landing tables, without writing anything."""
    raise_on_failure(
        log_report(
            star_check_report(Sources.from_landing(Landing(spark, options.data)))
        )
    )


def verify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reopen a stored star, count its tables, and confirm that every fact has its station."""
    summary = show_and_return(verify_star(Warehouse(spark, options.warehouse)))
    enforce(
        summary, "facts without a station", [maximum("rows_without_station", below=1)]
    )


def rankings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the top stations, top years and best recovery rates of a stored star."""
    _print_rankings(stored_rankings(Warehouse(spark, options.warehouse)))


def open_version(spark: SparkSession, options: argparse.Namespace) -> None:
    """Open the current or an earlier version of the star, the dashboard or the merged objects."""
    version = VersionStore(Warehouse(spark, options.warehouse), options.name).open(
        options.number
    )
    for table in version.tables:
        print(
            f"version {version.number} of table {table}: {version[table].count()} rows"
        )
        if options.folders:
            print(*version.folders(table), sep="\n")
    if options.name == STAR_STORE and not options.folders:
        _print_rankings(star_rankings(*(version[spec.name] for spec in STAR_TABLES)))


def compact_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the small files of a partitioned table."""
    compact(Warehouse(spark, options.warehouse).table(options.table))


def _print_rankings(by_title: dict[str, DataFrame]) -> None:
    for title, ranking in by_title.items():
        print(title)
        print_ranking(ranking)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    arguments = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }
    result = options.job(spark, **arguments)
    if options.save:
        result.write.parquet(options.save)
    elif options.show:
        result.show(options.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimdesk", description="Lost-property analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add(function: Callable, run: Callable | None = None) -> argparse.ArgumentParser:
        text = inspect.getdoc(function).replace("``", "")
        command = commands.add_parser(
            function.__name__.replace("_", "-"),
            help=text.splitlines()[0],
            description=text,
        )
        command.add_argument(
            "--log-file",
            default="claimdesk.log",
            help="appended to (default: %(default)s)",
        )
        command.set_defaults(run=run or function)
        return command

    command = add(load)
    _add_source_options(command)
    command.add_argument("--output", required=True, help=_WAREHOUSE_HELP)
    command.add_argument("--load-id", help="give the id of a stopped load to resume it")

    command = add(land)
    _add_source_options(command)
    command.add_argument("--data", required=True, help=_DATA_HELP)
    command.add_argument("--export-date", required=True, **_DATE_OPTION)

    command = add(land_publication)
    command.add_argument(
        "--file", required=True, help="in the layout of the table's source file"
    )
    command.add_argument("--table", required=True, choices=PUBLISHED_TABLES)
    command.add_argument("--data", required=True, help=_DATA_HELP)
    command.add_argument("--published", required=True, **_DATE_OPTION)
    _add_extension_options(command)

    command = add(land_downloads)
    command.add_argument("--input", required=True, help="folder of the downloads")
    command.add_argument("--data", required=True, help=_DATA_HELP)

    command = add(load_downloads)
    command.add_argument("--input", required=True, help="folder of the downloads")
    command.add_argument("--output", required=True, help=_WAREHOUSE_HELP)

    command = add(open_version)
    command.add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
    command.add_argument("--name", default=STAR_STORE, help=_DEFAULT_HELP)
    command.add_argument("--number", type=int, help="default: the current version")
    command.add_argument(
        "--folders", action="store_true", help="list each table's Parquet folders"
    )

    command = add(explore)
    command.add_argument(
        "--file",
        required=True,
        help="read as JSON if its name ends in .json, else as CSV",
    )
    command.add_argument(
        "--select",
        nargs="+",
        default=["*"],
        metavar="EXPRESSION",
        help="such as 'fields.*'",
    )
    command.add_argument(
        "--key", nargs="+", metavar="COLUMN", help="columns that should identify a row"
    )

    add(check).add_argument("--data", required=True, help=_DATA_HELP)
    add(verify).add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
    add(rankings).add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
    command = add(compact_table)
    command.add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
    command.add_argument("--table", default=LOSS_FACT.name, help=_DEFAULT_HELP)

    for job in JOBS:
        _add_job_options(add(job, _run_job), job)
    return parser


def _add_source_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--input", required=True, help="folder of the source files")
    for source, name in SOURCE_FILES.items():
        command.add_argument(
            f"--{source}",
            default=name,
            help="name within the input folder (default: %(default)s)",
        )
    _add_extension_options(command)


def _add_extension_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--fractions",
        action="store_true",
        help="accept times with fractions of a second",
    )
    command.add_argument(
        "--non-finite",
        action="store_true",
        help="accept NaN and Infinity as temperatures",
    )
    command.add_argument(
        "--line-breaks", action="store_true", help="accept line breaks in quoted fields"
    )


def _get_extensions(options: argparse.Namespace) -> Extensions:
    return Extensions(options.fractions, options.non_finite, options.line_breaks)


def _get_source_names(options: argparse.Namespace) -> dict[str, str]:
    return {source: getattr(options, source) for source in SOURCE_FILES}


def _add_job_options(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Give each parameter of a job an option."""
    command.set_defaults(job=job)
    for parameter in _get_job_parameters(job):
        flag = "--" + parameter.name.removesuffix("_dir").replace("_", "-")
        if parameter.name in ("data_dir", "warehouse_dir"):
            text = _DATA_HELP if parameter.name == "data_dir" else _WAREHOUSE_HELP
            command.add_argument(flag, dest=parameter.name, required=True, help=text)
        elif parameter.annotation is bool:
            command.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.annotation in (int, float):
            command.add_argument(
                flag,
                type=parameter.annotation,
                default=parameter.default,
                help=_DEFAULT_HELP,
            )
        else:
            command.add_argument(flag, default=parameter.default, **_DATE_OPTION)
    command.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    command.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


@contextmanager
def _configure_logging(log_file: str) -> Iterator[None]:
    """Send the library's log to the console and to a file."""
    handlers = [
        logging.StreamHandler(sys.stdout),
        logging.FileHandler(log_file, encoding="utf-8"),
    ]
    log.setLevel(logging.INFO)
    for handler in handlers:
        handler.setFormatter(
            logging.Formatter("%(asctime)s [%(levelname)s] %(name)s: %(message)s")
        )
        log.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            log.removeHandler(handler)
            handler.close()
