"""Header validation for CSV downloads stored as raw lines: ``file_id, line_no, feed, line_text``.

Columns are mapped by position, so a file with a reordered or renamed header would silently load values
into the wrong columns. Such files are rejected entirely.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count_if,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    trim,
    when,
)

from claimdesk.sources.feeds import FEEDS, Feed
from claimdesk.sources.files import SEPARATOR
from claimdesk.sources.landing import Landing

FILE_KEY = ["file_id", "feed"]
_BYTE_ORDER_MARK = "\ufeff"


def switch_on_feed(build_expr: Callable[[Feed], Column]) -> Column:
    """Select an expression based on the row's ``feed``, or null for an unknown feed."""
    return coalesce(
        *(when(col("feed") == feed.name, build_expr(feed)) for feed in FEEDS)
    )


def expected_header_columns() -> Column:
    """Return the expected header columns for the row's feed, or an empty array for an unknown feed."""
    return coalesce(
        switch_on_feed(lambda feed: lit(feed.labels)), array().cast("array<string>")
    )


def build_file_inventory(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``data_lines`` count and its ``has_first_line`` and ``accepted`` flags.

    A file is accepted if its first line exactly matches the feed's header, ignoring a byte-order mark.
    """
    is_valid_header = _header() == switch_on_feed(lambda feed: lit(feed.header))
    return lines_df.groupBy(*FILE_KEY).agg(
        (count_if(is_valid_header) > 0).alias("accepted"),
        (count_if(_header() != "") > 0).alias("has_first_line"),
        count_if(_is_data_line()).alias("data_lines"),
    )


def get_rejected_files(inventory_df: DataFrame) -> DataFrame:
    """Return the rejected files in a ``build_file_inventory`` result, with the rejection ``reason``."""
    reason = when(col("has_first_line"), "wrong_header").otherwise("no_header")
    return inventory_df.filter(~col("accepted")).select(
        *FILE_KEY, reason.alias("reason")
    )


def data_lines(lines_df: DataFrame, rejected_files_df: DataFrame) -> DataFrame:
    """Return the non-blank lines after the header, excluding rejected files.

    Few files are rejected, so this anti join can usually be broadcast to avoid shuffling the lines.
    A semi join against all accepted files could not.
    """
    return lines_df.filter(_is_data_line()).join(
        rejected_files_df, FILE_KEY, "left_anti"
    )


def classify_headers(lines_df: DataFrame) -> DataFrame:
    """Classify each file's header as ``ok``, ``reordered``, ``changed`` or ``missing``.

    The result also includes the missing column names and the file's data line count.
    """
    # Group by header text first so that the pass over all lines still uses hash aggregation.
    partial_counts_df = lines_df.groupBy(*FILE_KEY, _header().alias("header")).agg(
        count_if(_is_data_line()).alias("n")
    )
    files_df = partial_counts_df.groupBy(*FILE_KEY).agg(
        F.max("header").alias("header"), F.sum("n").alias("data_lines")
    )
    files_df = files_df.withColumns(
        {
            "given": coalesce(split("header", SEPARATOR), array()),
            "expected": expected_header_columns(),
        }
    )
    actual = col("given")
    expected = col("expected")
    missing = array_except(expected, actual)
    header_status = (
        when(size(missing) == size(expected), "missing")
        .when(actual == expected, "ok")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("changed")
    )
    missing_names = array_join(missing, SEPARATOR)
    return files_df.select(
        *FILE_KEY,
        header_status.alias("verdict"),
        missing_names.alias("missing_names"),
        "data_lines",
    )


def audit_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the CSV downloads for reordered, renamed or missing headers."""
    return classify_headers(Landing(spark, data_dir)["export_lines"])


def _header() -> Column:
    """Return the first line's text with any byte-order mark stripped, or null for other lines."""
    return when(
        col("line_no") == 1, regexp_replace("line_text", f"^{_BYTE_ORDER_MARK}", "")
    )


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (trim("line_text") != "")
