"""Schema inference and profiling for raw downloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    left,
    lit,
    map_from_arrays,
    parse_json,
    posexplode,
    split,
    substring,
    to_json,
    try_element_at,
    when,
)

from claimdesk.functions.clock import local_clock
from claimdesk.functions.numbers import sum_if
from claimdesk.functions.parsing import (
    extract_field,
    matches_pattern,
    parse_date,
    parse_instant,
    parse_wall_clock,
    split_fields,
)
from claimdesk.ingest.headers import (
    data_lines,
    expected_header_columns,
    build_file_inventory,
    get_rejected_files,
)
from claimdesk.ingest.json_files import with_json_records
from claimdesk.operators.frames import union_all
from claimdesk.scratch import materialize
from claimdesk.session import session_settings
from claimdesk.sources.feeds import FOUND_FEED, LOSS_FEED
from claimdesk.sources.files import SEPARATOR
from claimdesk.sources.landing import Landing

# Station codes look like integers, but their leading zeros matter.
_TEXT_ONLY_COLUMNS = ("Code UIC",)
_VALUE_KINDS = ("empty", "integer", "decimal", "date", "timestamp", "text")
_TYPES_BY_PREFERENCE = ("text", "decimal", "integer", "timestamp", "date")

# The first character of a JSON value determines its type; any other character indicates a number.
_JSON_KINDS = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Count values by inferred type for each feed and column, and report the most frequent type."""
    fields_df = lines_df.select(
        "feed", split_fields("line_text", SEPARATOR).alias("fields")
    ).select(
        "feed",
        "fields",
        posexplode(expected_header_columns()).alias("position", "column_name"),
    )
    values_df = fields_df.select(
        "feed", "column_name", extract_field("fields", col("position")).alias("value")
    )
    kind_counts_df = values_df.groupBy(
        "feed", "column_name", _infer_value_kind("value").alias("kind")
    ).count()
    column_stats_df = kind_counts_df.groupBy("feed", "column_name").agg(
        *(
            sum_if(col("kind") == kind, "count").alias(f"n_{kind}")
            for kind in _VALUE_KINDS
        )
    )

    max_count = greatest(*(f"n_{kind}" for kind in _TYPES_BY_PREFERENCE))
    likely_type = when(col("column_name").isin(*_TEXT_ONLY_COLUMNS), "text")
    for kind in _TYPES_BY_PREFERENCE:
        likely_type = likely_type.when(col(f"n_{kind}") == max_count, kind)
    return column_stats_df.withColumn("likely_type", likely_type)


def compare_timestamp_parsing(lines_df: DataFrame) -> DataFrame:
    """Parse each distinct timestamp string as a wall-clock time and as an instant, and flag whether they agree.

    They differ when an export uses UTC, where dropping the offset shifts records to a different hour.
    """
    num_time_fields = when(col("feed") == FOUND_FEED.name, 2).otherwise(1)
    raw_timestamps_df = (
        lines_df.filter(
            (col("line_no") > 1) & col("feed").isin(LOSS_FEED.name, FOUND_FEED.name)
        )
        .select(
            explode(
                F.slice(split("line_text", SEPARATOR, 3), 1, num_time_fields)
            ).alias("time_text")
        )
        .filter("time_text != ''")
        .distinct()
    )
    parsed_df = raw_timestamps_df.withColumns(
        {
            "wall_clock": parse_wall_clock("time_text"),
            "instant": parse_instant("time_text"),
        }
    )
    return parsed_df.select(
        "time_text",
        "wall_clock",
        col("wall_clock").cast("date").alias("wall_date"),
        "instant",
        (col("wall_clock") == local_clock("instant")).alias("agrees"),
    )


def profile_json_fields(files_df: DataFrame) -> DataFrame:
    """Return record counts, file counts and first and last seen dates for each JSON field path and type.

    Each iteration flattens one level of nested objects until none remain. Arrays are not exploded. If an
    object has duplicate keys, the last value is used.
    """
    file_columns = ["download_id", "fetched_on"]
    objects_df = with_json_records(files_df).select(
        *file_columns, lit("").alias("prefix"), explode("records").alias("nested")
    )
    level_dfs = []
    while not level_dfs or not objects_df.isEmpty():
        with session_settings(
            files_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
        ):
            parsed_df = objects_df.select(
                *file_columns, "prefix", parse_json("nested").alias("object")
            )
            exploded_df = parsed_df.lateralJoin(
                files_df.sparkSession.tvf.variant_explode(col("object").outer())
            )
            fields_df = exploded_df.select(
                *file_columns,
                concat("prefix", "key").alias("path"),
                to_json("value").alias("json"),
            )
            nested = when(col("json").startswith("{"), col("json")).alias("nested")
            level_df = materialize(
                fields_df.select(
                    *file_columns,
                    "path",
                    _infer_json_kind("json").alias("json_kind"),
                    nested,
                )
            )
        level_dfs.append(level_df.drop("nested"))
        objects_df = level_df.filter(isnotnull("nested")).withColumn(
            "prefix", concat("path", lit("."))
        )

    return (
        union_all(level_dfs)
        .groupBy("path", "json_kind")
        .agg(
            count("*").alias("n_records"),
            count_distinct("download_id").alias("n_files"),
            F.min("fetched_on").alias("first_seen"),
            F.max("fetched_on").alias("last_seen"),
        )
    )


def infer_export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the CSV downloads that have a valid header."""
    lines_df = Landing(spark, data_dir)["export_lines"]
    return infer_column_types(
        data_lines(
            lines_df, materialize(get_rejected_files(build_file_inventory(lines_df)))
        )
    )


def parse_wall_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each timestamp string in the CSV downloads is in the network's local time."""
    return compare_timestamp_parsing(Landing(spark, data_dir)["export_lines"])


def discover_station_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema of the station register downloads to detect new fields, sparse fields and type drift."""
    return profile_json_fields(Landing(spark, data_dir)["station_files"])


def _infer_value_kind(column: str) -> Column:
    return (
        when(isnull(column), "empty")
        # Fast path: most values start with a letter and can skip the pattern checks below.
        .when(left(column, lit(1)) > "9", "text")
        .when(matches_pattern(column, r"-?\d+"), "integer")
        .when(matches_pattern(column, r"-?\d+\.\d+"), "decimal")
        .when(parse_date(column).isNotNull(), "date")
        .when(parse_instant(column).isNotNull(), "timestamp")
        .otherwise("text")
    )


def _infer_json_kind(column: str) -> Column:
    kind_by_first_char = map_from_arrays(
        lit(list(_JSON_KINDS)), lit(list(_JSON_KINDS.values()))
    )
    return coalesce(
        try_element_at(kind_by_first_char, substring(column, 1, 1)), lit("number")
    )
