"""Readers for CSV, JSON, text and Parquet files."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    raise_error,
)
from pyspark.sql.types import StringType, StructField, StructType

from claimdesk.domain import NETWORK_TIMEZONE
from claimdesk.filesystem import escape_glob
from claimdesk.functions.json_text import JSON_WHITESPACE, split_json_records
from claimdesk.operators.frames import union_all, with_computed
from claimdesk.scratch import materialize
from claimdesk.session import session_settings

# The CSV dialect of the feeds: semicolons, a header line, and quotes doubled inside quoted fields. Timestamps
# without an offset are interpreted in the network's time zone.
SEPARATOR = ";"
CSV_DIALECT = {
    "sep": SEPARATOR,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timeZone": NETWORK_TIMEZONE,
}

# By default, Spark parses "2019" as a timestamp, and "08:15:00" as a timestamp on the current date.
_STRICT_DATETIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    rename: Mapping[str, str] | None = None,
    fill: Mapping[str, str | float] | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files with an explicit schema, then rename columns and fill nulls.

    Malformed values become null. The read fails if a file's header does not match the schema,
    because its columns would otherwise be mapped to the wrong names.
    """
    reader = spark.read.options(**(CSV_DIALECT | _STRICT_DATETIME_OPTIONS | options))
    df = reader.csv(path, schema=schema, enforceSchema=False)
    return _fill_nulls(df.withColumnsRenamed(dict(rename or {})), fill)


def case_sensitive_headers(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that makes CSV header validation case-sensitive."""
    return session_settings(spark, {"spark.sql.caseSensitive": "true"})


def explore_csv(
    spark: SparkSession, path: str, string_cols: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files with schema inference, keeping ``string_cols`` as strings to preserve leading zeros."""
    inferred_schema = (
        spark.read.options(**CSV_DIALECT, **_STRICT_DATETIME_OPTIONS)
        .csv(path, inferSchema=True)
        .schema
    )
    fields = [
        StructField(f.name, StringType()) if f.name in string_cols else f
        for f in inferred_schema
    ]
    return read_csv(spark, path, StructType(fields))


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    select: Sequence[Column | str] = ("*",),
    fill: Mapping[str, str | float] | None = None,
) -> DataFrame:
    """Read JSON records, then project columns or SQL expressions and fill nulls.

    The format is detected per file: JSON Lines (a record or an array of records per line) or multiline JSON.
    The read fails if a file cannot be parsed in full. If no schema is given, inferring one costs an extra pass.
    """
    file, text = col("file"), col("text")

    def read_documents(multiline: bool) -> DataFrame:
        raw_df = spark.read.text(path, wholetext=multiline).withColumn(
            "file", col("_metadata.file_path")
        )
        return with_computed(
            raw_df, {"text": btrim("value", lit(JSON_WHITESPACE + "\ufeff"))}
        ).filter(text != "")

    # A multiline document has at least one line that is not enclosed in matching braces or brackets.
    lines_df = read_documents(multiline=False)
    is_enclosed = (text.startswith("{") & text.endswith("}")) | (
        text.startswith("[") & text.endswith("]")
    )
    multiline_files = [
        name
        for (name,) in lines_df.filter(~is_enclosed).select(file).distinct().collect()
    ]
    dfs_by_format = {False: lines_df.filter(~file.isin(multiline_files))}
    if multiline_files:
        dfs_by_format[True] = read_documents(multiline=True).filter(
            file.isin(multiline_files)
        )
    if schema is None:
        inferred_df = union_all(
            spark.read.json(path, multiLine=multiline, mode="DROPMALFORMED")
            for multiline in dfs_by_format
        )
        schema = inferred_df.schema

    parse_error = raise_error(concat(lit("Not wholly JSON records: "), file))
    json_df = union_all(dfs_by_format.values()).select(
        explode(coalesce(split_json_records(text), parse_error)).alias("text")
    )
    records_df = with_computed(
        json_df, {"record": from_json("text", schema, {"mode": "FAILFAST"})}
    ).select("record.*")
    return _fill_nulls(
        records_df.select(*(expr(c) if isinstance(c, str) else c for c in select)), fill
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_path``, ``line_no`` (1-based) and ``line_text``.

    Spark divides a large file into input splits, whose lines are numbered independently. Adding the line counts
    of the file's preceding splits gives the line number, so no file has to pass through a single task.
    """
    split_key = ["file_path", "file_block_start"]
    lines_df = materialize(
        spark.read.text(path).select(
            *(f"_metadata.{name}" for name in split_key),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy(*split_key).agg(
        F.min("place").alias("first_place"), count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - col("size")
    offsets_df = materialize(
        splits_df.select(
            *split_key, (lines_before + 1 - col("first_place")).alias("shift")
        )
    )
    line_no = col("place") + col("shift")
    return lines_df.join(offsets_df, split_key).select(
        "file_path", line_no.alias("line_no"), "line_text"
    )


def read_parquet(
    spark: SparkSession,
    base_path: str,
    schema: StructType | None = None,
    parts: Sequence[str] = (),
) -> DataFrame:
    """Read a Parquet directory, or only the subdirectories listed in ``parts``.

    Partition columns take their types from ``schema``. Without one they stay strings, so 0087 is not read as 87.
    """
    reader = spark.read.option("basePath", base_path) if parts else spark.read
    paths = [escape_glob(f"{base_path}/{part}") for part in parts] or [base_path]
    with _partition_discovery(spark):
        if schema is None:
            return reader.parquet(*paths)
        return reader.schema(schema).parquet(*paths).select(*schema.names)


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``length`` and partition values of each data file in a directory, without opening any file."""
    with _partition_discovery(spark):
        return (
            spark.read.format("binaryFile")
            .load(path)
            .drop("content", "modificationTime", "path")
        )


def _partition_discovery(spark: SparkSession) -> AbstractContextManager:
    """Disable partition type inference, and run one listing task per core rather than one per directory."""
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
    }
    return session_settings(spark, settings)


def _fill_nulls(df: DataFrame, fill: Mapping[str, str | float] | None) -> DataFrame:
    return df.fillna(dict(fill)) if fill else df
