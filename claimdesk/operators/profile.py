"""DataFrame profiling: missing values, duplicate rows, duplicate keys and value ranges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import DoubleType, FloatType, StructField

from claimdesk.functions.numbers import sum_if, sum_or_zero

_SPAN_AGGREGATES = {"first": F.min, "last": F.max}


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return one row per column with ``n_rows`` and ``n_missing`` (null or NaN), using a single aggregation."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(_is_missing(field)).alias("n_missing"),
        )
        for field in df.schema
    ]
    return df.agg(array(*column_stats).alias("entries")).select(inline("entries"))


def count_duplicates(
    df: DataFrame, key: Sequence[str], range_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row with ``n_rows``, ``duplicate_rows`` and ``duplicate_keys``, treating nulls as equal.

    Every occurrence after the first counts as a duplicate. Each named expression in ``range_exprs`` adds its
    minimum and maximum as ``first_<name>`` and ``last_<name>``. Each aggregation rolls up the previous one,
    so the input is scanned once.
    """
    range_exprs = range_exprs or {}
    bounds = [
        (f"{prefix}_{name}", agg_fn, expr)
        for name, expr in range_exprs.items()
        for prefix, agg_fn in _SPAN_AGGREGATES.items()
    ]
    distinct_rows = df.groupBy(*map(_quote_identifier, df.columns)).agg(
        count("*").alias("_copies")
    )
    key_stats = distinct_rows.groupBy(*map(_quote_identifier, key)).agg(
        F.sum("_copies").alias("_copies"),
        count("*").alias("_variants"),
        *(agg_fn(expr).alias(name) for name, agg_fn, expr in bounds),
    )
    n_rows = sum_or_zero("_copies")
    return key_stats.agg(
        n_rows.alias("n_rows"),
        (n_rows - sum_or_zero("_variants")).alias("duplicate_rows"),
        (n_rows - count("*")).alias("duplicate_keys"),
        *(agg_fn(name).alias(name) for name, agg_fn, _ in bounds),
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return each duplicate key with its row count, ``n_rows``, and distinct row count, ``n_variants``.

    Each named condition adds a count of the key's rows that satisfy it.
    """
    distinct_rows = df.groupBy(*map(_quote_identifier, df.columns)).agg(
        count("*").alias("_copies")
    )
    counts = [
        sum_if(condition, "_copies").alias(name)
        for name, condition in conditions.items()
    ]
    by_key = distinct_rows.groupBy(*map(_quote_identifier, key))
    return by_key.agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_variants"), *counts
    ).filter("n_rows > 1")


def _quote_identifier(name: str) -> str:
    """Quote a raw column name so that Spark doesn't parse its dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def _is_missing(field: StructField) -> Column:
    value = col(_quote_identifier(field.name))
    return (
        value.isNull() | value.isNaN()
        if isinstance(field.dataType, (FloatType, DoubleType))
        else value.isNull()
    )
