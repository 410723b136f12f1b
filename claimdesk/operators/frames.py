"""Helpers for combining, filtering and aggregating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    col,
    explode,
    get,
    grouping_id,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
)
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(
    dfs: Mapping[str, DataFrame], label_column: str = "source"
) -> DataFrame:
    """Union DataFrames, adding a leading column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from typed literals in the query plan, so that reading it starts no Python worker."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    structs = [
        struct(
            *(
                lit(v).cast(f.dataType).alias(f.name)
                for v, f in zip(row, fields, strict=True)
            )
        )
        for row in rows or [[None] * len(fields)]
    ]
    df = spark.range(1, numPartitions=1).select(inline(array(*structs)))
    return df if rows else df.limit(0)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(reduce(and_, map(isnotnull, columns)))


def with_computed(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumns``, Spark would inline the expressions into every downstream filter that uses them. A
    generator acts as an optimisation barrier that prevents this.
    """
    return rows.select(
        "*",
        inline_outer(array(struct(*(c.alias(name) for name, c in columns.items())))),
    )


def top_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep the top ``k`` rows per key and add a 1-based ``rank``.

    Spark applies the limit within each input partition before the shuffle, so skewed keys stay cheap.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Null is treated as a regular key value."""
    return top_per_key(rows, key, order_by, 1).drop("rank")


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over the whole DataFrame as a scalar subquery, usable without a join."""
    return rows.agg(aggregate).scalar()


def join_null_safe(
    left: DataFrame, right: DataFrame, join_key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join (inner, left, semi or anti) without duplicating the join key columns."""
    aliases = {name: f"_right_{name}" for name in join_key}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``, using null-safe equality.

    A plain anti join would always shuffle the large existing side. Semi-joining it with the incoming keys
    first lets Spark broadcast the incoming side while it is small, and deduplicates the existing keys.
    """
    matched_keys = join_null_safe(
        existing.select(*key), incoming.select(*key), key, "left_semi"
    ).distinct()
    return join_null_safe(incoming, matched_keys, key, "left_anti")


def rollup_levels(
    rows: DataFrame,
    hierarchy: Sequence[str],
    level_names: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Roll up over ``hierarchy`` and add a ``level`` column from ``level_names``, listed from the grand total down.

    The level distinguishes nulls produced by the rollup from nulls in the data.
    """
    depth = len(hierarchy) - bit_count(grouping_id())
    groups = rows.rollup(*hierarchy).agg(
        *aggregates, get(lit(list(level_names)), depth).alias("level")
    )
    return groups.select("level", *groups.columns[:-1])


def repeat_rows(rows: DataFrame, count_column: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, and drop that column.

    Counts are first split into chunks and repartitioned, so that no single task has to explode a very large count.
    """
    columns = [name for name in rows.columns if name != count_column]
    counts = rows.filter(col(count_column) > 0)
    chunks = counts.select(
        *columns, explode(sequence(count_column, lit(1), lit(-chunk))).alias("_left")
    )
    repeats = array_repeat(lit(True), least("_left", lit(chunk)).cast("int"))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("_copy", explode(repeats))
        .select(columns)
    )
