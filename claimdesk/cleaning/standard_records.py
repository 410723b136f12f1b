"""Standardize the station, nature and type of loss and found-object records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    nullif,
    when,
)

from claimdesk.cleaning.station_codes import RAW_STATION_KEY, build_station_corrections
from claimdesk.functions.text import normalize_text
from claimdesk.operators.frames import first_per_key, join_null_safe
from claimdesk.operators.quality import row_count
from claimdesk.scratch import materialize
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing

STANDARD_TABLE = "standard_records"
_DESCRIPTION_COLUMNS = ("property_nature", "property_type")


def build_description_corrections(records: DataFrame) -> DataFrame:
    """Build a lookup of the (nature, type) pairs that need a ``new_nature``, a ``new_type`` or both.

    Each nature maps to its most frequent spelling. A missing type is filled with the nature's most frequent type.
    Existing types are never changed, since a nature can validly belong to two. Ties are broken lexicographically.
    """
    pair_counts = (
        records.filter(isnotnull("property_nature"))
        .groupBy(*_DESCRIPTION_COLUMNS)
        .count()
    )
    pairs = materialize(
        pair_counts.withColumn("nature_key", normalize_text("property_nature"))
    )

    def compute_mode(column: str, alias: str) -> DataFrame:
        counts = (
            pairs.dropna(subset=column)
            .groupBy("nature_key", column)
            .agg(F.sum("count").alias("n"))
        )
        return (
            first_per_key(counts, ["nature_key"], [desc("n"), column])
            .drop("n")
            .withColumnRenamed(column, alias)
        )

    new_nature = nullif("usual_nature", "property_nature")
    new_type = when(isnull("property_type"), col("usual_type"))
    return (
        pairs.join(compute_mode("property_nature", "usual_nature"), "nature_key")
        .join(compute_mode("property_type", "usual_type"), "nature_key", "left")
        .select(
            *_DESCRIPTION_COLUMNS,
            new_nature.alias("new_nature"),
            new_type.alias("new_type")
        )
        .dropna(how="all", subset=["new_nature", "new_type"])
    )


def apply_standardization(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Apply the station and description corrections. ``fixed`` lists the columns that changed.

    Both lookups contain only values that need correcting, so they are small relative to the records. Spark
    avoids shuffling the records as long as the materialized lookups are small enough to broadcast.
    """
    station_lookup = (
        build_station_corrections(records, stations)
        .select(*RAW_STATION_KEY, "resolved_id")
        .dropna(subset="resolved_id")
    )
    with_station = join_null_safe(
        records, materialize(station_lookup), RAW_STATION_KEY, "left"
    )
    joined = join_null_safe(
        with_station,
        materialize(build_description_corrections(records)),
        _DESCRIPTION_COLUMNS,
        "left",
    )

    corrections = {
        "station_id": "resolved_id",
        "property_nature": "new_nature",
        "property_type": "new_type",
    }
    changed_columns = concat_ws(
        ",",
        *(when(isnotnull(source), target) for target, source in corrections.items())
    )
    standardized = joined.withColumns(
        {target: coalesce(source, target) for target, source in corrections.items()}
    )
    return standardized.select(*records.columns, changed_columns.alias("fixed"))


def standardize_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish and return ``standard_records``: all losses and finds, with corrected codes, spellings and types."""
    landing = Landing(spark, data_dir)
    records = landing.losses_and_finds()
    table = Warehouse(spark, warehouse_dir).table(STANDARD_TABLE)
    table.write(
        apply_standardization(records, landing.stations()),
        checks=[row_count(records.count())],
    )
    return table.read()
