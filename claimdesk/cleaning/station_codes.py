"""Resolve malformed station codes, and names without a code, against the station register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, when

from claimdesk.functions.text import normalize_text
from claimdesk.plans.stations import is_real_station
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import restored_code

RAW_STATION_KEY = ("station_id", "station_name")


def build_station_corrections(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Map each unmatched raw (code, name) pair to a registered station, where possible.

    ``method`` records how ``resolved_id`` was found: ``restored_code``, or ``unique_name`` if the code is missing.
    Otherwise the id is null and the method is ``ambiguous_name`` or ``unresolved``. A name never overrides a
    code, since an unregistered code may belong to a closed station that shares its name with an open one.
    """
    has_name_only = isnull("station_id") & isnotnull("station_name")
    pairs = (
        records.filter(is_real_station() | has_name_only)
        .groupBy(*RAW_STATION_KEY)
        .agg(count("*").alias("n_rows"))
    )
    unmatched = pairs.join(stations, "station_id", "left_anti").withColumn(
        "name_key", normalize_text("station_name")
    )

    code_lookup = stations.select(col("station_id").alias("by_code"))
    name_lookup = (
        stations.withColumn("name_key", normalize_text("published_name"))
        .groupBy("name_key")
        .agg(count("*").alias("namesakes"), F.min("station_id").alias("by_name"))
    )
    is_unique_name_match = has_name_only & (col("namesakes") == 1)
    method = (
        when(isnotnull("by_code"), "restored_code")
        .when(is_unique_name_match, "unique_name")
        .when(has_name_only & (col("namesakes") > 1), "ambiguous_name")
        .otherwise("unresolved")
    )
    resolved_id = coalesce("by_code", when(is_unique_name_match, col("by_name")))
    return (
        unmatched.join(code_lookup, restored_code() == col("by_code"), "left")
        .join(name_lookup, "name_key", "left")
        .select(
            *RAW_STATION_KEY,
            resolved_id.alias("resolved_id"),
            method.alias("method"),
            "n_rows"
        )
    )


def resolve_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the registered station for losses and finds that have a malformed code or only a name."""
    landing = Landing(spark, data_dir)
    return build_station_corrections(landing.losses_and_finds(), landing.stations())
