"""Record-level data quality issues in the feeds: duplicate keys, reversed timestamps and spelling variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, struct

from claimdesk.domain import OBJECT_KEY
from claimdesk.functions.clock import hours_between
from claimdesk.functions.text import normalize_text
from claimdesk.operators.profile import find_duplicate_keys
from claimdesk.operators.quality import is_reversed
from claimdesk.sources.landing import Landing, feed_counts


def found_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate natural keys among found objects. A single variant means the rows are exact duplicates."""
    found = Landing(spark, data_dir)["found_objects"]
    return find_duplicate_keys(
        found, OBJECT_KEY, n_recovered=isnotnull("recovery_date")
    )


def reversed_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects recorded as recovered before they were found. The load only counts and repairs them."""
    found = Landing(spark, data_dir)["found_objects"].filter(
        is_reversed("date_and_time", "recovery_date")
    )
    hours_early = hours_between("recovery_date", "date_and_time")
    return found.select(*OBJECT_KEY, "recovery_date", hours_early.alias("hours_early"))


def nature_catalog(records: DataFrame) -> DataFrame:
    """Group natures that differ only in case, surrounding spaces or Unicode form under their most common spelling."""
    with_nature = records.filter(isnotnull("property_nature"))
    spelling_counts = with_nature.groupBy("property_type", "property_nature").agg(
        *feed_counts()
    )
    normalized = spelling_counts.withColumn(
        "nature_key", normalize_text("property_nature")
    )
    sort_key = struct(-(col("losses") + col("found")), "property_nature")
    return normalized.groupBy("property_type", "nature_key").agg(
        min_by("property_nature", sort_key).alias("label"),
        count("*").alias("n_spellings"),
        F.sum("losses").alias("losses"),
        F.sum("found").alias("found"),
    )


def property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the object types and natures that the loss and found feeds use, with their spelling variants."""
    return nature_catalog(Landing(spark, data_dir).losses_and_finds())
