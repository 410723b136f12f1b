"""Profile the four raw sources as delivered, without filling, converting or repairing any values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from claimdesk.domain import LOSS_KEY, OBJECT_KEY, READING_KEY
from claimdesk.functions.clock import local_date, local_year
from claimdesk.functions.numbers import row_hash
from claimdesk.operators.frames import union_labelled
from claimdesk.operators.profile import count_missing_values, count_duplicates
from claimdesk.sinks.console import show
from claimdesk.sources.feeds import LOSS_FEED
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import STATION_ATTRIBUTES

PREVIEW_ROWS = 5

# 2**15 HyperLogLog registers give a standard error of about 0.6 percent.
_SKETCH_BITS = 15


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's row count, exact duplicates, candidate key duplicates and date range."""
    raw = _read_raw_sources(Landing(spark, data_dir))
    day = local_date("date_and_time")
    recovery_day = local_date("recovery_date")
    specs = {
        "loss_reports": (LOSS_KEY, {"day": day}),
        "found_objects": (OBJECT_KEY, {"day": day, "recovery_day": recovery_day}),
        "county_temperatures": (READING_KEY, {"day": col("reading_date")}),
        "station_records": ([STATION_ATTRIBUTES["station_id"]], {}),
    }
    return union_labelled(
        {
            name: count_duplicates(raw[name], key, dates)
            for name, (key, dates) in specs.items()
        }
    )


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in every column of the four sources."""
    raw = _read_raw_sources(Landing(spark, data_dir))
    return union_labelled({name: count_missing_values(df) for name, df in raw.items()})


def estimate_distinct_counts(records: DataFrame) -> DataFrame:
    """Estimate distinct timestamps, stations, natures and keys per ``source`` and year, and over all years.

    Only HyperLogLog sketches are shuffled. The overall estimates merge the yearly sketches, so the records
    are scanned once.
    """
    columns = {
        "instants": "date_and_time",
        "stations": "station_id",
        "natures": "property_nature",
    }
    hashes = {
        name: when(isnotnull(column), xxhash64(column))
        for name, column in columns.items()
    }
    hashes["keys"] = row_hash(*OBJECT_KEY)

    yearly_sketches = records.groupBy(
        "source", local_year("date_and_time").alias("year")
    ).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in hashes.items()
        ),
    )
    periods = array(coalesce(col("year").cast("string"), lit("undated")), lit("all"))
    return (
        yearly_sketches.withColumn("period", explode(periods))
        .groupBy("source", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"distinct_{name}")
                for name in hashes
            ),
        )
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts for the loss and found feeds, per year and overall."""
    return estimate_distinct_counts(Landing(spark, data_dir).losses_and_finds())


def preview_found_objects(
    spark: SparkSession, data_dir: str, cut_cells: bool = True
) -> DataFrame:
    """Print a few found objects and the first row's timestamp. The returned values are never truncated."""
    preview = Landing(spark, data_dir)["found_objects"].limit(PREVIEW_ROWS)
    show(preview, cut_cells=cut_cells)
    first_row = preview.select(
        date_format("date_and_time", "yyyy-MM-dd'T'HH:mm:ssXXX")
    ).first()
    if first_row is not None:
        print(f"date_and_time of the first row: {first_row[0]}")
    return preview


def _read_raw_sources(landing: Landing) -> dict[str, DataFrame]:
    """Read each source with the columns that its publisher delivers and the load uses."""
    attributes = [f"fields.{field}" for field in STATION_ATTRIBUTES.values()]
    return {
        "loss_reports": landing["loss_reports"].select(LOSS_FEED.columns),
        "found_objects": landing["found_objects"],
        "county_temperatures": landing["county_temperatures"],
        "station_records": landing["station_records"].select(attributes),
    }
