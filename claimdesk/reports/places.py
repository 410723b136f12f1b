"""Reports on declared losses and found objects by location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lead,
    try_divide,
    when,
)

from claimdesk.functions.clock import local_year
from claimdesk.functions.numbers import percent, sum_or_zero
from claimdesk.operators.frames import (
    global_aggregate,
    rollup_levels,
    top_per_key,
    filter_not_null,
)
from claimdesk.plans.stations import filter_known_stations
from claimdesk.scratch import checkpoint
from claimdesk.sources.landing import Landing, feed_counts
from claimdesk.sources.register import listed_stations, or_no_station, station_codes

TOP_NATURES = 5
FREQUENT_PER_MILLE = 5
_PLACE_COLUMNS = ("county_code", "city_code", "station_id")
_PLACE_LEVELS = ("network", "county", "city", "station")


def place_rollup(losses: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up losses by station, city, county and network, with each row's share of its parent level."""
    locations = stations.select(
        col("station_county_code").alias("county_code"),
        col("station_city_code").alias("city_code"),
        "station_id",
    )
    station_counts = losses.groupBy("station_id").count().join(locations, "station_id")
    rollup = rollup_levels(
        station_counts,
        _PLACE_COLUMNS,
        _PLACE_LEVELS,
        F.sum("count").alias("losses"),
        count("*").alias("stations"),
    )
    level = col("level")
    parent_window = Window.partitionBy(
        level,
        when(level.isin("city", "station"), col("county_code")),
        when(level == "station", col("city_code")),
    )
    share = col("losses") / F.sum("losses").over(parent_window)
    return rollup.withColumn("share_of_parent", when(level != "network", share))


def top_natures(losses: DataFrame, k: int = TOP_NATURES) -> DataFrame:
    """Return each station's top ``k`` property natures, with their station share and lift over the network share.

    Natures include free text, so their cardinality per station is unbounded. Totals are therefore aggregated
    separately and joined to the top ``k`` rows instead of computed with a window partitioned by station.
    """
    pairs = losses.filter(isnotnull("property_nature")).groupBy(
        or_no_station().alias("station_id"), "property_nature"
    )
    pairs = checkpoint(pairs.agg(count("*").alias("losses")))
    station_totals = pairs.groupBy("station_id").agg(
        F.sum("losses").alias("at_station")
    )
    nature_totals = pairs.groupBy("property_nature").agg(
        F.sum("losses").alias("of_nature")
    )
    share = col("losses") / col("at_station")
    lift = share / (col("of_nature") / global_aggregate(pairs, F.sum("losses")))
    return (
        top_per_key(pairs, ["station_id"], [desc("losses"), "property_nature"], k)
        .join(station_totals, "station_id")
        .join(nature_totals, "property_nature")
        .select(
            "station_id",
            "rank",
            "property_nature",
            "losses",
            share.alias("share"),
            lift.alias("lift"),
        )
    )


def frequent_pairs(losses: DataFrame, per_mille: int = FREQUENT_PER_MILLE) -> DataFrame:
    """Return (station, nature) pairs with at least ``per_mille`` thousandths of the losses where both are non-null.

    The counts are exact. There are few pairs relative to losses and they are partially aggregated before
    the shuffle, so a sketch would save nothing.
    """
    keys = ["station_id", "property_nature"]
    counts = checkpoint(
        filter_not_null(losses, *keys)
        .groupBy(*keys)
        .agg(count("*").alias("estimated_losses"))
    )
    with_total = counts.withColumn(
        "total_losses", global_aggregate(counts, F.sum("estimated_losses"))
    )
    return with_total.filter(
        col("estimated_losses") * 1000 >= col("total_losses") * per_mille
    )


def categories_as_of(
    losses: DataFrame, editions: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count losses by year, station category in the latest edition as of that year, and current category."""
    valid_losses = filter_not_null(losses, "date_and_time", "station_id")
    counts = valid_losses.groupBy(
        "station_id", local_year("date_and_time").alias("year")
    ).count()
    next_edition = lead("edition_year").over(
        Window.partitionBy("station_id").orderBy("edition_year")
    )
    category_history = listed_stations(editions, "edition_year").select(
        col("station_id").alias("listed_id"),
        col("station_category").alias("category_then"),
        "edition_year",
        next_edition.alias("next_edition"),
    )
    as_of_condition = [
        col("station_id") == col("listed_id"),
        col("edition_year") <= col("year"),
        isnull("next_edition") | (col("year") < col("next_edition")),
    ]
    return (
        counts.join(category_history, as_of_condition, "left")
        .join(
            stations.select(
                "station_id", col("station_category").alias("category_now")
            ),
            "station_id",
            "left",
        )
        .groupBy("year", "category_then", "category_now")
        .agg(F.sum("count").alias("losses"))
    )


def compare_losses_and_finds(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Count losses, finds and recoveries per known station, year and object type from the unioned feeds."""
    group_cols = [
        or_no_station().alias("station_id"),
        local_year("date_and_time").alias("year"),
        "property_type",
    ]
    counts = filter_known_stations(
        records.groupBy(*group_cols).agg(*feed_counts()), stations
    )
    return counts.withColumn("found_per_loss", try_divide("found", "losses"))


def category_scorecard(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate the unioned feeds by station category and platform count, including stations with no activity."""
    activity = records.groupBy("station_id").agg(*feed_counts())
    return (
        stations.join(activity, "station_id", "left")
        .groupBy("station_category", "platforms")
        .agg(
            count("*").alias("stations"),
            count("losses").alias("active_stations"),
            sum_or_zero("losses").alias("losses"),
            sum_or_zero("found").alias("found"),
            (sum_or_zero("losses") / count("*")).alias("losses_per_station"),
            percent(F.sum("recovered"), F.sum("found")).alias("recovery_rate"),
        )
    )


def loss_rollup_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up losses by station, city, county and network for market sizing."""
    landing = Landing(spark, data_dir)
    return place_rollup(landing["loss_reports"], landing.stations())


def top_natures_per_station(
    spark: SparkSession, data_dir: str, top: int = TOP_NATURES
) -> DataFrame:
    """Return the ``top`` property natures most often declared lost at each station."""
    return top_natures(Landing(spark, data_dir)["loss_reports"], top)


def frequent_station_natures(
    spark: SparkSession, data_dir: str, per_mille: int = FREQUENT_PER_MILLE
) -> DataFrame:
    """Find (station, nature) pairs that account for at least ``per_mille`` thousandths of the losses at stations."""
    return frequent_pairs(Landing(spark, data_dir)["loss_reports"], per_mille)


def losses_by_category_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count losses by each station's point-in-time category and its current category."""
    landing = Landing(spark, data_dir)
    return categories_as_of(
        landing["loss_reports"], landing["station_editions"], landing.stations()
    )


def lost_versus_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare losses with finds per station, year and object type."""
    landing = Landing(spark, data_dir)
    return compare_losses_and_finds(
        landing.losses_and_finds(), station_codes(landing["station_records"])
    )


def station_category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare losses and recoveries across station categories and platform counts."""
    landing = Landing(spark, data_dir)
    return category_scorecard(landing.losses_and_finds(), landing.stations())
