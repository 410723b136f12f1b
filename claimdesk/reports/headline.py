"""Headline rankings: stations by loss count, years by loss count, and stations by recovery rate.

``stored_rankings`` computes them from the stored star schema; the three jobs read the landing tables directly.
In both cases, rows are aggregated before any dimension join, so only counts are joined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from claimdesk.functions.clock import local_year
from claimdesk.functions.numbers import percent
from claimdesk.functions.recovery import recovery_counts
from claimdesk.plans.stations import filter_known_stations, is_real_station
from claimdesk.plans.tables import STAR_TABLES, TIME
from claimdesk.sinks.console import show_and_return
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import station_codes

TOP_K = 10


def top_stations(losses: DataFrame, stations: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` station names by loss count. Stations that share a register name are counted together."""
    counts = losses.filter(is_real_station()).groupBy("station_id").count()
    name_counts = (
        _with_station_name(counts, stations)
        .groupBy("station_name")
        .agg(F.sum("count").alias("count"))
    )
    return name_counts.orderBy(desc("count"), "station_name").limit(k)


def top_years(facts: DataFrame, time_dim: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` years of the time dimension by loss count. Undated facts are grouped under a null year."""
    counts = facts.groupBy(TIME.key).count()
    return _top_years(
        counts.join(
            time_dim.select(TIME.key, col("year").cast("int")), TIME.key, "left"
        ),
        k,
    )


def top_years_of_reports(
    losses: DataFrame, stations: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Compute the ``top_years`` ranking from raw reports, counting only those that qualify for the fact table."""
    counts = losses.groupBy(
        "station_id", local_year("date_and_time").alias("year")
    ).count()
    return _top_years(filter_known_stations(counts, stations), k)


def recovery_rates(found: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the percentage of found objects recovered, per station name with at least one recovery."""
    counts = (
        found.filter(is_real_station()).groupBy("station_id").agg(*recovery_counts())
    )
    rate = percent(F.sum("recovered"), F.sum("found")).alias("recovery_rate")
    return (
        _with_station_name(counts, stations)
        .groupBy("station_name")
        .agg(rate)
        .filter("recovery_rate > 0")
    )


def print_ranking(ranking: DataFrame) -> DataFrame:
    """Print the first twenty rows of a (label, value) ranking by descending value, and return all rows."""
    label_col, value_col = ranking.columns
    return show_and_return(ranking, desc(value_col), asc_nulls_last(label_col))


def stored_rankings(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the three rankings from the warehouse's star schema, keyed by title."""
    return star_rankings(*(spec.within(warehouse).read() for spec in STAR_TABLES))


def star_rankings(
    stations: DataFrame, time_dim: DataFrame, losses: DataFrame, found: DataFrame
) -> dict[str, DataFrame]:
    """Return the three rankings from the four star schema tables, keyed by title."""
    return {
        "Stations with the most declared losses": top_stations(losses, stations),
        "Years with the most declared losses": top_years(losses, time_dim),
        "Stations by recovery rate (%)": recovery_rates(found, stations),
    }


def top_stations_by_losses(
    spark: SparkSession, data_dir: str, top: int = TOP_K
) -> DataFrame:
    """Print and return the ``top`` stations with the most declared losses."""
    landing = Landing(spark, data_dir)
    return print_ranking(top_stations(landing["loss_reports"], landing.stations(), top))


def top_years_by_losses(
    spark: SparkSession, data_dir: str, top: int = TOP_K
) -> DataFrame:
    """Print and return the ``top`` years with the most declared losses."""
    landing = Landing(spark, data_dir)
    stations = station_codes(landing["station_records"])
    return print_ranking(top_years_of_reports(landing["loss_reports"], stations, top))


def station_recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by recovery rate, print the top twenty and return the full ranking."""
    landing = Landing(spark, data_dir)
    return print_ranking(recovery_rates(landing["found_objects"], landing.stations()))


def _with_station_name(counts: DataFrame, stations: DataFrame) -> DataFrame:
    return counts.join(stations.select("station_id", "station_name"), "station_id")


def _top_years(counts: DataFrame, k: int) -> DataFrame:
    yearly_counts = counts.groupBy("year").agg(F.sum("count").alias("count"))
    return yearly_counts.orderBy(desc("count"), asc_nulls_last("year")).limit(k)
