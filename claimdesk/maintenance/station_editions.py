"""Validation, upserts, SCD Type 2 history and change detection for yearly editions of the station register."""

import logging
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_set,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from claimdesk.domain import UNKNOWN_STATION
from claimdesk.operators.frames import literal_frame, global_aggregate, union_all
from claimdesk.operators.quality import FAILED, build_check_report, unique_key
from claimdesk.plans.stations import (
    select_station_check_columns,
    station_checks,
    build_stations_dimension,
)
from claimdesk.plans.tables import STATIONS
from claimdesk.sinks.warehouse import Table, Warehouse
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import STATION_ATTRIBUTES, listed_stations

log = logging.getLogger(__name__)

ALL_STATIONS_TABLE = "all_stations"
HISTORY_TABLE = "station_history"
_TRACKED_COLUMNS = ("station_name", "station_category", "platforms")
_COMPARED_COLUMNS = (
    *_TRACKED_COLUMNS,
    "station_county_code",
    "station_city_code",
    "station_postal_code",
)
_VALIDATION_RESULT_SCHEMA = "edition_year int, n_rows bigint, n_keys bigint, min_platforms bigint, outcome string, live_edition int"


def validate_and_publish_editions(table: Table, editions: DataFrame) -> DataFrame:
    """Overwrite the stations table with each edition that passes the station checks, in year order.

    Metrics for all editions are computed in one pass. Returns one row per edition with the observed metrics,
    the first failed check, and the edition that was live afterwards.
    """
    check_df = select_station_check_columns(editions, "edition_year")
    default_rows = check_df.select(
        "edition_year", lit(UNKNOWN_STATION).alias("station_id")
    ).distinct()
    report = build_check_report(
        union_all([check_df, default_rows]),
        table.name,
        station_checks(),
        by=["edition_year"],
    )

    summary_rows = []
    outcomes = sorted(report.collect(), key=lambda outcome: outcome.edition_year)
    for year, edition_outcomes in groupby(
        outcomes, key=lambda outcome: outcome.edition_year
    ):
        checks = {outcome.check_name: outcome for outcome in edition_outcomes}
        failure = next(
            (outcome for outcome in checks.values() if outcome.status == FAILED), None
        )
        if failure:
            log.error(
                "edition %d refused: check %s failed (observed %s)",
                year,
                failure.check_name,
                failure.observed,
            )
        else:
            table.write(
                build_stations_dimension(_filter_edition(editions, year)),
                notes={"edition_year": year},
            )
            log.info("edition %d published as table %s", year, table.name)
        n_rows, n_dupes, min_platforms = (
            checks[name].observed for name in ("non_empty", "unique_key", "min")
        )
        outcome = f"failed_{failure.check_name}" if failure else "published"
        summary_rows.append(
            (
                year,
                n_rows,
                n_rows - n_dupes,
                min_platforms,
                outcome,
                table.notes().get("edition_year"),
            )
        )
    return literal_frame(editions.sparkSession, summary_rows, _VALIDATION_RESULT_SCHEMA)


def merge_edition(table: Table, records: DataFrame, year: int) -> None:
    """Upsert one edition into a table of every station ever listed, so historical facts still join to their station.

    Each station takes its values from the latest edition that lists it, so merges are idempotent and
    order-independent. A station is ``active`` if it appears in the latest edition overall.
    """
    candidates = listed_stations(records).select(
        *STATION_ATTRIBUTES,
        lit(year).alias("first_edition"),
        lit(year).alias("last_edition"),
        lit(True).alias("new"),
    )
    if table.exists():
        candidates = union_all([candidates, table.read()])
    _write_latest(
        table, candidates, max(year, table.notes().get("latest_edition", year))
    )


def write_all_editions(table: Table, editions: DataFrame) -> None:
    """Overwrite the table with the result of merging all editions, computed in one pass."""
    max_year = editions.agg(F.max("edition_year")).first()[0] or 0
    years = dict.fromkeys(("first_edition", "last_edition"), col("edition_year"))
    _write_latest(
        table,
        listed_stations(editions, "edition_year").withColumns(
            {**years, "new": lit(True)}
        ),
        max_year,
    )


def get_edition_listings(editions: DataFrame) -> DataFrame:
    """Return one row per edition and station, with the register's ``previous_edition`` and ``next_edition``, if any."""
    listings = listed_stations(editions, "edition_year")
    years = global_aggregate(editions, collect_set("edition_year"))
    year = col("edition_year")
    return listings.withColumn("years", years).select(
        *listings.columns,
        array_max(F.filter("years", lambda y: y < year)).alias("previous_edition"),
        array_min(F.filter("years", lambda y: y > year)).alias("next_edition"),
    )


def compute_station_versions(editions: DataFrame) -> DataFrame:
    """Return one row per station and run of consecutive editions with the same name, category and platforms.

    ``valid_to`` is the first edition after the run, or null if the version is still current.
    """
    listings = get_edition_listings(editions).withColumn(
        "station_name", col("published_name")
    )
    window = Window.partitionBy("station_id").orderBy("edition_year")
    tracked = struct(*_TRACKED_COLUMNS)
    unchanged = (lag("next_edition").over(window) == col("edition_year")) & (
        lag(tracked).over(window) == tracked
    )
    return (
        listings.withColumn("starts", when(unchanged, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(window).cast("int"))
        .groupBy("station_id", "version", *_TRACKED_COLUMNS)
        .agg(
            F.min("edition_year").alias("valid_from"),
            max_by("next_edition", "edition_year").alias("valid_to"),
        )
        .select("station_id", "version", "valid_from", "valid_to", *_TRACKED_COLUMNS)
    )


def detect_edition_changes(editions: DataFrame) -> DataFrame:
    """Return station change events per edition: ``opened``, ``reopened``, ``closed`` or ``changed``.

    Each changed ``attribute`` produces one row, with its old and new values as strings.
    """
    listings = get_edition_listings(editions).withColumn(
        "station_name", col("published_name")
    )
    window = Window.partitionBy("station_id").orderBy("edition_year")
    prev_listed = lag("edition_year").over(window)
    next_listed = lead("edition_year").over(window)

    def build_event(
        condition: Column,
        change: Column | str,
        year: str = "edition_year",
        detail=(None, None, None),
    ) -> Column:
        fields = zip(
            ("change", "attribute", "old_value", "new_value"), (change, *detail)
        )
        columns = [lit(value).cast("string").alias(name) for name, value in fields]
        return when(condition, struct(col(year).alias("edition_year"), *columns))

    opening_type = when(prev_listed.isNull(), "opened").otherwise("reopened")
    events = [
        build_event(~prev_listed.eqNullSafe(col("previous_edition")), opening_type),
        build_event(
            ~next_listed.eqNullSafe(col("next_edition")), "closed", year="next_edition"
        ),
    ]
    in_previous_edition = prev_listed == col("previous_edition")
    for name in _COMPARED_COLUMNS:
        old, new = lag(name).over(window), col(name)
        events.append(
            build_event(
                in_previous_edition & ~old.eqNullSafe(new),
                "changed",
                detail=(name, old, new),
            )
        )
    return listings.withColumn("events", array(*events)).select(
        "station_id", inline(array_compact("events"))
    )


def gate_station_editions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each yearly edition as ``stations`` only if it passes the checks, and return the validation results."""
    table = STATIONS.within(Warehouse(spark, warehouse_dir))
    return validate_and_publish_editions(
        table, Landing(spark, data_dir)["station_editions"]
    )


def upsert_station_editions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the yearly editions into ``all_stations``, retaining closed stations, and return the table."""
    editions = Landing(spark, data_dir)["station_editions"]
    table = Warehouse(spark, warehouse_dir).table(ALL_STATIONS_TABLE)
    for (year,) in sorted(editions.select("edition_year").distinct().collect()):
        merge_edition(table, _filter_edition(editions, year), year)
    if not table.exists():
        # No editions have arrived yet. Merge an empty one to create the table with its schema.
        merge_edition(table, editions, year=0)
    return table.read()


def station_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish and return ``station_history``, an SCD Type 2 table of each station's name, category and platforms."""
    table = Warehouse(spark, warehouse_dir).table(HISTORY_TABLE)
    table.write(compute_station_versions(Landing(spark, data_dir)["station_editions"]))
    return table.read()


def diff_station_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations opened, closed or changed in each yearly edition, for review before publishing."""
    return detect_edition_changes(Landing(spark, data_dir)["station_editions"])


def _write_latest(table: Table, candidates: DataFrame, max_year: int) -> None:
    merged = candidates.groupBy("station_id").agg(
        max_by(struct(*STATION_ATTRIBUTES), struct("last_edition", "new")).alias(
            "station"
        ),
        F.min("first_edition").alias("first_edition"),
        F.max("last_edition").alias("last_edition"),
    )
    is_active = col("last_edition") == max_year
    stations = merged.select(
        "station.*", "first_edition", "last_edition", is_active.alias("active")
    )
    table.write(
        stations, checks=[unique_key("station_id")], notes={"latest_edition": max_year}
    )


def _filter_edition(editions: DataFrame, year: int) -> DataFrame:
    return editions.filter(col("edition_year") == year)
