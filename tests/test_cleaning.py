"""Tests for station code correction, spelling standardization and temperature imputation."""

from pyspark.sql.functions import avg, col, count, var_pop

from claimdesk.cleaning.borrowed_weather import impute_temperatures
from claimdesk.cleaning.standard_records import apply_standardization
from claimdesk.cleaning.station_codes import build_station_corrections
from claimdesk.domain import READING_KEY
from claimdesk.functions.numbers import is_finite
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import listed_stations
from tests.support.comparison import sort_rows, to_sorted_rows
from tests.support.tables import to_dataframe, loss, station

STATION_RECORDS = [
    station("0000000001", "Écluse"),
    station("0000000002", "Halt"),
    station("0000000003", "HALT"),
]


def test_resolves_only_unambiguous_stations(spark):
    cases = [
        ("1", "Halt", "0000000001", "restored_code"),
        ("0000000002 ", None, "0000000002", "restored_code"),
        (None, "e\u0301CLUSE ", "0000000001", "unique_name"),
        (None, "Halt", None, "ambiguous_name"),
        (None, "Ecluse", None, "unresolved"),
        ("0000000099", "Écluse", None, "unresolved"),
    ]
    valid_rows = [loss(None, "0000000001"), loss(None, None)]
    records_df = to_dataframe(
        spark,
        "loss_reports",
        valid_rows + [loss(None, code, station_name=name) for code, name, *_ in cases],
    )
    corrections_df = build_station_corrections(
        records_df,
        listed_stations(to_dataframe(spark, "station_records", STATION_RECORDS)),
    )
    assert to_sorted_rows(corrections_df.drop("n_rows")) == sort_rows(cases)


def test_standardization_is_idempotent(spark):
    raw_values = [
        ("bag", "bags"),
        ("bag", "bags"),
        ("bag", "toys"),
        ("BAG ", None),
        ("harp", None),
        (None, None),
    ]
    records_df = to_dataframe(
        spark,
        "loss_reports",
        [loss(None, "1", nature, kind) for nature, kind in raw_values],
    )
    stations_df = listed_stations(
        to_dataframe(spark, "station_records", STATION_RECORDS)
    )
    standardized_df = apply_standardization(records_df, stations_df)
    assert to_sorted_rows(
        standardized_df.select("property_nature", "property_type", "fixed")
    ) == [
        *[("bag", "bags", "station_id")] * 2,
        ("bag", "bags", "station_id,property_nature,property_type"),
        ("bag", "toys", "station_id"),
        ("harp", None, "station_id"),
        (None, None, "station_id"),
    ]
    assert (
        apply_standardization(standardized_df.drop("fixed"), stations_df)
        .filter("fixed != ''")
        .isEmpty()
    )


def test_imputed_temperatures_approximate_held_out_readings(spark, small_sample):
    landing = Landing(spark, small_sample)
    readings_df = landing["county_temperatures"]
    is_held_out = col("county_code").isin("03", "07")
    held_out_df = readings_df.filter(
        is_held_out & is_finite("avg_temperature")
    ).withColumnRenamed("avg_temperature", "true")
    joined_df = held_out_df.join(
        impute_temperatures(landing.stations(), readings_df.filter(~is_held_out)),
        list(READING_KEY),
    )
    mse_expr = avg((col("avg_temperature") - col("true")) ** 2)
    row_count, mse, variance = joined_df.agg(
        count("*"), mse_expr, var_pop("true")
    ).first()
    assert row_count == held_out_df.count()
    assert mse < 0.15 * variance
