"""The station register's nested record schema and its mapping to the data model's station columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    lpad,
    trim,
)

from claimdesk.domain import UNKNOWN_STATION
from claimdesk.functions.parsing import parse_float, parse_int
from claimdesk.operators.frames import first_per_key

# Maps each station column in the data model to its source field in a record's ``fields`` struct.
STATION_ATTRIBUTES = {
    "station_id": "uic_code",
    "station_name": "alias_libelle_noncontraint",
    "station_latitude": "latitude_entreeprincipale_wgs84",
    "station_longitude": "longitude_entreeprincipale_wgs84",
    "station_city_code": "commune_code",
    "station_city_name": "commune_libellemin",
    "station_county_code": "departement_numero",
    "station_county_name": "departement_libellemin",
    "station_postal_code": "adresse_cp",
    "station_number_of_platforms": "gare_nbpltf",
    "station_category": "segmentdrg_libelle",
}
CODE = "fields.uic_code"
NAME = "fields.alias_libelle_noncontraint"
PLATFORMS = "fields.gare_nbpltf"
POSITION = "fields.wgs_84"

_CODE_LENGTH = 10

# The schema covers only the fields the jobs use. Other fields are never parsed.
_TEXT_FIELDS_DDL = ", ".join(
    f"{field}: string"
    for field in STATION_ATTRIBUTES.values()
    if field != "gare_nbpltf"
)
RECORD_SCHEMA = f"recordid string, fields struct<{_TEXT_FIELDS_DDL}, gare_nbpltf: bigint, wgs_84: array<double>>"


def or_no_station(text: Column | str = "station_id") -> Column:
    """Replace a null station code or name with ``UNKNOWN_STATION``."""
    return coalesce(text, lit(UNKNOWN_STATION))


def restored_code(code: Column | str = "station_id") -> Column:
    """Trim a station code and restore any leading zeros that a spreadsheet may have dropped."""
    trimmed = trim(code)
    return lpad(trimmed, greatest(length(trimmed), lit(_CODE_LENGTH)), "0")


def station_columns() -> list[Column]:
    """Return the typed station columns of a record. Malformed numbers become null; no records are dropped."""
    converters = {
        "station_id": or_no_station,
        "station_name": or_no_station,
        "station_latitude": parse_float,
        "station_longitude": parse_float,
        "station_number_of_platforms": lambda count: parse_int(count.cast("string")),
    }
    columns = []
    for name, field in STATION_ATTRIBUTES.items():
        value = col(f"fields.{field}")
        columns.append(
            (converters[name](value) if name in converters else value).alias(name)
        )
    return columns


def listed_stations(records_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per station code and ``group_cols`` (such as the edition), so joins do not fan out.

    The publisher doesn't guarantee non-null or unique codes: records without a code are dropped, and
    duplicates are resolved by keeping the smallest ``recordid``. Besides the station attributes, each row
    includes the raw ``published_name``, ``platforms`` and ``position`` (latitude, longitude).
    """
    raw_fields = {"published_name": NAME, "platforms": PLATFORMS, "position": POSITION}
    stations_df = records_df.filter(isnotnull(CODE)).select(
        *group_cols,
        *station_columns(),
        *(col(field).alias(name) for name, field in raw_fields.items()),
        "recordid",
    )
    return first_per_key(stations_df, [*group_cols, "station_id"], ["recordid"]).drop(
        "recordid"
    )


def station_codes(records_df: DataFrame) -> DataFrame:
    """Return the register's non-null codes as ``station_id``, for semi and anti joins. May contain duplicates."""
    return records_df.filter(isnotnull(CODE)).select(col(CODE).alias("station_id"))
