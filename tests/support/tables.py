"""Helpers for building small landing tables in tests. All names, codes and text are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimdesk.sources.landing import SCHEMAS

TimestampLike = str | datetime | None


def parse_timestamp(time: TimestampLike) -> datetime | None:
    """Parse an ISO 8601 string, assuming UTC if it has no offset. Non-string values are returned unchanged."""
    if not isinstance(time, str):
        return time
    parsed = datetime.fromisoformat(time)
    return parsed if parsed.tzinfo else datetime.fromisoformat(f"{parsed.isoformat()}Z")


def loss(
    time: TimestampLike,
    station="001",
    nature="scarf",
    kind="clothes",
    exported="2020-12-01",
    **more,
) -> dict:
    """Build a ``loss_reports`` row."""
    return (
        _record(time, station, nature, kind, "declared")
        | {"export_date": date.fromisoformat(exported)}
        | more
    )


def found(
    time: TimestampLike,
    recovered_at: TimestampLike = None,
    station="001",
    nature="scarf",
    kind="clothes",
    **more,
) -> dict:
    """Build a ``found_objects`` row."""
    return (
        _record(time, station, nature, kind, "handed in")
        | {"recovery_date": parse_timestamp(recovered_at)}
        | more
    )


def update(update_id: int, published_at: TimestampLike, record: dict) -> dict:
    """Build a ``found_updates`` row."""
    return {
        "update_id": update_id,
        "published_at": parse_timestamp(published_at),
    } | record


def make_reading(
    reading_date: str, county: str = "07", low=1.0, high=9.0, mean=5.0
) -> dict:
    """Build a ``county_temperatures`` row."""
    key = {
        "reading_date": date.fromisoformat(reading_date),
        "county_code": county,
        "county_name": f"County {county}",
    }
    return key | {
        "min_temperature": low,
        "max_temperature": high,
        "avg_temperature": mean,
    }


def make_revision(revision_id: int, published_on: str, reading: dict) -> dict:
    """Build a ``temperature_revisions`` row."""
    return {
        "revision_id": revision_id,
        "published_on": date.fromisoformat(published_on),
    } | reading


def station(
    code,
    name="Halt",
    county="07",
    platforms=2,
    position=None,
    recordid=None,
    year=None,
    **members,
) -> dict:
    """Build a ``station_records`` row, or a ``station_editions`` row if ``year`` is given."""
    fields = {
        "uic_code": code,
        "alias_libelle_noncontraint": name,
        "departement_numero": county,
        "gare_nbpltf": platforms,
        "wgs_84": position,
    }
    return {
        "edition_year": year,
        "recordid": recordid or f"record-{code}",
        "fields": fields | members,
    }


def make_export_lines(
    file_id: int, feed: str, lines: Iterable[str], first_line_no: int = 1
) -> list[dict]:
    """Build the ``export_lines`` rows for one file."""
    numbered_lines = enumerate(lines, first_line_no)
    return [
        {"file_id": file_id, "line_no": line_no, "feed": feed, "line_text": text}
        for line_no, text in numbered_lines
    ]


def to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the landing table's schema. Requires an active SparkSession."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def to_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Convert rows to a DataFrame with the landing table's schema."""
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def append_landing_files(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each given landing table in ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary name and rename so a running stream never reads a partial file.
        pq.write_table(to_arrow_table(table_name, rows), table_dir / "_arriving")
        (table_dir / "_arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def list_parquet_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files under a local directory."""
    return set(Path(directory.removeprefix("file:")).rglob("*.parquet"))


def _record(
    time: TimestampLike,
    station: str | None,
    nature: str | None,
    kind: str | None,
    recording_type: str,
) -> dict:
    return {
        "date_and_time": parse_timestamp(time),
        "station_name": station and f"typed {station}",
        "station_id": station,
        "property_nature": nature,
        "property_type": kind,
        "recording_type": recording_type,
    }
