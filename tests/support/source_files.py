"""Four small source files and a helper to run CLI commands on them. All data, including bad records, is synthetic."""

import json
from pathlib import Path

from claimdesk.cli import main
from claimdesk.sources.feeds import FOUND_FEED, LOSS_FEED, TEMPERATURE_FEED
from tests.support.tables import station

STATION_RECORDS = [
    station(
        "0087",
        "Central",
        latitude_entreeprincipale_wgs84="48.5",
        longitude_entreeprincipale_wgs84="unknown",
    ),
    station("0088", "Central", "4X"),
]
DEFAULT_FILES = {
    "losses.csv": [
        LOSS_FEED.header,
        "2019-12-31T23:30:00Z;Central;0087;bag;a/b: c;declared",
        "2019-12-31T23:30:00Z;Central;0087;bag;a/b: c;declared",
        "2016-01-01T12:00:00+01:00;;;bag;a/b: c;declared",
        "never;Central;0088;bag;;declared",
        "2016-01-01T12:00:00+01:00;Closed;0099;bag;a/b: c;declared",
    ],
    "found.csv": [
        FOUND_FEED.header,
        "2019-03-30T12:00:00+01:00;2019-03-31T12:00:00+02:00;Central;0087;bag;bags;handed in",
        "2019-03-31T12:00:00+02:00;2019-03-30T12:00:00+01:00;Central;0087;bag;bags;handed in",
        "2019-03-30T12:00:00+01:00;;Central;0088;bag;bags;handed in",
        "2019-03-30T12:00:00+01:00;;Central;0088;bag;bags;handed in",
    ],
    "temperatures.csv": [
        TEMPERATURE_FEED.header,
        "2020-01-01;07;Seven;4.5;2.0;3.25",
        "2019-12-31;07;Seven;0;1;0.5",
    ],
    "stations.json": [json.dumps(STATION_RECORDS)],
}


def write_source_files(
    source_dir: Path, overrides: dict[str, list[str]] | None = None
) -> str:
    """Write the default files to a new directory and return its path. ``overrides`` replaces or adds files."""
    source_dir.mkdir()
    for name, lines in (DEFAULT_FILES | (overrides or {})).items():
        (source_dir / name).write_text("\n".join(lines), encoding="utf-8")
    return str(source_dir)


def run(tmp_path: Path, *args: str) -> int:
    """Run a CLI command, logging to ``run.log``, and return its exit code."""
    return main([*args, "--log-file", str(tmp_path / "run.log")])
