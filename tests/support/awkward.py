"""Generate small landing tables with many edge cases. All data, including malformed text, is synthetic.

Values are sampled from short lists so that nulls, ties, duplicates and boundary values occur frequently.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from claimdesk.domain import UNKNOWN_STATION
from claimdesk.sources.feeds import FEEDS, TEMPERATURE_FEED
from tests.support.tables import (
    parse_timestamp,
    make_export_lines,
    found,
    loss,
    make_reading,
    make_revision,
    station,
    update,
)

STATION_CODES = [
    "0000000001",
    "0000000002",
    "0000000003",
    "0000000004",
    "0000000005",
    "0000000006",
]
UNMATCHED_CODES = [
    None,
    None,
    None,
    UNKNOWN_STATION,
    "1",
    "0000000002 ",
    "0000000099",
    "00000000011",
]
NATURES = (
    ["écharpe"] * 6
    + ["bag"] * 4
    + ["e\u0301charpe", "ÉCHARPE", " bag ", 'wheel; 26"', "", "long " * 900, None]
)
PROPERTY_TYPES = ["a/b: c, d=1%", "a/b: c, d=1%", "l'été", "007", "", None]

# Covers both DST transitions, year and month boundaries, a hot week, and the Unix epoch.
BASE_TIMESTAMPS = [
    "2019-03-31T01:00:00",
    "2019-10-27T01:00:00",
    "2018-12-31T23:00:00",
    "2019-07-31T22:00:00",
    "2019-07-06T12:00:00",
    "2016-01-01T12:00:00",
    "1970-01-01T00:00:00",
]
HOUR_OFFSETS = [-96, -72, -48, -24, -1, 0, 0, 0, 1, 24, 48, 72, 96]
MICRO_OFFSETS = [0] * 6 + [-1, 1, 600_000]
WAIT_HOURS = [-5, 0, 0.5, 23, 24, 24, 100, 168, 720, 721]
TEMPERATURES = [
    -0.1,
    0.0,
    4.99,
    5.0,
    18.5,
    30.0,
    30.0,
    31.5,
    33.0,
    35.25,
    36.0,
    150.0,
    math.nan,
    math.inf,
    None,
]

TIME_TEXTS = [
    *["2019-07-04T08:15:00+02:00"] * 6,
    "2019-10-27T02:30:00+01:00",
    "2019-03-31T02:30:00+01:00",
    "2019-07-04T06:15:00Z",
    '"2019-07-04T06:15:00Z"',
    "2019-02-30T10:00:00Z",
    "2019-07-04T24:00:00Z",
    "2019-07-04T08:15:00",
    "2019-07-04T08:15:00.5Z",
    " 2019-07-04T06:15:00Z",
    "2019-07-04",
    "2019",
    "",
]
DATE_TEXTS = [
    *["2019-07-04"] * 6,
    "2019-02-29",
    "2019-7-4",
    "04/07/2019",
    "2019-07-04T00:00:00Z",
    "",
]
NUMBER_TEXTS = [*["12.5"] * 8, "-0.25", "7", "1e2", "12,5", "1.5f", "warm", '"3.5"', ""]
QUOTED_TEXTS = ['"a;b"', '"say ""hi""; twice"', '""']
PLAIN_TEXTS = [
    *["bag"] * 8,
    "0087",
    " padded ",
    *QUOTED_TEXTS,
    "",
    "back\\slash",
    '"' + "x;" * 3000 + '"',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all nine landing tables. The station register fails validation."""
    rng = random.Random(seed)
    found_objects = [_random_found_object(rng) for _ in range(700)]
    losses = [_random_loss(rng) for _ in range(1100)]
    days = sorted(
        {
            parse_timestamp(base).date() + timedelta(offset)
            for base in BASE_TIMESTAMPS[:5]
            for offset in range(-12, 13)
        }
    )
    keys = [
        (day.isoformat(), county)
        for day in days
        for county in ("07", "4X", UNKNOWN_STATION)
    ]
    readings = [_random_reading(rng, key) for key in keys if rng.random() < 0.9]
    constant_readings = [
        make_reading(day.isoformat(), "55", 1.0, 31.0, 10.0)
        for day in days[:5] + days[12:14] + days[22:24]
    ]
    return {
        "loss_reports": losses + rng.choices(losses, k=150),
        "found_objects": found_objects + rng.choices(found_objects, k=150),
        "found_updates": [
            _random_update(rng, update_id, found_objects) for update_id in range(400)
        ],
        "county_temperatures": readings + constant_readings,
        "temperature_revisions": [
            _random_revision(rng, revision_id, keys, readings)
            for revision_id in range(300)
        ],
        "station_records": _generate_station_records(rng),
        "station_editions": [
            record
            for year in (2014, 2015, 2017, 2018, 2019)
            for record in _generate_register_edition(rng, year)
        ],
        "export_lines": _generate_export_lines(rng),
        "station_files": _build_station_files(),
    }


def _random_timestamp(rng: random.Random) -> datetime | None:
    offset = timedelta(
        hours=rng.choice(HOUR_OFFSETS), microseconds=rng.choice(MICRO_OFFSETS)
    )
    return (
        None
        if rng.random() < 0.04
        else parse_timestamp(rng.choice(BASE_TIMESTAMPS)) + offset
    )


def _random_item_attributes(rng: random.Random) -> dict:
    code = rng.choice(STATION_CODES[:2] * 4 + STATION_CODES + UNMATCHED_CODES)
    attributes = {
        "station": code,
        "nature": rng.choice(NATURES),
        "kind": rng.choice(PROPERTY_TYPES),
    }
    return attributes | rng.choice(
        [{}] * 8 + [{"station_name": None}, {"recording_type": None}]
    )


def _random_loss(rng: random.Random) -> dict:
    event_time = _random_timestamp(rng)
    export_date = (
        event_time or parse_timestamp(BASE_TIMESTAMPS[0])
    ).date() + timedelta(rng.choice([-2, 0, 1, 1, 1, 2, 30, 31, 400]))
    return loss(
        event_time, exported=export_date.isoformat(), **_random_item_attributes(rng)
    )


def _random_recovery_time(
    rng: random.Random, found_at: datetime | None
) -> datetime | None:
    delay = timedelta(
        hours=rng.choice(WAIT_HOURS), microseconds=rng.choice(MICRO_OFFSETS)
    )
    return (
        (found_at or parse_timestamp(BASE_TIMESTAMPS[1])) + delay
        if rng.random() < 0.5
        else None
    )


def _random_found_object(rng: random.Random) -> dict:
    found_at = _random_timestamp(rng)
    return found(
        found_at, _random_recovery_time(rng, found_at), **_random_item_attributes(rng)
    )


def _random_update(
    rng: random.Random, update_id: int, found_objects: list[dict]
) -> dict:
    record = (
        rng.choice(found_objects[:150])
        if rng.random() < 0.8
        else _random_found_object(rng)
    )
    if rng.random() < 0.7:
        record = record | {
            "recovery_date": _random_recovery_time(rng, record["date_and_time"])
        }
    return update(update_id, f"2020-01-0{rng.randint(1, 3)}T03:00:00", record)


def _random_reading(rng: random.Random, key: tuple[str, str]) -> dict:
    return make_reading(*key, *rng.choices(TEMPERATURES, k=3))


def _random_revision(
    rng: random.Random, revision_id: int, keys: list, readings: list[dict]
) -> dict:
    reading = (
        rng.choice(readings)
        if rng.random() < 0.3
        else _random_reading(rng, rng.choice(keys))
    )
    return make_revision(revision_id, f"2020-0{rng.randint(1, 3)}-05", reading)


def _generate_station_records(rng: random.Random) -> list[dict]:
    nearby_coords = [
        [48.0 + rng.random() * 0.4, 2.0 + rng.random() * 0.6] for _ in range(60)
    ]
    extreme_coords = [
        [0.0, 179.99],
        [0.001, -179.99],
        [89.99, 0.0],
        [89.99, 170.0],
        [-48.0, -178.0],
    ]
    invalid_coords = [
        [48.0],
        [48.0, 2.0, 9.0],
        [math.nan, 2.0],
        [48.0, math.inf],
        [48.0, None],
        [],
    ]
    return [
        station(
            STATION_CODES[0],
            "Central",
            position=[48.0, 2.0],
            recordid="a",
            segmentdrg_libelle="a",
            commune_code="001",
        ),
        station(
            STATION_CODES[0], "Central again", "4X", position=[10.0, 10.0], recordid="b"
        ),
        station(
            STATION_CODES[1],
            "Central",
            "4X",
            position=[48.0, 2.0],
            segmentdrg_libelle="b",
            commune_code="001",
        ),
        station(
            STATION_CODES[2],
            None,
            "7",
            None,
            [48.2, 2.3],
            latitude_entreeprincipale_wgs84="48,2",
        ),
        station(
            STATION_CODES[3],
            "Écluse",
            None,
            2**40,
            [48.3, 2.1],
            latitude_entreeprincipale_wgs84="48.3",
        ),
        station(
            STATION_CODES[4],
            "Zenith",
            position=[48.31, 2.5],
            segmentdrg_libelle="a",
            commune_code="001",
        ),
        station(STATION_CODES[5], "Nowhere", platforms=0),
        station(None, "Codeless", position=[48.0, 2.0]),
        *(
            station(f"9{n:09}", position=position)
            for n, position in enumerate(
                nearby_coords + extreme_coords + invalid_coords
            )
        ),
    ]


def _generate_register_edition(rng: random.Random, year: int) -> list[dict]:
    def make_record(
        code: str | None, suffix: str = "", platforms: int | None = None
    ) -> dict:
        name = rng.choice(["Halt"] * 4 + [None, UNKNOWN_STATION])
        category = rng.choice(["a"] * 4 + ["b", None])
        platform_count = (
            rng.choice([1] * 6 + [2**40, None]) if platforms is None else platforms
        )
        return station(
            code,
            name,
            "07",
            platform_count,
            recordid=f"{code}{suffix}",
            year=year,
            segmentdrg_libelle=category,
        )

    codes = [*STATION_CODES, "0000000099", *(f"8{n:09}" for n in range(20))]
    invalid_by_year = {
        2014: [make_record(None)],
        2017: [make_record(STATION_CODES[0], "x"), make_record(STATION_CODES[0], "y")],
        2019: [make_record("0", "", 0)],
    }
    return [
        make_record(code) for code in codes if rng.random() < 0.8
    ] + invalid_by_year.get(year, [])


def _generate_export_lines(rng: random.Random) -> list[dict]:
    files = []
    for feed in FEEDS:
        is_temperature_feed = feed is TEMPERATURE_FEED
        value_pools = [
            TIME_TEXTS if label.startswith("Date") else PLAIN_TEXTS
            for label in feed.labels
        ]
        value_pools = (
            [DATE_TEXTS, PLAIN_TEXTS, PLAIN_TEXTS, *[NUMBER_TEXTS] * 3]
            if is_temperature_feed
            else value_pools
        )
        body = ["", "   ", ";"]
        for _ in range(80):
            field_count = len(value_pools) + rng.choice([0] * 10 + [-3, -1, 1])
            body.append(
                ";".join(
                    rng.choice(pool)
                    for pool in [*value_pools, PLAIN_TEXTS][:field_count]
                )
            )
        reordered = ";".join(reversed(feed.labels))
        renamed = feed.header.replace("Date", "date", 1)
        headers = [
            feed.header,
            f"\ufeff{feed.header}",
            reordered,
            renamed,
            f"{feed.header};Date",
            "",
            body[-1],
        ]
        files += [(feed.name, [header, *body], 1) for header in headers]
        files += [(feed.name, [feed.header], 1), (feed.name, [feed.header, *body], 2)]
    files.append(("parcels", [FEEDS[0].header, "a;b"], 1))
    return [
        line
        for file_id, file in enumerate(files)
        for line in make_export_lines(file_id, *file)
    ]


def _build_station_files() -> list[dict]:
    records = [
        {
            "fields": {
                "uic_code": "0087",
                "alias_libelle_noncontraint": 'Pré "Vert"\n',
                "gare_nbpltf": 2,
            }
        },
        {
            "fields": {
                "uic_code": None,
                "gare_nbpltf": "3",
                "latitude_entreeprincipale_wgs84": 48.25,
            },
            "new": True,
        },
        {
            "fields": {
                "gare_nbpltf": 2.5,
                "longitude_entreeprincipale_wgs84": "2,5",
                "gare": '{"a": 1}',
            }
        },
        {
            "fields": {
                "gare_nbpltf": 2**40,
                "UIC_CODE": "1",
                "deep": {"er": {"est": [{"x": 1}], "none": {}}},
            }
        },
        {"fields": None, "geometry": {"coordinates": [2.5, 48.25]}},
        {},
    ]
    json_array = json.dumps(records)
    json_lines = "\n".join(map(json.dumps, records))
    valid_texts = [
        json_array,
        json.dumps(records, indent=2),
        f"{json_lines}\n",
        json_lines.replace("\n", "\r\n\n"),
        "[]",
        " {}",
    ]
    truncated_texts = [json_array[:-1], json_array[:70], json_lines[:-1], ""]
    malformed_texts = [
        "Try again tomorrow.",
        f"{json_array} and more",
        f"{json_array}\n{json_array}",
        "{} {}",
        "{},{}",
        "[{}, 1]",
        "7",
        "null",
    ]
    texts = [
        *valid_texts,
        *truncated_texts,
        *malformed_texts,
        json.dumps(records[0], indent=2),
    ]
    return [
        {
            "download_id": download_id,
            "fetched_on": date(2020, 1, 1) + timedelta(download_id),
            "file_text": text,
        }
        for download_id, text in enumerate(texts)
    ]
