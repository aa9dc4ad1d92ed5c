"""A small synthetic social network dataset with a high rate of edge cases.

One user has a third of the events, and one event has a few hundred duplicates. Timestamps tie and fall on exact
thresholds and DST transitions. Positions cluster on a single point, on the antimeridian and at the poles. Event types,
time zones and coordinates include invalid values.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests import rows
from waypost.sources import schemas

HOT_USER = 7
USERS = [-3, 0, 2**40, *range(1, 78)]
CITIES = [
    ("Harbour", -33.8651, 151.2094, "Australia/Sydney"),
    ("harbour", -33.8613, 151.2187, "Australia/Sydney"),
    ("Twin B", -34.9289, 138.6011, "Australia/Adelaide"),
    ("Twin A", -34.9289, 138.6011, None),
    ('Éa, "Upper"', -31.9522, 115.8589, "Australia/Perth"),
    ("Dateline", -16.5003, 179.9962, "Pacific/Fiji"),
    ("Pole Station", -89.9971, 139.27, "Not/AZone"),
    ("Nowhere", 95.0, 10.0, "UTC"),
    ("Unknown", math.nan, 10.0, "UTC"),
]
COMMON_POSITIONS = [
    (-33.8651, 151.2094),
    (-33.8613, 151.2187),
    (-34.9289, 138.6011),
    (-31.95, 115.86),
    (-16.5, 180.0),
    (-90.0, 0.0),
]
INVALID_POSITIONS = [
    (None, None),
    (None, None),
    (None, 151.0),
    (math.nan, 151.0),
    (-999.0, -999.0),
    (151.2, -33.8),
    (math.inf, 0.0),
]
TIMEZONES = [
    None,
    None,
    "Australia/Sydney",
    "Australia/Lord_Howe",
    "Asia/Kathmandu",
    "",
    "AEST",
    "australia/sydney",
    "+10:00",
]
TYPES = (
    ["message"] * 10
    + ["subscription"] * 5
    + ["reaction"] * 3
    + ["registration", "Message", "message "]
)
BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 6, 16),
    datetime(2024, 11, 1),
    datetime(2024, 12, 30),
]
BASE_TIMESTAMPS += [
    datetime(2023, 12, 5) + timedelta(days=27 * step) for step in range(16)
]
OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 0, 10, 30, 60, -30, 1440, 4000)
]
OFFSETS += [timedelta(microseconds=-1)]
LOAD_DATES = [date(2025, 2, day) for day in (1, 2, 3)]
CSV_LINES = [
    "city,latitude,longitude,timezone",
    "Harbour,-33.9,151.1,Australia/Sydney",
    ' "Éa, ""Upper""" , -31.9522 ,115.8589, ',
    None,
    "Twin B,-34.9289,138.6011,Australia/Adelaide",
    "Harbour,-33.8677,151.2133,Australia/Sydney",
    "Harbour,-33.8677,?,Australia/Sydney",
    "Westside,-16.4977,-179.9951,Pacific/Fiji",
]


def _position(rng: random.Random, centre: tuple[float, float]) -> tuple:
    roll = rng.random()
    if roll < 0.2:
        return rng.choice(INVALID_POSITIONS)
    if roll < 0.22:
        return rng.choice([(0.0, 0.0), (-0.0, 0.0), (90.0, 12.0), (-16.5, -180.0)])
    if roll < 0.4:
        return centre
    lon_jitter = 170 if abs(centre[0]) == 90 else 0.009
    longitude = (centre[1] + rng.uniform(-lon_jitter, lon_jitter) + 180) % 360 - 180
    return max(centre[0] + rng.uniform(-0.008, 0.008), -90.0), longitude


def _make_event(rng: random.Random, event_id: int) -> dict:
    user = HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)
    event_type = rng.choice(TYPES)
    time_utc = rng.choice(BASE_TIMESTAMPS) + rng.choice(OFFSETS)
    is_travelling = user == HOT_USER or rng.random() < 0.2
    latitude, longitude = _position(
        rng,
        (
            rng.choice(COMMON_POSITIONS)
            if is_travelling
            else COMMON_POSITIONS[user % len(COMMON_POSITIONS)]
        ),
    )
    recipients = (
        range(60)
        if user == HOT_USER
        else [None, user, user ^ 1, user // 3 * 3, 900 + user % 60]
    )
    return {
        "event_id": event_id,
        "user_id": user,
        "event_type": event_type,
        "time_utc": time_utc,
        "latitude": None if user % 11 == 5 else latitude,
        "longitude": longitude,
        "timezone": rng.choice(TIMEZONES),
        "channel_id": rng.choice(
            [None, 1, 1, rng.randrange(2, 6), rng.randrange(2, 6), rng.randrange(6, 24)]
        ),
        "recipient_id": rng.choice(recipients),
        **{
            f"{name}_id": event_id
            for name in ("reaction", "subscription", "registration")
            if (name == event_type) ^ (rng.random() < 0.03)
        },
        "load_date": time_utc.date() + timedelta(days=rng.choice([0, 0, 0, -1, 40])),
    }


def _make_deliveries(rng: random.Random, events: list[dict]) -> list[dict]:
    event_ids = [event["event_id"] for event in rng.sample(events, 120)] + list(
        range(10_000, 10_060)
    )
    records = []
    for record_id in rng.sample(range(1000), 300):
        record = {
            **_make_event(rng, rng.choice(event_ids)),
            "record_id": record_id,
            "load_date": rng.choice(LOAD_DATES),
        }
        if rng.random() < 0.08:
            record[rng.choice(["event_id", "user_id", "event_type", "time_utc"])] = None
        records.append(record)
    return records + records[:10]


def _make_fixes(rng: random.Random, events: list[dict]) -> list[dict]:
    event_ids = [event["event_id"] for event in events[:80]] + [99_998, 99_999]
    fixes = [
        dict(
            zip(
                schemas.FIXES,
                (
                    fix_id,
                    rng.choice(event_ids),
                    *_position(rng, COMMON_POSITIONS[0]),
                    rng.choice(BASE_TIMESTAMPS[:3]),
                ),
            )
        )
        for fix_id in rng.sample(range(1000), 200)
    ]
    return fixes + fixes[:10]


def _make_offer(rng: random.Random, offer_id: int) -> dict:
    radius = rng.choice(
        [
            0.25,
            0.5,
            1.0,
            2.0,
            25.0,
            200.0,
            2500.0,
            30_000.0,
            None,
            0.0,
            -1.0,
            math.nan,
            math.inf,
        ]
    )
    position = _position(rng, rng.choice(COMMON_POSITIONS))
    category = rng.choice(["cafe", None])
    period = rng.choice(BASE_TIMESTAMPS), rng.choice(
        [None, rng.choice(BASE_TIMESTAMPS)]
    )
    return dict(
        zip(
            schemas.OFFERS,
            (offer_id, offer_id % 7, category, *position, radius, *period),
        )
    )


def write(output_dir: Path, seed: int = 1) -> str:
    """Generate all source tables and write them to ``output_dir`` as Parquet."""
    rng = random.Random(seed)
    events = [
        _make_event(rng, event_id) for event_id in rng.sample(range(-100, 9000), 2400)
    ]
    hot_event = next(
        event
        for event in events
        if event["event_type"] == "message"
        and event["latitude"] == COMMON_POSITIONS[0][0]
    )
    log = events + rng.sample(events, 100) + [hot_event] * 400
    rng.shuffle(log)
    tables = {
        "geo_events": (log, schemas.EVENTS),
        "event_deliveries": (_make_deliveries(rng, events), schemas.DELIVERIES),
        "position_fixes": (_make_fixes(rng, events), schemas.FIXES),
        "partner_offers": (
            [_make_offer(rng, offer_id) for offer_id in range(80)],
            schemas.OFFERS,
        ),
        "cities": (
            [dict(zip(schemas.CITIES, city)) for city in CITIES],
            schemas.CITIES,
        ),
        "city_csv_lines": (
            rows.assign_ids([{"line_text": line} for line in CSV_LINES], "line_no"),
            schemas.TEXT_LINES,
        ),
    }
    for name, (records, schema) in tables.items():
        rows.write(output_dir / f"{name}.parquet", records, schema)
    return str(output_dir)
