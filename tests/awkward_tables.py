"""Small synthetic raw tables with far more edge cases and dirty data than the supplied datasets.

The data is skewed, with a third of the trips sharing one key, and any value may be null. Timestamps include
fractional seconds, outlier years and times in a daylight saving gap.
"""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from farelake.feeds import FEEDS, GREEN, Feed
from farelake.plans.quality.amounts import CHARGE_COLUMNS
from tests.support import NOON, avro_ride, format_csv_line, ride, make_trip, write_table

PICKUP_TIMES = (
    "2019-01-05 08:00:00",
    "2019-01-05 08:00:20",
    "2019-01-05 08:00:50.000001",
    "2019-01-31 23:59:59.999999",
    "2019-02-11 10:10:10",
    "2019-03-10 02:30:00",
    "2019-11-03 01:55:00",
    "2019-12-31 23:55:00",
    "2020-01-05 08:00:00",
    "2020-02-29 12:00:00.5",
    "2020-12-24 18:00:00",
    "1969-12-31 23:59:59.9995",
    "2033-07-01 00:00:00",
)
FILE_MONTHS = ((2019, 1), (2019, 3), (2019, 12), (2020, 1), (2020, 12))
LOCATION_IDS = (12, 34, 123, 4, 7, 999)

ZONES = (
    (4, "Harbour", "Pier, North", "Boro Zone"),
    (7, "NA", "N/A", ""),
    (12, "Harbour", "Old Town", "Yellow Zone"),
    (34, "Hills", "Old Town", "Boro Zone"),
    (56, "Hills", 'The "Quiet"\nEnd ', "Boro Zone"),
    (123, "Île", "Été", "Airports"),
)
LOOKUPS = {
    "payment_type_lookup": ((1, "Credit card"), (2, "Cash"), (3, None), (5, "Unknown")),
    "ratecode_lookup": ((1, "Standard"), (2, " Flat ")),
    "vendor_lookup": ((1, "First"), (2, None)),
    "trip_type_lookup": ((1, "Hailed"), (2, "Booked")),
}

EDGE_CASE_NUMBERS = (" 12 ", "1.0", "1.5", "7.125", "-.5", "2.", "02", "1e3")
EDGE_CASE_STRINGS = ("", " ", *EDGE_CASE_NUMBERS, "NaN", "NA", "N/A", "$9.50", "é")
EDGE_CASE_TIMESTAMPS = (
    "2019-02-30 08:00:00",
    "2019-1-5 08:00:00",
    "2019-01-05T08:00:00",
    "2019-01-05 24:00:00",
)

MALFORMED_RIDES = (
    None,
    "",
    " ",
    "null",
    "17",
    ride()[:-1],
    f"[{ride()}]",
    ride() + ride(),
    ride() + " x",
    ride().replace('"', "'"),
    ride().replace("total_amount", "Total_Amount"),
    ride(trip_distance=None),
    ride(trip_distance="1.5"),
    ride(trip_distance="NaN"),
    ride(total_amount=True),
    ride(pickup_location_id=1.5),
    ride(pickup_location_id=[1]),
    ride(dropoff_location_id=2**63),
)


def write_edge_case_tables(folder: Path) -> None:
    rng = Random(7)
    tables = {
        **LOOKUPS,
        **{feed.table: _make_trips(rng, feed, 450) for feed in FEEDS},
        "taxi_zones": ZONES,
        "trip_csv_lines": _make_csv_lines(rng),
        "trip_json_files": _make_json_files(rng),
        "ride_json_messages": _make_messages(
            rng, [*_make_json_rides(rng), *MALFORMED_RIDES]
        ),
        "ride_avro_messages": _make_messages(rng, _make_avro_rides(rng)),
        "product_pages": enumerate(_make_product_pages(rng)),
        "documents": [
            (1, "This is made up. It is released under the MIT License."),
            (2, None),
            (3, ""),
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)


def _make_trips(rng: Random, feed: Feed, count: int) -> list[dict]:
    trips = []
    while len(trips) < count:
        year, month = rng.choice(FILE_MONTHS)
        measures = {
            "passenger_count": rng.choice((0, 1, 2)),
            "trip_distance": rng.choice((0.0, 0.5, 0.5, 3.25, -1.0, 1234.5)),
            "store_and_fwd_flag": rng.choice(("N", "N", "Y", "y", " N", "", "é")),
            "payment_type": rng.choice((1, 1, 2, 3, 5, 9)),
            "fare_amount": rng.choice((7.0, 7.0, -7.0, 0.0, 52.25)),
            **{
                name: rng.choice((0.0, 0.0, 0.5, 2.5))
                for name in CHARGE_COLUMNS[1:]
                if name in feed.columns
            },
            "total_amount": rng.choice((8.0, -8.0, 0.0, 9.5, 0.125, 123456789.5)),
        }
        if rng.random() < 1 / 3:
            row, nullable_columns = make_trip(feed, **measures), measures
        else:
            keys = {
                name: rng.choice(LOCATION_IDS)
                for name in ("pulocationid", "dolocationid")
            }
            keys |= {
                "vendorid": rng.choice((1, 1, 1, 2, 4)),
                "ratecodeid": rng.choice((1, 2, 77)),
            }
            seconds = rng.choice((600, 600, 610, 59.5, 0, -90.5, 86_400))
            row, nullable_columns = (
                make_trip(feed, rng.choice(PICKUP_TIMES), seconds, **keys, **measures),
                feed.columns,
            )
        row |= {name: None for name in nullable_columns if rng.random() < 0.06}
        trips += [row | {"source_year": year, "source_month": month}] * rng.choice(
            (1, 1, 1, 2)
        )
    return trips


def _make_string_trips(rng: Random, feed: Feed, count: int) -> list[dict]:
    def to_noisy_string(name: str, value: object) -> str:
        if rng.random() < 0.03:
            return rng.choice(
                EDGE_CASE_TIMESTAMPS if name.endswith("datetime") else EDGE_CASE_STRINGS
            )
        return "" if value is None else str(value)

    return [
        {name: to_noisy_string(name, row[name]) for name in feed.columns}
        for row in _make_trips(rng, feed, count)
    ]


def _make_csv_lines(rng: Random) -> list[tuple]:
    rows = []
    for feed in FEEDS:
        layouts = {
            "2019-01_1": feed.columns,
            "2019-01_2": feed.columns[::-1],
            "2019-01_1_fix": feed.columns,
            "2019-12_1": feed.columns[1:-2],
            "2020-01_1": (*feed.columns, "airport_fee"),
            "2020-02_1_fix": feed.columns,
        }
        duplicate_trips = _make_string_trips(rng, feed, 5)
        for suffix, columns in layouts.items():
            header = ",".join(
                rng.choice((column, column.upper())) for column in columns
            )
            trips = [
                row | {"airport_fee": "1.25"}
                for row in [*duplicate_trips, *_make_string_trips(rng, feed, 25)]
            ]
            data_lines = [format_csv_line(row, columns) for row in trips]
            lines = [
                header,
                *data_lines,
                "",
                header,
                data_lines[0][:30],
                data_lines[1] + ",surplus,",
                'junk "ü' * 500,
                " ",
            ]
            rows += [
                (f"{feed.table}_{suffix}.csv", line_no, line)
                for line_no, line in enumerate(lines, 1)
            ]
        rows.append((f"{feed.table}_2020-03_1.csv", 1, ",".join(feed.columns)))
    rng.shuffle(rows)
    return rows


def _make_json_files(rng: Random) -> list[tuple]:
    def make_records() -> list[dict]:
        trips = _make_string_trips(rng, GREEN, 20)
        records = [
            {name.title(): text for name, text in row.items() if rng.random() > 0.05}
            for row in trips
        ]
        return [*records, records[0] | {"Tip_Amount": None, "note": "a ], b"}]

    file_contents = {
        "2019-01_1": json.dumps(make_records()),
        "2019-01_2": json.dumps(make_records(), indent=2, ensure_ascii=False),
        "2019-01_1_fix": json.dumps(make_records()),
        "2019-02_1": json.dumps(make_records())[:-5],
        "2019-02_2": "",
        "2019-02_3": " [] ",
        "2019-02_4": '{"error": "made up"}',
        "2019-02_5": json.dumps(make_records()) + " trailing",
        "2019-02_6_fix": json.dumps([None, 1, "text", *make_records()]),
    }
    return [
        (f"green_tripdata_{suffix}.json", text)
        for suffix, text in file_contents.items()
    ]


def _make_ride_values(rng: Random) -> list[tuple[float, int, dict]]:
    """Generate the pickup time, location and measures of sample rides, many of them on window boundaries."""
    offsets = (0, 0, 0.001, 300, 599.999, 600, 1200.001, 1804.999)
    return [
        (
            rng.choice((0, 0, 8, 12, 20, 23, -100_000)) * 3600 + rng.choice(offsets),
            rng.choice((12, 12, 34, 7, 999)),
            {
                "trip_distance": rng.choice((1.5, 0, -2, 1000, 1000.5)),
                "total_amount": rng.choice((10, -3.5)),
            },
        )
        for _ in range(300)
    ]


def _make_json_rides(rng: Random) -> list[str]:
    return [
        ride(
            seconds,
            pickup_location_id=location,
            dropoff_location_id=4,
            note={"a": ["}"]},
            **measures,
        )
        for seconds, location, measures in _make_ride_values(rng)
    ]


def _make_avro_rides(rng: Random) -> list[bytes | None]:
    optional_fields = {
        "passenger_count": 2,
        "ratecodeid": 99.0,
        "store_and_fwd_flag": "é",
        "airport_fee": 1.25,
    }
    valid_payloads = []
    for seconds, location, measures in _make_ride_values(rng):
        values = (
            {"pulocationid": location, "dolocationid": 4}
            | measures
            | rng.choice(({}, optional_fields))
        )
        valid_payloads.append(avro_ride(seconds, rng.choice((1, 2)), **values))
    sample = valid_payloads[0]
    bad_frames = [
        None,
        b"",
        b"\0\0\0",
        b"\1" + sample[1:],
        b"\0\xff\xff\xff\xff" + sample[5:],
    ]
    return [*valid_payloads, sample + b"surplus", *bad_frames, sample[:5], sample[:-1]]


def _make_messages(rng: Random, payloads: list) -> list[tuple]:
    arrival_times = [
        NOON + timedelta(hours=rng.randrange(25), seconds=rng.choice((0, 4)))
        for _ in payloads
    ]
    return [
        (7 * i, rng.choice((0, 0, 1)), arrival_times[i], payload)
        for i, payload in enumerate(payloads)
    ]


def _make_product_pages(rng: Random) -> list[str]:
    def make_page() -> str:
        brands = (
            {},
            *({"brand": name} for name in (None, "", "Acme", "acme ", "Éclat")),
        )
        prices = (
            {},
            {"price": None},
            {"price": "9.99"},
            {"price": 10},
            {"price": 0.01},
            {"price": -2.675},
        )
        return json.dumps(
            {"products": [rng.choice(brands) | rng.choice(prices) for _ in range(20)]}
        )

    page_without_prices = '{"products": [{"brand": "Free"}, 5, null]}'
    pages_without_products = ['{"products": {}}', '{"message": "made up"}', "[]", ""]
    return [
        make_page(),
        make_page(),
        make_page(),
        make_page()[:-1],
        page_without_prices,
        *pages_without_products,
    ]
