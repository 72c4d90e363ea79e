"""Edge-case input tables. All rows, including malformed text, are synthetic test data."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.schema import FEED_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from farelane.sources import tables
from tests.support import at, make_trip

SCHEMAS = {
    "trips_raw": TRIP_SCHEMA,
    "trip_feed": FEED_SCHEMA,
    "trip_csv_lines": tables.CSV_LINES_SCHEMA,
    "extract_pages": tables.RESPONSES_SCHEMA,
    "past_predictions": tables.PREDICTIONS_SCHEMA,
}

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]
# The last two sort differently by code point than by UTF-16 code unit.
COMPANIES = [
    "Blue Cab",
    "blue cab",
    "Blue Cab ",
    "Cabs, Inc.",
    "",
    None,
    "Ａ Cab",
    "\U0001f695 Cab",
]
PAYMENT_TYPES = ["Cash", "Cash", "Card", "Card ", "Unknown", "unknown", "", None]
EDGE_CASE_WKT_POINTS = [
    *(
        None,
        "",
        "POINT EMPTY",
        "point (-41.25 38.25)",
        "POINT(-41.25 38.25)",
        "POINT (-41.25 -38.25)",
    ),
    *(
        "POINT (38.25 -41.25)",
        "POINT (-41 38)",
        "POINT (1.2.3 4..5)",
        "POINT (- .)",
        "POINT (-41.25 38.25)\n",
    ),
    "LINESTRING (1 2, 3 4) POINT (5. .6)",
]
# Trips start around these timestamps: DST gaps and overlaps, month boundaries, and special-case months.
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-01-01",
        "2024-01-31 23:00",
        "2024-02-29 22:00",
        "2024-03-10 02:00",
        "2024-03-10 02:00",
        "2024-07-01",
    ),
    *(
        "2024-06-30 23:59:59",
        "2024-11-03 01:00",
        "2024-12-01",
        "1990-01-01",
        "1969-12-31 23:00",
    ),
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), arrow_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = [_generate_edge_case_trip(rng) for _ in range(1800)]
    hot_key_trip = make_trip(start="2024-03-10 02:30", end="2024-03-10 03:15")
    history += (
        rng.choices(history, k=100)
        + [hot_key_trip] * 1100
        + [dict.fromkeys(TRIP_COLUMNS)] * 2
    )
    rng.shuffle(history)
    return {
        "trips_raw": history,
        "trip_feed": _generate_feed(rng),
        "trip_csv_lines": _generate_csv_lines(rng),
        "extract_pages": _generate_responses(rng),
        "past_predictions": _generate_predictions(rng),
    }


def _generate_edge_case_trip(rng: random.Random) -> dict:
    def maybe_replace(default, edge_cases, probability=0.08):
        return rng.choice(edge_cases) if rng.random() < probability else default

    start = at(rng.choice(EDGE_CASE_TIMESTAMPS)) + timedelta(
        minutes=15 * rng.choice([0, rng.randint(-200, 200)])
    )
    start += timedelta(microseconds=maybe_replace(0, [1, 500_000]))
    minutes = rng.randint(1, 60)
    miles = rng.randint(1, 80) / 4
    fare = 3 + 2 * miles + minutes / 4
    row = make_trip(
        trip_id=maybe_replace(
            f"{rng.randrange(3000):040x}", [None, "", "Ａ", "\U0001f695"]
        ),
        taxi_id=maybe_replace(
            f"taxi {rng.randrange(60)}", ["shared", "shared", "shared", "", None], 0.4
        ),
        start=maybe_replace(start, [None], 0.03),
        end=maybe_replace(
            start
            + timedelta(
                minutes=maybe_replace(minutes // 15 * 15, [-30, 240, 1440, 60_000])
            ),
            [None],
            0.03,
        ),
        trip_seconds=maybe_replace(minutes * 60, [None, 0, -60, 2, 2**31 - 1]),
        trip_miles=maybe_replace(miles, EDGE_CASE_NUMBERS),
        fare=maybe_replace(
            maybe_replace(fare, [None, math.nan, 0.0, -0.0, -3.5]),
            [math.inf, -math.inf],
            0.002,
        ),
        tips=maybe_replace(2.0, EDGE_CASE_NUMBERS, 0.01),
        trip_total=maybe_replace(
            fare + 2.5 + maybe_replace(0, [1, 4], 0.3), EDGE_CASE_NUMBERS
        ),
        payment_type=rng.choice(PAYMENT_TYPES),
        company=rng.choice(COMPANIES),
    )
    for prefix in ("pickup", "dropoff"):
        latitude = 38.25 + rng.randrange(6) / 128
        longitude = -41.25 - rng.randrange(4) / 32
        row[f"{prefix}_community_area"] = maybe_replace(rng.randint(1, 4), [None, -1])
        row[f"{prefix}_centroid_latitude"] = maybe_replace(latitude, EDGE_CASE_NUMBERS)
        row[f"{prefix}_centroid_longitude"] = maybe_replace(
            longitude, EDGE_CASE_NUMBERS
        )
        row[f"{prefix}_centroid_location"] = maybe_replace(
            f"POINT ({longitude} {latitude})", EDGE_CASE_WKT_POINTS, 0.4
        )
    return row


def _generate_feed(rng: random.Random) -> list[dict]:
    trips = [_generate_edge_case_trip(rng) for _ in range(700)] + [
        make_trip(company="New Cab")
    ]
    trips += rng.choices(trips, k=100)
    arrival_times = [at("2024-06-01") + timedelta(days=day) for day in range(3)]
    return [
        {
            "feed_id": feed_id,
            "batch_no": rng.choice([2, 5, 6, 9]),
            "received_at": rng.choice(arrival_times),
            **row,
        }
        for feed_id, row in zip(
            rng.sample(range(10_000), len(trips)), trips, strict=True
        )
    ]


def _generate_csv_line(rng: random.Random) -> str:
    def format_field(value) -> str:
        if isinstance(value, datetime):
            return value.isoformat(timespec="milliseconds")
        text = "" if value is None else str(value).replace("\n", "")
        return f'"{text}"' if "," in text else text

    row = _generate_edge_case_trip(rng) | {
        "dropoff_centroid_location": rng.choice([None, "POINT (1 2)"])
    }
    fields = [format_field(row[name]) for name in TRIP_COLUMNS]
    if rng.random() < 0.3:
        bad_values = [
            "n/a",
            "$12.25",
            '"1,260"',
            "01/02/2024",
            "2147483648",
            "9" * 45,
            '""',
            "1260",
            '"a ""b"", c"',
        ]
        fields[rng.randrange(len(fields))] = rng.choice(
            [*bad_values, "2024-02-30T00:00:00.000"]
        )
    return ",".join((fields + ["surplus"])[: rng.choice([23] * 12 + [1, 9, 24])])


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    rows = []
    for file_id, (header, size) in enumerate(
        [("Trip Id,Taxi Id", 400), ("", 50), ("only a header", 0), ("a,b", 90)]
    ):
        lines = [_generate_csv_line(rng) for _ in range(size)]
        lines += [
            a + b
            for a, b in zip(lines[:20], lines[20:], strict=False)
            if '"' not in a[-1:] + b[:1]
        ]
        lines += ["", "   ", "," * 22, header, *lines[-3:]] if size else []
        rows += [
            {"file_id": file_id, "line_no": i, "line": line}
            for i, line in enumerate([header, *lines], start=1)
        ]
    rng.shuffle(rows)
    return rows


def _generate_responses(rng: random.Random) -> list[dict]:
    rows = []
    for extract_id in range(60):
        offset = rng.choice([0] * 9 + [3])
        for _ in range(rng.randint(1, 6)):
            limit = rng.randint(2, 4)
            for _ in range(rng.choice([1, 1, 2, 3])):
                lines = [
                    "header",
                    *(
                        _generate_csv_line(rng)
                        for _ in range(rng.choice([limit] * 8 + [0, 1, limit + 1]))
                    ),
                ]
                line_ending = rng.choice(["\n", "\r\n", "\n\n"])
                body = line_ending.join(lines) + rng.choice(["", line_ending])
                status, body = rng.choice(
                    [(200, body)] * 16
                    + [(200, None), (200, ""), (503, "a\nb"), (None, None)]
                )
                request = {
                    "request_id": len(rows),
                    "extract_id": extract_id,
                    "fetched_at": at("2024-07-01"),
                }
                rows.append(
                    request
                    | {
                        "page_offset": offset,
                        "page_limit": limit,
                        "status_code": status,
                        "body": body,
                    }
                )
            offset += limit + rng.choice([0] * 15 + [-1, 1])
    rng.shuffle(rows)
    return rows


def _generate_predictions(rng: random.Random) -> list[dict]:
    names = ["linear"] * 8 + [
        "Linear",
        " linear ",
        "",
        'a "quoted", name',
        "two\nlines",
        "two\r\nlines",
        "back\\slash",
    ]
    months = [
        "1969-12",
        "2024-01",
        "2024-12",
        "1990-01",
        "2024-13",
        "2024-1",
        "2024-01\n",
        "",
        None,
    ]
    rows = [
        {
            "model_name": rng.choice(names),
            "month": rng.choice(months),
            "trip_total": rng.choice(
                [rng.randint(-20, 200) / 2] * 30 + EDGE_CASE_NUMBERS
            ),
            "prediction": rng.choice(
                [rng.uniform(-10, 100)] * 30 + [10.0, -5.0, *EDGE_CASE_NUMBERS]
            ),
        }
        for _ in range(2000)
    ]
    rows += [
        {"model_name": "flat", "month": "2024-01", "trip_total": 7.1, "prediction": p}
        for p in (1.0, 2.0, 1e30)
    ]
    return [
        {"prediction_id": prediction_id, **row}
        for prediction_id, row in enumerate(rows)
    ]
