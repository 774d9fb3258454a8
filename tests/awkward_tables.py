"""Small synthetic test tables with frequent edge cases: ties, nulls and malformed text."""

import csv
import io
import json
import math
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow.parquet as pq

from forecourt.sources.tables import SCHEMAS, table_path
from tests.builders import make_arrow_table

MAKES = [
    "Velora",
    "Velora",
    "Velora",
    "velora",
    " Velora",
    "Velorra",
    "Ébrel",
    "E\u0301brel",
    "ｖelora",
    'A, "B"',
    "𝒱an",
    "",
    None,
]
COUNTRIES = ["DE", "DE", "DE", "FR", "de", "  ", None]
EDGE_CASE_PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    1.0,
    0.0005,
    2.5e7,
]
PRICE_TEXTS = [
    "",
    "POA",
    "NaN",
    "12,500",
    " 7",
    "7 ",
    "1e3",
    "+5",
    "5.",
    ".5",
    "-0",
    "007",
    "٣",
    "5\n",
    "9" * 19,
]
REMARKS = [
    None,
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#",
    "null",
    "é𝒱" * 3000,
]
OBJECT_KEYS = [
    "north/stock.csv",
    "north/STOCK.CSV",
    "north/a b+c%20.csv",
    "south/_batch.csv",
    "south/.hidden.csv",
    "_top/在庫.Csv",
    "root.csv",
    ".csv",
    "/lead//double.csv",
    "../up.csv",
    "north/stock.csv/inner.csv",
    "a:b/[x]*{y}?.csv",
    "long/" + "é" * 300 + ".csv",
    "north/notes.txt",
    "north/stock.csv.gz",
    "north/stock.csv\n",
]
HEADERS = [
    ["make", "country", "price"],
    ["make", "country", "price"],
    ["make", "country", "price", "model", "remarks"],
    ["make", "country", "price", "engine_l", "Price", "", "odd `name`.x"],
    ["country", "make", "model", "price"],
    ["Make", "Country", "Price"],
    ["make", "country"],
    ["make ", "country", "price"],
    ["make;country;price"],
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"Records":[]}',
    '{"Records":{}}',
    '{"Records":[{"s3":',
    '{"records":[{}]}',
    '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"x.txt"}}}]} trailing',
    "{'Records':[{'s3':{'bucket':{'name':'b'},'object':{'key':'x.txt'}}}]}",
    '[{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"x.txt"}}}]}]',
]
EDGE_CASE_RECORDS = [
    None,
    7,
    "text",
    [],
    {"s3": 1},
    {"s3": {"bucket": {"name": 5}, "object": {"key": "x.txt"}}},
    {"s3": {"bucket": {"name": "b"}}},
]
EDGE_CASE_ENCODED_KEYS = [
    "",
    "100%.csv",
    "a%2Ecsv",
    "a%252Ecsv",
    "%FF%e2%82.csv",
    "%ED%A0%80%F0%80.txt",
    "%",
    "%4",
    "é+%C3%A9.CSV",
]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all five tables."""
    rng = random.Random(seed)
    uploads = _generate_uploads(rng)
    return {
        "uploads": uploads,
        "listings": _generate_listings(rng, uploads),
        "upload_files": [
            (upload_id, key, uploaded_at, _generate_csv_body(rng))
            for upload_id, _, key, _, uploaded_at in uploads
        ],
        "upload_events": _generate_events(rng, uploads),
        "price_summary": _generate_summary(rng),
    }


def write_tables(folder: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write all five tables to ``folder``, three Parquet files each. Tables not in ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        table_dir = Path(table_path(str(folder), name))
        table_dir.mkdir()
        for part in range(3):
            part_table = make_arrow_table(rows_by_table.get(name, [])[part::3], schema)
            pq.write_table(
                part_table, table_dir / f"part-{part}.parquet", write_statistics=False
            )
    return str(folder)


def _generate_uploads(rng: random.Random) -> list[tuple]:
    """Generate uploads clustered around month ends, the DST transition and the burst gap threshold."""
    base_times = [
        "2023-12-31 23:55",
        "2024-01-31 23:55",
        "2024-02-10 00:00",
        "2024-02-29 23:55",
    ]
    base_times += [
        "2024-03-15 08:00",
        "2024-03-31 01:58",
        "2024-03-31 11:55",
        "2024-05-02 00:00",
    ]
    offsets = [0, 0, 299, 300, 600, 601, 901, 3600, 4200]
    rows = []
    for upload_id in rng.sample(range(-20, 400), 120):
        bucket = rng.choice(["main", "main", "raw"])
        key = (
            rng.choice(OBJECT_KEYS) if rng.random() < 0.6 else f"north/{upload_id}.csv"
        )
        size = rng.randrange(5000)
        uploaded_at = datetime.fromisoformat(rng.choice(base_times)) + timedelta(
            seconds=rng.choice(offsets)
        )
        rows.append((upload_id, bucket, key, size, uploaded_at))
    return rows


def _generate_listings(rng: random.Random, uploads: list[tuple]) -> list[tuple]:
    """Generate listings from a few overlapping inventories, including one upload missing from the write log."""
    inventories = [
        range(0, 5),
        range(0, 10),
        range(8, 18),
        range(20, 45),
        range(40, 43),
    ]
    rows = []
    for upload_id, *_, uploaded_at in [*uploads[:100], (999, datetime(2024, 2, 3))]:
        listing_ids = [
            listing_id for listing_id in rng.choice(inventories) if rng.random() < 0.93
        ]
        for listing_id in [
            *listing_ids,
            None,
            rng.choice([None, None, 1000 + upload_id]),
        ]:
            rows += [
                _generate_listing(rng, upload_id, uploaded_at, listing_id)
            ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_listing(
    rng: random.Random, upload_id: int, uploaded_at: datetime, listing_id: int | None
) -> tuple:
    make = rng.choice(MAKES)
    if rng.random() < 0.1 and make != "Velora":
        price = rng.choice(EDGE_CASE_PRICES)
    else:
        price = (
            rng.choice([1] * 40 + [4, 30])
            * rng.randrange(50, 90)
            * 97.0
            * uploaded_at.month**2
        )
    day_before = uploaded_at - timedelta(hours=24)
    listed_at = rng.choice(
        [
            None,
            uploaded_at,
            day_before,
            day_before - timedelta(microseconds=1),
            uploaded_at + timedelta(days=40),
        ]
    )
    return (
        upload_id,
        uploaded_at + timedelta(microseconds=rng.choice([0, 0, 0, 1])),
        make,
        rng.choice(COUNTRIES),
        price,
        listing_id,
        rng.choice(["GT", "Van", "gt", "", None]),
        rng.choice([None, 11, 9999, *range(2005, 2026)]),
        rng.choice([None, -1, 2**31 - 1, *range(0, 200_000, 9_000)]),
        listed_at,
        rng.choice(REMARKS),
    )


def _generate_csv_body(rng: random.Random) -> str:
    header = rng.choice(HEADERS)
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    values_by_column = {
        "make": MAKES,
        "country": COUNTRIES,
        "price": PRICE_TEXTS + ["9000", "12000.5", "-3"] * 5,
        "engine_l": ["1.6", "2", ""],
    }
    for record_index in range(rng.choice([0, 1, 4, 12])):
        record = [
            rng.choice(values_by_column.get(name.lower(), REMARKS)) for name in header
        ]
        variants = [record] * 6 + [header, record[:2], [*record, "extra"], [""], [" "]]
        writer.writerow(rng.choice(variants) if record_index else header)
        buffer.write(line_ending * rng.choice([0, 0, 0, 1]))
    body = (
        rng.choice(["", "", "\ufeff", line_ending, "\ufeff" + line_ending])
        + buffer.getvalue()
    )
    return body if rng.random() < 0.8 else body.removesuffix(line_ending)


def _generate_events(rng: random.Random, uploads: list[tuple]) -> list[tuple]:
    def make_record(bucket: str, encoded_key: str) -> dict:
        return {
            "eventName": "put",
            "s3": {"bucket": {"name": bucket}, "object": {"key": encoded_key}},
        }

    rows = []
    for event_id, (_, bucket, key, _, uploaded_at) in enumerate(
        uploads[10:] + uploads[:40:2]
    ):
        matching = make_record(bucket, quote_plus(key, safe="/"))
        edge_case = make_record(bucket, rng.choice(EDGE_CASE_ENCODED_KEYS))
        for delay in rng.sample(
            [-1, 0, 5, 3599.999999, 3600, 3600.000001, 200_000], rng.choice([1, 1, 2])
        ):
            records = rng.choice(
                [[matching]] * 5
                + [
                    [edge_case],
                    [edge_case, matching],
                    [matching, matching],
                    [rng.choice(EDGE_CASE_RECORDS), matching],
                ]
            )
            payload = (
                json.dumps({"Records": records})
                if rng.random() < 0.8
                else rng.choice(EDGE_CASE_PAYLOADS)
            )
            rows += [
                (event_id, uploaded_at + timedelta(seconds=delay), payload)
            ] * rng.choice([1, 1, 2])
    return rows


def _generate_summary(rng: random.Random) -> list[tuple]:
    days = [
        day
        for day in (date(2024, 1, 1) + timedelta(n) for n in range(95))
        if day.day in (18, 29, 31) or rng.random() < 0.75
    ]
    rows = []
    for make in dict.fromkeys(MAKES):
        for country in dict.fromkeys(COUNTRIES):
            price = 10_000.0
            growth_factor = rng.choice([1, 1, 1.006])
            row_probability = rng.choice([0.1, 0.8, 1]) / (8 if country == "de" else 1)
            for day in days:
                price *= growth_factor * rng.choice(
                    [1] * 20 + [1.01, 0.99, 1.09996, 0.9, 1.25, 0.8]
                )
                if rng.random() < row_probability:
                    prices = rng.choice(
                        [[price]] * 20
                        + [
                            [price, price],
                            [price, price * 2.5],
                            [rng.choice(EDGE_CASE_PRICES)],
                        ]
                    )
                    rows += [(make, country, avg_price, day) for avg_price in prices]
    return rows
