"""Helpers for building small test inputs."""

import json
import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.tables import SCHEMAS, table_path

NOON = datetime(2024, 1, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_of_year: int) -> date:
    """Return the date for a 1-based day of 2024."""
    return date(2024, 1, 1) + timedelta(day_of_year - 1)


def make_arrow_table(rows: Iterable[Sequence | Mapping], ddl: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns omitted from a mapping are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, ddl.split(","))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], ddl: str
) -> DataFrame:
    """Build a DataFrame. ``ddl`` is a DDL schema string or a table name in ``SCHEMAS``."""
    ddl = SCHEMAS.get(ddl, ddl)
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def listing(
    make: str | None = "Velora",
    country: str | None = "DE",
    price: float | None = 100.0,
    **others
) -> dict:
    return {
        "upload_id": 1,
        "uploaded_at": NOON,
        "make": make,
        "country": country,
        "price": price,
        **others,
    }


def make_price_series(
    prices: Iterable[float | None], make: str = "Velora", country: str = "DE"
) -> list[tuple]:
    """Build summary rows for consecutive days starting at day 1; ``None`` skips a day."""
    return [
        (make, country, float(price), day(n))
        for n, price in enumerate(prices, 1)
        if price is not None
    ]


def make_archive_df(spark: SparkSession, bodies: Mapping[str, str]) -> DataFrame:
    """Build an ``upload_files`` DataFrame from file bodies by object key, with upload ids starting at 1."""
    return make_df(
        spark,
        [(n, key, NOON, body) for n, (key, body) in enumerate(bodies.items(), 1)],
        "upload_files",
    )


def write_upload_files(folder: Path, bodies: Mapping[str, str]) -> str:
    """Write files to an upload folder as a feed would."""
    for key, body in bodies.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(body.encode())
    return str(folder)


def payload(*encoded_keys: str, bucket: str = "main") -> str:
    return json.dumps(
        {
            "Records": [
                {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}
                for key in encoded_keys
            ]
        }
    )


def cleaned(key: str | None) -> str | None:
    """Normalize a key's Unicode form, whitespace and case. Return ``None`` for a blank key."""
    return (
        re.sub(r"[ \t\r\n]+", " ", unicodedata.normalize("NFKC", key or ""))
        .strip(" ")
        .upper()
        or None
    )


def read_valid_prices(data_dir: str) -> dict[tuple[str, str], np.ndarray]:
    """Read the positive, finite prices for each non-null (make, country) group without Spark."""
    listings = pd.read_parquet(
        table_path(data_dir, "listings"), columns=["make", "country", "price"]
    )
    valid_listings = listings[np.isfinite(listings.price) & (listings.price > 0)]
    return {
        key: prices.to_numpy()
        for key, prices in valid_listings.groupby(["make", "country"]).price
    }


def list_parquet_files(location: str) -> set[str]:
    """Return the relative paths of all Parquet files under a local folder."""
    root = Path(location.removeprefix("file:"))
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}
