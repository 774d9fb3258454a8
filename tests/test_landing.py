"""Tests for incrementally syncing the landing table with the upload folder."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame

from forecourt.plans.discovery import ColumnStatsCache
from forecourt.sinks import landing as landing_module
from forecourt.sinks.keyed_table import KeyedTable
from forecourt.sinks.landing import LandingTable
from forecourt.sources.upload_folder import FileListing, UploadFolder
from tests.builders import list_parquet_files, day, write_upload_files
from tests.comparison import assert_same_rows, get_physical_plan

HEADER = "make,country,price\n"


class SpyUploadFolder(UploadFolder):
    def read(self, listing):
        self.keys_read = {file.object_key for file in listing.files.collect()}
        return super().read(listing)


def make_price_csvs(**prices: int) -> dict[str, str]:
    return {
        f"{name}.csv": f"{HEADER}Kia,KR,{price}\n" for name, price in prices.items()
    }


@pytest.mark.parametrize("chunk_bytes", [100_000, 1 << 30])
def test_sync_reads_only_changed_files_and_removes_stale_rows(
    spark, config, tmp_path, chunk_bytes
):
    upload_dir = tmp_path / "up"
    landing = LandingTable(spark, config, chunk_bytes)
    folder = SpyUploadFolder(
        spark,
        write_upload_files(
            upload_dir,
            make_price_csvs(a=1, b=2, c=3, d=4, e=5) | {"deep/bad.csv": "x,y"},
        ),
    )
    landing.sync(folder, day(1))

    write_upload_files(
        upload_dir,
        make_price_csvs(b=20, f=6) | {"c.csv": "", "d.csv": "price,make\n4,Kia"},
    )
    (upload_dir / "e.csv").unlink()
    landing.sync(folder, day(2))
    assert folder.keys_read == {"b.csv", "c.csv", "d.csv", "f.csv"}
    assert_same_rows(
        landing.read().select("price", "loaded_on"),
        [(1.0, day(1)), (20.0, day(2)), (6.0, day(2))],
    )
    assert_same_rows(
        landing.refused().select("object_key", "refused_header"),
        [("deep/bad.csv", "x,y"), ("d.csv", "price,make")],
    )

    files_before = list_parquet_files(config.landing_path)
    landing.sync(folder, day(3))
    assert (
        not folder.keys_read and list_parquet_files(config.landing_path) == files_before
    )


def test_failed_sync_leaves_table_unchanged(spark, config, tmp_path):
    folder = UploadFolder(
        spark, write_upload_files(tmp_path / "up", make_price_csvs(a=1)), 10
    )
    landing = LandingTable(spark, config)
    landing.sync(folder, day(1))
    write_upload_files(tmp_path / "up", make_price_csvs(a=22))
    stale_listing = folder.list_csv_files()
    write_upload_files(tmp_path / "up", make_price_csvs(a=333))
    with pytest.raises(PythonException, match="written again"):
        landing.sync(folder, day(2), listing=stale_listing)
    assert_same_rows(landing.read().select("price"), [(1.0,)])
    landing.sync(folder, day(2))
    assert_same_rows(landing.read().select("price"), [(333.0,)])


def test_sync_compacts_small_chunks(spark, config, tmp_path, monkeypatch):
    monkeypatch.setattr(landing_module, "_MAX_SMALL_CHUNKS", 1)
    landing = LandingTable(spark, config)
    for n, name in enumerate("abc", 1):
        landing.sync(
            UploadFolder(
                spark, write_upload_files(tmp_path / "up", make_price_csvs(**{name: n}))
            ),
            day(n),
        )
    assert_same_rows(
        landing.read().select("price", "loaded_on"),
        [(float(n), day(n)) for n in (1, 2, 3)],
    )
    assert landing.read().select("chunk").distinct().count() == 2


def record_plans(monkeypatch, *targets: tuple[type, str]) -> list[str]:
    """Patch the target methods to append the physical plans of their DataFrame arguments to the returned list."""
    plans = []

    def make_spy(method):
        def wrapper(*args):
            plans.extend(
                get_physical_plan(arg) for arg in args if isinstance(arg, DataFrame)
            )
            return method(*args)

        return wrapper

    for cls, method_name in targets:
        monkeypatch.setattr(cls, method_name, make_spy(getattr(cls, method_name)))
    return plans


def test_sync_does_not_broadcast_file_listings(spark, config, tmp_path, monkeypatch):
    folder = UploadFolder(
        spark, write_upload_files(tmp_path / "up", make_price_csvs(a=1))
    )
    landing = LandingTable(spark, config)
    landing.sync(folder, day(1))
    write_upload_files(tmp_path / "up", make_price_csvs(b=2))
    plans = record_plans(
        monkeypatch,
        (FileListing, "of"),
        (LandingTable, "_plan_moves"),
        (KeyedTable, "replace"),
    )
    landing.sync(folder, day(2))
    assert [("Join" in plan, "Broadcast" in plan) for plan in plans] == [
        (True, False)
    ] * 3
    assert_same_rows(
        landing.read().select("price", "loaded_on"), [(1.0, day(1)), (2.0, day(2))]
    )


def test_discovery_does_not_broadcast_per_file_stats(
    spark, config, tmp_path, monkeypatch
):
    folder = UploadFolder(
        spark, write_upload_files(tmp_path / "up", make_price_csvs(a=1, b=2))
    )
    stats_cache = ColumnStatsCache(spark, config)
    stats_cache.discover(folder, folder.list_csv_files())
    write_upload_files(tmp_path / "up", make_price_csvs(c=3, d=4))
    (tmp_path / "up" / "a.csv").unlink()
    plans = record_plans(monkeypatch, (FileListing, "of"), (KeyedTable, "replace"))
    stats_cache.discover(folder, folder.list_csv_files())
    assert [("Join" in plan, "Broadcast" in plan) for plan in plans] == [
        (True, False)
    ] * 2
    assert_same_rows(
        stats_cache.profile().select("column_name", "n_files"),
        [("make", 3), ("country", 3), ("price", 3)],
    )
