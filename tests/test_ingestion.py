"""Tests for ingesting files into tables. The malformed files used here are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import coalesce, raise_error

from forecourt.plans.discovery import discover_landing_schema
from forecourt.plans.ingestion import (
    compact_files,
    apply_quality_gate,
    quarantine_records,
)
from forecourt.sinks.outbox import Outbox
from forecourt.sources.csv_files import LANDING_SCHEMA, scan_by_position
from forecourt.sources.dialects import recover_records
from forecourt.sources.tables import read_table
from forecourt.sources.uniform_csv import read_landing
from tests.builders import (
    make_archive_df,
    list_parquet_files,
    day,
    make_df,
    listing,
    write_upload_files,
)
from tests.comparison import assert_same_rows

HEADER = "make,country,price\n"


def test_reads_uniform_files_in_place_and_raises_on_header_mismatch(spark, tmp_path):
    bodies = {
        "a.csv": HEADER + "Ford,US,\n",
        "b/more.CSV": HEADER + '"Benz, ""M""\n",DE,70000',
        "notes.txt": "hello",
    }
    assert_same_rows(
        read_landing(spark, write_upload_files(tmp_path, bodies)),
        [("Ford", "US", None), ('Benz, "M"\n', "DE", 70000)],
    )
    write_upload_files(tmp_path, {"swapped.csv": "country,make,price\nDE,Audi,1"})
    with pytest.raises(Py4JJavaError, match="swapped.csv"):
        read_landing(spark, str(tmp_path), LANDING_SCHEMA).collect()


def test_discovery_registers_table_and_evolves_schema(spark, config):
    bodies = {
        "a.csv": HEADER + "Kia,KR,100\n" * 9 + "Kia,KR,POA\n",
        "notes.csv": "make,colour\nKia,red\n",
    }
    discover_landing_schema(make_archive_df(spark, bodies), config, day(1))
    assert dict(spark.table(config.landing_name).dtypes) == {
        "make": "string",
        "country": "string",
        "price": "bigint",
    }

    bodies["b.csv"] = "Engine_L,COUNTRY,make,price\n1.6,DE,Audi,2.5\n"
    discover_landing_schema(make_archive_df(spark, bodies), config, day(1))
    assert_same_rows(
        spark.sql(f"SELECT DISTINCT make, price, engine_l FROM {config.landing_name}"),
        [("Kia", 100.0, None), ("Kia", None, None), ("Audi", 2.5, 1.6)],
    )


def test_failed_discovery_writes_notification_to_outbox(spark, config):
    with pytest.raises(AnalysisException):
        discover_landing_schema(make_archive_df(spark, {}).drop("body"), config, day(1))
    notification = Outbox(spark, config).read().first()
    assert (notification.kind, notification.subject) == (
        "discovery_error",
        "[Price Trend] Schema Discovery Error",
    )
    assert "body" in notification.message


def test_file_parsed_as_single_header_is_profiled_and_reported(spark, config):
    cr_delimited_body = "make,country,price\r" + "".join(
        f"Kia,KR,{n}\r" for n in range(5_100)
    )
    profile_df = discover_landing_schema(
        make_archive_df(
            spark, {"a.csv": HEADER + "Kia,KR,1", "mac.csv": cr_delimited_body}
        ),
        config,
        day(1),
    )
    assert profile_df.count() == 5_105
    assert_same_rows(spark.table(config.landing_name), [("KR", "Kia", 1)])
    assert "mac.csv has 10203 names" in Outbox(spark, config).read().first().message


def test_failed_load_preserves_output_and_next_load_overwrites_it(spark, tmp_path):
    files_df = make_archive_df(spark, {"a.csv": HEADER + "Kia,KR,1\nKia,KR,POA"})
    first_result = quarantine_records(files_df, str(tmp_path))
    unreadable_df = files_df.repartition(2).withColumn(
        "body", coalesce(raise_error("disk on fire"), "body")
    )
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        quarantine_records(unreadable_df, str(tmp_path))
    assert (first_result.accepted.count(), first_result.rejected.count()) == (1, 1)
    assert quarantine_records(
        make_archive_df(spark, {"a.csv": HEADER + "Kia,KR,1"}), str(tmp_path)
    ).rejected.isEmpty()


def test_every_record_is_accepted_or_quarantined(spark, tmp_path):
    bodies = {
        "a.csv": HEADER + "Kia,KR,1\n\nKia,KR\n,KR,1\nKia,KR,\nKia,KR,1e3\n",
        "b.txt": "hi",
        "c.csv": "\n",
        "d.csv": "x\n1",
    }
    result = quarantine_records(make_archive_df(spark, bodies), str(tmp_path / "out"))
    assert_same_rows(
        result.accepted.select("record_no", "make", "country", "price"),
        [(1, "Kia", "KR", 1.0)],
    )
    assert_same_rows(
        result.rejected.select("object_key", "record_no", "reason", "content"),
        [
            ("a.csv", 2, "field_count", "Kia,KR"),
            ("a.csv", 3, "missing_key", ",KR,1"),
            ("a.csv", 4, "missing_price", "Kia,KR,"),
            ("a.csv", 5, "bad_price", "Kia,KR,1e3"),
            ("b.txt", 0, "not_csv", "hi"),
            ("c.csv", 0, "empty", "\n"),
            ("d.csv", 0, "header", "x\n1"),
        ],
    )


def test_compaction_loads_each_file_once(spark, tmp_path):
    bodies = {
        "a.csv": HEADER + "Kia,KR,1\nKia,KR,1\n",
        "b.csv": "make,country\nKia,KR\n",
        "c.csv": HEADER + "Kia,KR,2",
    }
    first_result = compact_files(make_archive_df(spark, bodies), str(tmp_path))
    assert len(list_parquet_files(first_result.accepted_location)) == 1
    second_result = compact_files(
        make_archive_df(spark, bodies | {"d.csv": "Price,Country,Make\n3,DE,Audi"}),
        str(tmp_path),
    )
    assert_same_rows(
        second_result.accepted.select("upload_id", "price"),
        [(1, 1.0), (1, 1.0), (3, 2.0), (4, 3.0)],
    )
    assert_same_rows(
        second_result.rejected.select("object_key", "reason"), [("b.csv", "header")]
    )


def test_quality_gate_accepts_or_rejects_entire_uploads(spark, tmp_path):
    rows = [listing(upload_id=1)] * 3 + [listing(upload_id=1, price=0)]
    rows += [listing(upload_id=2)] * 2 + [listing(" ", upload_id=2)]
    listings_df = make_df(spark, rows, "listings")
    _, result = apply_quality_gate(listings_df, str(tmp_path / "out"))
    assert_same_rows(result.accepted, listings_df.filter("upload_id = 1"))
    assert_same_rows(result.rejected, listings_df.filter("upload_id = 2"))


def test_detects_csv_dialect_per_file(spark):
    bodies = {
        "plain.csv": HEADER + "Kia,KR,12500\nAudi,DE,POA\n",
        "semicolon.csv": "Preis;Marke;Land\r\n12.500,00;Kia;KR\r\n;Audi;DE\r\n",
        "tabs.csv": 'country\t make\tprice\nKR\tKia\t"12,500"\nDE\tAudi\n',
        "no header.csv": "KR|2019|Kia|12 500|88000\nDE|2021|Audi||12000\n",
    }
    recovered_df = recover_records(
        make_archive_df(spark, bodies | {"empty.csv": "", "note.txt": "a;b"})
    )
    assert_same_rows(
        recovered_df.select("record_no", "make", "country", "price"),
        [(1, "Kia", "KR", 12500.0), (2, "Audi", "DE", None)] * 4,
    )
    assert_same_rows(
        recovered_df.filter("record_no = 1").select(
            "upload_id", "separator", "has_header", "rescued"
        ),
        [
            (1, ",", True, False),
            (2, ";", True, True),
            (3, "\t", True, True),
            (4, "|", False, True),
        ],
    )


def test_recovered_records_are_superset_of_strict_reader_output(spark, sample_dir):
    files_df = read_table(spark, sample_dir, "upload_files")
    columns = ("upload_id", "make", "country", "price")
    recovered_df = recover_records(files_df).filter("price IS NOT NULL")
    assert_same_rows(
        recovered_df.filter("NOT rescued").select(*columns),
        scan_by_position(files_df).dropna(subset="price").select(*columns),
    )
    assert recovered_df.filter("rescued AND separator = ';'").count() > 0
    assert (
        recovered_df.filter(
            "rescued AND NOT has_header AND length(country) = 2"
        ).count()
        > 0
    )
