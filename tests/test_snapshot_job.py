"""Test the snapshot job lifecycle: initial run, subsequent runs, reruns and failures."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from forecourt.config import JobConfig
from forecourt.plans import snapshot_job
from forecourt.plans.discovery import ColumnStatsCache
from forecourt.sinks.outbox import DISCOVERY_ERROR, Outbox
from tests.builders import (
    day,
    make_df,
    listing,
    payload,
    make_price_series,
    write_upload_files,
)
from tests.comparison import assert_same_rows

HEADER = "make,country,price\n"


def run(spark, config, price: float, on: int):
    return snapshot_job.run_on_listings(
        make_df(spark, [listing(price=price)], "listings"), config, day(on)
    )


def read_outbox_messages(spark, config) -> dict:
    return {
        (entry.run_date, entry.kind): entry
        for entry in Outbox(spark, config).read().collect()
    }


@pytest.mark.parametrize(
    "settings",
    [
        {"summary_path": ""},
        {"database": "a; DROP"},
        {"threshold_pct": -1},
        {"threshold_pct": float("nan")},
    ],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        JobConfig.under("/somewhere", **settings)


def test_run_requires_landing_table(spark, config):
    with pytest.raises(LookupError, match="landing"):
        snapshot_job.run_once(spark, config, day(1))
    assert not spark.catalog.databaseExists(config.database)


def test_successive_runs_pick_up_folder_changes(spark, config, tmp_path):
    folder = write_upload_files(
        tmp_path / "up",
        {
            "a.csv": HEADER + "Velora,DE,100\n",
            "swapped.csv": "country,make,price\nDE,Velora,900",
        },
    )
    assert (
        snapshot_job.run_from_folder(spark, folder, config, day(1)).changes().isEmpty()
    )
    assert not read_outbox_messages(spark, config)

    write_upload_files(
        tmp_path / "up",
        {"a.csv": HEADER + "Velora,DE,200\n", "new/_b.csv": HEADER + "Velora,DE,100\n"},
    )
    changes = snapshot_job.run_from_folder(spark, folder, config, day(3)).changes()
    assert_same_rows(changes, [("Velora", "DE", 150.0, 100.0, 50.0, True)])

    snapshot_job.run_from_folder(spark, folder, config, day(4), schema=None)
    assert_same_rows(
        spark.table(config.summary_name), make_price_series([100, None, 150, 400])
    )
    assert set(read_outbox_messages(spark, config)) == {
        (day(3), "trend"),
        (day(4), "trend"),
    }


def test_rerun_replaces_or_deletes_digest_but_keeps_error_message(spark, config):
    run(spark, config, 100, on=1)
    Outbox(spark, config).record_failure(DISCOVERY_ERROR, day(2), OSError("no listing"))
    run(spark, config, 150, on=2)
    run(spark, config, 80, on=2)
    assert read_outbox_messages(spark, config)[day(2), "trend"].message.endswith(
        "today=80.0 | prev=100.0 | Δ%=-20.0"
    )
    run(spark, config, 101, on=2)
    assert set(read_outbox_messages(spark, config)) == {(day(2), "discovery_error")}
    assert_same_rows(spark.table(config.summary_name), make_price_series([100, 101]))


def test_failed_write_preserves_data_and_restart_recovers_from_files(spark, config):
    run(spark, config, 100, on=1)
    run(spark, config, 101, on=2)
    price = when(col("id") == 7, raise_error("disk on fire")).otherwise(1.0)
    failing_df = spark.range(8).select(
        lit("Kia").alias("make"), lit("KR").alias("country"), price.alias("avg_price")
    )
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        snapshot_job.publish_snapshot(failing_df, config, day(2))
    error_entry = read_outbox_messages(spark, config)[day(2), "summary_error"]
    assert (
        error_entry.subject == "[Price Trend] Summary Build Error"
        and "disk on fire" in error_entry.message
    )
    assert_same_rows(
        spark.read.parquet(config.summary_path), make_price_series([100, 101])
    )

    spark.sql(f"DROP TABLE {config.summary_name}")
    assert run(spark, config, 200, on=2).changes().first().alerted
    assert_same_rows(spark.table(config.summary_name), make_price_series([100, 200]))


def test_alerts_are_logged_when_outbox_is_not_configured(spark, config, caplog):
    config = replace(config, outbox_path=None, threshold_pct=2.5, subject_prefix="Cars")
    snapshot_job.send_digest(
        make_df(spark, make_price_series([100, 103]), "price_summary"),
        config,
        day(2),
        day(1),
    )
    assert "[Cars] 2024-01-02 change ≥ 2.5% (1 affected)" in caplog.text
    assert "Velora | DE | today=103.0 | prev=100.0 | Δ%=3.0" in caplog.text


def test_notification_triggers_full_folder_run_or_is_skipped(spark, config, tmp_path):
    folder = write_upload_files(
        tmp_path / "up",
        {"a.csv": HEADER + "Velora,DE,100", "b.csv": HEADER + "Velora,DE,200"},
    )
    assert (
        snapshot_job.handle_notification(
            spark, payload("a.txt"), folder, config, day(1)
        ).status
        == "skipped"
    )
    assert not spark.catalog.databaseExists(config.database)
    response = snapshot_job.handle_notification(
        spark, payload("new+a%2ECSV"), folder, config, day(1)
    )
    assert (response.status, response.bucket, response.key) == (
        "ok",
        "main",
        "new a.CSV",
    )
    assert_same_rows(spark.table(config.summary_name), make_price_series([150]))


def test_run_falls_back_to_known_schema_when_discovery_fails(spark, config, tmp_path):
    class FailingStatsCache(ColumnStatsCache):
        def discover(self, folder, listing):
            raise OSError("made-up outage")

    folder = write_upload_files(
        tmp_path / "up", {"a.csv": "Price,make,country,chunk,a.b\n100,Velora,DE,x,y"}
    )
    with pytest.raises(LookupError, match="no known columns"):
        snapshot_job.run_with_discovery(
            spark, folder, config, day(1), FailingStatsCache(spark, config)
        )
    assert not spark.catalog.tableExists(config.summary_name)

    snapshot_job.run_from_folder(spark, folder, config, day(1), schema=None)
    write_upload_files(
        tmp_path / "up", {"a.csv": "colour,make,country,price\nred,Velora,DE,200.5"}
    )
    snapshot_job.run_with_discovery(
        spark, folder, config, day(2), FailingStatsCache(spark, config)
    )
    assert_same_rows(spark.table(config.summary_name), make_price_series([100, 200.5]))
    assert {"chunk_", "a.b", "colour"} - set(
        spark.table(config.landing_name).columns
    ) == {"colour"}
    messages = read_outbox_messages(spark, config)
    assert (
        messages[day(2), "discovery_error"].message == "made-up outage"
        and (day(2), "trend") in messages
    )


def test_non_numeric_prices_are_treated_as_null(spark, config, tmp_path):
    folder = write_upload_files(
        tmp_path / "up", {"a.csv": HEADER + "Velora,DE,100\nVelora,DE,POA\n"}
    )
    snapshot_job.run_in_place(spark, folder, config, day(1))
    snapshot_job.run_from_folder(spark, folder, config, day(2), schema=None)
    assert_same_rows(spark.table(config.summary_name), make_price_series([100, 100]))


def test_notification_backlog_processing_is_idempotent(spark, config):
    events = [
        (1, datetime(2024, 1, 1, 12), payload("a.csv")),
        (2, datetime(2024, 1, 2, 9), None),
        (3, datetime(2024, 1, 2, 18), payload("notes.txt")),
    ]
    listings = [
        listing(),
        *(
            listing(price=300, uploaded_at=datetime(2024, 1, 2, hour))
            for hour in (9, 10)
        ),
    ]
    inputs = make_df(spark, events, "upload_events"), make_df(
        spark, listings, "listings"
    )
    for _ in range(2):
        assert_same_rows(
            snapshot_job.process_notification_backlog(*inputs, config).read(),
            make_price_series([100, 200]),
        )
        assert_same_rows(
            Outbox(spark, config).read().select("run_date", "kind"), [(day(2), "trend")]
        )
