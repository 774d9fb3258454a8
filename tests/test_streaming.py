"""Test that streaming results match batch results regardless of arrival order and after crash recovery."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.queries import streams_sql
from forecourt.sinks.keyed_table import KeyedTable
from forecourt.sinks.outbox import Outbox
from forecourt.sources.tables import read_table
from forecourt.streaming import aggregates
from forecourt.streaming.bursts import track_bursts
from forecourt.streaming.last_known import track_last_known_changes
from forecourt.streaming.notification_match import track_matches
from forecourt.streaming.replaced_files import track_current_files
from forecourt.streaming.runner import replay_as_stream
from forecourt.streaming.snapshot_refresh import refresh_on_arrival
from tests.builders import (
    NOON,
    day,
    make_df,
    listing,
    make_price_series,
    write_upload_files,
)
from tests.comparison import assert_matches_sql, assert_same_rows

HEADER = "make,country,price\n"


@pytest.fixture
def crash_after_next_write(monkeypatch):
    """Return a callable that makes the stream fail after its next successful table write, before it checkpoints."""
    original_write = KeyedTable._write

    def write_and_crash(*args):
        monkeypatch.setattr(KeyedTable, "_write", original_write)
        original_write(*args)
        raise ConnectionError("made-up crash")

    return lambda: monkeypatch.setattr(KeyedTable, "_write", write_and_crash)


@pytest.mark.parametrize(
    "job, streamed, standing, sql",
    [
        (aggregates.track_daily_prices, ["listings"], [], "STREAM_DAILY_PRICES"),
        (aggregates.track_admissions, ["upload_events"], [], "STREAM_UPLOAD_ADMISSION"),
        (
            aggregates.screen_uploads,
            ["listings"],
            ["price_summary"],
            "STREAM_UPLOAD_SCREEN",
        ),
        (track_bursts, ["uploads"], [], "STREAM_UPLOAD_BURSTS"),
        (track_last_known_changes, ["price_summary"], [], "STREAM_LAST_KNOWN_CHANGE"),
        (track_current_files, ["listings"], ["uploads"], "STREAM_REPLACED_FILES"),
        (track_matches, ["uploads", "upload_events"], [], "STREAM_NOTIFICATION_MATCH"),
    ],
)
def test_stream_matches_batch_after_out_of_order_arrival_and_crash(
    spark,
    awkward_dir,
    tmp_path,
    no_broadcast,
    crash_after_next_write,
    job,
    streamed,
    standing,
    sql,
):
    batches = {
        name: read_table(spark, awkward_dir, name).randomSplit([1.0] * 3, seed=1)
        for name in streamed
    }
    static_tables = [read_table(spark, awkward_dir, name) for name in standing]
    for batch_index in range(3):
        streams = [
            replay_as_stream(batches[name][batch_index], str(tmp_path / name))
            for name in streamed
        ]
        if batch_index == 1:
            crash_after_next_write()
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(*streams, *static_tables, str(tmp_path / "job"))
        result = job(*streams, *static_tables, str(tmp_path / "job"))
    assert_matches_sql(result, getattr(streams_sql, sql), awkward_dir)


def test_late_write_reads_only_adjacent_log_partitions(spark, tmp_path):
    def process_writes(*day_offsets: int):
        writes = make_df(
            spark,
            [(n, "main", "a.csv", 1, NOON + timedelta(n)) for n in day_offsets],
            "uploads",
        )
        events = make_df(spark, [], "upload_events")
        streams = replay_as_stream(writes, str(tmp_path / "writes")), replay_as_stream(
            events, str(tmp_path / "deliveries")
        )
        return track_matches(*streams, str(tmp_path / "job"))

    process_writes(30)
    (pruned_file,) = tmp_path.glob("job/log/*/day=2024-01-31/*.parquet")
    pruned_file.write_text("made-up damage, which would fail any read")
    assert process_writes(0, 60).count() == 3


def test_replaced_file_is_fully_retracted(spark, tmp_path):
    uploads = make_df(
        spark,
        [(upload_id, "main", "a.csv", 1, NOON) for upload_id in (1, 2)],
        "uploads",
    )
    first_batch = [
        listing(price=1e30),
        listing("Typo"),
        listing(price=100.25, upload_id=9),
    ]
    for rows in (first_batch, [listing(price=200.25, upload_id=2)], [listing("Late")]):
        stream = replay_as_stream(
            make_df(spark, rows, "listings"), str(tmp_path / "inbox")
        )
        result = track_current_files(stream, uploads, str(tmp_path / "job"))
    assert result.collect() == [("Velora", "DE", 2, 150.25)]


def test_snapshot_refreshes_on_file_arrival(
    spark, config, tmp_path, crash_after_next_write
):
    def upload_and_refresh(run_day: int, files: dict[str, str]) -> None:
        refresh_on_arrival(
            spark,
            write_upload_files(tmp_path / "up", files),
            config,
            str(tmp_path / "job"),
            lambda: day(run_day),
        )

    upload_and_refresh(1, {"a.csv": HEADER + "Velora,DE,100"})
    assert_same_rows(spark.table(config.summary_name), make_price_series([100]))
    upload_and_refresh(
        2, {"swapped.csv": "country,make,price\nDE,Velora,1", "bare.csv": HEADER}
    )
    crash_after_next_write()
    with pytest.raises(StreamingQueryException):
        upload_and_refresh(3, {"deep/_b.CSV": HEADER + "Velora,DE,200"})
    upload_and_refresh(3, {})
    assert_same_rows(
        spark.table(config.summary_name), make_price_series([100, None, 150])
    )
    upload_and_refresh(3, {"c.csv": HEADER + "Velora,DE,300"})
    upload_and_refresh(4, {})
    assert_same_rows(
        spark.table(config.summary_name), make_price_series([100, None, 200])
    )
    assert_same_rows(
        Outbox(spark, config).read().select("run_date", "kind"),
        [(day(3), "trend"), (day(3), "summary_error")],
    )


def test_processes_backlog_in_batches_and_reports_missing_file(
    spark, config, tmp_path, crash_after_next_write
):
    def refresh() -> None:
        refresh_on_arrival(
            spark,
            folder,
            config,
            str(tmp_path / "job"),
            lambda: day(1),
            batch_bytes=140_000,
        )

    folder = write_upload_files(
        tmp_path / "up", {f"{n}.csv": f"{HEADER}Velora,DE,{10**n}" for n in range(6)}
    )
    crash_after_next_write()
    with pytest.raises(StreamingQueryException):
        refresh()
    first_batch = spark.read.parquet(
        str(tmp_path / "job/landed/batch_0/rows/outcome=loaded")
    ).collect()
    deleted_key = min(
        {f"{n}.csv" for n in range(6)} - {row.object_key for row in first_batch}
    )
    (tmp_path / "up" / deleted_key).unlink()
    refresh()
    assert len(first_batch) == 2
    assert_same_rows(
        spark.table(config.summary_name),
        make_price_series([(111_111 - 10 ** int(deleted_key[0])) / 5]),
    )
    rejected_files = spark.read.parquet(
        str(tmp_path / "job/landed/*/rows/outcome=refused")
    )
    assert_same_rows(
        rejected_files.select("object_key", "reason"), [(deleted_key, "missing")]
    )
