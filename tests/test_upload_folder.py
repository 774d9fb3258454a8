"""Tests for listing and reading files in an upload folder."""

import csv
import io
import random

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from forecourt.plans.ingestion import load_files
from forecourt.sources import upload_folder
from forecourt.sources.csv_files import scan_by_position
from forecourt.sources.schema_discovery import count_values
from forecourt.sources.upload_folder import UploadFolder
from tests.builders import make_archive_df, write_upload_files
from tests.comparison import assert_same_rows

HEADER = "make,country,price\n"


@pytest.mark.parametrize("folders_per_task", [2, 1_000])
def test_finds_csv_files_at_any_depth_and_with_any_name(
    spark, tmp_path, monkeypatch, folders_per_task
):
    monkeypatch.setattr(upload_folder, "FOLDERS_PER_TASK", folders_per_task)
    keys = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "_d/e.CSV",
        "f/g/h/i/j/k.csv",
        "x=1/100% +在庫:[*].Csv",
        "dir.csv/in.csv",
    ]
    folder = write_upload_files(
        tmp_path / "up 50%", {key: key for key in [*keys, "notes.txt", "a.csv.bak"]}
    )
    files = UploadFolder(spark, folder).read_csv_files().collect()
    assert sorted((file.object_key, file.body) for file in files) == [
        (key, key) for key in sorted(keys)
    ]
    assert len({file.upload_id for file in files}) == len(keys)


def test_file_listing_is_distributed_across_tasks(spark, tmp_path, monkeypatch):
    keys = [f"feed{n}/a.csv" for n in range(40)]
    trace_dir = tmp_path / "traces"
    original_folder_task = upload_folder.folder_task
    folder = UploadFolder(spark, str(tmp_path / "up"))
    folder.put(make_archive_df(spark, dict.fromkeys(keys, HEADER)))
    trace_dir.mkdir()

    def traced_task(location, method, schema, **options):
        def traced_method(*args, **kwargs):
            for entry in method(*args, **kwargs):
                if not entry.get("is_folder"):
                    with (trace_dir / str(TaskContext.get().taskAttemptId())).open(
                        "a"
                    ) as trace_file:
                        trace_file.write(".")
                yield entry

        return original_folder_task(location, traced_method, schema, **options)

    monkeypatch.setattr(upload_folder, "folder_task", traced_task)
    assert_same_rows(
        folder.list_csv_files().files.select("object_key"), [(key,) for key in keys]
    )
    assert max(trace_file.stat().st_size for trace_file in trace_dir.iterdir()) < len(
        keys
    )


@pytest.mark.parametrize("block_bytes", [7, 400])
def test_large_files_are_split_only_at_record_boundaries(spark, tmp_path, block_bytes):
    rng = random.Random(0)
    records = [
        (rng.choice(["Kia", 'a "b"\n,c', "é\r\n" * 30]), "DE", float(n))
        for n in range(60)
    ]
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows(
        [("make", "country", "price", "two\nlines"), *records]
    )
    bodies = {
        "big.csv": "\N{BYTE ORDER MARK}\n" + csv_buffer.getvalue(),
        "empty.csv": "",
        "other.csv": "a,b\n" * 300,
    }
    files_df = UploadFolder(
        spark, write_upload_files(tmp_path / "up", bodies), block_bytes
    ).read_csv_files()
    assert files_df.count() > 10
    load_result = load_files(files_df, str(tmp_path / "landing"))
    assert_same_rows(load_result.accepted.select("make", "country", "price"), records)
    assert_same_rows(
        load_result.rejected.select("object_key", "refused_header"),
        [("other.csv", "a,b")],
    )


def test_quote_in_unquoted_field_does_not_break_splitting(spark, tmp_path):
    body = (
        '\N{BYTE ORDER MARK}"make",country,price\nKia,KR,1,17" rims\n'
        + '"two\nlines",DE,2\n' * 40
    )
    files_df = UploadFolder(
        spark, write_upload_files(tmp_path, {"a.csv": body}), block_bytes=50
    ).read_csv_files()
    assert files_df.count() > 10
    assert_same_rows(
        scan_by_position(files_df).select("make", "price"),
        [("Kia", 1.0)] + [("two\nlines", 2.0)] * 40,
    )


@pytest.mark.parametrize("block_bytes", [1, 5, 23])
def test_block_reads_match_whole_file_reads_with_malformed_quoting(
    spark, tmp_path, block_bytes
):
    # Synthetic data: random, mostly invalid CSV.
    rng = random.Random(block_bytes)
    tokens = ['"', '"', '""', ",", ',"', '",', "\n", "\r\n", "\r", "é", "7"]
    prefixes = [
        HEADER,
        "make,country,price,",
        '\N{BYTE ORDER MARK}"make",country,price\n',
        "\n\r\n" * 9 + HEADER,
        "",
    ]
    bodies = {
        f"{n}.csv": rng.choice(prefixes) + "".join(rng.choices(tokens, k=n % 60))
        for n in range(240)
    }
    folder = write_upload_files(tmp_path, bodies)
    whole_files_df, blocks_df = (
        UploadFolder(spark, folder, size).read_csv_files()
        for size in (None, block_bytes)
    )
    assert blocks_df.count() > 350
    assert_same_rows(
        *(
            scan_by_position(files_df).filter("reason IS NULL")
            for files_df in (blocks_df, whole_files_df)
        )
    )
    assert_same_rows(count_values(blocks_df), count_values(whole_files_df))


@pytest.mark.parametrize("first_line", ['Kia,KR,1,rims 17"', 'Kia,KR,1,"never closed'])
def test_unbalanced_quote_does_not_prevent_splitting(spark, tmp_path, first_line):
    folder = write_upload_files(
        tmp_path, {"a.csv": f"{HEADER}{first_line}\n" + "Kia,KR,2\n" * 100}
    )
    assert UploadFolder(spark, folder, block_bytes=50).read_csv_files().count() > 15


def test_partition_count_scales_with_input_size(spark, tmp_path):
    def count_partitions(n_files: int) -> int:
        folder = write_upload_files(
            tmp_path, {f"{n}.csv": "x" * 1_000_000 for n in range(n_files)}
        )
        return (
            UploadFolder(spark, folder, task_bytes=1_000)
            .read_csv_files()
            .rdd.getNumPartitions()
        )

    assert 1_000 < count_partitions(1) < 1_100 and 3_000 < count_partitions(3) < 3_300


def test_file_overwritten_after_listing_is_never_partially_read(spark, tmp_path):
    folder = write_upload_files(tmp_path, {"a.csv": HEADER + "Kia,KR,1\nKia,KR,1"})
    whole_files_df, blocks_df = (
        UploadFolder(spark, folder, block_bytes).read_csv_files()
        for block_bytes in (None, 10)
    )
    write_upload_files(tmp_path, {"a.csv": HEADER + "Kia,KR,1\nKia,KR,12500"})
    assert_same_rows(
        scan_by_position(whole_files_df).select("price"), [(1.0,), (12500.0,)]
    )
    with pytest.raises(PythonException, match="written again"):
        blocks_df.collect()


def test_scan_replaces_invalid_utf8_bytes(spark, tmp_path):
    # Synthetic data: a Latin-1 encoded file.
    (tmp_path / "a.csv").write_bytes(f"{HEADER}Ébrel,FR,5\n".encode("latin-1"))
    records_df = scan_by_position(UploadFolder(spark, str(tmp_path)).read_csv_files())
    assert_same_rows(
        records_df.select("make", "price"), [("\N{REPLACEMENT CHARACTER}brel", 5.0)]
    )


def test_restore_preserves_ids_and_keys_and_prevents_path_traversal(spark, tmp_path):
    keys = [
        "feed/_stock.csv",
        "../../out.csv",
        "/abs.csv",
        "a.csv",
        "a.csv/b.csv",
        "𝒱" * 400 + ".csv",
        "n\0l.csv",
    ]
    keys.append("folder/" * 1000 + "last.csv")
    folder = UploadFolder(spark, str(tmp_path / "deep" / "er" / "up"))
    folder.restore(make_archive_df(spark, {key: key for key in keys}))
    files_df = folder.read_csv_files()
    assert_same_rows(
        files_df.select("upload_id", "object_key", "body"),
        [(n, key, key) for n, key in enumerate(keys, 1)],
    )
    assert all(
        "/deep/er/up/" in str(path) for path in tmp_path.rglob("*") if path.is_file()
    )


def test_missing_folder_raises_error(spark, tmp_path):
    with pytest.raises((FileNotFoundError, PythonException), match="nowhere"):
        UploadFolder(spark, str(tmp_path / "nowhere")).read_csv_files()
