"""Test that tasks retried after a partial failure, such as executor loss, leave no partial or duplicate output."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forecourt.plans.incremental import RunningTotals
from forecourt.plans.ingestion import apply_quality_gate
from forecourt.sinks.summary import SummaryTable
from forecourt.sources.tables import read_table
from forecourt.sources.upload_folder import UploadFolder
from forecourt.workspace import materialize_with_metrics
from tests.builders import day
from tests.comparison import assert_same_rows


@pytest.fixture
def dying_once(tmp_path):
    """Yield a DataFrame wrapper that makes each task's first attempt emit all its rows and then fail."""
    failure_marker = tmp_path / "died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError("made-up loss of a task")

    def inject_failure(df: DataFrame) -> DataFrame:
        return df.mapInArrow(fail_first_attempt, df.schema)

    yield inject_failure
    assert failure_marker.exists()


def test_retry_does_not_duplicate_snapshot_rows(spark, config, awkward_dir, dying_once):
    snapshot = read_table(spark, awkward_dir, "price_summary").drop("ingest_date")
    summary = SummaryTable(spark, config)
    summary.overwrite(dying_once(snapshot), day(1))
    assert_same_rows(summary.read().drop("ingest_date"), snapshot)


def test_retry_does_not_truncate_or_duplicate_restored_files(
    spark, awkward_dir, tmp_path, dying_once
):
    files = read_table(spark, awkward_dir, "upload_files").filter(
        col("object_key").endswith(".csv")
    )
    folder = UploadFolder(spark, str(tmp_path / "up"))
    folder.restore(dying_once(files))
    assert_same_rows(
        folder.read_csv_files().select("upload_id", "body"),
        files.select("upload_id", "body"),
    )


def test_rows_are_counted_and_routed_exactly_once(
    spark, awkward_dir, tmp_path, dying_once
):
    listings = read_table(spark, awkward_dir, "listings")
    materialized, metrics = materialize_with_metrics(
        dying_once(listings), n_rows=count("*")
    )
    totals = RunningTotals(spark, str(tmp_path / "totals"))
    totals.merge("all", dying_once(listings))
    _, outcome = apply_quality_gate(dying_once(listings), str(tmp_path / "gated"))
    n_merged = totals.read().agg(F.sum("n_rows")).first()[0]
    n_routed = outcome.accepted.count() + outcome.rejected.count()
    assert {materialized.count(), metrics["n_rows"], n_merged, n_routed} == {
        listings.count()
    }
