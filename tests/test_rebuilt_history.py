"""Test rebuilding and writing a snapshot history that is much larger than its input."""

from pyspark.sql.functions import col, date_add, lit, spark_partition_id

from forecourt.operators.cumulative import snapshots_with_replacement
from forecourt.plans.maintenance import rebuild_history
from forecourt.session import session_settings
from tests.builders import list_parquet_files, day, make_df
from tests.comparison import assert_same_rows

ONE_SHUFFLE_PARTITION = {"spark.sql.shuffle.partitions": "1"}


def make_one_listing_per_make(spark, n_makes: int, n_days: int):
    """Build one listing per make, assigning upload dates round-robin from day 1."""
    return spark.range(n_makes).select(
        col("id").alias("upload_id"),
        date_add(lit(day(1)), (col("id") % n_days).cast("int"))
        .cast("timestamp_ntz")
        .alias("uploaded_at"),
        col("id").cast("string").alias("make"),
        lit(None).cast("string").alias("country"),
        lit(100.0).alias("price"),
    )


def test_partition_size_stays_bounded_for_large_history(spark):
    no_replacements = make_df(spark, [], "upload_id bigint, replaced_at timestamp_ntz")
    with session_settings(spark, ONE_SHUFFLE_PARTITION):
        history = snapshots_with_replacement(
            make_one_listing_per_make(spark, 20_000, 100), no_replacements
        )
        partition_sizes = [
            size for _, size in history.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200 * sum(range(101))
    assert max(partition_sizes) <= 500_000


def test_task_writes_more_date_partitions_than_open_file_limit(spark, tmp_path):
    location = str(tmp_path / "rebuilt")
    with session_settings(spark, ONE_SHUFFLE_PARTITION):
        history = rebuild_history(
            make_one_listing_per_make(spark, 40, 40),
            make_df(spark, [], "uploads"),
            location,
        )
    assert_same_rows(
        history,
        [
            (str(make), None, 100.0, day(n), 1)
            for n in range(1, 41)
            for make in range(n)
        ],
    )
    assert len(list_parquet_files(location)) == 40
