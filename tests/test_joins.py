"""Tests for joins and ranking on skewed data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from forecourt.operators import joins
from forecourt.operators.backtest import replay_alerts
from forecourt.operators.calendar import collect_distinct_days
from forecourt.operators.ranking import with_global_rank
from forecourt.queries import alerting, alerting_sql
from forecourt.session import session_settings
from forecourt.sources.tables import read_table
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """A DataFrame where a third of the rows are duplicates of one hot key and another third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, "hot").when(bucket == 1, (col("id") % 500).cast("string"))
    return spark.range(6000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        [("hot", 1), ("1", 2), ("1", 3), (None, 4), ("unused", 5)],
        "key string, value int",
    )


@pytest.fixture
def small_tasks(monkeypatch, no_broadcast):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)


def test_lookup_join_respects_broadcast_threshold(spark, skewed, lookup):
    assert "hashpartitioning" not in get_physical_plan(
        joins.lookup_join(skewed, lookup, ["key"])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in get_physical_plan(
            joins.lookup_join(skewed, lookup, ["key"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, small_tasks, how):
    joined_df = joins.lookup_join(skewed, lookup, ["key"], how)
    assert "salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup, "key", how))


def test_salting_spreads_hot_and_null_keys(spark, skewed, lookup, small_tasks):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        partition_sizes_df = (
            joins.lookup_join(skewed, lookup, ["key"], "left")
            .groupBy(spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 1000


@pytest.mark.parametrize("how", ["inner", "full"])
def test_skew_aware_join_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "PAIRED_ROWS_PER_TASK", 4)
    left_df = make_df(
        spark,
        enumerate(["both"] * 20 + ["left"] * 9 + [None] * 9 + ["one", "many"]),
        "a int, key string",
    )
    right_df = make_df(
        spark,
        enumerate(["both"] * 13 + ["many"] * 9 + [None, "one", "right"]),
        "b int, key string",
    )
    joined_df = joins.skew_aware_join(left_df, right_df, ["key"], how)
    assert "salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


@pytest.mark.parametrize("name", ["alert_backtest", "threshold_sweep"])
def test_alerts_match_sql_when_history_is_treated_as_skewed(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "PAIRED_ROWS_PER_TASK", 1)
    assert_matches_sql(
        getattr(alerting, name)(spark, awkward_dir),
        getattr(alerting_sql, name.upper()),
        awkward_dir,
    )


def test_global_rank_is_consecutive_across_partitions(spark):
    df = spark.range(1000).withColumn("score", col("id") % 3)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_rows = with_global_rank(df, "rank", desc("score"), "id").collect()
    assert [
        row.rank for row in sorted(ranked_rows, key=lambda row: (-row.score, row.id))
    ] == list(range(1, 1001))


def test_replay_with_known_dates_scans_and_shuffles_history_once(spark, sample_dir):
    history_df = read_table(spark, sample_dir, "price_summary")
    plan = get_physical_plan(
        replay_alerts(
            history_df, stored_days=collect_distinct_days(history_df, "ingest_date")
        )
    )
    assert (plan.count("ReadSchema"), plan.count("hashpartitioning")) == (1, 1)
