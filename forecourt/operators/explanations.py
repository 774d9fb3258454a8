"""Explain changes in average price: upload attribution, price/mix decomposition and significance tests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    lag,
    lead,
    sqrt,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from forecourt.config import DEFAULT_THRESHOLD_PCT, GROUP_KEYS
from forecourt.functions.prices import varies
from forecourt.functions.times import day_of, month_of
from forecourt.operators.changes import is_significant, filter_significant_changes
from forecourt.operators.joins import lookup_join
from forecourt.operators.series import series_window
from forecourt.operators.snapshots import usable_rows
from forecourt.workspace import materialize, materialize_with_metrics

MAX_LARGE_GROUPS = 100_000


def attribute_price_changes(
    listings: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Compute the leave-one-out mean for each upload on days when a group's cumulative mean changed significantly.

    Running totals are computed over one row per group and day, then joined to the uploads on that key.
    A large group's mean stabilizes quickly, so its later rows are pruned before the per-upload shuffle.
    """
    day_keys = [*GROUP_KEYS, "upload_date"]
    prices = usable_rows(listings).select(
        *GROUP_KEYS, day_of("uploaded_at").alias("upload_date"), "upload_id", "price"
    )
    window = series_window("upload_date")
    reaches_threshold = is_significant(threshold_pct)
    days = (
        prices.groupBy(*day_keys)
        .agg(count("*").alias("day_rows"), F.sum("price").alias("day_sum"))
        .withColumns(
            {
                "total_rows": F.sum("day_rows").over(window),
                "total_sum": F.sum("day_sum").over(window),
            }
        )
        .withColumn("avg_price", col("total_sum") / col("total_rows"))
        .withColumns(
            {
                "prev_avg_price": lag("avg_price").over(window),
                "earlier_sum": lag("total_sum").over(window),
                "final_rows": when(
                    lead("day_rows").over(window).isNull(), col("total_rows")
                ),
            }
        )
    )
    days, metrics = materialize_with_metrics(
        days.filter(reaches_threshold | col("final_rows").isNotNull()),
        n_rows=F.sum("final_rows"),
    )
    upload_totals = materialize(
        _prune_days_after_last_change(
            prices, days, reaches_threshold, metrics["n_rows"] or 0
        )
        .groupBy(*day_keys, "upload_id")
        .agg(count("*").alias("n_rows"), F.sum("price").alias("price_sum"))
    )
    # The two sums may round differently, so use 0 instead of subtracting when a day has only one upload.
    other_uploads_sum = when(
        col("n_rows") < col("day_rows"), col("day_sum") - col("price_sum")
    ).otherwise(0)
    return (
        lookup_join(
            upload_totals,
            filter_significant_changes(days, threshold_pct).drop("final_rows"),
            day_keys,
        )
        .withColumn(
            "avg_without",
            (col("earlier_sum") + other_uploads_sum)
            / (col("total_rows") - col("n_rows")),
        )
        .select(
            "upload_date",
            *GROUP_KEYS,
            "upload_id",
            "n_rows",
            "prev_avg_price",
            "avg_price",
            "avg_without",
        )
    )


def _prune_days_after_last_change(
    df: DataFrame, days: DataFrame, reaches_threshold: Column, n_rows: int
) -> DataFrame:
    """Drop each large group's rows uploaded after the last of its ``days`` where ``reaches_threshold`` is true.

    A group is large if it has at least ``n_rows`` / :data:`MAX_LARGE_GROUPS` rows, which caps the number of groups
    broadcast. Smaller groups keep all their rows. On a hash collision, both groups use the later date.
    """
    group_hash = xxhash64(*GROUP_KEYS)
    large_groups = (
        days.groupBy(group_hash.alias("group_hash"))
        .agg(
            F.sum("final_rows").alias("group_rows"),
            F.max(when(reaches_threshold, col("upload_date"))).alias("last_move"),
        )
        .filter(col("group_rows") >= n_rows / MAX_LARGE_GROUPS)
    )
    is_stable = col("last_move").isNull() | (col("upload_date") > col("last_move"))
    return df.join(
        broadcast(large_groups),
        (group_hash == col("group_hash")) & is_stable,
        "left_anti",
    )


def _previous_month_value(column: str, *keys: str) -> Column:
    """Return a column's value in the calendar month before ``month_start``, or null if that month has no row."""
    window = Window.partitionBy(*keys).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return when(is_consecutive, lag(column).over(window))


def decompose_price_and_mix(listings: DataFrame) -> DataFrame:
    """Decompose each monthly change in a group's mean into a price effect and a model mix effect.

    ``price_ratio`` is a Laspeyres index over the models listed in both months; ``mix_ratio`` is
    the residual, ``total_ratio / price_ratio``.
    """
    model_keys = (*GROUP_KEYS, "model")
    has_model = col("model").isNotNull()
    model_totals = (
        usable_rows(listings)
        .groupBy(*model_keys, month_of("uploaded_at").alias("month_start"))
        .agg(count("*").alias("n_rows"), F.sum("price").alias("price_sum"))
        .withColumns(
            {
                "prev_rows": when(
                    has_model, _previous_month_value("n_rows", *model_keys)
                ),
                "prev_sum": when(
                    has_model, _previous_month_value("price_sum", *model_keys)
                ),
            }
        )
    )
    repriced_prev_sum = col("prev_rows") * (col("price_sum") / col("n_rows"))
    return (
        model_totals.groupBy("month_start", *GROUP_KEYS)
        .agg(
            count("prev_rows").alias("n_models"),
            (F.sum("price_sum") / F.sum("n_rows")).alias("avg_price"),
            (F.sum(repriced_prev_sum) / F.sum("prev_sum")).alias("price_ratio"),
        )
        .withColumn(
            "total_ratio",
            col("avg_price") / _previous_month_value("avg_price", *GROUP_KEYS),
        )
        .filter(col("n_models") > 0)
        .select("month_start", *GROUP_KEYS, "n_models", "total_ratio", "price_ratio")
        .withColumn("mix_ratio", try_divide("total_ratio", "price_ratio"))
    )


def monthly_shift_tests(
    listings: DataFrame, min_rows: int = 20, z_threshold: float = 3.0
) -> DataFrame:
    """Compare each group's monthly mean with the previous month's using Welch's test."""
    variance = when(varies("price"), var_samp("price")).otherwise(0)
    abs_diff = F.abs(col("avg_price") - col("prev_avg_price"))
    diff_variance = col("variance") / col("n_rows") + col("prev_variance") / col(
        "prev_n_rows"
    )
    return (
        usable_rows(listings)
        .groupBy(*GROUP_KEYS, month_of("uploaded_at").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            avg("price").alias("avg_price"),
            variance.alias("variance"),
        )
        .filter(col("n_rows") >= min_rows)
        .withColumns(
            {
                f"prev_{name}": _previous_month_value(name, *GROUP_KEYS)
                for name in ("n_rows", "avg_price", "variance")
            }
        )
        .withColumn("std_error", sqrt(diff_variance))
        .filter(col("std_error") > 0)
        .select(
            "month_start",
            *GROUP_KEYS,
            "n_rows",
            "avg_price",
            "prev_n_rows",
            "prev_avg_price",
            "std_error",
        )
        .withColumn("significant", abs_diff >= z_threshold * col("std_error"))
    )
