"""Anomaly scores that rank uploads by their deviation from their feed's baseline."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    desc,
    greatest,
    hour,
    lit,
    log,
    minute,
    sin,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from forecourt.config import GROUP_KEYS
from forecourt.functions.object_keys import feed_of
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import with_global_rank
from forecourt.operators.snapshots import is_usable
from forecourt.workspace import materialize, materialize_with_metrics

# Scoring categories and the metrics that make up each one.
METRIC_GROUPS = {
    "size": ("log_rows",),
    "timing": ("clock_x", "clock_y"),
    "mix": ("novel_share",),
    "price": ("price_gap",),
    "quality": ("unusable_share",),
}

_METRICS = [metric for metrics in METRIC_GROUPS.values() for metric in metrics]
_PRIOR_UPLOADS = 2
_MIN_DEVIATION = 0.05


def score_uploads(listings: DataFrame, uploads: DataFrame) -> DataFrame:
    """Score each non-empty upload and assign a ``rank``, most anomalous first.

    Each ``*_score`` is a distance in standard deviations from the feed's *other* uploads, so an
    outlier cannot bias its own baseline. Baselines of feeds with little history are shrunk towards the
    global statistics. ``score`` combines the categories, and ``main_reason`` names the highest-scoring
    one. Uploads missing from the write log are scored together under an empty feed name.
    """
    upload_metrics, global_stats = materialize_with_metrics(
        _compute_upload_metrics(listings, uploads),
        **{f"mean_{name}": avg(name) for name in _METRICS},
        **{f"variance_{name}": var_pop(name) for name in _METRICS},
    )
    feed_stats = upload_metrics.groupBy("feed").agg(
        *(count(name).alias(f"n_{name}") for name in _METRICS),
        *(F.sum(name).alias(f"sum_{name}") for name in _METRICS),
        *(F.sum(col(name) ** 2).alias(f"squares_{name}") for name in _METRICS),
    )

    def squared_z_score(name: str) -> Column:
        return _squared_distance(
            name,
            global_stats[f"mean_{name}"] or 0.0,
            global_stats[f"variance_{name}"] or 0.0,
        )

    scores = {
        f"{group}_score": sqrt(sum(map(squared_z_score, names)) / len(names))
        for group, names in METRIC_GROUPS.items()
    }
    top_group = greatest(
        *(
            struct(col(f"{group}_score").alias("score"), lit(group).alias("aspect"))
            for group in METRIC_GROUPS
        )
    )
    scored = (
        lookup_join(upload_metrics, feed_stats, ["feed"])
        .withColumns(scores)
        .select("upload_id", "feed", "uploaded_at", "n_rows", *scores)
        .withColumns(
            {
                "score": sqrt(sum(col(name) ** 2 for name in scores)),
                "main_reason": top_group["aspect"],
            }
        )
    )
    return with_global_rank(scored, "rank", desc("score"), "upload_id")


def _compute_upload_metrics(listings: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compute the metrics for each upload.

    Time of day is cyclically encoded. ``novel_share`` is the fraction of usable rows in groups absent from
    the feed's other uploads, and ``price_gap`` is the mean difference from each make's overall mean log price.
    """
    cells = listings.groupBy("upload_id", *GROUP_KEYS).agg(
        count("*").alias("n_rows"),
        count_if(is_usable()).alias("n_usable"),
        F.sum(when(is_usable(), log("price"))).alias("log_sum"),
        F.min("uploaded_at").alias("uploaded_at"),
    )
    feeds = uploads.select("upload_id", feed_of(col("object_key")).alias("feed"))
    cells = materialize(
        lookup_join(cells, feeds, ["upload_id"], "left").fillna({"feed": ""})
    )
    make_means = cells.groupBy("make").agg(
        try_divide(F.sum("log_sum"), F.sum("n_usable")).alias("market_log")
    )
    recurring = (
        cells.groupBy("feed", *GROUP_KEYS)
        .agg(count("*").alias("n_uploads"))
        .filter(col("n_uploads") > 1)
    )
    with_make_means = lookup_join(cells, make_means, ["make"], "left")

    n_rows = F.sum("n_rows")
    n_usable = F.sum("n_usable")
    n_novel = F.sum(when(col("n_uploads").isNull(), col("n_usable")).otherwise(0))
    residual_sum = F.sum(col("log_sum") - col("n_usable") * col("market_log"))
    angle = (hour("uploaded_at") * 60 + minute("uploaded_at")) * (math.tau / (24 * 60))
    return (
        lookup_join(
            with_make_means, recurring, ["feed", *GROUP_KEYS], "left", skewed_like=cells
        )
        .groupBy("upload_id", "feed")
        .agg(
            F.min("uploaded_at").alias("uploaded_at"),
            n_rows.alias("n_rows"),
            log(n_rows).alias("log_rows"),
            try_divide(n_novel, n_usable).alias("novel_share"),
            try_divide(residual_sum, n_usable).alias("price_gap"),
            (1 - n_usable / n_rows).alias("unusable_share"),
        )
        .withColumns({"clock_x": cos(angle), "clock_y": sin(angle)})
    )


def _squared_distance(
    metric: str, global_mean: float, global_variance: float
) -> Column:
    """Return the squared z-score against the feed's leave-one-out moments, smoothed with a global prior."""
    value = col(metric)
    n = col(f"n_{metric}") - 1 + _PRIOR_UPLOADS
    mean = (col(f"sum_{metric}") - value + _PRIOR_UPLOADS * global_mean) / n
    mean_square = (
        col(f"squares_{metric}")
        - value**2
        + _PRIOR_UPLOADS * (global_variance + global_mean**2)
    ) / n
    return zeroifnull(
        (value - mean) ** 2 / greatest(mean_square - mean**2, lit(_MIN_DEVIATION**2))
    )
