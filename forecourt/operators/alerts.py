"""Formatting of significant price changes as alert messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from forecourt.config import DEFAULT_SUBJECT_PREFIX, DEFAULT_THRESHOLD_PCT, GROUP_KEYS
from forecourt.functions.text import number_text
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import with_global_rank
from forecourt.workspace import materialize_with_metrics

# Alert message templates. Subscribers may match on the exact wording.
SUBJECT_FORMAT = "[%s] %s change ≥ %s%% (%s affected)"
MESSAGE_HEADING = "Significant price change:"
LINE_FORMAT = "%s | today=%s | prev=%s | Δ%%=%s"

# Just under Spark's 2 GiB limit for a single value.
MAX_MESSAGE_BYTES = 2_000_000_000


def with_alert_line(alerts: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Add a ``line`` column with a human-readable description of each change."""
    formatted_values = (
        number_text(col(name)) for name in ("avg_price", "prev_avg_price", "pct_change")
    )
    return alerts.withColumn(
        "line", format_string(LINE_FORMAT, concat_ws(" | ", *keys), *formatted_values)
    )


def build_alert_digests(
    alerts: DataFrame,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
    subject_prefix: str = DEFAULT_SUBJECT_PREFIX,
    lines_per_message: int | None = None,
) -> DataFrame:
    """Build one ``subject`` and ``message`` per ``run_date`` that has alerts, with the lines sorted.

    Raises :class:`ValueError` before building a message too large for a single Spark value. If
    ``lines_per_message`` is set, dates with more lines are split into numbered parts that preserve the sort order.
    """
    lines = with_alert_line(alerts).select("run_date", "line")
    line_bytes = octet_length("line") + 1
    if lines_per_message is None:
        lines, metrics = materialize_with_metrics(
            lines, n_bytes=zeroifnull(F.sum(line_bytes))
        )
        if metrics["n_bytes"] > MAX_MESSAGE_BYTES:
            _validate_message_size(lines.groupBy("run_date").agg(F.sum(line_bytes)))
        grouped_lines = lines.groupBy("run_date")
        n_alerts = F.count("*")
        part_suffix = lit(None)
    else:
        grouped_lines = _paginate_lines(lines, lines_per_message).groupBy(
            "run_date", "n_alerts", "n_parts", "part"
        )
        n_alerts = col("n_alerts")
        part_suffix = when(
            col("n_parts") > 1, format_string("part %s of %s", "part", "n_parts")
        )
    threshold_text = number_text(lit(float(threshold_pct)))
    subject = format_string(
        SUBJECT_FORMAT,
        lit(subject_prefix),
        col("run_date").cast("string"),
        threshold_text,
        n_alerts,
    )
    return grouped_lines.agg(
        concat_ws(" ", subject, part_suffix).alias("subject"),
        concat_ws("\n", lit(MESSAGE_HEADING), sort_array(collect_list("line"))).alias(
            "message"
        ),
    ).select("run_date", "subject", "message")


def _validate_message_size(bytes_per_date: DataFrame) -> None:
    for run_date, n_bytes in bytes_per_date.collect():
        if n_bytes > MAX_MESSAGE_BYTES:
            raise ValueError(
                f"The alerts of {run_date} take {n_bytes} bytes, too many for one message. "
                "Raise the threshold, set lines_per_message, or read the alerts as rows."
            )


def _paginate_lines(lines: DataFrame, lines_per_message: int) -> DataFrame:
    """Assign lines to parts by ranking them in one range-partitioned sort and offsetting by each date's first rank."""
    # Wrap the date in a struct to make the join key null-safe.
    ranked = with_global_rank(lines, "place", "run_date", "line").withColumn(
        "date_key", struct("run_date")
    )
    date_stats = ranked.groupBy("date_key").agg(
        F.count("*").alias("n_alerts"), F.min("place").alias("first_place")
    )
    line_no = col("place") - col("first_place") + 1
    n_parts, part = (
        ceil(count / lines_per_message) for count in (col("n_alerts"), line_no)
    )
    return lookup_join(ranked, date_stats, ["date_key"]).withColumns(
        {"n_parts": n_parts, "part": part}
    )
