"""Compare each group's latest price with its previous known price, from a stream of snapshot rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, stack

from forecourt.config import GROUP_KEYS
from forecourt.operators.series import last_known_changes
from forecourt.sinks.keyed_table import KeyedTable
from forecourt.streaming.runner import run_available_now

SCHEMA = "make string, country string, last_date date, avg_price double, prev_date date, prev_avg_price double, ratio double"


def track_last_known_changes(summary_rows: DataFrame, job_folder: str) -> DataFrame:
    """Maintain one row per series and return the table.

    The two stored prices are the only state needed: an older price can never become one of the
    latest two, so they are unpivoted and unioned with the new rows.
    """
    table = KeyedTable(
        summary_rows.sparkSession, f"{job_folder}/table", SCHEMA, GROUP_KEYS
    )

    def merge_batch(batch_df: DataFrame, batch: str) -> None:
        if table.has_merged(batch):
            return
        existing = table.read(matching=batch_df.select(*GROUP_KEYS).distinct())
        stacked_prices = stack(
            lit(2), "last_date", "avg_price", "prev_date", "prev_avg_price"
        )
        unpivoted = existing.select(
            *GROUP_KEYS, stacked_prices.alias("ingest_date", "avg_price")
        )
        table.upsert(
            batch,
            last_known_changes(
                unpivoted.unionByName(batch_df.select(*unpivoted.columns))
            ),
        )

    run_available_now(summary_rows, job_folder, merge_batch)
    return table.read()
