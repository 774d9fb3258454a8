"""Remove documents rejected by a filter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.workspace import store


def exclude_doc_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``rejected``. Rows with a null id are kept."""
    rejected_ids = store(rejected.select("doc_id"), "rejected").alias("rejected")
    return docs.alias("docs").join(
        rejected_ids, col("docs.doc_id") == col("rejected.doc_id"), "left_anti"
    )
