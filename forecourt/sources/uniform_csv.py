"""Read folders of CSV files with identical headers using Spark's built-in CSV source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DEFAULT_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "multiLine": "true",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.[cC][sS][vV]",
}


def reader_options(schema: StructType | None, **options: str) -> dict[str, str]:
    """Return Spark CSV options for reading RFC 4180 files recursively, with ``options`` as overrides.

    Schema inference is enabled if ``schema`` is None.
    """
    return _DEFAULT_OPTIONS | {"inferSchema": str(schema is None)} | options


def read_landing(
    spark: SparkSession, folder: str, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Read all CSV files in a folder into one DataFrame. Use ``options`` to set the dialect or encoding.

    A mismatched header fails the read, and Spark skips file names that start with ``_`` or ``.``.
    For folders with such files use :class:`~forecourt.sources.upload_folder.UploadFolder`.
    """
    return spark.read.options(**reader_options(schema, **options)).csv(
        folder, schema=schema
    )
