"""Extract object references from upload notifications and decide which notifications trigger a run.

A delivery has ``event_id``, ``received_at`` and a JSON ``payload`` of the form
``{"Records": [{"s3": {"bucket": {"name": ...}, "object": {"key": ...}}}]}``. Records are parsed
individually, so a malformed record does not affect the others. For duplicate fields, the last value is used.

Spark's JSON reader coerces numbers and objects to text when the schema expects a string. To distinguish these
from actual strings, every JSON string, including field names, is prefixed with an underscore before parsing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    sha2,
    struct,
    substr,
    when,
)

from forecourt.functions.evaluation import pushdown_barrier
from forecourt.functions.object_keys import decode_key, is_csv_key

_DELIVERY_COLUMNS = ("event_id", "received_at")
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PAYLOAD_SCHEMA = "array<struct<_Records: array<string>, end_mark: string>>"
_RECORD_SCHEMA = (
    "_s3 struct<_bucket: struct<_name: string>, _object: struct<_key: string>>"
)


def decode_upload_events(deliveries: DataFrame) -> DataFrame:
    """Return one row per record of each delivery. A delivery without records yields one row with null record fields."""
    records = posexplode_outer("records").alias("record_index", "record")
    return _extract_object_keys(
        _parse_payloads(deliveries).select(*_DELIVERY_COLUMNS, records)
    )


def extract_notified_objects(deliveries: DataFrame) -> DataFrame:
    """Return one row per record that references an object."""
    return (
        decode_upload_events(deliveries)
        .filter(col("bucket").isNotNull())
        .drop("record_index")
    )


def admission_decisions(deliveries: DataFrame) -> DataFrame:
    """Classify each delivery by its first record.

    ``decision`` is ``direct`` if it references no object (a manually triggered run), ``csv`` if it references
    a CSV file, and ``skip`` otherwise.
    """
    first_records = _parse_payloads(deliveries).select(
        *_DELIVERY_COLUMNS, get("records", 0).alias("record")
    )
    key = col("object_key")
    decision = (
        when(key.isNull() | (key == ""), "direct")
        .when(is_csv_key(key), "csv")
        .otherwise("skip")
    )
    return _extract_object_keys(first_records).withColumn("decision", decision)


def admit_uploads(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that trigger a run, each with the object referenced by its first record."""
    return (
        admission_decisions(deliveries)
        .filter(col("decision") != "skip")
        .drop("decision")
    )


def _parse_payloads(deliveries: DataFrame) -> DataFrame:
    """Parse ``payload`` into a ``records`` array of JSON strings, or null unless it is exactly one valid JSON value.

    Spark stops after the first value, so ``[payload, sentinel]`` is parsed to detect trailing content. The
    sentinel is the payload's own SHA-256 hash, which the payload cannot contain.
    """
    prefixed_json = regexp_replace("payload", _JSON_STRING, '"_$1')
    wrapped_json = concat(
        lit("["), prefixed_json, lit(',{"end_mark":"'), "mark", lit('"}]')
    )
    parsed = pushdown_barrier(
        from_json(wrapped_json, _PAYLOAD_SCHEMA, _STRICT_JSON)
    ).alias("parsed")
    records = when(
        get("parsed", 1)["end_mark"] == col("mark"), get("parsed", 0)["_Records"]
    )
    with_sentinel = deliveries.select(
        *_DELIVERY_COLUMNS, "payload", sha2("payload", 256).alias("mark")
    )
    return with_sentinel.select("*", parsed).select(
        *_DELIVERY_COLUMNS, records.alias("records")
    )


def _extract_object_keys(records: DataFrame) -> DataFrame:
    """Replace ``record`` with ``bucket`` and ``object_key``. Both are null if either is not a JSON string."""
    prefixed_fields = col("parsed._s3._bucket._name"), col("parsed._s3._object._key")
    both_are_strings = prefixed_fields[0].startswith("_") & prefixed_fields[
        1
    ].startswith("_")
    bucket, key = (substr(field, lit(2)) for field in prefixed_fields)
    object_ref = struct(bucket.alias("bucket"), decode_key(key).alias("object_key"))
    passthrough_cols = records.drop("record").columns
    return (
        records.select(
            *passthrough_cols,
            pushdown_barrier(from_json("record", _RECORD_SCHEMA, _STRICT_JSON)).alias(
                "parsed"
            )
        )
        .select(
            *passthrough_cols,
            pushdown_barrier(when(both_are_strings, object_ref)).alias("object")
        )
        .select(*passthrough_cols, "object.*")
    )
