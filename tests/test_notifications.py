"""Test notification decoding and admission. The malformed payloads are synthetic."""

import json

from forecourt.sources.notifications import admission_decisions, decode_upload_events
from tests.builders import NOON, make_df, payload
from tests.comparison import assert_same_rows


def deliveries(spark, payloads):
    return make_df(
        spark, [(n, NOON, text) for n, text in enumerate(payloads)], "upload_events"
    )


def test_skips_notification_only_when_first_record_is_non_csv_file(spark):
    cases = {
        payload("2024/cars+jan.csv"): ("2024/cars jan.csv", "csv"),
        payload("a%2Bb%2ECSV"): ("a+b.CSV", "csv"),
        payload("100%.csv"): ("100%.csv", "csv"),
        payload("a.csv.gz", "b.csv"): ("a.csv.gz", "skip"),
        payload(""): ("", "direct"),
        payload("x.txt").replace(
            '{"s3"', '{"eventName": "a", "eventName": {"b": 1, "b": 2}, "s3"'
        ): ("x.txt", "skip"),
        payload('_"\\.txt').replace("Records", r"\u0052ecords"): ('_"\\.txt', "skip"),
    }
    malformed = [
        None,
        "{}",
        payload(),
        payload("a.txt")[:-1],
        payload("a.txt") + "]",
        payload("a.txt").lower(),
    ]
    suffixes = [
        " x",
        ",{}",
        ',"end of payload"',
        ',{"end_mark":""}]',
        ',{"end_mark":null}',
    ]
    malformed += [payload("a.txt") + suffix for suffix in suffixes] + [
        payload("a.txt").replace('"', "'")
    ]
    cases |= dict.fromkeys(malformed, (None, "direct"))
    decisions = admission_decisions(deliveries(spark, cases)).select(
        "event_id", "object_key", "decision"
    )
    assert_same_rows(
        decisions, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_malformed_record_does_not_affect_other_records(spark):
    (valid_record,) = json.loads(payload("a.csv"))["Records"]
    numeric_key_record = {"s3": {"bucket": {"name": "main"}, "object": {"key": 7}}}
    malformed = [
        1,
        None,
        numeric_key_record,
        json.dumps(valid_record),
        [valid_record],
        {"s3": []},
    ]
    decoded = decode_upload_events(
        deliveries(spark, [json.dumps({"Records": [*malformed, valid_record]})])
    )
    expected = [
        *((n, None, None) for n in range(len(malformed))),
        (len(malformed), "main", "a.csv"),
    ]
    assert_same_rows(decoded.drop("event_id", "received_at"), expected)
