"""Test the built-in corpus queries on the sample tables against reference implementations and held-out labels."""

import hashlib

import pytest
from pyspark.sql.functions import avg

from forecourt.llm import queries, queries_sql
from forecourt.llm.tables import is_held_out, read_table, read_training_labels
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_substring_dedup import brute_force_substring_dedup


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return read_table(spark, small_dir, "documents").select("doc_id", "text").collect()


def test_substring_dedup_digests_match_brute_force(spark, small_dir, documents):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_substring_dedup(
            documents, 400
        )
    ]
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
    assert_same_rows(queries.substring_dedup(spark, small_dir), expected)


def test_substring_dedup_measures_length_in_bytes_not_words(spark, small_dir, tmp_path):
    short, long = (
        " ".join(f"{prefix}{n:02}" for n in range(60)) for prefix in ("abc", "defg")
    )
    texts = [f"<{short}>", f"[{short}]", f"<{long}>", f"[{long}]"]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    schema = read_table(spark, small_dir, "documents").schema
    spark.createDataFrame(rows, schema).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.substring_dedup(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert_same_rows(actual, [(0, 361, 0), (1, 361, 0), (2, 421, 419), (3, 421, 419)])


def test_fingerprints_are_unsigned_16_digit_hex(spark, small_dir, documents):
    expected = [
        (doc_id, f"{reference_simhash(text):016x}") for doc_id, text in documents
    ]
    assert_same_rows(
        queries.simhash_dedup(spark, small_dir).drop("component_id"), expected
    )


def test_decontamination_flags_documents_with_verbatim_benchmark_items(
    spark, small_dir, documents
):
    items = sorted(
        (n, " ".join(text.split()))
        for n, text in read_table(spark, small_dir, "benchmark").collect()
    )
    item_ids_by_doc = {
        doc_id: [n for n, item in items if item in " ".join(text.split())]
        for doc_id, text in documents
    }
    assert any(item_ids_by_doc.values())
    actual = queries.decontamination(spark, small_dir).drop("similarity")
    assert_same_rows(
        actual,
        [
            (doc_id, bool(item_ids), item_ids)
            for doc_id, item_ids in item_ids_by_doc.items()
        ],
    )


def test_archive_round_trip_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archive_round_trip(spark, sample_dir),
        queries_sql.ARCHIVED_CAPTURES_SQL,
        sample_dir,
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, data_root, query, label):
    data_dir = str(data_root / "sf0.1")
    assert read_training_labels(spark, data_dir, label).filter(is_held_out()).isEmpty()
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy(label).agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] > 0.9
