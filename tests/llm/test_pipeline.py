"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from forecourt.llm.tables import SCHEMAS
from forecourt.workspace import store
from tests.llm.corpora import apply_random_edits, make_df, insulting, prose


def write_corpus(spark, output_dir, **rows) -> str:
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).coalesce(
            2
        ).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    texts = {
        n: (prose if n % 5 else insulting)(rng, rng.randint(40, 120))
        for n in range(300)
    }
    item = prose(rng, 40)
    long_text = prose(rng, 30_000)
    rewrapped = "".join(
        word + (" " if n % 50 else "\n") for n, word in enumerate(long_text.split(), 1)
    )
    texts |= {
        301: texts[1],
        302: f"{texts[2]}\nits own words",
        303: long_text,
        304: rewrapped,
    }
    texts |= {
        306: f"{prose(rng, 50)} {apply_random_edits(rng, item, 3)}",
        307: None,
        308: "",
    }
    rows = [
        (n, text, None, ["a", "b", None][n % 3], text and len(text) or None)
        for n, text in texts.items()
    ]
    labels = [(n, None, int(n % 5 == 0)) for n in range(200)]
    data_dir = write_corpus(spark, tmp_path, labels=labels, benchmark=[(1, item)])
    docs = make_df(
        spark,
        [*rows, rows[3], (None, prose(rng, 30), None, None, None)],
        SCHEMAS["documents"],
    )

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    remaining_ids = {*texts, None}
    for (name, stage), removed_ids in zip(
        filter_stages, [set(range(0, 300, 5)), {301}, {304, 308}, {306}], strict=True
    ):
        docs, remaining_ids = (
            store(stage(spark, docs.withColumn("score", lit(1)), data_dir), name),
            remaining_ids - removed_ids,
        )
        assert docs.columns == corpus_pipeline.COLUMNS
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    assert docs.filter("doc_id = 302").select("text", "n_chars").first() == (
        "its own words",
        13,
    )

    blocks = mix_stage(spark, docs, data_dir).collect()
    n_words = sum(len((row.text or "").split()) for row in docs.collect())
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= remaining_ids
    assert sum(len(block.text.split()) for block in blocks) == pytest.approx(
        1.5 * n_words, abs=2
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
