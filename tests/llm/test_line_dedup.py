"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import collect_list, concat, lit, xxhash64

from forecourt.llm import line_dedup
from forecourt.llm.line_dedup import deduplicate_lines
from forecourt.session import session_settings
from forecourt.workspace import store
from tests.comparison import get_physical_plan
from tests.llm.corpora import apply_random_edits, make_df, prose


def brute_force_line_dedup(rows, threshold):
    seen_word_sets, retained_lines = [], {}
    for doc_id, text in sorted(rows):
        retained_lines[doc_id] = []
        for line in text.split("\n"):
            words = set(line.encode().split())
            if not words or all(
                len(words & other) < threshold * len(words | other)
                for other in seen_word_sets
            ):
                retained_lines[doc_id].append(line)
            seen_word_sets.append(words)
    return {doc_id: "\n".join(lines) for doc_id, lines in retained_lines.items()}


@pytest.mark.parametrize(
    ("threshold", "rarity_bits", "passes"), [("0.8", 12, 2), ("0.5", 3, 1)]
)
def test_matches_brute_force_near_threshold(
    spark, no_broadcast, threshold, rarity_bits, passes
):
    rng, lines = random.Random(1), []
    for n_words in [*range(1, 30), 60, 70, 80, 130, 160, 400, 900]:
        line = prose(rng, n_words)
        lines += [
            apply_random_edits(rng, line, rng.randint(0, 1 + n_words // 5))
            for _ in range(12)
        ]
    lines += [
        apply_random_edits(rng, lines[360], rng.randint(0, 6)) for _ in range(200)
    ]
    rng.shuffle(lines)
    rows = [(100 - n, "\n".join(lines[n::150])) for n in range(150)]
    result = deduplicate_lines(
        make_df(spark, rows), float(threshold), rarity_bits, passes
    )
    assert dict(result.select("doc_id", "text").collect()) == brute_force_line_dedup(
        rows, Fraction(threshold)
    )


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"w{n}" for n in range(30_000))
    cases = [
        (1, "a b c d\n\n \t\r\nd\tc b a a\r", "a b c d\n\n \t\r", 4, 1),
        (2, "a b c d e\nb c d e\nb c d f\nA B C D", "b c d f\nA B C D", 4, 2),
        (3, None, None, 0, 0),
        (4, "", "", 1, 0),
        (None, "a b c d\nnew", "a b c d\nnew", 2, 0),
        (5, "new\na b c d", "new", 2, 1),
        (5, "new\na b c d", "new", 2, 1),
        (6, long_line, long_line, 1, 0),
        (7, f"{long_line} more", "", 1, 1),
    ]
    docs = make_df(spark, [case[:2] for case in cases])
    result = deduplicate_lines(docs, rarity_bits=8)
    assert result.columns == [*docs.columns, "n_removed_lines"]
    actual = result.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "lines", "row"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (case[0], *case[2:], "extra", "extra") for case in cases
    )


def test_texts_sharing_an_id_are_not_deduplicated_against_each_other(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h"),
    ]
    result = deduplicate_lines(make_df(spark, rows), rarity_bits=8)
    assert sorted(map(tuple, result.select("doc_id", "text").collect())) == [
        *rows[:2],
        (2, ""),
    ]


def test_handles_empty_input(spark):
    assert deduplicate_lines(make_df(spark, []), rarity_bits=8).isEmpty()


def test_downstream_filter_does_not_recompute_split_per_line(spark):
    result = deduplicate_lines(
        make_df(spark, [(1, "a\nb")]).repartition(2), rarity_bits=8
    ).filter("text <> ''")
    assert get_physical_plan(result).count("split(") == 1


def test_word_counts_and_prefixes_share_one_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    rows = [(1, "a b c d e\n" * 16 + "f g h i j"), (2, "e d c b a\nf g h i\nk")]
    docs = make_df(spark, spark.sparkContext.parallelize(rows, 1).map(count_read))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    result = deduplicate_lines(docs, rarity_bits=8)
    # Each of the two verification passes may also scan the input to fetch its lines.
    assert rows_read.value <= 3 * len(rows)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert dict(result.select("doc_id", "text").collect()) == {
        1: "a b c d e\nf g h i j",
        2: "k",
    }


def test_distinguishes_words_with_colliding_32_bit_hashes(spark):
    words = spark.range(300_000).select(concat(lit("w"), "id").alias("word"))
    buckets = words.groupBy(xxhash64("word").bitwiseAND((1 << 32) - 1)).agg(
        collect_list("word").alias("words")
    )
    (a, b), (c, d), (e, f), *_ = sorted(
        sorted(row.words) for row in buckets.filter("size(words) = 2").collect()
    )
    rows = [(1, f"{a} {b} {c} {d}\n{e}"), (2, f"{a}\t{b}\v{c}\f{d}  more\r\n{f}")]
    result = deduplicate_lines(make_df(spark, rows), rarity_bits=8)
    assert dict(result.select("doc_id", "text").collect()) == {1: rows[0][1], 2: f}


def test_lookup_tables_are_not_inlined_in_query_plans(spark, monkeypatch):
    plan_lengths = {}

    def measure_plan_and_store(df, label):
        with session_settings(spark, {"spark.sql.maxPlanStringLength": "100000000"}):
            plan = df._jdf.queryExecution().optimizedPlan().toString()
        plan_lengths[label] = max(len(plan), plan_lengths.get(label, 0))
        return store(df, label)

    monkeypatch.setattr(line_dedup, "store", measure_plan_and_store)
    result = deduplicate_lines(
        make_df(
            spark, [(1, "a b c d e\n" * 16 + "f g h i j"), (2, "e d c b a\nf g h i\nk")]
        )
    )
    assert dict(result.select("doc_id", "text").collect()) == {
        1: "a b c d e\nf g h i j",
        2: "k",
    }
    assert {"lines", "marked-lines", "line-pairs", "candidate-lines"} <= set(
        plan_lengths
    )
    # Even an empty membership filter takes 32,768 characters when inlined as a literal.
    assert max(plan_lengths.values()) < 20_000, plan_lengths
