"""Test allow/block list rules against hand-written cases, and mined rules against brute-force itemset enumeration."""

import random
from collections import Counter
from itertools import combinations

import pytest

from forecourt.llm.recipe import URL_RULES
from forecourt.llm.url_rules import ListedRule, filter_urls, match_rules, mine_rules
from tests.llm.corpora import make_df

PAGES_SCHEMA = "page_id bigint, url string"


def test_longest_matching_listed_rule_takes_precedence(spark):
    long_path = "/" + "/".join(
        map("".join, combinations("abcdefghijklmnopqrstuvwxyz", 3))
    )
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://com/de/http://a.org/", "com", "/de/http://a.org/", "com/de/", "block"),
        ("http://É.com/fr/\n", "É.com", "/fr/\n", "com/fr/", "allow"),
        *[(f"http://a.org{long_path}", "a.org", long_path, "org/", "allow")] * 2,
        ("http://b.org?/", "b.org", "", None, "allow"),
        ("http://b.org:80/", "b.org:80", "/", None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "example.org/es/")],
    ]
    result = filter_urls(
        make_df(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA), URL_RULES
    )
    actual = result.select("host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, actual)) == Counter(case[1:] for case in cases)


def test_mined_token_combinations_generalize_to_unlisted_hosts(spark):
    listed_rules = [
        ListedRule("allow", "test", "/"),
        ListedRule("block", "test", "/free/pills"),
    ]
    paths = ["/free/pills", "/free/books", "/cheap/pills"]
    urls = [f"http://shop.test{path}" for path in paths * 5] + [
        f"http://a.invalid{path}" for path in paths
    ]
    result = filter_urls(
        make_df(spark, list(enumerate(urls)), PAGES_SCHEMA), listed_rules
    ).filter("rule IS NULL")
    assert {row.path: (row.verdict, row.mined_rule) for row in result.collect()} == {
        "/free/pills": ("block", "path:free path:pills"),
        "/free/books": ("allow", "path:books"),
        "/cheap/pills": ("allow", "path:cheap"),
    }


def test_rule_mining_and_matching_agree_with_brute_force(spark, no_broadcast):
    rng = random.Random(11)
    baskets = [set(rng.sample("abcdefg", rng.randint(0, 5))) for _ in range(200)]
    labelled = [
        (words, "block" if {"a", "b"} <= words or rng.random() < 0.1 else "allow")
        for words in baskets
    ]
    strong_rules = {}
    for tokens in (
        tokens for size in range(1, 6) for tokens in combinations("abcdefg", size)
    ):
        counts = Counter(verdict for words, verdict in labelled if words >= set(tokens))
        total = counts.total()
        strong_rules |= {
            (tokens, v): (n / total, n / 200)
            for v, n in counts.items()
            if n >= max(6, 0.8 * total)
        }
    expected = {
        (*metrics, verdict, tuple(f"path:{token}" for token in tokens))
        for (tokens, verdict), metrics in strong_rules.items()
        if all(
            strong_rules.get((subset, verdict), [0])[0] < metrics[0]
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }
    urls = make_df(
        spark,
        [("", "/".join(words), v) for words, v in labelled],
        "host string, path string, verdict string",
    )
    rules = mine_rules(urls, min_support=0.03, min_confidence=0.8)
    assert {
        (row.confidence, row.support, row.verdict, tuple(row.tokens))
        for row in rules.collect()
    } == expected

    rules_by_path = {
        "/".join(words): [r for r in expected if {t[-1] for t in r[-1]} <= words]
        for words in baskets
    }
    matches = {
        row.path: tuple(row.tokens) for row in match_rules(urls, rules).collect()
    }
    assert matches == {
        path: max(candidates)[-1]
        for path, candidates in rules_by_path.items()
        if candidates
    }


@pytest.mark.parametrize("depth", [5, 60])
def test_mines_multi_token_rules_from_deep_paths(spark, depth):
    listed_rules = [
        ListedRule("allow", "test", "/"),
        ListedRule("block", "test", "/free/pills"),
    ]
    deep_path = "/free/pills/" + "/".join(
        "a" * length for length in range(1, depth + 1)
    )
    urls = [
        f"http://shop.test{path}"
        for path in [deep_path, "/free/books", "/cheap/pills"] * 5
    ]
    urls += ["http://a.invalid/free/pills", "http://a.invalid/free"]
    result = filter_urls(
        make_df(spark, list(enumerate(urls)), PAGES_SCHEMA), listed_rules
    ).filter("rule IS NULL")
    assert {row.path: (row.verdict, row.mined_rule) for row in result.collect()} == {
        "/free/pills": ("block", "path:free path:pills"),
        "/free": ("allow", None),
    }


@pytest.mark.parametrize("hot", ["abcdefghij", "abcdefghijklmn"])
def test_mined_rules_match_brute_force_with_frequent_long_url(spark, no_broadcast, hot):
    rng = random.Random(12)
    baskets = [sorted(rng.sample(hot[:-2], rng.randint(0, 8))) for _ in range(160)]
    labelled = [
        (words, "block" if set("abc") <= set(words) or rng.random() < 0.2 else "allow")
        for words in baskets
    ]
    labelled += [(hot, "block")] * 30 + [(hot[1:], "allow")] * 10
    counts = Counter(
        (tokens, v)
        for words, v in labelled
        for size in range(len(words))
        for tokens in combinations(words, size + 1)
    )
    confidences = {
        (tokens, v): n / (counts[tokens, "allow"] + counts[tokens, "block"])
        for (tokens, v), n in counts.items()
    }
    expected = [
        ([f"path:{token}" for token in tokens], v, confidence, counts[tokens, v] / 200)
        for (tokens, v), confidence in confidences.items()
        if counts[tokens, v] >= 6 and confidence >= 0.8
        if all(
            confidences.get((subset, v), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]
    urls = make_df(
        spark,
        [("", "/".join(words), v) for words, v in labelled],
        "host string, path string, verdict string",
    )
    assert sorted(
        map(tuple, mine_rules(urls, min_support=0.03, min_confidence=0.8).collect())
    ) == sorted(expected)
    assert max(len(rule[0]) for rule in expected) > 3


def test_handles_empty_input_or_rule_list(spark):
    assert filter_urls(make_df(spark, [], PAGES_SCHEMA), URL_RULES).isEmpty()
    assert (
        filter_urls(make_df(spark, [(1, "http://a.test/")], PAGES_SCHEMA), [])
        .first()
        .verdict
        == "allow"
    )
