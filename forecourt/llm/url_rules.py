"""URL filtering with allowlist and blocklist rules, falling back to association rules mined from their matches.

FP-growth finds the itemsets of URL tokens associated with a verdict. An itemset becomes a rule if it meets the
support and confidence thresholds and improves on its subsets. An inverted index from tokens to rules then
finds the rules whose tokens all occur in a URL.

FP-growth would enumerate every token subset of a long, repeated URL. When long URLs are present, the same rules
are therefore mined level-wise (Apriori-style), extending only the itemsets that can still produce a rule.
"""

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    explode_outer,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from forecourt.operators.joins import lookup_join
from forecourt.workspace import store

ALLOW, BLOCK = "allow", "block"

_LABEL_PREFIX = "verdict:"
_RULE_SCHEMA = "tokens array<string>, verdict string, confidence double, support double"
# Maximum basket size for FP-growth. This only selects the mining algorithm and does not affect the result.
_FP_GROWTH_TOKENS = 10


class ListedRule(NamedTuple):
    """Allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    min_support: float = 0.01,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Classify each ``url`` in ``pages`` using ``listed_rules`` and rules mined from the URLs they match.

    Returns ``page_id``, ``host``, ``path``, the longest matching listed ``rule``, the ``verdict`` and, if no
    listed rule matches, the applied ``mined_rule`` and its ``confidence``. Unmatched URLs are allowed, as are
    null and malformed URLs, whose host and path are empty. Null and duplicate ids pass through unchanged,
    duplicate rows count as separate observations, and other columns are ignored.
    """
    urls = with_listed_rule(
        pages.select("page_id", *split_url(col("url"))), listed_rules
    )
    mined_rules = mine_rules(urls.dropna(subset="verdict"), min_support, min_confidence)
    matches = match_rules(
        urls.filter(col("rule").isNull()), mined_rules
    ).withColumnRenamed("verdict", "mined_verdict")
    verdict = coalesce("verdict", "mined_verdict", lit(ALLOW)).alias("verdict")
    mined_rule = array_join("tokens", " ").alias("mined_rule")
    joined = lookup_join(urls, matches, ["host", "path"], "left")
    return joined.select(
        "page_id", "host", "path", "rule", verdict, mined_rule, "confidence"
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://`` and the ``path`` without query or fragment."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def with_listed_rule(urls: DataFrame, listed_rules: Sequence[ListedRule]) -> DataFrame:
    """Add the longest ``rule`` matching ``host`` and ``path``, and its ``verdict``. Block rules win ties."""
    ranked_rules = sorted(
        listed_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    dotted_host = concat(lit("."), col("host"))
    match_exprs = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in ranked_rules
    )
    best_match = coalesce(*match_exprs, lit(None).cast("array<string>"))
    return urls.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def url_tokens() -> Column:
    """Tokenize ``host`` into DNS labels and ``path`` into words. Numbers in the path keep only their first digit."""
    host_labels = regexp_extract_all("host", lit("[^.]+"), 0)
    path_words = regexp_extract_all(
        _ascii_lower(col("path")), lit(r"\p{L}+|(?<![0-9])[0-9]"), 0
    )
    return array_union(
        _prefix_tokens("host:", host_labels), _prefix_tokens("path:", path_words)
    )


def mine_rules(
    labelled_urls: DataFrame, min_support: float = 0.01, min_confidence: float = 0.9
) -> DataFrame:
    """Mine rules (``tokens``, ``verdict``, ``confidence``, ``support``) from ``host``, ``path`` and ``verdict``.

    ``support`` is the fraction of all rows that have both the tokens and the verdict. A rule is pruned if one
    with one fewer token has at least the same confidence. There is no limit on the number of tokens per URL.
    """
    basket_id = monotonically_increasing_id().alias("basket")
    tokenized = store(
        labelled_urls.select(basket_id, url_tokens().alias("tokens"), "verdict"),
        "labelled-urls",
    )
    n_rows = tokenized.count()
    if not n_rows:
        return labelled_urls.sparkSession.createDataFrame([], _RULE_SCHEMA)
    baskets = store(_build_baskets(tokenized, min_support * n_rows), "url-baskets")
    if baskets.agg(F.max(size("tokens"))).first()[0] <= _FP_GROWTH_TOKENS:
        return _mine_rules_fp_growth(baskets, min_support, min_confidence)
    return _mine_rules_levelwise(baskets, n_rows, min_support, min_confidence)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-confidence mined rule for each distinct ``host`` and ``path`` that has a match.

    Ties are broken by higher support, then block over allow, then the tokens that sort last.
    """
    inverted_index = rules.select(
        explode("tokens").alias("token"),
        struct("confidence", "support", "verdict", "tokens").alias("rule"),
    )
    postings = (
        urls.select("host", "path")
        .distinct()
        .withColumn("token", explode(url_tokens()))
    )
    return (
        lookup_join(postings, inverted_index, ["token"])
        .groupBy("host", "path", "rule")
        .count()
        .filter(col("count") == size("rule.tokens"))
        .groupBy("host", "path")
        .agg(F.max("rule").alias("rule"))
        .select("host", "path", "rule.*")
    )


def _build_baskets(tokenized: DataFrame, min_count: float) -> DataFrame:
    """Return one row per labelled URL with its ``verdict`` and its sorted ``tokens`` frequent for any verdict."""
    occurrences = tokenized.select(
        "basket", "verdict", explode_outer("tokens").alias("token")
    )
    frequent_tokens = (
        occurrences.groupBy("token", "verdict")
        .agg(count("*").alias("n"))
        .groupBy("token")
        .agg(F.max("n").alias("n"))
        .filter(col("n") >= min_count)
    )
    tokens = sort_array(collect_list(when(col("n") > 0, col("token")))).alias("tokens")
    return (
        lookup_join(occurrences, frequent_tokens, ["token"], "left")
        .groupBy("basket", "verdict")
        .agg(tokens)
    )


def _mine_rules_fp_growth(
    baskets: DataFrame, min_support: float, min_confidence: float
) -> DataFrame:
    items = baskets.select(
        array_append("tokens", concat(lit(_LABEL_PREFIX), col("verdict"))).alias(
            "items"
        )
    )
    model = FPGrowth(
        itemsCol="items", minSupport=min_support, minConfidence=min_confidence
    ).fit(items)
    consequent = col("consequent")[0]
    verdict = replace(consequent, lit(_LABEL_PREFIX)).alias("verdict")
    rules = model.associationRules.filter(consequent.startswith(_LABEL_PREFIX))
    rules = store(
        rules.select(
            sort_array("antecedent").alias("tokens"), verdict, "confidence", "support"
        ),
        "rules",
    )
    redundant = _join_parent_rules(rules, rules).filter(
        col("rival.confidence") >= col("confidence")
    )
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")


def _mine_rules_levelwise(
    baskets: DataFrame, n_rows: int, min_support: float, min_confidence: float
) -> DataFrame:
    """Mine rules from itemsets of increasing size, until no itemset can be improved by adding a token.

    ``n_against`` counts the rows that contain an itemset but have a different verdict. A token that does not reduce
    it adds no confidence to the itemset or any superset, so every token must reduce it, and extension stops at zero.
    """
    unique_baskets = baskets.groupBy("tokens", "verdict").agg(
        F.min("basket").alias("basket"), count("*").alias("n")
    )
    occurrences = unique_baskets.withColumn("tokens", explode("tokens")).withColumn(
        "tokens", array("tokens")
    )
    singletons = _count_frequent_itemsets(occurrences, n_rows, min_support).withColumn(
        "improves", lit(True)
    )
    levels = [store(singletons, "url-combinations")]
    while not (frontier := levels[-1].filter(col("n_against") > 0)).isEmpty():
        occurrences = _extend_itemsets(
            lookup_join(
                occurrences,
                frontier.select("tokens").distinct(),
                ["tokens"],
                "left_semi",
            )
        )
        candidates = _count_frequent_itemsets(occurrences, n_rows, min_support)
        level = (
            _join_parent_rules(candidates, frontier)
            .filter(col("n_against") < col("rival.n_against"))
            .groupBy(*candidates.columns)
            .agg(
                count("*").alias("n_useful"), F.max("rival.confidence").alias("to_beat")
            )
            .filter(col("n_useful") == size("tokens"))
            .select(
                *candidates.columns,
                (col("confidence") > col("to_beat")).alias("improves"),
            )
        )
        levels.append(store(level, "url-combinations"))
    rules = reduce(lambda a, b: a.union(b), levels).filter(
        col("improves") & (col("confidence") >= min_confidence)
    )
    return rules.select("tokens", "verdict", "confidence", "support")


def _count_frequent_itemsets(
    occurrences: DataFrame, n_rows: int, min_support: float
) -> DataFrame:
    """Compute ``confidence``, ``support`` and ``n_against`` for each frequent (``tokens``, ``verdict``) pair."""
    n, total = col("n"), col("total")
    return (
        occurrences.groupBy("tokens", "verdict")
        .agg(F.sum(n).alias("n"))
        .groupBy("tokens")
        .agg(
            F.sum(n).alias("total"), collect_list(struct("verdict", "n")).alias("votes")
        )
        .select("tokens", "total", inline("votes"))
        .filter(n >= min_support * n_rows)
        .withColumns(
            {"confidence": n / total, "support": n / n_rows, "n_against": total - n}
        )
        .drop("n", "total")
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate candidates by merging each pair of itemsets in a basket that differ only in their last token."""
    basket_cols = ["basket", "verdict", "n"]
    prefix = F.slice("tokens", 1, size("tokens") - 1).alias("stem")
    last_tokens = sort_array(collect_list(element_at("tokens", -1))).alias("endings")
    following_tokens = F.slice("endings", col("at") + 2, size("endings"))
    return (
        store(
            occurrences.groupBy(*basket_cols, prefix)
            .agg(last_tokens)
            .filter(size("endings") > 1),
            "url-stems",
        )
        .select("*", posexplode("endings").alias("at", "first"))
        .select(
            *basket_cols, "stem", "first", explode(following_tokens).alias("second")
        )
        .select(*basket_cols, concat("stem", array("first", "second")).alias("tokens"))
    )


def _join_parent_rules(rules: DataFrame, parents: DataFrame) -> DataFrame:
    """Join each rule to the ``parents`` with the same verdict and one token removed, as a ``rival`` struct."""
    subsets = rules.withColumn("left_out", explode("tokens")).select(
        *rules.columns, array_except("tokens", array("left_out")).alias("shorter")
    )
    lookup = parents.select(
        col("tokens").alias("shorter"),
        "verdict",
        struct(*parents.columns).alias("rival"),
    )
    return subsets.join(lookup, ["shorter", "verdict"])


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _prefix_tokens(prefix: str, tokens: Column) -> Column:
    return transform(tokens, lambda token: concat(lit(prefix), token))
