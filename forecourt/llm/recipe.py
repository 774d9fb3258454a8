"""Curation settings for the training corpus, shared by the predefined queries and the pipeline."""

from itertools import cycle, islice

from forecourt.llm.url_rules import ALLOW, BLOCK, ListedRule

URL_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5

MIX_RATIO = 1.5
MAX_EPOCHS = 2


def source_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 3, 1 and 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))
