"""Deployment configuration: storage locations and alert settings."""

import math
import re
from dataclasses import dataclass
from typing import Any, Self

GROUP_KEYS = ("make", "country")
DEFAULT_THRESHOLD_PCT = 10.0
DEFAULT_SUBJECT_PREFIX = "Price Trend"


@dataclass(frozen=True)
class JobConfig:
    """Configuration for the snapshot job. Locations are Hadoop-compatible paths or URIs.

    Attributes:
        summary_path: Location of the snapshot history, with one Parquet partition per run date.
        landing_path: Location of the typed upload records, stored alongside the rejected files.
        outbox_path: Location of messages pending delivery. If unset, messages are only logged.
        results_path: Location of ad hoc query results.
        database_path: Location of the database if it has to be created. Defaults to the warehouse directory.
        threshold_pct: Minimum absolute percent change that triggers an alert.
        subject_prefix: Prefix added in brackets to every message subject.
        lines_per_message: Split a date's alerts into numbered parts of this many lines. Defaults to a single message.
    """

    summary_path: str
    landing_path: str | None = None
    outbox_path: str | None = None
    results_path: str | None = None
    database: str = "prices"
    database_path: str | None = None
    landing_table: str = "landing"
    summary_table: str = "summary"
    threshold_pct: float = DEFAULT_THRESHOLD_PCT
    subject_prefix: str = DEFAULT_SUBJECT_PREFIX
    lines_per_message: int | None = None

    def __post_init__(self) -> None:
        self.require("summary_path")
        for name in (self.database, self.landing_table, self.summary_table):
            if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
                raise ValueError(f"Not a valid database or table name: {name!r}")
        if not 0 <= self.threshold_pct < math.inf:
            raise ValueError(
                f"threshold_pct must be a finite number, zero or more: {self.threshold_pct}"
            )
        if self.lines_per_message is not None and self.lines_per_message < 1:
            raise ValueError(
                f"lines_per_message must be one or more: {self.lines_per_message}"
            )

    @classmethod
    def under(cls, root: str, **overrides: Any) -> Self:
        """Create a config whose paths are subdirectories of ``root``, unless set in ``overrides``."""
        subdirs = ("summary", "landing", "outbox", "results", "database")
        return cls(
            **{f"{name}_path": f"{root.rstrip('/')}/{name}" for name in subdirs}
            | overrides
        )

    def require(self, setting: str) -> str:
        """Return a required path setting, raising ``ValueError`` if it is unset or empty."""
        location = getattr(self, setting)
        if not location:
            raise ValueError(f"{setting} is required")
        return location

    @property
    def landing_name(self) -> str:
        """The database-qualified name of the landing table."""
        return f"{self.database}.{self.landing_table}"

    @property
    def summary_name(self) -> str:
        """The database-qualified name of the summary table."""
        return f"{self.database}.{self.summary_table}"
