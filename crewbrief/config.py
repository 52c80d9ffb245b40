"""Job configuration: briefing grading rules and external service endpoints."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class PassingScoreRange:
    """Inclusive range of passing percentages. There is no upper bound if ``highest`` is None."""

    lowest: int
    highest: int | None = None


# Passing score ranges by content designer ID. Content from any other designer passes with any score.
DEFAULT_PASS_MARKS = {1: PassingScoreRange(90), 2: PassingScoreRange(100, 100)}


@dataclass(frozen=True)
class GradingRules:
    """Score ranges for validating a reported pass, and the time limit for a started briefing."""

    pass_marks: Mapping[int, PassingScoreRange] = field(
        default_factory=DEFAULT_PASS_MARKS.copy
    )
    time_limit_seconds: int = 1200


DEFAULT_RULES = GradingRules()


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff for retrying failed messages: initial delay, multiplier and maximum delay."""

    first_minutes: int = 1
    factor: float = 2
    most_minutes: int = 60


@dataclass(frozen=True)
class Endpoints:
    """URLs, credentials and request limits for the three external services."""

    master_url: str
    work_url: str
    learning_url: str
    app_id: str
    secret: str = field(repr=False)
    session_group: int = 1
    work_namespace: str = "urn:example:work"
    # Maximum concurrent requests. Size this to the services' capacity, not the cluster's.
    connections: int = 16
    # Responses are committed after this many calls, which bounds the calls repeated after a task failure or shutdown.
    calls_per_commit: int = 10_000
    backoff: Backoff = Backoff()
    master_login: str = field(default="", repr=False)
    master_password: str = field(default="", repr=False)
    # Defaults to master_url with its last path segment replaced by "login".
    master_login_url: str | None = None
    # Rows per page when landing snapshots. Each page is parsed by a single task.
    page_rows: int = 500
