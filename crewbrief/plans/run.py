"""Execution context for a single job run."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from urllib.parse import urlsplit

from pyspark.sql import DataFrame

from crewbrief import schemas
from crewbrief.config import DEFAULT_RULES, Endpoints, GradingRules
from crewbrief.sources.services import LiveServices, RecordedServices
from crewbrief.sources.settings import Settings
from crewbrief.sources.store import Store, Transaction
from crewbrief.sources.transport import Transport


@dataclass(frozen=True)
class Run:
    """The store, run time and service access for a job run. Jobs use ``as_of`` instead of the system clock.

    Without a ``transport``, jobs use the recorded replies that have already been landed.
    """

    store: Store
    as_of: datetime
    endpoints: Endpoints
    transport: Transport | None = None
    rules: GradingRules = DEFAULT_RULES

    @cached_property
    def live(self) -> LiveServices | None:
        """The live service client, or None if this run has no transport."""
        return (
            None
            if self.transport is None
            else LiveServices(self.store, self.endpoints, self.transport, self.as_of)
        )

    @property
    def services(self) -> RecordedServices:
        """The live service client if available, otherwise one backed by recorded replies."""
        return self.live or RecordedServices(self.store)

    def log(self, txn: Transaction, events: DataFrame) -> None:
        """Log events stamped with the run time, deduplicating only against log rows with that timestamp."""
        txn.insert(
            schemas.LOG,
            events,
            among=self.store.read_times(schemas.LOG, self.as_of, self.as_of),
        )

    def at(self, as_of: datetime) -> "Run":
        return replace(self, as_of=as_of)

    def under(self, settings: Settings) -> "Run":
        """Return a copy of this run with any server and session group overrides from ``settings`` applied."""
        endpoints = replace(
            self.endpoints,
            master_url=_override_server(
                self.endpoints.master_url, settings.master_server
            ),
            work_url=_override_server(self.endpoints.work_url, settings.work_server),
            learning_url=_override_server(
                self.endpoints.learning_url, settings.learning_server
            ),
            session_group=settings.session_group or self.endpoints.session_group,
        )
        return replace(self, endpoints=endpoints)


def _override_server(url: str, server: str) -> str:
    """Apply a server override: a full base URL replaces ``url``, while a bare host replaces only its host."""
    if "://" in server:
        return server
    return urlsplit(url)._replace(netloc=server).geturl() if server else url
