"""Default query arguments. Fixed values keep query results reproducible."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from crewbrief.config import Endpoints
from crewbrief.plans.run import Run
from crewbrief.session import new_temp_path
from crewbrief.sources.store import Store
from crewbrief.sources.transport import Transport

RUN_TIME = datetime(2024, 1, 15, 12)
POLL_TIME = datetime(2024, 1, 15, 20)
CUT_OFF = date(2024, 1, 15)
FIRST_SCORED_DAY = date(2024, 1, 12)

# Placeholder URLs and credentials that give no access to any real service.
EXAMPLE_ENDPOINTS = Endpoints(
    master_url="https://master.example/forms",
    work_url="http://work.example",
    learning_url="https://lms.example/api",
    app_id="demo",
    secret="test-key",
)


def open_store(spark: SparkSession, data_dir: str, state_dir: str | None) -> Store:
    return Store(spark, data_dir, state_dir or new_temp_path(spark, "state"))


def open_run(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None,
    as_of: datetime = RUN_TIME,
    endpoints: Endpoints = EXAMPLE_ENDPOINTS,
    transport: Transport | None = None,
) -> Run:
    return Run(open_store(spark, data_dir, state_dir), as_of, endpoints, transport)
