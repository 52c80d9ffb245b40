"""Shared helpers for the logistic models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, log1p, signum


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def damp_step(newton_step: Column) -> Column:
    """Damp a Newton step to prevent overshooting on a logistic loss. Small steps are almost unchanged."""
    return signum(newton_step) * log1p(F.abs(newton_step))
