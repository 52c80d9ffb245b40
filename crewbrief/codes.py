"""Status and log codes shared by the external services and the stored tables."""


class WorkStatus:
    """Work item statuses reported to the work-order service."""

    NO_BRIEFING = 2
    ASSIGNED = 3
    EXECUTED = 4


class LearningStatus:
    """Enrolment progress statuses reported by the learning service."""

    FAILED = 0
    PASSED = 1
    IN_PROGRESS = 3
    NOT_STARTED = 4


class LogCode:
    """The component that a log row refers to."""

    MODULE = 1
    MASTER_DATA = 2
    WORK_ORDERS = 3
    LEARNING = 4


# Identifies this system in the log table, which is shared with other systems.
MODULE_ID = 1

# ID of the settings document that configures the jobs.
SETTINGS_DOCUMENT = 10001
