"""Defaults shared by the jobs."""

import os
from datetime import UTC, datetime

# Random seed for all splits and samples, so that reruns select the same rows.
SEED = 42

# Placeholder for a missing prediction or model version.
UNKNOWN = "unknown"

# Models scoring below this threshold are not registered, or are flagged if already serving.
QUALITY_GATE = 0.8

# Lookback windows for logs used as training data and for monitoring, respectively.
WINDOW_DAYS = 90
LOOKBACK_HOURS = 24

# Name of the experiment and registered model that training jobs write to.
MODEL_NAME = "frontline"


def resolve_run_time(run_time: datetime | None) -> datetime:
    """Return the reference timestamp for a job's time windows.

    Defaults to the ISO timestamp in the `INTENTLOOP_NOW` environment variable if set, otherwise
    the current time. Set the variable to replay a set of jobs as of a past point in time.
    """
    now_override = os.environ.get("INTENTLOOP_NOW")
    return run_time or (
        datetime.fromisoformat(now_override) if now_override else datetime.now(UTC)
    )
