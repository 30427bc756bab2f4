"""DuckDB SQL for the results of :mod:`comeback.plans.labels`."""

from comeback.plans.cohorts_sql import COHORT, LISTED_COHORT


def label(horizon: str = "3") -> str:
    """Build the SQL expression for the retention label ``y`` of cohort row ``c``."""
    return f"""CASE
        WHEN EXISTS (FROM app_events e WHERE e.user_id = c.user_id AND e.event_date = c.cohort_date + {horizon})
            THEN 1
        WHEN c.cohort_date + {horizon} <= (SELECT max(event_date) FROM app_events) THEN 0
    END"""


RETENTION_LABEL_JOB = f"SELECT user_id, cohort_date, {label()} AS y FROM ({COHORT}) c"

MATURE_LABELS = f"SELECT * FROM ({RETENTION_LABEL_JOB}) WHERE y IS NOT NULL"

COHORT_FILE_LABELS = (
    f"SELECT user_id, cohort_date, {label()} AS y FROM ({LISTED_COHORT}) c"
)

RETENTION_HORIZONS = f"""
SELECT user_id, cohort_date, horizon, {label("c.horizon")} AS y
FROM (SELECT *, unnest([1, 2, 3, 7]) AS horizon FROM ({COHORT})) c
"""

LABEL_HISTORY_UNION = f"SELECT user_id, NULL::DATE AS cohort_date, y FROM label_extract UNION {MATURE_LABELS}"
