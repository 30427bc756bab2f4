"""DuckDB SQL for the model-independent part of :mod:`comeback.plans.renewal`."""

from comeback.plans.features_sql import BASIC_FEATURES
from comeback.plans.labels_sql import RETENTION_LABEL_JOB

BACKTEST_USERS = f"""
WITH users AS (
    SELECT user_id, cohort_date, y, (SELECT max(event_date) - 14 FROM app_events) AS last_day
    FROM ({BASIC_FEATURES}) JOIN ({RETENTION_LABEL_JOB}) USING (user_id, cohort_date)
)
SELECT user_id, cohort_date, y
FROM users
WHERE cohort_date > last_day + 3 AND user_id NOT IN (SELECT user_id FROM users WHERE cohort_date <= last_day)
"""
