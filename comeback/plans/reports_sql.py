"""DuckDB SQL for the results of :mod:`comeback.plans.reports`."""

from comeback.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from comeback.plans import features_sql
from comeback.plans.cohorts_sql import COHORT
from comeback.plans.extracts_sql import LABELLED_USERS, unpivot_sql
from comeback.plans.labels_sql import MATURE_LABELS, RETENTION_LABEL_JOB

DAILY_RETENTION_RATE = f"""
SELECT cohort_date, count(*) AS users, sum(y)::BIGINT AS retained, sum(y) / count(*) AS retention_rate
FROM ({MATURE_LABELS})
GROUP BY cohort_date
"""

RETENTION_CURVE = f"""
WITH offsets AS (
    SELECT *, unnest(generate_series(1, (SELECT max(event_date) FROM app_events) - cohort_date))::INT AS day_offset
    FROM ({COHORT})
),
visits AS (
    SELECT *, EXISTS (
        FROM app_events e WHERE e.user_id = o.user_id AND e.event_date = o.cohort_date + o.day_offset
    ) AS is_active
    FROM offsets o
),
numbered AS (
    SELECT *, sum(is_active::INT) OVER (PARTITION BY user_id, cohort_date ORDER BY day_offset) AS visit
    FROM visits
)
SELECT cohort_date, day_offset, count(*) AS users, count(*) FILTER (is_active) AS active,
       count(*) FILTER (is_active AND visit = 1) AS first_returns, avg(is_active::INT) AS retention_rate
FROM numbered
GROUP BY cohort_date, day_offset
"""

RETENTION_BY_ATTRIBUTE = f"""
WITH new_users AS (
    SELECT os, city, gender, status, fromchannel, y
    FROM ({features_sql.BASIC_FEATURES})
    JOIN ({features_sql.EXTERNAL_FEATURES}) USING (user_id, cohort_date)
    JOIN ({MATURE_LABELS}) USING (user_id, cohort_date)
),
categories AS (
    SELECT feature AS attribute, coalesce(value, 'missing') AS category, y FROM ({unpivot_sql("new_users", CATEGORICAL_FEATURES)})
    UNION ALL SELECT 'all', 'all', y FROM new_users
)
SELECT attribute, category, count(*) FILTER (y = 0) AS churned, count(*) FILTER (y = 1) AS retained,
       sum(y) / count(*) AS retention_rate
FROM categories
GROUP BY ALL
"""

RETENTION_BY_FIRST_DAY_ACTION = f"""
WITH users AS ({LABELLED_USERS})
SELECT *, rate_with / nullif(rate_without, 0) AS lift
FROM (
    SELECT feature, count(*) FILTER (value > 0) AS users_with, count(*) FILTER (value <= 0) AS users_without,
           avg(y) FILTER (value > 0) AS rate_with, avg(y) FILTER (value <= 0) AS rate_without
    FROM ({unpivot_sql("users", NUMERIC_FEATURES, "coalesce({c}, 0)")})
    GROUP BY feature
)
"""

RETENTION_BY_CAMPAIGN_PAGE = f"""
SELECT title, sum(v.views)::BIGINT AS views, count(*) AS viewers, sum(y)::BIGINT AS retained,
       sum(y) / count(*) AS retention_rate
FROM ({features_sql.CAMPAIGN_PAGE_VIEWS}) v JOIN ({MATURE_LABELS}) USING (user_id, cohort_date)
GROUP BY title
"""

DEFAULT_CHANNEL_PERFORMANCE = f"""
SELECT channel, count(*) AS subscribers, count(*) FILTER (reviewed) AS readers,
       count(*) FILTER (y = 1) AS retained, count(*) FILTER (reviewed AND y = 1) AS retained_readers,
       avg(reviewed::INT) AS read_rate
FROM ({features_sql.CHANNEL_PAIR_OVERLAP}) JOIN ({MATURE_LABELS}) USING (user_id, cohort_date)
WHERE subscribed
GROUP BY channel
"""

DAILY_CONVERSION_AND_CHURN = f"""
SELECT cohort_date, count(*) AS users, sum(payorder)::BIGINT AS buyers,
       100 * sum(payorder) / count(*) AS transform_rate, 100 * sum(1 - y) / count(*) AS churn_rate
FROM ({features_sql.EXTRA_FEATURE_TABLE}) JOIN ({RETENTION_LABEL_JOB}) USING (user_id, cohort_date)
GROUP BY cohort_date
"""
