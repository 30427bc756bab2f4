"""DuckDB reference queries for :mod:`comeback.plans.exploration`."""

from comeback.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from comeback.plans.extracts_sql import USER_LABELS, USERS, unpivot_sql

LABELLED_EXTRACT = f"""
SELECT user_id, row_id, cohort_date, os, fromchannel, signin, purchase, read, y
FROM ({USERS}) LEFT JOIN ({USER_LABELS}) USING (user_id)
"""

DAILY_FEATURE_PREVIEW = f"""
SELECT cohort_date, (row_number() OVER (PARTITION BY cohort_date ORDER BY user_id))::INT AS place,
       user_id, os, city, fromchannel, read, purchase
FROM ({USERS})
WHERE cohort_date IS NOT NULL
QUALIFY place <= 5
"""

DESCRIBE_NUMERIC = f"""
WITH users AS ({USERS})
SELECT feature, count(value) AS n_values, count(*) - count(value) AS n_nulls,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS lowest,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS highest
FROM ({unpivot_sql("users", NUMERIC_FEATURES, "{c}::DOUBLE")})
GROUP BY feature
"""

DESCRIBE_CATEGORICAL = f"""
WITH users AS ({USERS}),
frequencies AS (
    SELECT split, feature, value, count(value) AS n FROM ({unpivot_sql("users", ["user_id", *CATEGORICAL_FEATURES])}) GROUP BY ALL
)
SELECT split, feature, sum(n)::BIGINT AS n_values, count(value) AS n_unique,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM frequencies
GROUP BY split, feature
"""
