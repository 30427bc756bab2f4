"""DuckDB SQL for :mod:`comeback.plans.scoring`."""

from comeback.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from comeback.plans.extracts_sql import USERS, each
from comeback.plans.features_sql import FIRST_DAY_FEATURE_TABLE

DRIFT_COLUMNS = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]

COHORT_FEATURE_DRIFT = f"""
WITH sides AS MATERIALIZED (
    SELECT true AS is_old, {each("{c}", DRIFT_COLUMNS)} FROM ({USERS})
    UNION ALL SELECT false, {each("{c}", DRIFT_COLUMNS)} FROM ({FIRST_DAY_FEATURE_TABLE})
),
cells(feature, is_old, number, label) AS (
    {each("SELECT '{c}', is_old, {c}, {c}::VARCHAR FROM sides", NUMERIC_FEATURES, " UNION ALL ")}
    UNION ALL {each("SELECT '{c}', is_old, NULL, {c} FROM sides", CATEGORICAL_FEATURES, " UNION ALL ")}
),
totals AS (
    SELECT feature,
           count(*) FILTER (is_old) AS rows_old, count(*) FILTER (NOT is_old) AS rows_new,
           count(*) FILTER (is_old AND label IS NULL) AS nulls_old,
           count(*) FILTER (NOT is_old AND label IS NULL) AS nulls_new,
           avg(number) FILTER (is_old) AS mean_old, avg(number) FILTER (NOT is_old) AS mean_new,
           min(number) FILTER (is_old) AS low, max(number) FILTER (is_old) AS high
    FROM cells GROUP BY feature
),
counts AS (
    SELECT feature, number, label, count(*) FILTER (is_old) AS n_old, count(*) FILTER (NOT is_old) AS n_new
    FROM cells GROUP BY ALL
)
SELECT feature, rows_old, rows_new, nulls_old, nulls_new, mean_old, mean_new,
       sum(if(label IS NOT NULL AND coalesce(number < low OR number > high, n_old = 0), n_new, 0))::BIGINT AS n_outside,
       sum(abs(n_old / nullif(rows_old, 0) - n_new / nullif(rows_new, 0))) / 2 AS distance
FROM counts JOIN totals USING (feature)
GROUP BY ALL
"""
