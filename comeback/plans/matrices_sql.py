"""DuckDB SQL for the results of :mod:`comeback.plans.matrices`."""

from comeback.config import CATEGORICAL_FEATURES, MODEL_NUMERIC_FEATURES
from comeback.operators.cleaning import QUICK_MEASURES
from comeback.plans.extracts_sql import SPLIT, USER_LABELS, USERS, each, unpivot_sql
from comeback.plans.preparation_sql import QUICK_CLEAN


def _min_max_scale_sql(expr: str, window: str) -> str:
    train_min, train_max = (
        f"{agg_func}({expr}) FILTER (split = 'train') OVER ({window})"
        for agg_func in ("min", "max")
    )
    return f"coalesce(({expr} - {train_min}) / nullif({train_max} - {train_min}, 0), 0)"


ONE_HOT_ENCODE = f"""
WITH users AS ({USERS}),
flags AS (
    SELECT feature, value, (row_number() OVER (ORDER BY position, value) - 1)::INT AS slot
    FROM (SELECT DISTINCT feature, position, value FROM ({unpivot_sql("users", CATEGORICAL_FEATURES)}) WHERE split = 'train')
    WHERE value IS NOT NULL
)
SELECT user_id, split, (SELECT count(*)::INT FROM flags) AS width,
       {each("(SELECT slot FROM flags WHERE feature = '{c}' AND value = u.{c}) AS {c}_slot", CATEGORICAL_FEATURES)}
FROM users u
"""

MINMAX_SCALE = f"""
SELECT user_id, split, {each(_min_max_scale_sql("coalesce({c}, 0)", "") + " AS {c}", MODEL_NUMERIC_FEATURES)}
FROM ({USERS})
"""

QUICK_MODEL_MATRIX = f"""
WITH users AS (SELECT *, {SPLIT} AS split FROM ({QUICK_CLEAN}) JOIN ({USER_LABELS}) USING (user_id)),
categories AS (SELECT split, feature, value FROM ({unpivot_sql("users", CATEGORICAL_FEATURES)})),
flags AS (SELECT DISTINCT feature, value AS level FROM categories WHERE split = 'train'),
cells AS (
    SELECT split, feature, value FROM ({unpivot_sql("users", QUICK_MEASURES, "{c}::DOUBLE")})
    UNION ALL
    SELECT split, feature || '_' || level, (value = level)::DOUBLE FROM categories JOIN flags USING (feature)
)
SELECT split, feature, count(*) AS n_rows, min(x) AS lowest, max(x) AS highest, avg(x) AS mean
FROM (SELECT split, feature, {_min_max_scale_sql("value", "PARTITION BY feature")} AS x FROM cells)
GROUP BY split, feature
"""
