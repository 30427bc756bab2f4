"""DuckDB SQL for the results of :mod:`comeback.plans.screening`."""

from collections.abc import Sequence

from comeback.config import (
    CATEGORICAL_FEATURES,
    CLEAN_NUMERIC_FEATURES,
    NUMERIC_FEATURES,
)
from comeback.plans.extracts_sql import LABELLED_USERS, USERS, unpivot_sql
from comeback.plans.preparation_sql import TRIMMED_USERS

# Chi-square critical value for one degree of freedom at a significance level of 0.05.
CHI2_CRITICAL_VALUE = 3.841458820694124


def _correlations(
    users_sql: str, features: Sequence[str], value_template: str = "{c}"
) -> str:
    return f"""
    WITH train AS MATERIALIZED (FROM ({users_sql}) WHERE split = 'train'),
    cells AS (SELECT user_id, feature, position, value FROM ({unpivot_sql("train", features, value_template)}))
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.position AS position_a, b.position AS position_b,
           count(a.value + b.value) AS n_pairs, nullif(corr(a.value, b.value), 'NaN') AS r
    FROM cells a JOIN cells b USING (user_id)
    GROUP BY ALL
    """


CORRELATION_MATRIX = f"SELECT feature_a, feature_b, n_pairs, r FROM ({_correlations(USERS, NUMERIC_FEATURES)})"

COLLINEARITY_SCREEN = f"""
SELECT feature_a AS keep_feature, feature_b AS drop_feature, r
FROM ({_correlations(TRIMMED_USERS, CLEAN_NUMERIC_FEATURES)})
WHERE position_a < position_b AND abs(r) > 0.6
"""

# All columns of ``chi2_feature_scores`` except the p-value, which DuckDB has no function for.
CHI2_RANKING = f"""
WITH train AS MATERIALIZED (FROM ({LABELLED_USERS}) WHERE split = 'train'),
amounts AS (
    SELECT feature, y, value FROM ({unpivot_sql("train", NUMERIC_FEATURES, "coalesce({c}, 0)")})
    UNION ALL
    SELECT feature || '_' || value, y, 1 FROM ({unpivot_sql("train", CATEGORICAL_FEATURES)}) WHERE value IS NOT NULL
),
sums AS (
    SELECT feature, sum(value * (1 - y)) AS seen_0, sum(value * y) AS seen_1,
           nullif(sum(value) * (SELECT avg(1 - y) FROM train), 0) AS due_0,
           nullif(sum(value) * (SELECT avg(y) FROM train), 0) AS due_1
    FROM amounts
    GROUP BY feature
),
scores AS (SELECT feature, (seen_0 - due_0) ** 2 / due_0 + (seen_1 - due_1) ** 2 / due_1 AS score FROM sums)
SELECT *, (row_number() OVER (ORDER BY score DESC NULLS LAST, feature))::INT AS place, place <= 20 AS selected
FROM scores
"""

FEATURE_SELECTION = f"""
WITH pairs AS ({_correlations(LABELLED_USERS, NUMERIC_FEATURES, "coalesce({c}, 0)")}),
facts AS (
    SELECT feature_b AS feature, count(r) = 0 AS is_constant,
           first(feature_a ORDER BY position_a) FILTER (position_a < position_b AND abs(r) > 0.6) AS partner
    FROM pairs
    GROUP BY feature_b
)
SELECT feature,
       CASE WHEN is_constant THEN 'constant'
            WHEN partner IS NOT NULL THEN 'collinear'
            WHEN score >= {CHI2_CRITICAL_VALUE} THEN 'keep'
            ELSE 'weak' END AS decision,
       partner
FROM facts JOIN ({CHI2_RANKING}) USING (feature)
"""
