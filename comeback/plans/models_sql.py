"""DuckDB SQL for the baseline reports of :mod:`comeback.plans.models`."""

from comeback.plans.extracts_sql import LABELLED_USERS

BASELINE_PREDICTIONS = (
    f"SELECT *, (coalesce(read, 0) >= 3)::INT AS prediction FROM ({LABELLED_USERS})"
)

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT s.split, l.label,
           count(*) FILTER (y = l.label AND prediction = l.label) AS hits,
           count(*) FILTER (prediction = l.label) AS predicted,
           count(*) FILTER (y = l.label) AS support
    FROM (VALUES ('train'), ('test'), ('all')) s(split)
    JOIN (VALUES (0), (1)) l(label) ON true
    LEFT JOIN ({BASELINE_PREDICTIONS}) p ON s.split IN (p.split, 'all')
    GROUP BY s.split, l.label
),
ratios AS (
    SELECT *, coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS recall,
           coalesce(2 * p * recall / nullif(p + recall, 0), 0) AS f1
    FROM counts
)
SELECT split, label::VARCHAR AS label, p AS "precision", recall, f1, support FROM ratios
UNION ALL
SELECT split, 'weighted',
       coalesce(sum(p * support) / nullif(sum(support), 0), 0),
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0),
       sum(support)::BIGINT
FROM ratios
GROUP BY split
"""

DAILY_PREDICTION_QUALITY = f"""
SELECT cohort_date, count(*) AS users,
       count(*) FILTER (prediction = 1) AS predicted_retained,
       count(*) FILTER (prediction = 0) AS predicted_churned,
       count(DISTINCT prediction) = 1 AS one_label,
       avg((y = prediction)::INT) AS accuracy,
       avg(y) * coalesce(2 * sum(y * prediction) / nullif(sum(y + prediction), 0), 0)
           + avg(1 - y) * coalesce(2 * sum((1 - y) * (1 - prediction)) / nullif(sum(2 - y - prediction), 0), 0)
           AS weighted_f1
FROM ({BASELINE_PREDICTIONS})
WHERE cohort_date IS NOT NULL
GROUP BY cohort_date
"""
