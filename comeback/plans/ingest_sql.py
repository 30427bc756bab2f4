"""DuckDB SQL for the results of :mod:`comeback.plans.ingest`."""

from comeback.sources.schemas import LOG_SCHEMAS

EVENT_LOG_LOAD = """
SELECT event_date, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(DISTINCT user_id) AS n_users, count(*) FILTER (load_date > event_date) AS n_late
FROM app_events
WHERE user_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY event_date
"""

WAREHOUSE_QUERY = """
SELECT event_id, user_id AS distinct_id, event_date, ts, os, city
FROM app_events
WHERE event = 'payOrder' AND event_date IS NOT NULL AND user_id IS NOT NULL
"""

FEATURE_CSV_ROUND_TRIP = "SELECT * FROM feature_extract"

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, user_id, count(*) AS n_rows, count(DISTINCT t) AS n_variants
    FROM (SELECT {columns} FROM {table}) t
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING count(*) > 1
    """
    for table, columns in [
        ("accounts", "*"),
        ("feature_extract", "* EXCLUDE (row_id)"),
        ("label_extract", "* EXCLUDE (row_id)"),
    ]
)

SOURCE_NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS source, '{name}' AS column_name, count(*) AS n_rows, {len(schema)} AS n_columns,
           count(*) - count("{name}") AS n_nulls, count(*) FILTER ("{name}"::VARCHAR = '') AS n_empty
    FROM {table}
    """ for table, schema in LOG_SCHEMAS.items() for name in schema.names)

# Exact values for the sketch-based estimates in ``daily_user_counts_approx``.
EXACT_DAILY_USER_COUNTS = """
WITH events AS (FROM app_events WHERE user_id IS NOT NULL AND event_date IS NOT NULL)
SELECT event_date, count(*) AS n_rows, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event = 'firstLogin') AS new_users,
       (SELECT count(DISTINCT user_id) FROM events w WHERE w.event_date BETWEEN d.event_date - 6 AND d.event_date)
           AS weekly_users
FROM events d
GROUP BY event_date
"""
