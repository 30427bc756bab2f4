"""DuckDB reference queries for :mod:`comeback.plans.cohorts`."""

COHORT = """
SELECT DISTINCT user_id, event_date AS cohort_date
FROM app_events
WHERE event = 'firstLogin' AND user_id IS NOT NULL AND event_date IS NOT NULL
"""

VALID_LINES = r"""
SELECT * FROM (
    SELECT folder, file_name,
           regexp_replace(trim(line_text, ' ' || chr(9) || chr(13)), '^b''(.*)''$', '\1') AS user_id,
           try_cast(substr(file_name, 8) AS DATE) AS cohort_date
    FROM input_lines
    WHERE regexp_full_match(file_name, 'userid_[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
WHERE cohort_date IS NOT NULL AND regexp_full_match(user_id, '[0-9a-f]{24}')
"""

LISTED_COHORT = f"SELECT user_id, cohort_date, count(*) AS n_lines FROM ({VALID_LINES}) GROUP BY ALL"

COHORT_FILES_EXPORT = f"""
SELECT * FROM ({COHORT})
WHERE user_id <> '' AND NOT contains(user_id, chr(10)) AND NOT contains(user_id, chr(13))
"""

COHORT_FILES_AUDIT = f"""
WITH listed AS ({LISTED_COHORT}), cohort AS ({COHORT}),
judged AS (
    SELECT *,
           EXISTS (FROM listed o WHERE o.user_id = l.user_id AND o.cohort_date <> l.cohort_date) AS elsewhere,
           EXISTS (FROM cohort c WHERE c.user_id = l.user_id AND c.cohort_date = l.cohort_date) AS logged_in
    FROM listed l
),
unlisted AS (FROM cohort ANTI JOIN listed USING (user_id, cohort_date))
SELECT cohort_date,
       sum(n_lines)::BIGINT AS n_lines,
       count(*) AS n_users,
       count(*) FILTER (n_lines > 1) AS n_repeated,
       count(*) FILTER (elsewhere) AS n_other_days,
       count(*) FILTER (NOT logged_in) AS n_without_login,
       (SELECT count(*) FROM unlisted u WHERE u.cohort_date = judged.cohort_date) AS n_unlisted
FROM judged
GROUP BY cohort_date
"""

EARLIEST_COHORT = """
SELECT user_id,
       min(event_date) AS cohort_date,
       first(event_id ORDER BY event_date, ts NULLS LAST, event_id) AS event_id,
       count(DISTINCT event_date) AS n_cohorts,
       count(DISTINCT event_id) AS n_logins
FROM app_events
WHERE event = 'firstLogin' AND user_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY user_id
"""

OLD_ACCOUNT_LOGINS = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS cohort_date
    FROM app_events
),
aged AS (
    SELECT cohort_date, CASE
        WHEN EXISTS (FROM accounts a WHERE a.user_id = c.user_id AND a.ts::DATE = c.cohort_date) THEN 'new'
        WHEN EXISTS (FROM accounts a WHERE a.user_id = c.user_id AND a.ts::DATE < c.cohort_date) THEN 'old'
        ELSE 'unknown' END AS age
    FROM ({COHORT}) c
)
SELECT cohort_date,
       count(age) AS logins,
       count(*) FILTER (age = 'new') AS new_accounts,
       count(*) FILTER (age = 'old') AS old_accounts,
       count(*) FILTER (age = 'unknown') AS unknown_accounts
FROM calendar LEFT JOIN aged USING (cohort_date)
GROUP BY cohort_date
"""
