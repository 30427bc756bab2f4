"""DuckDB SQL for the results of :mod:`comeback.plans.features`."""

from comeback.plans.cohorts_sql import COHORT, LISTED_COHORT
from comeback.plans.labels_sql import MATURE_LABELS
from comeback.plans.navigation_sql import ACTION_SEQUENCES, KEY_PATH_COUNTS


def _cohort_day_subquery(table: str, date_expr: str = "ts::DATE") -> str:
    """Build a correlated subquery for the log rows matching the user and date of cohort row ``c``."""
    return (
        f"FROM {table} t WHERE t.user_id = c.user_id AND t.{date_expr} = c.cohort_date"
    )


def in_value_list(column: str, list_name: str) -> str:
    """Build a SQL predicate that checks whether a column's value is in the named value list."""
    return (
        f"{column} IN (SELECT entry FROM value_lists WHERE list_name = '{list_name}')"
    )


REGISTRATIONS = """
SELECT user_id, ts::DATE AS cohort_date, gender, status, fromchannel
FROM accounts
QUALIFY row_number() OVER (
    PARTITION BY user_id, ts::DATE ORDER BY ts, gender NULLS LAST, status NULLS LAST, fromchannel NULLS LAST
) = 1
"""

BASIC_FEATURES = f"""
WITH first_events AS (
    SELECT user_id, event_date AS cohort_date, os, city
    FROM app_events
    QUALIFY row_number() OVER (PARTITION BY user_id, event_date ORDER BY ts NULLS LAST, event_id) = 1
)
SELECT user_id, cohort_date, os, city, gender,
       CASE WHEN {in_value_list("status", "student")} THEN 'student'
            WHEN {in_value_list("status", "worker")} THEN 'worker'
            WHEN {in_value_list("status", "other")} THEN 'other'
            ELSE status END AS status
FROM ({COHORT})
JOIN ({REGISTRATIONS}) USING (user_id, cohort_date)
LEFT JOIN first_events USING (user_id, cohort_date)
"""

MEMBER_FEATURES = f"""
SELECT user_id, cohort_date,
       EXISTS ({_cohort_day_subquery("points_logs")} AND task = 'completeUserInfo')::INT AS completed_info,
       (SELECT count(*) {_cohort_day_subquery("checkin_logs")}) AS signin
FROM ({COHORT}) c
"""

EXTERNAL_FEATURES = f"""
SELECT user_id, cohort_date, (isodow(cohort_date) >= 6)::INT AS weekend, fromchannel,
       EXISTS ({_cohort_day_subquery("coin_links")})::INT AS coin,
       EXISTS ({_cohort_day_subquery("invite_logs")})::INT AS lucky_money
FROM ({COHORT}) c LEFT JOIN ({REGISTRATIONS}) USING (user_id, cohort_date)
"""

ACTION_COUNTS = f"""
SELECT c.user_id, c.cohort_date,
       count(*) FILTER (event = 'subscribe' AND action_type = '取关') AS unsub,
       count(*) FILTER (event = 'subscribe' AND action_type = '关注') AS sub,
       count(*) FILTER (event = 'payOrder') AS purchase,
       count(*) FILTER (event = 'share') AS share,
       count(*) FILTER (event = 'favorite') AS favorite,
       count(*) FILTER (event = 'reviewDetail') AS read
FROM ({COHORT}) c LEFT JOIN app_events e ON e.user_id = c.user_id AND e.event_date = c.cohort_date
GROUP BY c.user_id, c.cohort_date
"""

CHANNEL_SETS = """
subscriptions AS (
    SELECT DISTINCT user_id, log_date AS cohort_date, channel, true AS subscribed
    FROM channel_logs WHERE action = 'CHANNEL_SUBSCRIBE' AND batchsubscribe
),
reads AS (
    SELECT DISTINCT user_id, log_date AS cohort_date, channel, true AS reviewed
    FROM channel_logs WHERE starts_with(action, 'REVIEW') AND action <> 'REVIEW'
)
"""

DEMAND_FEATURES = f"""
WITH {CHANNEL_SETS},
curators AS (
    SELECT user_id, cohort_date, count(channel) AS default_buyer, count(reviewed) AS today_read
    FROM subscriptions LEFT JOIN reads USING (user_id, cohort_date, channel)
    GROUP BY user_id, cohort_date
)
SELECT user_id, cohort_date, unsub, sub, default_buyer, coalesce(today_read, 0) AS today_read,
       purchase, share, favorite, read
FROM ({ACTION_COUNTS}) LEFT JOIN curators USING (user_id, cohort_date)
"""

FIRST_DAY_EVENTS = f"""
SELECT c.user_id, c.cohort_date, event_id, ts, event, action_type, os, city, screen_name
FROM ({COHORT}) c JOIN app_events e ON e.user_id = c.user_id AND e.event_date = c.cohort_date
WHERE EXISTS ({_cohort_day_subquery("accounts")})
"""

FIRST_DAY_FEATURE_TABLE = f"""
SELECT user_id, os, city, gender, status, completed_info, signin, cohort_date, weekend, fromchannel,
       coin, lucky_money, unsub, sub, default_buyer, today_read, purchase, share, favorite, read,
       actions, path1, path2, path3, path4, path5, path6
FROM ({BASIC_FEATURES})
JOIN ({MEMBER_FEATURES}) USING (user_id, cohort_date)
JOIN ({EXTERNAL_FEATURES}) USING (user_id, cohort_date)
JOIN ({DEMAND_FEATURES}) USING (user_id, cohort_date)
LEFT JOIN ({ACTION_SEQUENCES}) USING (user_id, cohort_date)
LEFT JOIN ({KEY_PATH_COUNTS}) USING (user_id, cohort_date)
"""

TRAINING_EXTRACT_FROM_LOGS = f"""
SELECT row_number() OVER (ORDER BY cohort_date, user_id) - 1 AS row_id, f.*, y
FROM ({FIRST_DAY_FEATURE_TABLE}) f JOIN ({MATURE_LABELS}) USING (user_id, cohort_date)
"""

LISTED_USER_FEATURES = FIRST_DAY_FEATURE_TABLE.replace(COHORT, LISTED_COHORT)

CHANNEL_PAIR_OVERLAP = f"""
WITH {CHANNEL_SETS},
pairs AS (FROM subscriptions FULL JOIN reads USING (user_id, cohort_date, channel))
SELECT user_id, cohort_date, channel, subscribed IS TRUE AS subscribed, reviewed IS TRUE AS reviewed
FROM pairs JOIN ({COHORT}) USING (user_id, cohort_date)
WHERE channel IS NOT NULL
"""

GROUP_ORDER = "group_id IS NOT NULL AND groupstate IS NOT NULL"

COHORT_GROUP_ORDERS = f"""
SELECT c.user_id, c.cohort_date, (o.user_id IS NOT NULL)::INT AS general_isgroup, ts, paid, state
FROM ({COHORT}) c
LEFT JOIN shop_orders o ON o.user_id = c.user_id AND o.ts::DATE = c.cohort_date AND {GROUP_ORDER}
"""

CAMPAIGN_PAGE_VIEWS = f"""
SELECT c.user_id, c.cohort_date, title, count(*) AS views
FROM ({COHORT}) c JOIN app_events e ON e.user_id = c.user_id AND e.event_date = c.cohort_date
WHERE event = '$AppViewScreen' AND screen_name = '活动页' AND title NOT IN ('', '跳转中')
GROUP BY ALL
"""

EXTRA_FEATURE_TABLE = f"""
WITH page_views AS ({CAMPAIGN_PAGE_VIEWS})
SELECT user_id, cohort_date,
       EXISTS ({_cohort_day_subquery("shop_orders")} AND firstorder AND paid)::INT AS payorder,
       EXISTS ({_cohort_day_subquery("shop_orders")} AND {GROUP_ORDER})::INT AS general_isgroup,
       EXISTS ({_cohort_day_subquery("shop_orders")} AND {GROUP_ORDER} AND paid AND state = 'complete')::INT AS succeed_group,
       (SELECT coalesce(sum(t.views), 0)::BIGINT {_cohort_day_subquery("page_views", "cohort_date")}) AS campaign_views,
       (SELECT count(*) {_cohort_day_subquery("page_views", "cohort_date")}) AS campaign_pages
FROM ({COHORT}) c
"""

EXTRA_FEATURES_WIDE_EXPORT = f"""
WITH seen AS ({CAMPAIGN_PAGE_VIEWS}),
cells AS (
    SELECT user_id, cohort_date, title, coalesce(views, 0) AS views
    FROM ({COHORT}) CROSS JOIN (SELECT DISTINCT title FROM seen) LEFT JOIN seen USING (user_id, cohort_date, title)
),
records AS (
    SELECT user_id, cohort_date, string_agg(views::VARCHAR, ',' ORDER BY title) AS counts,
           first(title ORDER BY views DESC, title) FILTER (views > 0) AS top_title
    FROM cells
    GROUP BY user_id, cohort_date
)
SELECT user_id, cohort_date, payorder, general_isgroup, succeed_group, coalesce(counts, '') AS page_views, top_title
FROM ({EXTRA_FEATURE_TABLE}) LEFT JOIN records USING (user_id, cohort_date)
"""
