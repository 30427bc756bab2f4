"""DuckDB SQL for the results of :mod:`comeback.plans.navigation`."""

from comeback.plans.cohorts_sql import COHORT

STEPS = f"""
SELECT c.user_id, c.cohort_date,
       coalesce(action_type, CASE WHEN event = 'favorite' THEN event ELSE screen_name END) AS token,
       row_number() OVER (PARTITION BY c.user_id, c.cohort_date ORDER BY ts NULLS LAST, event_id) AS place
FROM ({COHORT}) c JOIN app_events e ON e.user_id = c.user_id AND e.event_date = c.cohort_date
WHERE event IN ('$AppViewScreen', 'reviewClick', 'reviewDetail', 'subscribe', 'favorite')
  AND screen_name IN (
      '首页', '文章详情页', '买手主页', '优质买手列表页', '最新买手列表页', '买手分类列表页', '发现买手'
  )
"""

STEPS_WITHOUT_REPEATS = f"""
SELECT * FROM ({STEPS})
QUALIFY token IS DISTINCT FROM lag(token) OVER (PARTITION BY user_id, cohort_date ORDER BY place)
"""

PATHS = """
SELECT * FROM (VALUES
    ('path1', ['首页', '文章详情页']),
    ('path2', ['首页', '文章详情页', '买手主页']),
    ('path3', ['优质买手列表页', '买手主页', '关注']),
    ('path4', ['最新买手列表页', '买手主页', '关注']),
    ('path5', ['买手分类列表页', '买手主页', '关注']),
    ('path6', ['发现买手', '买手主页', '关注'])
) AS paths(path, steps)
"""


def _with_next_tokens(steps_sql: str) -> str:
    return f"""
    SELECT *, [token, lead(token) OVER walk, lead(token, 2) OVER walk] AS ahead
    FROM ({steps_sql})
    WINDOW walk AS (PARTITION BY user_id, cohort_date ORDER BY place)
    """


def _path_counts(steps_sql: str) -> str:
    count_exprs = ", ".join(
        f"(count(*) FILTER (path = 'path{n}'))::INT AS path{n}" for n in range(1, 7)
    )
    return f"""
    SELECT user_id, cohort_date, {count_exprs}
    FROM ({_with_next_tokens(steps_sql)}) LEFT JOIN ({PATHS}) ON token = steps[1] AND ahead[:len(steps)] = steps
    GROUP BY user_id, cohort_date
    """


ACTION_SEQUENCES = f"""
SELECT user_id, cohort_date, count(*) AS n_actions, string_agg(token, '' ORDER BY place) AS actions
FROM ({STEPS})
GROUP BY user_id, cohort_date
"""

KEY_PATH_COUNTS = _path_counts(STEPS)

KEY_PATH_COUNTS_WITH_REPEATS = _path_counts(STEPS_WITHOUT_REPEATS)

KEY_PATH_FUNNEL = f"""
WITH stages AS (SELECT *, generate_subscripts(steps, 1)::INT AS step FROM ({PATHS})),
reached AS (
    SELECT path, step,
           count(token) AS occurrences,
           count(DISTINCT (user_id, cohort_date)) FILTER (token IS NOT NULL) AS sequences
    FROM stages LEFT JOIN ({_with_next_tokens(STEPS)}) ON token = steps[1] AND ahead[:step] = steps[:step]
    GROUP BY path, step
)
SELECT *, sequences / nullif(lag(sequences) OVER (PARTITION BY path ORDER BY step), 0) AS conversion
FROM reached
"""

ACTION_TRANSITIONS = f"""
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_token) AS fraction
FROM (
    SELECT token AS from_token, ahead[2] AS to_token,
           count(*) AS transitions, count(DISTINCT (user_id, cohort_date)) AS sequences
    FROM ({_with_next_tokens(STEPS)})
    WHERE ahead[2] IS NOT NULL
    GROUP BY ALL
)
"""
