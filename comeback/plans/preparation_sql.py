"""DuckDB SQL for the results of :mod:`comeback.plans.preparation`."""

from comeback.config import (
    CLEAN_NUMERIC_FEATURES,
    MODEL_NUMERIC_FEATURES,
    OUTLIER_QUANTILES,
)
from comeback.plans.extracts_sql import SPLIT, USER_LABELS, USERS, each
from comeback.plans.features_sql import in_value_list

# ``left_N`` holds the users remaining after step N of outlier removal.
OUTLIER_REMOVAL_CTES = f"left_0 AS MATERIALIZED ({USERS})" + "".join(
    f""",
    cut_{step} AS (SELECT quantile_cont({feature}::DOUBLE, {quantile}::DOUBLE) AS cut FROM left_{step - 1}),
    left_{step} AS MATERIALIZED (FROM left_{step - 1} WHERE {feature} <= (FROM cut_{step}))"""
    for step, (feature, quantile) in enumerate(OUTLIER_QUANTILES.items(), start=1)
)

UPPER_TAIL_CUTS = f"WITH {OUTLIER_REMOVAL_CTES}" + " UNION ALL ".join(f"""
    SELECT {step} AS step, '{feature}' AS feature, {quantile}::DOUBLE AS p, (FROM cut_{step}) AS cut,
           (SELECT count(*) FROM left_{step - 1}) AS rows_before, (SELECT count(*) FROM left_{step}) AS rows_after
    """ for step, (feature, quantile) in enumerate(OUTLIER_QUANTILES.items(), start=1))

TRIMMED_USERS = f"""
WITH {OUTLIER_REMOVAL_CTES}, survivors AS (FROM left_{len(OUTLIER_QUANTILES)}),
usual AS (
    SELECT default_buyer FROM survivors WHERE default_buyer IS NOT NULL
    GROUP BY default_buyer ORDER BY count(*) DESC, default_buyer LIMIT 1
)
SELECT * REPLACE (
    coalesce(path1, 0) AS path1, coalesce(path2, 0) AS path2, coalesce(default_buyer, (FROM usual)) AS default_buyer
)
FROM survivors
"""

NUMERIC_CLEAN = (
    f"SELECT user_id, {each('{c}', CLEAN_NUMERIC_FEATURES)} FROM ({TRIMMED_USERS})"
)

CITY_TIER = f"""CASE
    WHEN {in_value_list("city", "first_city")} THEN 'first'
    WHEN {in_value_list("city", "second_city")} THEN 'second'
    ELSE 'others' END"""


def _with_clean_categories(users_sql: str) -> str:
    return f"""
    WITH with_os AS (
        SELECT * REPLACE (
            coalesce(os, CASE WHEN {in_value_list("fromchannel", "android_channel")} THEN 'Android' ELSE 'iOS' END) AS os
        )
        FROM ({users_sql})
        WHERE fromchannel IS DISTINCT FROM 'develop'
    ),
    with_channel AS (
        SELECT * REPLACE (
            coalesce(fromchannel, CASE os WHEN 'iOS' THEN 'iOS_plat' WHEN 'Android' THEN 'normal' END) AS fromchannel
        )
        FROM with_os
    )
    SELECT * REPLACE (
        CASE WHEN {in_value_list("fromchannel", "goodchannel")} THEN 'goodchannel'
             WHEN {in_value_list("fromchannel", "op_channel")} THEN 'op_channel'
             WHEN {in_value_list("fromchannel", "badchannel")} THEN 'badchannel'
             ELSE fromchannel END AS fromchannel,
        {CITY_TIER} AS city
    )
    FROM with_channel
    """


def _with_imputed_gender(users_sql: str) -> str:
    """Build the SQL for KNN gender imputation. Cross joins recipients with donors, so it only suits small tables."""
    squared_distance = each(
        "(coalesce(u.{c}, 0) - coalesce(d.{c}, 0)) ** 2", CLEAN_NUMERIC_FEATURES, " + "
    )
    return f"""
    WITH flagged AS MATERIALIZED (SELECT *, coalesce(gender, 'unknown') = 'unknown' AS imputed FROM ({users_sql})),
    nearest AS (
        SELECT u.user_id, d.gender, {squared_distance} AS gap
        FROM flagged u, flagged d
        WHERE u.imputed AND NOT d.imputed AND d.split = 'train'
        QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY gap, d.user_id) <= 5
    ),
    ballots AS (SELECT user_id, gender, count(*) AS votes, max(gap) AS gap FROM nearest GROUP BY ALL),
    verdicts AS (
        SELECT user_id, first(gender ORDER BY votes DESC, gender) AS verdict, sqrt(max(gap)) AS radius
        FROM ballots GROUP BY user_id
    )
    SELECT * REPLACE (CASE WHEN imputed THEN verdict ELSE gender END AS gender)
    FROM flagged LEFT JOIN verdicts USING (user_id)
    """


CATEGORICAL_CLEAN = (
    f"SELECT user_id, os, fromchannel, city FROM ({_with_clean_categories(USERS)})"
)

GENDER_KNN_IMPUTE = f"SELECT user_id, split, gender, imputed, radius FROM ({_with_imputed_gender(USERS)})"

FILLED_STATUS = """CASE
    WHEN status IN ('worker', 'student') THEN status
    WHEN md5('occupation:' || user_id) < '8' THEN 'worker'
    ELSE 'student' END"""

STATUS_RANDOM_IMPUTE = f"""
SELECT user_id, {FILLED_STATUS} AS status, (u.status IN ('worker', 'student')) IS NOT TRUE AS imputed
FROM ({USERS}) u
"""

_LABELLED_CLEAN_USERS = f"FROM ({_with_clean_categories(TRIMMED_USERS)}) JOIN ({USER_LABELS}) USING (user_id)"

TRAINING_TABLE = f"""
SELECT user_id, split, y, {each("{c}", MODEL_NUMERIC_FEATURES)},
       (os = 'iOS')::INT AS os_ios,
       (city = 'others')::INT AS city_others,
       (city = 'second')::INT AS city_second,
       (gender IS NOT DISTINCT FROM 'female')::INT AS gender_female,
       (gender IS NOT DISTINCT FROM 'male')::INT AS gender_male,
       ({FILLED_STATUS} = 'student')::INT AS status_student,
       ({FILLED_STATUS} = 'worker')::INT AS status_worker,
       (fromchannel IS NOT DISTINCT FROM 'goodchannel')::INT AS fromchannel_goodchannel
FROM ({_with_imputed_gender(_LABELLED_CLEAN_USERS)})
"""

_COUNTS = [
    name
    for name in CLEAN_NUMERIC_FEATURES
    if name not in ("default_buyer", "today_read")
]

QUICK_CLEAN = f"""
SELECT user_id, coalesce(os, 'missing') AS os, {CITY_TIER} AS city,
       coalesce(nullif(gender, 'unknown'), 'missing') AS gender, coalesce(status, 'missing') AS status,
       CASE WHEN channel = 'missing' THEN 'unknown_ios'
            WHEN channel = 'normal' OR {in_value_list("channel", "goodchannel")} THEN channel
            ELSE 'badchannel' END AS fromchannel,
       {each("coalesce({c}, 0) AS {c}", _COUNTS)},
       coalesce(today_read, 0) / coalesce(nullif(default_buyer, 0), 12) AS today_read_rate
FROM (
    SELECT *, coalesce(fromchannel, CASE os WHEN 'iOS' THEN 'missing' WHEN 'Android' THEN 'normal' END) AS channel
    FROM ({USERS})
    WHERE coalesce(purchase, 0) <= 12
)
"""

TRAIN_TEST_SPLIT = f"SELECT user_id, {SPLIT} AS split, count(*) AS n_rows FROM feature_extract GROUP BY user_id"

BALANCED_CLASS_WEIGHTS = f"""
SELECT *, count(*) OVER () / (count(DISTINCT y) OVER () * count(*) OVER (PARTITION BY y)) AS weight
FROM ({USER_LABELS})
"""
