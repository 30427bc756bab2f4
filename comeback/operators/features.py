"""First-day activity features for new users.

Every ``add_`` function takes rows that are unique on the cohort key and adds columns computed only from
that day's log rows, which prevents leakage from later events. All of them aggregate and join on the
same key, which lets Spark shuffle each log once and the cohort once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from comeback import config
from comeback.config import KEY_COLUMNS
from comeback.functions.columns import alias_columns, nulls_last_sort_fields, recode
from comeback.functions.dates import is_weekend
from comeback.operators.channels import add_default_channel_counts
from comeback.operators.cohorts import add_cohort_key
from comeback.operators.membership import prefilter_to_cohort, restrict_to_cohort
from comeback.operators.paths import add_navigation
from comeback.operators.relational import add_totals, flag_matches, deduplicate_by_key
from comeback.operators.sequences import APP_NAVIGATION, navigation_steps
from comeback.session import (
    CountedDataFrame,
    map_concurrently,
    materialize,
    materialize_with_count,
)
from comeback.sources.schemas import FEATURES_SCHEMA, FIRST_DAY_EVENTS_SCHEMA
from comeback.sources.tables import FeatureLogs, ValueLists

# Actions to count: column name -> (event, action type or None for any).
ACTIONS = {
    "unsub": (config.SUBSCRIBE, config.UNFOLLOW),
    "sub": (config.SUBSCRIBE, config.FOLLOW),
    "purchase": (config.PURCHASE, None),
    "share": (config.SHARE, None),
    "favorite": (config.FAVORITE, None),
    "read": (config.ARTICLE_READ, None),
}


def _is_action(event: str, action_type: str | None) -> Column:
    matches_event = col("event") == event
    return (
        matches_event & (col("action_type") == action_type)
        if action_type
        else matches_event
    )


def action_count_aggregates(
    actions: Sequence[str] = tuple(ACTIONS),
) -> dict[str, Column]:
    """Build an aggregate expression per action that counts its events."""
    return {name: count_if(_is_action(*ACTIONS[name])) for name in actions}


def action_events(actions: Sequence[str] = tuple(ACTIONS)) -> list[str]:
    """Return the distinct event names for the given actions."""
    return sorted({ACTIONS[name][0] for name in actions})


def add_action_counts(
    cohort: DataFrame, events: DataFrame, actions: Sequence[str] = tuple(ACTIONS)
) -> DataFrame:
    """Add a count column per action. Log rows are not deduplicated."""
    filtered_events = add_cohort_key(
        events.filter(col("event").isin(action_events(actions))), "event_date"
    )
    return add_totals(
        cohort, filtered_events, KEY_COLUMNS, action_count_aggregates(actions)
    )


def _first_device_aggregates() -> dict[str, Column]:
    first_event = F.min(struct(*nulls_last_sort_fields("ts"), "event_id", "os", "city"))
    return {"os": first_event["os"], "city": first_event["city"]}


def add_device(cohort: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``os`` and ``city``, both from the day's first event."""
    counted_cohort = materialize_with_count(cohort)
    filtered_events = prefilter_to_cohort(
        add_cohort_key(events, "event_date"), counted_cohort
    )
    return counted_cohort.rows.join(
        filtered_events.groupBy(KEY_COLUMNS).agg(
            *alias_columns(_first_device_aggregates())
        ),
        KEY_COLUMNS,
        "left",
    )


def own_events(cohort: CountedDataFrame, events: DataFrame) -> DataFrame:
    """Return the events matching a cohort key. The full log is much larger, so it is filtered during the scan."""
    return restrict_to_cohort(
        add_cohort_key(events, "event_date").select(FIRST_DAY_EVENTS_SCHEMA.names),
        cohort,
    )


def add_event_features(users: DataFrame, events: DataFrame) -> DataFrame:
    """Complete the feature table with device, action count and navigation features from :func:`own_events`.

    Both inputs should be stored or materialized. The first pass over the events computes all simple aggregates,
    including the step count per user-day, which the second pass needs to order the steps.
    """
    aggregates = {
        **_first_device_aggregates(),
        **action_count_aggregates(),
        "n_steps": count_if(APP_NAVIGATION.is_step()),
    }
    user_day_stats = materialize(
        events.groupBy(KEY_COLUMNS).agg(*alias_columns(aggregates))
    )
    steps = navigation_steps(events.withColumnRenamed("cohort_date", "event_date"))
    navigation_df = add_navigation(users, steps, day_sizes=user_day_stats)
    return (
        navigation_df.join(user_day_stats, KEY_COLUMNS, "left")
        .fillna(0, list(ACTIONS))
        .select(FEATURES_SCHEMA.names)
    )


def get_first_registrations(accounts: DataFrame) -> DataFrame:
    """Return ``gender``, ``status`` and ``fromchannel`` from the first registration per user and date."""
    account_columns = ["ts", "gender", "status", "fromchannel"]
    return deduplicate_by_key(
        add_cohort_key(accounts, "ts").select(*KEY_COLUMNS, *account_columns),
        KEY_COLUMNS,
        account_columns,
    ).drop("ts")


def join_new_accounts(
    cohort: DataFrame, accounts: DataFrame, value_lists: ValueLists
) -> DataFrame:
    """Keep users who registered on their cohort date and add their account attributes.

    An existing account on a new device also emits a first login. This is the only step that drops rows.
    """
    occupations = {name: value_lists[name] for name in config.OCCUPATION_LISTS}
    return cohort.join(get_first_registrations(accounts), KEY_COLUMNS).withColumn(
        "status", recode("status", occupations)
    )


def add_install_source(cohort: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``fromchannel``, which is null for users who did not register on the cohort date."""
    return cohort.join(
        get_first_registrations(accounts).select(*KEY_COLUMNS, "fromchannel"),
        KEY_COLUMNS,
        "left",
    )


def add_loyalty(
    cohort: DataFrame, points_logs: DataFrame, checkin_logs: DataFrame
) -> DataFrame:
    """Add ``completed_info`` (1 if the user completed their profile) and ``signin`` (the check-in count)."""
    profile_completions = add_cohort_key(
        points_logs.filter(col("task") == config.PROFILE_TASK), "ts"
    )
    flagged_df = flag_matches(
        cohort, profile_completions, KEY_COLUMNS, "completed_info"
    )
    return add_totals(
        flagged_df,
        add_cohort_key(checkin_logs, "ts"),
        KEY_COLUMNS,
        {"signin": count("*")},
    )


def add_arrival_reasons(
    cohort: DataFrame, coin_links: DataFrame, invite_logs: DataFrame
) -> DataFrame:
    """Add 0/1 flags for a ``weekend``, a ``coin`` promotion and a ``lucky_money`` invitation."""
    return (
        cohort.withColumn("weekend", is_weekend("cohort_date"))
        .transform(flag_matches, add_cohort_key(coin_links, "ts"), KEY_COLUMNS, "coin")
        .transform(
            flag_matches, add_cohort_key(invite_logs, "ts"), KEY_COLUMNS, "lucky_money"
        )
    )


def add_auxiliary_features(cohort: DataFrame, logs: FeatureLogs) -> DataFrame:
    """Add features from the loyalty, promotion and curator logs."""
    return (
        cohort.transform(add_loyalty, logs.points_logs, logs.checkin_logs)
        .transform(add_arrival_reasons, logs.coin_links, logs.invite_logs)
        .transform(add_default_channel_counts, logs.channel_logs)
    )


def feature_table(
    cohort: DataFrame, logs: FeatureLogs, value_lists: ValueLists
) -> DataFrame:
    """Build all first-day features for newly registered users, across any number of cohort dates.

    Each log is scanned once, eagerly, however often the result is reused. Existing accounts are filtered out
    first, so events from a shared account that emits a first login every day are dropped during the scan.
    """
    new_users = materialize_with_count(
        join_new_accounts(cohort.select(KEY_COLUMNS), logs.accounts, value_lists)
    )
    input_dfs = [
        add_auxiliary_features(new_users.rows, logs),
        own_events(new_users, logs.app_events),
    ]
    return add_event_features(
        *map_concurrently(cohort.sparkSession, materialize, input_dfs)
    )
