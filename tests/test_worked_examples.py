"""Check report outputs against hand-calculated results for one week of synthetic app data.

Ann, Bob and Cat log in on Monday (day 0), Ann and Dan on Tuesday, and Eve on the preceding Sunday.
The event log ends on Thursday, so Tuesday's retention window is incomplete. Only Ann is retained on
day 3. Cat has a pre-existing account and Dan has no account record.
"""

import pytest

from comeback.config import CAMPAIGN, SCREEN_VIEW
from comeback.plans import (
    cohorts,
    exploration,
    features,
    ingest,
    labels,
    preparation,
    reports,
    scoring,
)
from tests.support import make_timestamp, day, event, rows, write_tables

ANN, BOB, CAT, DAN, EVE = (letter * 24 for letter in "abcde")
SUNDAY, MONDAY, TUESDAY = day(-1), day(0), day(1)


def table(columns: str, *records: tuple) -> list[dict]:
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a helper that runs a job and collects sorted rows, with optional filtering and column selection."""
    login = event(ANN, 0, event_id=-1, os="iOS", city="North")
    views = [
        (ANN, 0, "Sale"),
        (ANN, 0, "Sale"),
        (BOB, 0, "Sale"),
        (BOB, 0, "sale"),
        (BOB, 0, ""),
        (DAN, 1, "Late"),
    ]
    subscribe_action = "CHANNEL_SUBSCRIBE"
    monday_lines = [ANN, f"b'{ANN}'", f" {BOB}", EVE, "cut"]
    data = write_tables(
        tmp_path_factory.mktemp("week"),
        app_events=[
            *(
                login,
                login,
                event(ANN, 1),
                event(CAT, 0),
                event(DAN, 1),
                event(EVE, -1, os="iOS"),
                event(None, 0),
            ),
            *(
                event(BOB, 0, "share", os="Android"),
                event(BOB, 0, os="iOS", city="South"),
            ),
            *(
                event(user, offset, SCREEN_VIEW, screen_name=CAMPAIGN, title=title)
                for user, offset, title in views
            ),
            *(event(BOB, 2, "search"), event(ANN, 3, "search")),
        ],
        accounts=table(
            "user_id ts gender status fromchannel",
            (ANN, make_timestamp(0, 5), "female", "code1", "store"),
            (ANN, make_timestamp(0, 9), "male", None, "later"),
            *[(BOB, make_timestamp(0), "male", "unlisted", None)] * 2,
            (CAT, make_timestamp(-40), "female", None, "store"),
            (EVE, make_timestamp(-1), "female", None, "store"),
        ),
        points_logs=table(
            "user_id ts task",
            (ANN, make_timestamp(0), "completeUserInfo"),
            (BOB, make_timestamp(0), "completeuserinfo"),
        ),
        checkin_logs=table(
            "user_id ts",
            (BOB, make_timestamp(0)),
            (BOB, make_timestamp(0)),
            (BOB, make_timestamp(1)),
            (ANN, make_timestamp(1)),
        ),
        coin_links=table(
            "user_id ts",
            (CAT, make_timestamp(0)),
            (CAT, make_timestamp(0, 1)),
            (EVE, make_timestamp(0)),
        ),
        invite_logs=table(
            "user_id ts", (DAN, make_timestamp(1)), (None, make_timestamp(0))
        ),
        channel_logs=table(
            "user_id channel action batchsubscribe log_date",
            *((user, "x", subscribe_action, True, MONDAY) for user in (ANN, ANN, BOB)),
            (ANN, "x", "REVIEWED", None, MONDAY),
            (BOB, "x", "REVIEW", None, MONDAY),
            (BOB, "y", "REVIEW_OPEN", None, MONDAY),
            (CAT, "z", subscribe_action, False, MONDAY),
            (DAN, "x", subscribe_action, True, TUESDAY),
        ),
        shop_orders=table(
            "user_id ts firstorder paid",
            (DAN, make_timestamp(1), True, True),
            (BOB, make_timestamp(0), True, False),
            (EVE, make_timestamp(0), True, True),
        ),
        input_lines=table(
            "folder file_name line_no line_text",
            *(
                ("f", f"userid_{MONDAY}", line_no, text)
                for line_no, text in enumerate(monday_lines, start=1)
            ),
            ("f", f"userid_{TUESDAY}", 1, ANN),
        ),
        feature_extract=table(
            "row_id user_id cohort_date os city gender fromchannel read purchase default_buyer today_read",
            (1, "u1", MONDAY, None, "North", "unknown", "market", 4, 0, 4, 1),
            (2, "u1", TUESDAY, "iOS", "South", "male", "store", 0, 0, 4, 1),
            (3, "u2", MONDAY, None, "South", "male", None, None, None, None, 3),
            (4, "u3", TUESDAY, "Android", None, "male", None, 2, 12, 0, 6),
            (5, "u4", None, "iOS", "north", None, "develop", 0, 13, 1, 1),
            (6, "u5", MONDAY, "iOS", "North", "female", None, 0, 1, 2, None),
        ),
        label_extract=table(
            "row_id user_id y",
            (1, "u1", 1),
            (2, "u1", 0),
            (3, "u2", 0),
            (4, "u3", 1),
            (5, "u4", 1),
        ),
        value_lists=table(
            "list_name entry",
            *(
                ("student", "code1"),
                ("first_city", "North"),
                ("second_city", "North"),
                ("second_city", "South"),
            ),
            *(
                ("android_channel", "market"),
                ("op_channel", "market"),
                ("badchannel", "market"),
            ),
        ),
    )
    return lambda job, *columns, where="true": rows(
        job(spark, data).filter(where), *columns
    )


def test_daily_retention_excludes_cohorts_with_incomplete_window(report):
    assert report(reports.daily_retention_rate) == [
        (SUNDAY, 1, 0, 0.0),
        (MONDAY, 3, 1, 1 / 3),
    ]


def test_retention_horizons_require_activity_on_exact_day(report):
    actual = report(
        labels.retention_horizons,
        "user_id",
        "horizon",
        "y",
        where=f"cohort_date = '{MONDAY}'",
    )
    expected = {ANN: [1, 0, 1, None], BOB: [0, 1, 0, None], CAT: [0, 0, 0, None]}
    assert actual == [
        (user, *pair)
        for user, ys in expected.items()
        for pair in zip((1, 2, 3, 7), ys, strict=True)
    ]


def test_retention_curve_counts_first_return_once(report):
    sunday_rows = [(SUNDAY, offset, 1, 0, 0, 0.0) for offset in (1, 2, 3, 4)]
    monday_rows = [
        (MONDAY, 1, 3, 1, 1, 1 / 3),
        (MONDAY, 2, 3, 1, 1, 1 / 3),
        (MONDAY, 3, 3, 1, 0, 1 / 3),
    ]
    tuesday_rows = [(TUESDAY, 1, 2, 0, 0, 0.0), (TUESDAY, 2, 2, 1, 1, 0.5)]
    assert report(reports.retention_curve) == sunday_rows + monday_rows + tuesday_rows


def test_retention_by_attribute_includes_only_newly_registered_users(report):
    assert report(reports.retention_by_attribute) == [
        ("all", "all", 2, 1, 1 / 3),
        ("city", "North", 0, 1, 1.0),
        ("city", "missing", 2, 0, 0.0),
        ("fromchannel", "missing", 1, 0, 0.0),
        ("fromchannel", "store", 1, 1, 0.5),
        ("gender", "female", 1, 1, 0.5),
        ("gender", "male", 1, 0, 0.0),
        ("os", "Android", 1, 0, 0.0),
        ("os", "iOS", 1, 1, 0.5),
        ("status", "missing", 1, 0, 0.0),
        ("status", "student", 0, 1, 1.0),
        ("status", "unlisted", 1, 0, 0.0),
    ]


def test_retention_with_and_without_first_day_action(report):
    actual = report(
        reports.retention_by_first_day_action, where="feature IN ('read', 'coin')"
    )
    assert actual == [("coin", 0, 4, None, 0.75, None), ("read", 2, 2, 1.0, 0.5, 2.0)]


def test_retention_by_campaign_page_groups_titles_case_sensitively(report):
    assert report(reports.retention_by_campaign_page) == [
        ("Sale", 3, 2, 1, 0.5),
        ("sale", 1, 1, 0, 0.0),
    ]


def test_conversion_requires_paid_first_order_on_cohort_date(report):
    assert report(reports.daily_conversion_and_churn) == [
        (SUNDAY, 1, 0, 0.0, 100.0),
        (MONDAY, 3, 0, 0.0, pytest.approx(200 / 3)),
        (TUESDAY, 2, 1, 50.0, None),
    ]


def test_default_channel_performance_and_pair_overlap(report):
    assert report(reports.default_channel_performance) == [("x", 2, 1, 1, 1, 0.5)]
    assert report(features.channel_pair_overlap) == [
        (ANN, MONDAY, "x", True, True),
        (BOB, MONDAY, "x", True, False),
        (BOB, MONDAY, "y", False, True),
        (DAN, TUESDAY, "x", True, False),
    ]


def test_basic_features_use_first_event_and_registration(report):
    assert report(features.basic_features) == [
        (ANN, MONDAY, "iOS", "North", "female", "student"),
        (BOB, MONDAY, "Android", None, "male", "unlisted"),
        (EVE, SUNDAY, "iOS", None, "female", None),
    ]


def test_member_features(report):
    active_rows = [(ANN, MONDAY, 1, 0), (ANN, TUESDAY, 0, 1), (BOB, MONDAY, 0, 2)]
    inactive_rows = [(CAT, MONDAY, 0, 0), (DAN, TUESDAY, 0, 0), (EVE, SUNDAY, 0, 0)]
    assert report(features.member_features) == active_rows + inactive_rows


def test_external_features(report):
    assert report(features.external_features) == [
        (ANN, MONDAY, 0, "store", 0, 0),
        (ANN, TUESDAY, 0, None, 0, 0),
        (BOB, MONDAY, 0, None, 0, 0),
        (CAT, MONDAY, 0, None, 1, 0),
        (DAN, TUESDAY, 0, None, 0, 1),
        (EVE, SUNDAY, 1, "store", 0, 0),
    ]


def test_listed_user_features_include_only_registration_date(report):
    actual = report(
        features.listed_user_features,
        "user_id",
        "cohort_date",
        "share",
        "default_buyer",
        "today_read",
    )
    assert actual == [(ANN, MONDAY, 0, 1, 1), (BOB, MONDAY, 1, 1, 0)]


def test_cohort_files_audit(report):
    assert report(cohorts.cohort_files_audit) == [
        (MONDAY, 4, 3, 1, 1, 1, 1),
        (TUESDAY, 1, 1, 0, 1, 0, 1),
    ]


def test_login_counts_by_account_age(report):
    login_day_rows = [(SUNDAY, 1, 1, 0, 0), (MONDAY, 3, 2, 1, 0), (TUESDAY, 2, 0, 1, 1)]
    assert report(cohorts.old_account_logins) == [
        *login_day_rows,
        (day(2), 0, 0, 0, 0),
        (day(3), 0, 0, 0, 0),
    ]


def test_earliest_cohort_deduplicates_logins(report):
    assert report(cohorts.earliest_cohort, where="n_logins > 1") == [
        (ANN, MONDAY, -1, 2, 2)
    ]


def test_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(report):
    extract_duplicates = [
        ("feature_extract", "u1", 2, 2),
        ("label_extract", "u1", 2, 2),
    ]
    assert report(ingest.duplicate_keys) == [
        ("accounts", ANN, 2, 2),
        ("accounts", BOB, 2, 1),
        *extract_duplicates,
    ]


def test_labelled_extract_joins_first_feature_and_label_rows_per_user(report):
    assert report(
        exploration.labelled_extract, "user_id", "row_id", "os", "read", "y"
    ) == [
        ("u1", 1, None, 4, 1),
        ("u2", 3, None, None, 0),
        ("u3", 4, "Android", 2, 1),
        ("u4", 5, "iOS", 0, 1),
        ("u5", 6, "iOS", 0, None),
    ]


def test_daily_feature_preview(report):
    actual = report(
        exploration.daily_feature_preview, "cohort_date", "place", "user_id", "read"
    )
    assert actual == [
        (MONDAY, 1, "u1", 4),
        (MONDAY, 2, "u2", None),
        (MONDAY, 3, "u5", 0),
        (TUESDAY, 1, "u3", 2),
    ]


def test_categorical_clean_imputes_and_groups_categories(report):
    assert report(preparation.categorical_clean) == [
        ("u1", "Android", "op_channel", "first"),
        ("u2", "iOS", "iOS_plat", "second"),
        ("u3", "Android", "normal", "others"),
        ("u5", "iOS", "iOS_plat", "first"),
    ]


def test_quick_clean_preprocesses_categorical_and_numeric_features(report):
    columns = [
        "user_id",
        "os",
        "city",
        "gender",
        "fromchannel",
        "purchase",
        "today_read_rate",
    ]
    assert report(preparation.quick_clean, *columns) == [
        ("u1", "missing", "first", "missing", "badchannel", 0, 0.25),
        ("u2", "missing", "second", "male", "badchannel", 0, 0.25),
        ("u3", "Android", "others", "male", "normal", 12, 0.5),
        ("u5", "iOS", "first", "female", "unknown_ios", 1, 0.0),
    ]


def test_categorical_summary_per_split(report):
    assert report(exploration.describe_categorical, where="feature = 'city'") == [
        ("test", "city", 3, 2, "North", 2),
        ("train", "city", 1, 1, "South", 1),
    ]


def test_feature_drift_between_extract_and_cohorts(report):
    assert report(
        scoring.cohort_feature_drift,
        where="feature IN ('fromchannel', 'share', 'today_read')",
    ) == [
        ("fromchannel", 5, 3, 3, 1, None, None, 2, pytest.approx(2 / 3)),
        ("share", 5, 3, 5, 0, None, pytest.approx(1 / 3), 3, pytest.approx(1)),
        ("today_read", 5, 3, 1, 0, 2.75, pytest.approx(1 / 3), 2, pytest.approx(2 / 3)),
    ]
