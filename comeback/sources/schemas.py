"""Explicit schemas for every table that the jobs read or write. Schemas are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by ``columns`` as nullable fields."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise :class:`SchemaMismatchError` listing any missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: " + "; ".join(mismatches))


COHORTS_SCHEMA = build_schema(user_id=TEXT, cohort_date=DATE)
LABELS_SCHEMA = build_schema(COHORTS_SCHEMA, y=INT)
FEATURES_SCHEMA = build_schema(
    user_id=TEXT,
    os=TEXT,
    city=TEXT,
    gender=TEXT,
    status=TEXT,
    completed_info=INT,
    signin=LONG,
    cohort_date=DATE,
    weekend=INT,
    fromchannel=TEXT,
    coin=INT,
    lucky_money=INT,
    unsub=LONG,
    sub=LONG,
    default_buyer=LONG,
    today_read=LONG,
    purchase=LONG,
    share=LONG,
    favorite=LONG,
    read=LONG,
    actions=TEXT,
    path1=INT,
    path2=INT,
    path3=INT,
    path4=INT,
    path5=INT,
    path6=INT,
)

# First-day log data for verified new users: the features that do not depend on events, and the events themselves.
FIRST_DAY_USERS_SCHEMA = build_schema(
    COHORTS_SCHEMA,
    **dict.fromkeys(["gender", "status", "fromchannel"], TEXT),
    **dict.fromkeys(["completed_info", "weekend", "coin", "lucky_money"], INT),
    **dict.fromkeys(["signin", "default_buyer", "today_read"], LONG),
)
FIRST_DAY_EVENTS_SCHEMA = build_schema(
    COHORTS_SCHEMA,
    event_id=LONG,
    ts=LOCAL_TIME,
    event=TEXT,
    action_type=TEXT,
    os=TEXT,
    city=TEXT,
    screen_name=TEXT,
)

USER_TIMESTAMP_SCHEMA = build_schema(user_id=TEXT, ts=LOCAL_TIME)
LOG_SCHEMAS = {
    "app_events": build_schema(
        event_id=LONG,
        user_id=TEXT,
        event_date=DATE,
        ts=LOCAL_TIME,
        event=TEXT,
        action_type=TEXT,
        os=TEXT,
        city=TEXT,
        screen_name=TEXT,
        title=TEXT,
        load_date=DATE,
    ),
    "accounts": build_schema(
        USER_TIMESTAMP_SCHEMA, gender=TEXT, status=TEXT, fromchannel=TEXT
    ),
    "points_logs": build_schema(USER_TIMESTAMP_SCHEMA, task=TEXT),
    "checkin_logs": USER_TIMESTAMP_SCHEMA,
    "coin_links": USER_TIMESTAMP_SCHEMA,
    "invite_logs": USER_TIMESTAMP_SCHEMA,
    "channel_logs": build_schema(
        user_id=TEXT, channel=TEXT, action=TEXT, batchsubscribe=BOOLEAN, log_date=DATE
    ),
    "shop_orders": build_schema(
        USER_TIMESTAMP_SCHEMA,
        firstorder=BOOLEAN,
        paid=BOOLEAN,
        group_id=TEXT,
        groupstate=TEXT,
        state=TEXT,
    ),
}
TABLE_SCHEMAS = {
    **LOG_SCHEMAS,
    "input_lines": build_schema(
        folder=TEXT, file_name=TEXT, line_no=LONG, line_text=TEXT
    ),
    "feature_extract": StructType([StructField("row_id", LONG), *FEATURES_SCHEMA]),
    "label_extract": build_schema(row_id=LONG, user_id=TEXT, y=INT),
    "value_lists": build_schema(list_name=TEXT, entry=TEXT),
}

# The column used to assign each log table's rows to a day.
DAY_COLUMNS = dict.fromkeys(LOG_SCHEMAS, "ts") | {
    "app_events": "event_date",
    "channel_logs": "log_date",
}
