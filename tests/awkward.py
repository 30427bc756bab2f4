"""Small test tables dense in edge cases: nulls, ties, duplicates, near-identical values and a skewed user key.

All values are synthetic, and the malformed ids, dates and numbers are intentional.
"""

from random import Random

from comeback import config
from tests.support import make_timestamp, day

N_DAYS = 9
HEX_IDS = [f"{number:024x}" for number in range(10, 22)]
USERS = [
    *HEX_IDS,
    "",
    " ",
    "Ab",
    "ab",
    "a,b",
    'q"uote',
    "two\nlines",
    "é",
    "é",
    "￮",
    "😀",
    None,
]
EVENTS = [
    *config.NAVIGATION_EVENTS,
    *["$AppViewScreen"] * 4,
    "firstLogin",
    "share",
    "payOrder",
    None,
]
TITLES = [
    "Sale",
    "sale",
    "Sale ",
    " ",
    "",
    "跳转中",
    'a "b",\nc',
    "a.`b`",
    "é",
    "é",
    "x" * 3000,
    None,
]
SYSTEMS = ["Android", "iOS", "ios", "", None]
CITIES = ["Alpha", "Both", "Gamma", "alpha", "missing", "", None]
GENDERS = ["female", "female", "male", "male", "Male", "unknown", None]
STATUSES = [
    "code-s",
    "code-w",
    "code-o",
    "code-sw",
    "student",
    "worker",
    "other",
    "",
    None,
]
CHANNELS = [
    "droid",
    "good",
    "gift",
    "bad",
    "develop",
    "Develop",
    "normal",
    "missing",
    "",
    None,
    None,
]

VALUE_LISTS = {
    "first_city": ["Alpha", "Both"],
    "second_city": ["Both", "Gamma"],
    "android_channel": ["droid", "gift"],
    "goodchannel": ["good", "droid"],
    "op_channel": ["gift"],
    "badchannel": ["gift", "bad"],
    "student": ["code-s", "code-sw"],
    "worker": ["code-w", "code-sw"],
    "other": ["code-o"],
}

LIST_NAMES = [
    f"userid_{day(0)}",
    f"userid_{day(1)}",
    f"userid_{day(7)}",
    "userid_2024-02-30",
    f"userid_{day(2)}.bak",
]
LINE_FORMS = [
    "{}",
    "{}",
    "{}",
    "b'{}'",
    " {}\t",
    "{}\r",
    " b'{}' \r",
    "b' {}'",
    "b'b'{}''",
    "{}0",
    "'{}'",
    "",
    "None",
]
SHEET_LINES = [
    "2/3/24,4.50%,60.2\r",
    "2/3/24,4.50%,60.2\r",
    " 12/31/99 ,\t-1% , -0.5 ,extra",
    "2/30/24,#DIV/0!,1e3",
    "02/09/00,5%%,.5",
    "2/3/2024,5.,+1",
    '"1/1/24",7,"8',
    "1/2/24",
    ",,\r",
    " , ,,4",
    "",
    "#1/3/24,４,5 %",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables deterministically from ``seed``."""
    rng = Random(seed)
    pick = rng.choice

    def random_user() -> str | None:
        return HEX_IDS[0] if rng.random() < 1 / 3 else pick(USERS)

    def random_day_offset() -> int:
        return pick([0, 0, 0, 1, 1, 3, 3, 4, 6, N_DAYS - 1])

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def make_log_records(n: int, **choices: list) -> list[dict]:
        records = [
            {
                "user_id": random_user(),
                "ts": maybe_null(
                    make_timestamp(random_day_offset(), pick([0, 1, 86_399]))
                ),
            }
            | {name: pick(values) for name, values in choices.items()}
            for _ in range(n)
        ]
        return records + rng.sample(records, n // 10)

    def make_event(event_id: int) -> dict:
        offset = random_day_offset()
        return {
            "event_id": event_id,
            "user_id": random_user(),
            "event_date": maybe_null(day(offset)),
            "ts": maybe_null(
                make_timestamp(offset + pick([0, 0, 0, -1]), rng.randrange(4))
            ),
            "event": pick(EVENTS),
            "action_type": pick(
                [*[None] * 9, "关注", "关注", "取关", "", "首页", "首页文章详情页"]
            ),
            "os": pick(SYSTEMS),
            "city": pick(CITIES),
            "screen_name": pick(
                [
                    *config.NAVIGATION_SCREENS,
                    *["首页", "文章详情页", "买手主页", "活动页"] * 2,
                    None,
                ]
            ),
            "title": pick(TITLES),
            "load_date": day(offset + pick([*[0] * 30, 2, 7])),
        }

    def make_feature_row(row_id: int) -> dict:
        counts = {
            name: pick([0, 0, 0, 0, 1, 1, 2, 3]) for name in config.NUMERIC_FEATURES
        }
        counts |= {
            "favorite": counts["share"] + pick([0, 0, 1]),
            "path3": 0,
            "path4": None,
        }
        counts |= {
            "purchase": pick([0, 0, 0, 1, 12, 13]),
            "read": pick([0, 1, 2, 3, 5, rng.randrange(5000)]),
        }
        return {
            "row_id": row_id,
            "user_id": (
                pick(USERS[:-1]) if rng.random() < 0.2 else f"user-{rng.randrange(300)}"
            ),
            "cohort_date": maybe_null(day(random_day_offset())),
            "actions": pick(TITLES),
            "os": pick(SYSTEMS),
            "city": pick([*CITIES, f"rare-{row_id}"]),
            "gender": pick(GENDERS),
            "status": pick(STATUSES),
            "fromchannel": pick(CHANNELS),
        } | {
            name: None if rng.random() < 0.03 else value
            for name, value in counts.items()
        }

    def make_line_records(folder: str, file_name: str, texts: list[str]) -> list[dict]:
        numbered = enumerate(texts, start=1)
        return [
            {"folder": folder, "file_name": file_name, "line_no": n, "line_text": text}
            for n, text in numbered
        ]

    events = [make_event(event_id) for event_id in rng.sample(range(10_000), 2500)]
    feature_rows = [make_feature_row(row_id) for row_id in rng.sample(range(1000), 400)]
    labelled_ids = [row["user_id"] for row in rng.sample(feature_rows, 370)] + [
        "stranger"
    ]
    input_lines = make_line_records(
        "kpi 1+1%",
        "check_pay.csv",
        ["user_time,transform_rate,churn_rate\r", *SHEET_LINES],
    )
    for folder in ("a", "b"):
        for name in LIST_NAMES:
            input_lines += make_line_records(
                folder,
                name,
                [pick(LINE_FORMS).format(pick(HEX_IDS)) for _ in range(12)],
            )
    booleans = [True, True, False, None]
    return {
        "app_events": events + rng.sample(events, 200),
        "accounts": make_log_records(
            150, gender=GENDERS, status=STATUSES, fromchannel=CHANNELS
        ),
        "points_logs": make_log_records(
            60, task=["completeUserInfo", "CompleteUserInfo", None]
        ),
        "checkin_logs": make_log_records(60),
        "coin_links": make_log_records(40),
        "invite_logs": make_log_records(40),
        "channel_logs": make_log_records(
            500,
            channel=["a", "b", "B", "", None],
            action=[
                "CHANNEL_SUBSCRIBE",
                "CHANNEL_SUBSCRIBE",
                "REVIEW_OPEN",
                "REVIEWED",
                "REVIEW",
                "review_x",
                None,
            ],
            batchsubscribe=booleans,
            log_date=[day(0), day(0), day(1), day(6), None],
        ),
        "shop_orders": make_log_records(
            150,
            firstorder=booleans,
            paid=booleans,
            group_id=["g", "", None],
            groupstate=["done", "", None],
            state=["complete", "Complete", "open", None],
        ),
        "input_lines": input_lines,
        "feature_extract": feature_rows,
        "label_extract": [
            {"row_id": n, "user_id": uid, "y": pick([0, 0, 1])}
            for n, uid in enumerate(labelled_ids)
        ],
        "value_lists": [
            {"list_name": name, "entry": entry}
            for name, items in VALUE_LISTS.items()
            for entry in items
        ],
    }
