"""App-specific constants and column lists shared across jobs."""

# Cohort tables have one row per user and first-login date.
KEY_COLUMNS = ["user_id", "cohort_date"]

# Days after the first login on which a user must be active to count as retained.
HORIZON = 3
HORIZONS = (1, 2, 3, 7)

# Event names and action types emitted by the app's tracker.
FIRST_LOGIN = "firstLogin"
SCREEN_VIEW = "$AppViewScreen"
ARTICLE_CLICK = "reviewClick"
ARTICLE_READ = "reviewDetail"
SUBSCRIBE = "subscribe"
FAVORITE = "favorite"
SHARE = "share"
PURCHASE = "payOrder"
FOLLOW = "关注"
UNFOLLOW = "取关"
NAVIGATION_EVENTS = (SCREEN_VIEW, ARTICLE_CLICK, ARTICLE_READ, SUBSCRIBE, FAVORITE)

# Screen names.
HOME = "首页"
ARTICLE = "文章详情页"
CURATOR = "买手主页"
TOP_CURATORS = "优质买手列表页"
NEWEST_CURATORS = "最新买手列表页"
CURATOR_CATEGORIES = "买手分类列表页"
DISCOVER_CURATORS = "发现买手"
CAMPAIGN = "活动页"

# Titles that a campaign screen shows before its page has loaded: empty or "redirecting".
PLACEHOLDER_TITLES = ("", "跳转中")

# Navigation paths tracked by the product team.
KEY_PATHS = {
    "path1": (HOME, ARTICLE),
    "path2": (HOME, ARTICLE, CURATOR),
    "path3": (TOP_CURATORS, CURATOR, FOLLOW),
    "path4": (NEWEST_CURATORS, CURATOR, FOLLOW),
    "path5": (CURATOR_CATEGORIES, CURATOR, FOLLOW),
    "path6": (DISCOVER_CURATORS, CURATOR, FOLLOW),
}

# Navigation tracking covers exactly the screens in these paths.
NAVIGATION_SCREENS = tuple(
    dict.fromkeys(
        step for path in KEY_PATHS.values() for step in path if step != FOLLOW
    )
)

# Values in the loyalty, channel, order and account tables.
PROFILE_TASK = "completeUserInfo"
CHANNEL_SUBSCRIBE = "CHANNEL_SUBSCRIBE"
CHANNEL_READ_PATTERN = "REVIEW_%"
ORDER_COMPLETE = "complete"
TEST_TRAFFIC_CHANNEL = "develop"
UNKNOWN_GENDER = "unknown"

# List names in the ``value_lists`` table. If a value is in several lists, the first takes precedence.
OCCUPATION_LISTS = ("student", "worker", "other")
CHANNEL_GROUP_LISTS = ("goodchannel", "op_channel", "badchannel")
CITY_TIER_LISTS = {"first": "first_city", "second": "second_city"}
ANDROID_CHANNEL_LIST = "android_channel"

# Categorical columns of the feature table.
CATEGORICAL_FEATURES = ["os", "city", "gender", "status", "fromchannel"]

# Numeric columns of the feature table, in schema order.
NUMERIC_FEATURES = [
    "completed_info",
    "signin",
    "weekend",
    "coin",
    "lucky_money",
    "unsub",
    "sub",
    "default_buyer",
    "today_read",
    "purchase",
    "share",
    "favorite",
    "read",
    *KEY_PATHS,
]

# Paths too rare to train on; standard preprocessing drops them.
RARE_PATHS = ["path3", "path4", "path5", "path6"]
CLEAN_NUMERIC_FEATURES = [name for name in NUMERIC_FEATURES if name not in RARE_PATHS]

# Numeric features dropped during feature selection for collinearity or low importance.
EXCLUDED_NUMERIC_FEATURES = ["completed_info", "default_buyer", "favorite"]
MODEL_NUMERIC_FEATURES = [
    name for name in CLEAN_NUMERIC_FEATURES if name not in EXCLUDED_NUMERIC_FEATURES
]

# Category values after cleaning, and their one-hot features: feature name -> (column, value).
CLEAN_CATEGORY_VALUES = {
    "os": ("Android", "iOS"),
    "city": ("first", "others", "second"),
    "gender": ("female", "male"),
    "status": ("student", "worker"),
    "fromchannel": ("badchannel", "goodchannel", "iOS_plat", "normal", "op_channel"),
}
CLEAN_ONE_HOT_FEATURES = {
    f"{column}_{value}".lower(): (column, value)
    for column, values in CLEAN_CATEGORY_VALUES.items()
    for value in values
}

# One-hot features dropped during feature selection.
EXCLUDED_ONE_HOT_FEATURES = [
    "os_android",
    "city_first",
    "fromchannel_badchannel",
    "fromchannel_ios_plat",
    "fromchannel_normal",
    "fromchannel_op_channel",
]
MODEL_ONE_HOT_FEATURES = {
    name: spec
    for name, spec in CLEAN_ONE_HOT_FEATURES.items()
    if name not in EXCLUDED_ONE_HOT_FEATURES
}
MODEL_FEATURES = [*MODEL_NUMERIC_FEATURES, *MODEL_ONE_HOT_FEATURES]

# Features that retraining drops by default. One-hot names are ``<column>_<value>``, with case preserved.
DROPPED_FEATURES = (
    "favorite",
    "completed_info",
    "os_Android",
    "city_first",
    "fromchannel_op_channel",
    "fromchannel_iOS_plat",
    "fromchannel_badchannel",
)

# Quantile above which each count is an outlier. The thresholds are applied in this order.
OUTLIER_QUANTILES = {
    "signin": 0.999,
    "unsub": 0.999,
    "sub": 0.999,
    "purchase": 0.999,
    "share": 0.999,
    "favorite": 0.999,
    "read": 0.99,
}
