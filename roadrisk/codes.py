"""Code lookups from the accident investigation form, and the groupings derived from them."""

# The Minguo calendar counts years from 1912.
MINGUO_OFFSET = 1911

# Highest legal speed limit in km/h; larger values are data entry errors.
MAX_SPEED_LIMIT = 110

# The four six-hour periods of the day.
PREDAWN = "清晨 (00:00-05:59)"
MORNING = "上午 (06:00-11:59)"
AFTERNOON = "下午 (12:00-17:59)"
NIGHT = "夜晚 (18:00-23:59)"

# Weekday names, Monday first.
WEEKDAY_NAMES = ("星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日")

# Severity classes: A1 is a death within 24 hours, A2 an injury or a later death.
SEVERITY_CLASSES = {1: "A1", 2: "A2"}

# Weather codes used on the form.
RAIN = 6
WEATHER_LABELS = {
    1: "颱風",
    2: "強風",
    3: "風沙",
    4: "霧或煙",
    5: "雪",
    6: "雨",
    7: "陰",
    8: "晴",
    9: "其他",
}

# Gender codes used on the form; only the first two describe an identified person.
MALE = 1
FEMALE = 2
GENDER_LABELS = {
    1: "男性",
    2: "女性",
    3: "非自然人（物/動物等）",
    4: "肇事逃逸尚未查獲",
    5: "其他",
}

# "No fault found" cause codes, for parties inside or outside a vehicle.
UNKNOWN_CAUSE_CODES = (44, 67)

# Age bands used in reports, keyed by inclusive lower bound.
AGE_BANDS = {0: "未滿18歲", 18: "18-30歲", 31: "31-45歲", 46: "46-60歲", 61: "60歲以上"}

# Vehicle categories, keyed by the two-character prefix of the vehicle code.
VEHICLE_CATEGORIES = {
    "A0": "大客車",
    "A1": "大貨車",
    "A2": "聯結車",
    "A3": "聯結車",
    "A4": "曳引車",
    "B0": "小客車",
    "B1": "小貨車",
    "C0": "機車",
    "D0": "軍車",
    "E0": "特種車",
    "F0": "慢車",
    "H0": "人（行人/乘客）",
}
OTHER_VEHICLE = "其他車"
PASSENGER_CAR = "小客車"
ALL_CATEGORIES = tuple(sorted({*VEHICLE_CATEGORIES.values(), OTHER_VEHICLE}))

# Categories in each vehicle group of the fatality models. Fatalities are rare, so small categories are merged.
VEHICLE_GROUPS = {
    "機車": ("機車",),
    "小客車": ("小客車",),
    "小貨車": ("小貨車",),
    "大型車": ("大客車", "大貨車", "聯結車", "曳引車"),
    "慢車": ("慢車",),
    "其他": ("人（行人/乘客）", "其他車", "特種車", "軍車"),
}
