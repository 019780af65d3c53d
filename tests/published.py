"""Export contract for downstream consumers, defined separately from the library so tests catch breaking changes."""

# Each report's SQL query name, file name and header row.
REPORT_FILES = {
    "monthly": (
        "monthly_report",
        "月份統計",
        "發生月,事故件數,死亡人數,受傷人數,傷亡總計,平均傷亡/件",
    ),
    "time-periods": ("period_report", "時段統計", "時段,事故件數,佔比(%)"),
    "hourly": ("hourly_report", "每小時統計", "發生時,事故件數,佔比(%)"),
    "districts": (
        "district_report",
        "行政區統計",
        "行政區,事故件數,死亡人數,受傷人數,佔比(%),累積佔比(%)",
    ),
    "causes": (
        "cause_report",
        "肇因統計",
        "肇因碼,肇因描述,事故件數,佔比(%),累積佔比(%)",
    ),
    "vehicles": ("vehicle_report", "車種統計", "車種代碼,車種名稱,涉入件數,佔比(%)"),
    "cause-vehicle-cross": (
        "cause_vehicle_report",
        "肇因車種交叉統計",
        "肇因碼,肇因描述,排名,車種代碼,車種名稱,涉入人次,佔該肇因比例(%)",
    ),
    "gender": ("gender_report", "性別統計", "性別代碼,性別,人數,佔比(%)"),
    "age": ("age_report", "年齡統計", "年齡組,人數,佔比(%)"),
    "weather": (
        "rain_report",
        "天氣月份統計",
        "發生月,事故件數,雨天事故件數,雨天佔比(%)",
    ),
}

# Header rows of the model and detail exports.
MODEL_FILES = {
    "卡方檢定結果": "檢定,卡方值,自由度,p值,Cramér's V,顯著(α=0.05)",
    "邏輯迴歸_勝算比": "變項,係數,勝算比(OR),OR 95%CI下界,OR 95%CI上界,p值",
}
DETAIL_HEADER = "日期,時,行政區,地點,類別,死亡(24h),死亡(2-30日),受傷,肇因（第一當事人）,車種（第一當事人）,天候代碼"
