"""The cause and vehicle codes of the road-accident investigation form in force since July 2023."""

from pyspark.sql import DataFrame, SparkSession

from roadrisk.register.tables import build_cause_dimension, build_vehicle_dimension
from roadrisk.schema import SOURCE_SCHEMAS
from roadrisk.sources.literals import create_literal_df

# The form's cause codes and their labels. Gaps are numbers that the form does not use.
CAUSE_LABELS = {
    1: "違規超車",
    2: "爭(搶)道行駛",
    4: "逆向行駛",
    5: "未靠右行駛",
    8: "左轉彎未依規定",
    9: "右轉彎未依規定",
    10: "迴轉未依規定",
    11: "橫越道路不慎",
    12: "倒車未依規定",
    13: "超速駕駛",
    14: "未依規定減速",
    16: "未保持行車安全距離",
    17: "未保持行車安全間隔",
    18: "停車操作時未注意安全",
    19: "起步時未注意安全",
    20: "吸食違禁物駕駛",
    21: "酒醉（後）駕駛",
    22: "患病或服用藥物（疲勞）駕駛",
    24: "搶（闖）越平交道",
    27: "未依規定使用燈光",
    28: "暗處停車無燈光、標識",
    29: "夜間行駛無燈光設備",
    30: "裝載貨物不穩妥",
    31: "載運貨物超重",
    32: "超載人員",
    33: "載運貨物超長、寬、高",
    34: "裝卸貨物不當",
    35: "裝載未盡安全措施",
    36: "未待乘客安全上下而開車",
    37: "其他裝載不當",
    38: "違規（臨時）停車",
    39: "車輛拋錨未採安全措施",
    40: "開啟或關閉車門不當",
    42: "其他不當駕車行為",
    44: "尚未發現肇事因素（駕駛者）",
    45: "煞車失靈或故障",
    46: "方向操縱系統故障",
    47: "燈光系統故障",
    48: "車輪脫落或輪胎爆裂",
    49: "車輛零件脫落",
    50: "其他機件失靈或故障",
    53: "穿越道路未注意左右來車",
    54: "在道路上嬉戲或奔走不定",
    55: "未待車輛停妥而上下車",
    56: "上下車輛時未注意安全",
    57: "頭手伸出車外",
    58: "乘坐不當（慎）",
    59: "在道路上工作未設適當標識",
    60: "其他引起事故之疏失或行為",
    61: "路況危險無安全（警告）設施",
    62: "交通管制設施失靈或損毀",
    64: "平交道看守疏失或未放柵欄",
    65: "其他交通管制不當",
    66: "動物竄出",
    67: "尚未發現肇事因素（非駕駛者）",
    68: "危險駕駛",
    69: "未遵守依法令授權交通指揮人員之指揮",
    70: "車輛未依規定暫停讓行人先行",
    71: "有號誌路口，轉彎車未讓直行車先行",
    72: "無號誌路口，支線道未讓幹線道先行",
    73: "無號誌路口，少線道未讓多線道先行",
    74: "無號誌路口，轉彎車未讓直行車先行",
    75: "無號誌路口，左方車未讓右方車先行",
    76: "山路會車，靠山壁車未讓外緣車先行",
    77: "峻狹坡路會車，下坡車未讓上坡車先行",
    78: "行經圓環未依規定讓車",
    79: "未依規定避讓執行緊急任務車",
    80: "其他未依規定讓車",
    81: "闖紅燈直行",
    82: "闖紅燈右轉",
    83: "闖紅燈左轉（或迴轉）",
    84: "違反閃光號誌",
    85: "違反其他號誌",
    86: "違反遵行方向標誌（線）",
    87: "違反車輛專用標誌（線）",
    88: "違反行人專用標誌（線）",
    89: "違反禁止進入標誌",
    90: "違反禁止各種車輛進入標誌",
    91: "違反禁止會車標誌",
    92: "違反禁止迴轉或迴車標誌",
    93: "違反車輛改道標誌",
    94: "違反禁止超車標誌（線）",
    95: "違反禁止變換車道標線",
    96: "違反二段式左（右）轉標誌（線）",
    97: "違反禁行車種標誌（字）",
    98: "違反禁止左轉、右轉標誌",
    99: "違反其他標誌（線）禁制",
    100: "變換車道不當",
    101: "方向不定（不包括危險駕車）",
    102: "閃避不當（慎）",
    103: "多車道迴轉，未先駛入內側車道",
    104: "打瞌睡或疲勞駕駛",
    105: "飲食、抽菸、拿物品分心駕駛",
    106: "乘客、車上動物干擾分心駕駛",
    107: "觀看其他事故、活動、道路環境分心駕駛",
    108: "恍神、緊張、心不在焉分心駕駛",
    109: "使用車輛自動駕駛或先進駕駛輔助系統設備不符規定",
    110: "操作、觀看行車輔助或娛樂性顯示設備",
    111: "使用手持行動電話",
    112: "未保持平交道淨空",
    113: "車輛未停妥滑動致生事故",
    114: "發生事故後未採取安全措施",
    115: "被車輛輾壓之不明物體彈飛",
    116: "車輛或機械操作不當（慎）",
    117: "因光線、視線遮蔽致生事故",
    118: "跡證不足且無影像，無法釐清肇因",
    119: "肇事逃逸未查獲，無法查明肇因",
    120: "車輛附屬機具未盡安全措施",
    121: "未依標誌或標線穿越道路",
    122: "未依號誌或手勢指揮穿越道路",
    123: "未依規定行走地下道、天橋穿越道路",
    124: "搶（闖）越平交道",
    125: "事故發生時當事者逕自離開現場",
    126: "開啟或關閉車門不當",
    127: "指揮不當(包括未依法令授權)",
    128: "施工安全防護措施未依規定或未盡完善",
    129: "道路設施、植栽或其他裝置，倒塌或掉落",
    130: "物品滾滑行或飛掉落",
    131: "強風、暴雨、濃霧（煙）",
}

# The form's vehicle codes and their labels.
VEHICLE_LABELS = {
    "A01": "公營公車",
    "A02": "民營公車",
    "A03": "公營客運",
    "A04": "民營客運",
    "A05": "遊覽車",
    "A06": "自用大客車",
    "A11": "營業用大貨車",
    "A12": "自用大貨車",
    "A21": "營業用全聯結車",
    "A22": "自用全聯結車",
    "A31": "營業用半聯結車",
    "A32": "自用半聯結車",
    "A41": "營業用曳引車",
    "A42": "自用曳引車",
    "B01": "計程車",
    "B02": "租賃車",
    "B03": "自用小客車",
    "B11": "營業用小貨車",
    "B12": "自用小貨車",
    "B13": "租賃小貨車",
    "C01": "大型重型機車1(550C.C.以上)",
    "C02": "大型重型機車2(250-550C.C.)",
    "C03": "普通重型機車",
    "C04": "普通輕型機車",
    "C05": "小型輕型機車",
    "D01": "軍用大客車",
    "D02": "軍用載重車",
    "D03": "軍用小型車",
    "E01": "救護車",
    "E02": "消防車",
    "E03": "警備車",
    "E04": "工程車",
    "E05": "其他特種車",
    "F01": "腳踏自行車",
    "F02": "電動輔助自行車",
    "F03": "微型電動二輪車",
    "F04": "人力車",
    "F05": "獸力車",
    "F06": "其他慢車",
    "F07": "個人行動運具",
    "G01": "拼裝車",
    "G02": "農耕用車(或機械)",
    "G03": "動力機械",
    "G04": "拖車(架)",
    "G05": "火車",
    "G06": "其他車",
    "G07": "大眾捷運系統車輛",
    "H01": "行人",
    "H02": "乘客",
    "H03": "其他人",
    "H04": "輔助代步器材",
}


def official_causes(spark: SparkSession) -> DataFrame:
    return build_cause_dimension(
        create_literal_df(spark, CAUSE_LABELS.items(), SOURCE_SCHEMAS["cause_labels"])
    )


def official_vehicles(spark: SparkSession) -> DataFrame:
    return build_vehicle_dimension(
        create_literal_df(
            spark, VEHICLE_LABELS.items(), SOURCE_SCHEMAS["vehicle_labels"]
        )
    )
