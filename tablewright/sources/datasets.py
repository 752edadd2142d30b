"""Schemas of the public-statistics extracts that the jobs read: columns, CSV headers and declared sizes.

All datasets except ``FIRMS`` and ``FOOTFALL_PICKS`` also have a unique ``row_id`` that gives their source order.
"""

from __future__ import annotations

from tablewright.schema import ROW_ID, Field, TableSchema

_SEXES = {"male": "남자", "female": "여자"}
_FOOTFALL_COUNTS = tuple(
    Field(f"{sex}_{decade}", "bigint", f"{title}{decade}대")
    for sex, title in _SEXES.items()
    for decade in (10, 20, 30, 40, 50)
)
FOOTFALL = TableSchema(
    "footfall",
    (
        Field("site_id", "bigint", required=False),
        Field("counted_at", "timestamp_ntz", required=False),
        *_FOOTFALL_COUNTS,
    ),
)
FOOTFALL_COUNT_COLUMNS = tuple(field.name for field in _FOOTFALL_COUNTS)

FOOTFALL_PICKS = TableSchema(
    "footfall_picks", (Field(ROW_ID, "bigint"), Field("reason"))
)

POLLUTANT_COLUMNS = ("so2", "no2", "co", "o3", "pm10")
AIR_READINGS = TableSchema(
    "air_readings",
    (
        Field("station_id", "bigint", required=False),
        Field("measured_at", "timestamp_ntz", required=False),
        *(Field(name, "double", name.upper()) for name in POLLUTANT_COLUMNS),
    ),
)

SPRING_MEASURE_COLUMNS = ("bacteria", "nitrate")
SPRING_TESTS = TableSchema(
    "spring_tests",
    (
        Field("serial_no", "bigint", "연번"),
        Field("spring_name", "string", "약수터명", required=False),
        Field("verdict", "string", "적합"),
        Field("bacteria", "double", "일반세균"),
        Field("nitrate", "double", "질산성질소"),
    ),
)

PORT_MEASURE_COLUMNS = ("in_ships", "in_tons", "out_ships", "out_tons")
PORT_TRAFFIC = TableSchema(
    "port_traffic",
    (
        Field("port", "string", "항만", size=20),
        Field("in_ships", "bigint", "입항선박수", size=5),
        Field("in_tons", "bigint", "입항선박톤수", size=10),
        Field("out_ships", "bigint", "출항선박수", size=5),
        Field("out_tons", "bigint", "출항선박톤수", size=10),
    ),
    primary_key="port",
)

FIRMS = TableSchema(
    "firms",
    (
        Field("firm_name", required=False),
        Field("city", "string", "시군", size=10),
        Field("designation", "string", "지정구분", size=20),
        Field("industry", required=False),
        Field("listed_year", "bigint", required=False),
        Field("products", required=False),
    ),
)

UNIVERSITY_COUNT_COLUMNS = ("enrolled", "attending", "on_leave", "faculty")
UNIVERSITIES = TableSchema(
    "universities",
    (
        Field("school_type", "string", "학제", size=40),
        Field("school_name", "string", "학교명", size=100),
        Field("province", "string", "지역", size=10),
        Field("founder", "string", "설립", size=20),
        Field("enrolled", "bigint", "재적학생수", size=8),
        Field("attending", "bigint", "재학생수", size=8),
        Field("on_leave", "bigint", "휴학생수", size=8),
        Field("faculty", "bigint", "총장및전임교원수", size=8),
    ),
)

FLOWER_MEASURE_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
FLOWERS = TableSchema(
    "flowers",
    (
        *(Field(name, "double") for name in FLOWER_MEASURE_COLUMNS),
        Field("species", "string", "class"),
    ),
)

_RATIO_FIELDS = (
    Field("return_on_capital", "double", "총자본순이익률"),
    Field("return_on_equity", "double", "자기자본순이익률"),
    Field("equity_ratio", "double", "자기자본비율"),
    Field("debt_ratio", "double", "부채비율"),
    Field("equity_turnover", "double", "자기자본회전율"),
)
BROKER_RATIOS = TableSchema(
    "broker_ratios",
    (
        Field("broker_name", required=False),
        Field("fiscal_year", "bigint", required=False),
        *_RATIO_FIELDS,
    ),
)
RATIO_COLUMNS = tuple(field.name for field in _RATIO_FIELDS)

INDICATOR_COLUMNS = tuple(f"sc{number}" for number in range(1, 13))
EMPLOYMENT_RATE = "tc"
# The names under which the indicators and the employment rate are published.
INDICATOR_TITLES = {
    "sc1": "학생충원율",
    "sc2": "중도탈락학생비율",
    "sc3": "1인당장학금",
    "sc4": "장학금수혜율",
    "sc5": "학자금대출 이용학생비율",
    "sc6": "학생1인당 교육비",
    "sc7": "전임교원1인당 학생수",
    "sc8": "전임교원강의담당비율",
    "sc9": "업체당 실습학생수평균",
    "sc10": "현장실습이수율",
    "sc11": "캡스톤디자인이수비율",
    "sc12": "캡스톤디자인학생당지원금액",
    "tc": "취업률",
}
COLLEGE_INDICATORS = TableSchema(
    "college_indicators",
    (
        Field("province", required=False),
        *(Field(name, "double") for name in (*INDICATOR_COLUMNS, EMPLOYMENT_RATE)),
    ),
)

CSV_LINES = TableSchema(
    "csv_lines",
    (
        Field("line_id", "bigint"),
        Field("dataset"),
        Field("file_name"),
        Field("line_bytes", "binary"),
    ),
)

# The schema of each dataset that is ingested as raw CSV lines.
CSV_DATASET_SCHEMAS = {
    "ports": PORT_TRAFFIC,
    "universities": UNIVERSITIES,
    "springs": SPRING_TESTS,
}
