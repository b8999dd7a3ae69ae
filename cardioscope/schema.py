"""Column names, wire names and Spark schemas of the survey record.

A survey record carries 19 answers.  On the wire (CSV headers, JSON messages)
they use the questionnaire's field names; inside Spark tables they use
snake_case names.  Both lists below are in the questionnaire's field order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 answers in questionnaire order: (wire name, table name, is numeric).
ANSWER_FIELDS = [
    ("General_Health", "general_health", False),
    ("Checkup", "checkup", False),
    ("Exercise", "exercise", False),
    ("Heart_Disease", "heart_disease", False),
    ("Skin_Cancer", "skin_cancer", False),
    ("Other_Cancer", "other_cancer", False),
    ("Depression", "depression", False),
    ("Diabetes", "diabetes", False),
    ("Arthritis", "arthritis", False),
    ("Sex", "sex", False),
    ("Age_Category", "age_category", False),
    ("Height_(cm)", "height_cm", True),
    ("Weight_(kg)", "weight_kg", True),
    ("BMI", "bmi", True),
    ("Smoking_History", "smoking_history", False),
    ("Alcohol_Consumption", "alcohol_consumption", True),
    ("Fruit_Consumption", "fruit_consumption", True),
    ("Green_Vegetables_Consumption", "green_vegetables_consumption", True),
    ("FriedPotato_Consumption", "fried_potato_consumption", True),
]

WIRE_NAMES = [w for w, _, _ in ANSWER_FIELDS]
ANSWERS = [c for _, c, _ in ANSWER_FIELDS]
TEXT_ANSWERS = [c for _, c, numeric in ANSWER_FIELDS if not numeric]
NUMERIC_ANSWERS = [c for _, c, numeric in ANSWER_FIELDS if numeric]
WIRE_TO_COLUMN = {w: c for w, c, _ in ANSWER_FIELDS}
COLUMN_TO_WIRE = {c: w for w, c, _ in ANSWER_FIELDS}

LABEL = "heart_disease"
BMI = "bmi"
AGE = "age_category"

# The standard spellings of text answers, as the questionnaire offers them.
YES_NO = ["Yes", "No"]
STANDARD_ANSWERS = {
    "general_health": ["Excellent", "Very Good", "Good", "Fair", "Poor"],
    "checkup": ["Past year", "1-2 years ago", "2-5 years ago", "5+ years ago", "Never"],
    "sex": ["Female", "Male"],
    "age_category": ["18-24", *(f"{age}-{age + 4}" for age in range(25, 80, 5)), "80+"],
    "diabetes": ["No", "Yes", "No, borderline", "Yes, during pregnancy only"],
    **{name: YES_NO for name in ("exercise", "heart_disease", "skin_cancer", "other_cancer", "depression",
                                 "arthritis", "smoking_history")},
}

# Bookkeeping columns of the stored history: key, site and the two clocks.
RECORD_KEYS = ["record_id", "site_code", "collected_at", "arrived_at"]
RECORD_COLUMNS = RECORD_KEYS + ANSWERS

# The ten dashboard facets, in the order the dashboard lists its menus.
FACETS = [
    "age_category", "sex", "general_health", "smoking_history", "exercise",
    "skin_cancer", "other_cancer", "depression", "diabetes", "arthritis",
]

# The four monthly consumption measures shown on the risk-profile bars,
# with the short names used in summary column names.
CONSUMPTION = [
    ("alcohol_consumption", "alcohol"),
    ("fruit_consumption", "fruit"),
    ("green_vegetables_consumption", "green_vegetables"),
    ("fried_potato_consumption", "fried_potato"),
]

# Variables of the exploration correlation matrix.
CORRELATION_VARIABLES = ["bmi"] + [c for c, _ in CONSUMPTION]

# Eleven categorical model inputs, in the order the indexer codes them.
CATEGORICAL_FEATURES = [
    "general_health", "checkup", "sex", "age_category", "smoking_history", "exercise",
    "skin_cancer", "other_cancer", "depression", "diabetes", "arthritis",
]

# The 18 feature-vector slots in model order: category codes and raw numbers.
FEATURE_SLOTS = [
    ("general_health", True), ("checkup", True), ("exercise", True), ("skin_cancer", True),
    ("other_cancer", True), ("depression", True), ("diabetes", True), ("arthritis", True),
    ("sex", True), ("age_category", True), ("height_cm", False), ("weight_kg", False),
    ("bmi", False), ("smoking_history", True), ("alcohol_consumption", False),
    ("fruit_consumption", False), ("green_vegetables_consumption", False),
    ("fried_potato_consumption", False),
]
FEATURE_NAMES = [f"{c}_idx" if coded else c for c, coded in FEATURE_SLOTS]

# Columns of the exported prediction report, wire names, in report order.
REPORT_COLUMNS = [
    "General_Health", "Checkup", "Sex", "Age_Category", "BMI", "Smoking_History",
    "Alcohol_Consumption", "Heart_Disease", "Fruit_Consumption",
    "Green_Vegetables_Consumption", "Exercise",
]
PREDICTED_LABEL = "Predicted_Heart_Disease"


def answer_fields(wire: bool = False) -> list[T.StructField]:
    """StructFields of the 19 answers, under wire or table names."""
    return [
        T.StructField(w if wire else c, T.DoubleType() if numeric else T.StringType(), True)
        for w, c, numeric in ANSWER_FIELDS
    ]


ANSWER_SCHEMA = T.StructType(answer_fields())
WIRE_SCHEMA = T.StructType(answer_fields(wire=True))

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("site_code", T.StringType(), True),
        T.StructField("collected_at", T.TimestampType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
    + answer_fields()
)

# A message payload: the 19 wire fields plus the producer's record id and the time of the answers.
MESSAGE_PAYLOAD_SCHEMA = T.StructType(
    answer_fields(wire=True)
    + [T.StructField("record_id", T.LongType(), True), T.StructField("collected_at", T.StringType(), True)]
)

# Record layout of a Kafka topic, as the Kafka source returns it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name in ("BMI", "Alcohol_Consumption",
                                                       "Fruit_Consumption",
                                                       "Green_Vegetables_Consumption")
                      else T.StringType(), True)
        for name in REPORT_COLUMNS
    ]
    + [T.StructField(PREDICTED_LABEL, T.StringType(), True)]
)
