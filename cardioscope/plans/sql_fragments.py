"""Shared SQL text for the reference SQL of the jobs (portable SQL, DuckDB-tested)."""

from cardioscope.schema import ANSWER_FIELDS

# Rows with every answer present (NaN counts as missing in numbers) and a
# plausible BMI, as the cleaning step keeps them.
CLEANED_WHERE = " AND ".join(
    [f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if numeric else "") for _, c, numeric in ANSWER_FIELDS]
    + ["bmi > 10 AND bmi < 60"]
)

# Age-band midpoint of age_category, first matching band wins, else 80.
AGE_MIDPOINT_SQL = """CASE
  WHEN contains(age_category, '18-24') THEN 21 WHEN contains(age_category, '25-29') THEN 27
  WHEN contains(age_category, '30-34') THEN 32 WHEN contains(age_category, '35-39') THEN 37
  WHEN contains(age_category, '40-44') THEN 42 WHEN contains(age_category, '45-49') THEN 47
  WHEN contains(age_category, '50-54') THEN 52 WHEN contains(age_category, '55-59') THEN 57
  WHEN contains(age_category, '60-64') THEN 62 WHEN contains(age_category, '65-69') THEN 67
  WHEN contains(age_category, '70-74') THEN 72 WHEN contains(age_category, '75-79') THEN 77
  ELSE 80 END"""

RECORD_COLUMNS_SQL = ", ".join(
    ["record_id", "site_code", "collected_at", "arrived_at"] + [c for _, c, _ in ANSWER_FIELDS]
)
