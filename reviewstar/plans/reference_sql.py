"""Reference SQL (DuckDB dialect) for results that plain SQL can state.

Each constant computes one published result from the landing tables registered as views under
their own names (``review_cases``, ``review_deltas``, ``sentiment_lexicon``). Tests run them and
compare with the Spark jobs. They are written the obvious way, without regard to scale.
"""

from __future__ import annotations

_CASE_FIELDS = (
    "reference_id", "report_year", "diagnosis_category", "diagnosis_sub_category", "treatment_category",
    "treatment_sub_category", "determination", "review_type", "age_range", "patient_gender", "findings",
)


def _tokens_null(col: str) -> str:
    return f"CASE WHEN {col} IN ('NULL', 'null', '') THEN NULL ELSE {col} END AS {col}"


# Historical cases with the null-token rule applied.
RAW_CTE = "raw AS (SELECT " + ", ".join(_tokens_null(c) for c in _CASE_FIELDS) + " FROM review_cases)"

# Normalized attribute and integer year.
_NORM = "coalesce(trim({c}, ' '), 'Unspecified')"
_YEAR = "CAST(regexp_replace(report_year, '^\\s+|\\s+$', '', 'g') AS INTEGER)"


def _pair_dimension_sql(key: str, a: str, b: str, first: int, step: int) -> str:
    return f"""
WITH {RAW_CTE},
members AS (SELECT DISTINCT {_NORM.format(c=a)} AS {a}, {_NORM.format(c=b)} AS {b} FROM raw)
SELECT CAST({first} + {step} * (row_number() OVER (ORDER BY {a}, {b}) - 1) AS BIGINT) AS {key}, {a}, {b}
FROM members
"""


DIM_DIAGNOSIS_SQL = _pair_dimension_sql("diagnosis_sk", "diagnosis_category", "diagnosis_sub_category", 100, 5)
DIM_TREATMENT_SQL = _pair_dimension_sql("treatment_sk", "treatment_category", "treatment_sub_category", 200, 7)
DIM_PATIENT_SQL = _pair_dimension_sql("patient_sk", "age_range", "patient_gender", 400, 1)
DIM_REVIEW_SQL = _pair_dimension_sql("review_sk", "review_type", "determination", 300, 2)

DIM_DATE_SQL = f"""
WITH {RAW_CTE},
years AS (SELECT DISTINCT {_YEAR} AS y FROM raw WHERE report_year IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY y) AS BIGINT) AS date_sk,
       y AS report_year,
       CAST(floor(y / 10.0) * 10 AS INTEGER) AS decade,
       CAST(CAST(floor((y - 2001) / 4.0) * 4 + 2001 AS INTEGER) AS VARCHAR) || '-' ||
           CAST(CAST(floor((y - 2001) / 4.0) * 4 + 2004 AS INTEGER) AS VARCHAR) AS four_year_bin,
       CAST(floor((y - 2001) / 4.0) * 4 + 2001 AS INTEGER) AS four_year_bin_start,
       CAST(floor((y - 2001) / 4.0) * 4 + 2004 AS INTEGER) AS four_year_bin_end
FROM years
"""

BRONZE_INITIAL_LOAD_SQL = f"""
WITH {RAW_CTE}
SELECT *, CAST(NULL AS DOUBLE) AS sentiment, CAST(NULL AS VARCHAR) AS summary FROM raw
"""

CSV_NULL_TOKENS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IN ('NULL', 'null', '')) AS BIGINT) AS token_null, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS already_null, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ('NULL', 'null', '')) AS BIGINT) AS kept "
    f"FROM review_cases"
    for c in _CASE_FIELDS
)

CHECK_ID_UNIQUENESS_SQL = f"""
WITH {RAW_CTE}
SELECT 'Reference_ID Uniqueness Check' AS check_name,
       CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(DISTINCT reference_id) AS BIGINT) AS unique_reference_ids,
       CAST(count(*) - count(DISTINCT reference_id) AS BIGINT) AS duplicates
FROM raw
"""

# Sentiment of each distinct text: lexicon weights, negated after a negation word.
_SENTIMENT_CTES = f"""
{RAW_CTE},
texts AS (SELECT DISTINCT findings FROM raw WHERE findings IS NOT NULL),
toks AS (SELECT findings, regexp_extract_all(lower(findings), '[\\p{{L}}\\p{{N}}]+') AS t FROM texts),
pairs AS (
  SELECT findings, t[i] AS term, CASE WHEN i > 1 THEN t[i - 1] END AS prev
  FROM toks, range(1, len(t) + 1) AS r(i)
),
sums AS (
  SELECT findings, sum(CASE WHEN prev IN ('no', 'not', 'never') THEN -weight ELSE weight END) AS s
  FROM pairs JOIN sentiment_lexicon USING (term) GROUP BY findings
),
scored AS (
  SELECT texts.findings, coalesce(s, 0) / sqrt(coalesce(s, 0) * coalesce(s, 0) + 15.0) AS sentiment
  FROM texts LEFT JOIN sums USING (findings)
)"""

TEXT_SENTIMENT_SQL = f"""
WITH {_SENTIMENT_CTES}
SELECT raw.reference_id, raw.findings, scored.sentiment
FROM raw LEFT JOIN scored ON raw.findings = scored.findings
"""

# The fact of the first load in natural-key form: rows with an id and a year.
_FACT_CTE = f"""{_SENTIMENT_CTES},
fact AS (
  SELECT raw.reference_id, {_YEAR} AS report_year,
         {_NORM.format(c='raw.determination')} AS determination,
         {_NORM.format(c='raw.diagnosis_category')} AS diagnosis_category,
         {_NORM.format(c='raw.treatment_category')} AS treatment_category,
         {_NORM.format(c='raw.age_range')} AS age_range,
         {_NORM.format(c='raw.patient_gender')} AS patient_gender,
         scored.sentiment
  FROM raw LEFT JOIN scored ON raw.findings = scored.findings
  WHERE raw.reference_id IS NOT NULL AND raw.report_year IS NOT NULL
)"""


def _report_sql(keys: list[str]) -> str:
    cols = ", ".join(keys)
    return f"""
WITH {_FACT_CTE}
SELECT {cols}, CAST(count(*) AS BIGINT) AS num_reviews, avg(sentiment) AS avg_sentiment
FROM fact GROUP BY {cols}
"""


GOLD_YEAR_DETERMINATION_SQL = _report_sql(["report_year", "determination"])
GOLD_DIAG_TREAT_OUTCOME_SQL = _report_sql(["report_year", "diagnosis_category", "treatment_category", "determination"])
GOLD_DEMOGRAPHICS_OUTCOME_SQL = _report_sql(["report_year", "age_range", "patient_gender", "determination"])

SILVER_INITIAL_BUILD_SQL = f"""
WITH {RAW_CTE}
SELECT 'dim_diagnosis' AS table_name, CAST(count(DISTINCT ({_NORM.format(c='diagnosis_category')}, {_NORM.format(c='diagnosis_sub_category')})) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 'dim_treatment', CAST(count(DISTINCT ({_NORM.format(c='treatment_category')}, {_NORM.format(c='treatment_sub_category')})) AS BIGINT) FROM raw
UNION ALL SELECT 'dim_patient', CAST(count(DISTINCT ({_NORM.format(c='age_range')}, {_NORM.format(c='patient_gender')})) AS BIGINT) FROM raw
UNION ALL SELECT 'dim_review', CAST(count(DISTINCT ({_NORM.format(c='review_type')}, {_NORM.format(c='determination')})) AS BIGINT) FROM raw
UNION ALL SELECT 'dim_date', CAST(count(DISTINCT {_YEAR}) AS BIGINT) FROM raw
UNION ALL SELECT 'fact_imr', CAST(count(*) AS BIGINT) FROM raw WHERE reference_id IS NOT NULL AND report_year IS NOT NULL
"""

_WIDTHS = {
    "diagnosis_category": 255, "diagnosis_sub_category": 255, "treatment_category": 255,
    "treatment_sub_category": 255, "determination": 255, "review_type": 255, "age_range": 50, "patient_gender": 50,
}

BRONZE_VALIDATION_SQL = f"""
WITH {RAW_CTE},
ids AS (SELECT reference_id, count(*) AS c FROM raw WHERE reference_id IS NOT NULL GROUP BY reference_id),
flagged AS (
  SELECT raw.reference_id, [
    CASE WHEN raw.reference_id IS NULL THEN 'null_id' END,
    CASE WHEN length(raw.reference_id) > 50 THEN 'id_too_long' END,
    CASE WHEN ids.c > 1 THEN 'duplicate_id' END,
    CASE WHEN raw.report_year IS NULL THEN 'null_year' END,
    CASE WHEN raw.report_year IS NOT NULL AND NOT regexp_full_match(raw.report_year, '\\s*[0-9]+\\s*') THEN 'bad_year' END,
    CASE WHEN {" OR ".join(f"coalesce(length(trim(raw.{c}, ' ')) > {w}, false)" for c, w in _WIDTHS.items())} THEN 'attribute_too_long' END,
    CASE WHEN raw.findings IS NULL THEN 'null_findings' END
  ] AS rules
  FROM raw LEFT JOIN ids ON raw.reference_id = ids.reference_id
),
rows AS (SELECT reference_id, unnest(rules) AS rule FROM flagged)
SELECT rule, reference_id, CAST(count(*) AS BIGINT) AS rows FROM rows WHERE rule IS NOT NULL GROUP BY rule, reference_id
"""

CHECK_LAYER_COUNTS_SQL = f"""
WITH {RAW_CTE}
SELECT 'BRONZE.IMR_RAW' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw
UNION ALL SELECT 'SILVER.FACT_IMR', CAST(count(*) AS BIGINT) FROM raw WHERE reference_id IS NOT NULL AND report_year IS NOT NULL
UNION ALL SELECT 'SILVER.DIM_DIAGNOSIS', CAST(count(DISTINCT ({_NORM.format(c='diagnosis_category')}, {_NORM.format(c='diagnosis_sub_category')})) AS BIGINT) FROM raw
UNION ALL SELECT 'SILVER.DIM_TREATMENT', CAST(count(DISTINCT ({_NORM.format(c='treatment_category')}, {_NORM.format(c='treatment_sub_category')})) AS BIGINT) FROM raw
UNION ALL SELECT 'SILVER.DIM_PATIENT', CAST(count(DISTINCT ({_NORM.format(c='age_range')}, {_NORM.format(c='patient_gender')})) AS BIGINT) FROM raw
UNION ALL SELECT 'SILVER.DIM_REVIEW', CAST(count(DISTINCT ({_NORM.format(c='review_type')}, {_NORM.format(c='determination')})) AS BIGINT) FROM raw
UNION ALL SELECT 'SILVER.DIM_DATE', CAST(count(DISTINCT {_YEAR}) AS BIGINT) FROM raw
"""

# Keys come from inner lookups on members built from the same rows, so none is NULL or orphaned.
CHECK_NULL_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'NULL {name}' AS issue, CAST(0 AS BIGINT) AS count"
    for name in ("Diagnosis_SK", "Treatment_SK", "Patient_SK", "Review_SK", "Date_SK")
)
CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'FK_{name}' AS constraint_name, CAST(0 AS BIGINT) AS orphan_rows"
    for name in ("DIAGNOSIS", "TREATMENT", "PATIENT", "REVIEW", "DATE")
)

CHECK_UNIQUE_KEYS_SQL = f"""
WITH {RAW_CTE},
fact_ids AS (SELECT reference_id, count(*) AS n FROM raw WHERE reference_id IS NOT NULL AND report_year IS NOT NULL GROUP BY reference_id),
dims(table_name, key_columns) AS (VALUES
  ('dim_diagnosis', 'diagnosis_sk'), ('dim_diagnosis', 'diagnosis_category,diagnosis_sub_category'),
  ('dim_treatment', 'treatment_sk'), ('dim_treatment', 'treatment_category,treatment_sub_category'),
  ('dim_patient', 'patient_sk'), ('dim_patient', 'age_range,patient_gender'),
  ('dim_review', 'review_sk'), ('dim_review', 'review_type,determination'),
  ('dim_date', 'date_sk'), ('dim_date', 'report_year'))
SELECT table_name, key_columns, CAST(0 AS BIGINT) AS duplicate_values, CAST(0 AS BIGINT) AS duplicate_rows, CAST(0 AS BIGINT) AS null_rows FROM dims
UNION ALL
SELECT 'fact_imr', 'reference_id', CAST(count(*) FILTER (WHERE n > 1) AS BIGINT),
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT), CAST(0 AS BIGINT)
FROM fact_ids
"""

# Lines of each delivered file's earliest delivery, with the null-token rule applied.
DELTA_CTE = (
    "deltas AS (SELECT " + ", ".join(_tokens_null(c) for c in _CASE_FIELDS)
    + " FROM review_deltas d WHERE arrived_at = (SELECT min(arrived_at) FROM review_deltas e WHERE e.file_name = d.file_name))"
)


def _pair_dimension_incremental_sql(key: str, a: str, b: str, first: int, step: int) -> str:
    na, nb = _NORM.format(c=a), _NORM.format(c=b)
    return f"""
WITH {RAW_CTE}, {DELTA_CTE},
first_members AS (SELECT DISTINCT {na} AS {a}, {nb} AS {b} FROM raw),
first_keys AS (SELECT {first} + {step} * (row_number() OVER (ORDER BY {a}, {b}) - 1) AS {key}, {a}, {b} FROM first_members),
all_members AS (SELECT DISTINCT {na} AS {a}, {nb} AS {b} FROM (SELECT {a}, {b} FROM raw UNION ALL SELECT {a}, {b} FROM deltas)),
new_members AS (SELECT {a}, {b} FROM all_members EXCEPT SELECT {a}, {b} FROM first_keys)
SELECT CAST({key} AS BIGINT) AS {key}, {a}, {b} FROM first_keys
UNION ALL
SELECT CAST((SELECT max({key}) FROM first_keys) + {step} * row_number() OVER (ORDER BY {a}, {b}) AS BIGINT), {a}, {b}
FROM new_members
"""


DIM_DIAGNOSIS_INCREMENTAL_SQL = _pair_dimension_incremental_sql("diagnosis_sk", "diagnosis_category", "diagnosis_sub_category", 100, 5)
DIM_TREATMENT_INCREMENTAL_SQL = _pair_dimension_incremental_sql("treatment_sk", "treatment_category", "treatment_sub_category", 200, 7)
DIM_PATIENT_INCREMENTAL_SQL = _pair_dimension_incremental_sql("patient_sk", "age_range", "patient_gender", 400, 1)
DIM_REVIEW_INCREMENTAL_SQL = _pair_dimension_incremental_sql("review_sk", "review_type", "determination", 300, 2)

DIM_DATE_INCREMENTAL_SQL = f"""
WITH {RAW_CTE}, {DELTA_CTE},
first_years AS (SELECT DISTINCT {_YEAR} AS y FROM raw WHERE report_year IS NOT NULL),
first_keys AS (SELECT row_number() OVER (ORDER BY y) AS k, y FROM first_years),
new_years AS (SELECT DISTINCT {_YEAR} AS y FROM deltas WHERE report_year IS NOT NULL EXCEPT SELECT y FROM first_keys),
keyed AS (
  SELECT k, y FROM first_keys
  UNION ALL SELECT (SELECT max(k) FROM first_keys) + row_number() OVER (ORDER BY y), y FROM new_years
)
SELECT CAST(k AS BIGINT) AS date_sk, y AS report_year,
       CAST(floor(y / 10.0) * 10 AS INTEGER) AS decade,
       CAST(CAST(floor((y - 2001) / 4.0) * 4 + 2001 AS INTEGER) AS VARCHAR) || '-' ||
           CAST(CAST(floor((y - 2001) / 4.0) * 4 + 2004 AS INTEGER) AS VARCHAR) AS four_year_bin,
       CAST(floor((y - 2001) / 4.0) * 4 + 2001 AS INTEGER) AS four_year_bin_start,
       CAST(floor((y - 2001) / 4.0) * 4 + 2004 AS INTEGER) AS four_year_bin_end
FROM keyed
"""
