"""Reference SQL (DuckDB dialect) for the reports, used by tests to compute expected results."""

from carelake.fhir.sql import STAGED_PATIENTS
from carelake.functions.sql import LAKE_PATIENTS, PARTIAL_DATE_PATTERN, bin_start, day

PATIENTS_WITH_AGE = f"(SELECT *, year(birth_date)::INT AS birth_year, (2024 - year(birth_date))::INT AS age FROM {LAKE_PATIENTS})"

TOTAL_PATIENTS = "SELECT count(*) AS total_patients FROM patients"

AVERAGE_AGE = f"SELECT avg(age) AS average_age FROM {PATIENTS_WITH_AGE}"

AVERAGE_AGE_TEXT = f"SELECT avg(age)::VARCHAR::DECIMAL(18,1)::VARCHAR AS shown FROM {PATIENTS_WITH_AGE}"

BIRTH_YEARS = f"SELECT patient_id, birth_date, birth_year FROM {PATIENTS_WITH_AGE}"

PATIENT_AGES = f"SELECT patient_id, birth_date, age FROM {PATIENTS_WITH_AGE}"

GENDER_DISTRIBUTION = f"""
    SELECT "GENDER", count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM {LAKE_PATIENTS} GROUP BY 1"""

AGE_HISTOGRAM = f"""
    WITH widths AS (
        SELECT unnest([1, 2, 5, 10, 20, 50, 100, 200, 500, 1000]) AS w, min(age) AS low, max(age) AS high FROM {PATIENTS_WITH_AGE}
    ), binned AS (
        SELECT age, (SELECT min(w) FROM widths WHERE floor(high / w) - floor(low / w) < 20) AS w
        FROM {PATIENTS_WITH_AGE} WHERE age IS NOT NULL)
    SELECT (floor(age / w) * w)::BIGINT AS bin_start, (floor(age / w) * w + w)::BIGINT AS bin_end, count(*) AS n
    FROM binned GROUP BY ALL"""

DEMOGRAPHICS_REPORT = f"""
    SELECT 'total' AS section, 'patients' AS label, count(*)::DOUBLE AS value, NULL::DOUBLE AS share,
        NULL::VARCHAR AS shown
    FROM patients
    UNION ALL SELECT 'average_age', 'mean', ({AVERAGE_AGE}), NULL, ({AVERAGE_AGE_TEXT})
    UNION ALL SELECT 'gender', gender, n, share, NULL FROM ({GENDER_DISTRIBUTION})
    UNION ALL SELECT 'age', bin_start || '..' || bin_end, n, NULL, NULL FROM ({AGE_HISTOGRAM})"""

PATIENT_PREVIEW = f"SELECT * EXCLUDE (birth_year) FROM {PATIENTS_WITH_AGE} ORDER BY ALL NULLS LAST LIMIT 100"

DEMOGRAPHICS_CUBE = f"""
    SELECT grouping(gender, race, age_band)::INT AS level, gender AS gender, race AS race, age_band,
        count(*) AS patients, avg(age) AS average_age, count(*) / ({TOTAL_PATIENTS}) AS share
    FROM (SELECT *, {bin_start("age", 10)} AS age_band FROM {PATIENTS_WITH_AGE})
    GROUP BY CUBE (gender, race, age_band) HAVING count(*) > 0"""

FHIR_AGE_PYRAMID = f"""
    WITH counts AS (
        SELECT gender, CASE WHEN regexp_full_match(birth_date, {PARTIAL_DATE_PATTERN}) OR {day("birth_date")} IS NOT NULL
            THEN {bin_start("2024 - try_cast(left(birth_date, 4) AS INT)", 5)} END AS age_band, count(*) AS patients
        FROM {STAGED_PATIENTS} GROUP BY ALL)
    SELECT *, patients / sum(patients) OVER () AS share,
        patients / sum(patients) OVER (PARTITION BY gender) AS share_of_gender
    FROM counts"""
