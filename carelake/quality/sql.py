"""Reference SQL (DuckDB dialect) for the quality checks and profiles, used by tests to compute expected results."""

from carelake.fhir.sql import FHIR_ENCOUNTERS, STAGED_PATIENTS
from carelake.functions.sql import (
    PARTIAL_DATE_PATTERN,
    DEDUPLICATED_PATIENTS,
    IS_NUMERIC_READING,
    DISTINCT_ENCOUNTERS,
    day,
    to_utc,
)
from carelake.ingest.patients import EXPORT_HEADERS
from carelake.quality.consistency import ACCEPTED_VALUES, FOREIGN_KEYS
from carelake.quality.volumes import EXPORTS, FEEDS

CHECK_UNIQUE = f"""
    SELECT patient_id, count(*) AS n, count(DISTINCT bundle_id) AS bundles, min(bundle_id) AS first_bundle_id
    FROM {STAGED_PATIENTS} WHERE patient_id IS NOT NULL GROUP BY 1 HAVING n > 1"""

CHECK_NOT_NULL = f"""
    SELECT bundle_id, entry_index, sender, birth_date, last_name, first_name, gender
    FROM {STAGED_PATIENTS} WHERE patient_id IS NULL"""

CHECK_COLUMN_TYPE = f"""
    SELECT 'birth_date' AS column_name, 'date' AS expected, 'string' AS actual, false AS passed,
        count(birth_date) - count({day("birth_date")}) AS unconvertible
    FROM {STAGED_PATIENTS}"""

QUALITY_REPORT = f"""
    WITH models AS (
        SELECT unnest(['text', 'typed']) AS model
    ), results AS (
        SELECT model, 'unique' AS check_name, 'patient_id' AS column_name,
            (SELECT count(*) FROM ({CHECK_UNIQUE})) AS failures
        FROM models
        UNION ALL SELECT model, 'not_null', 'patient_id', (SELECT count(*) FROM ({CHECK_NOT_NULL})) FROM models
        UNION ALL SELECT model, 'column_type', 'birth_date', (model = 'text')::BIGINT FROM models)
    SELECT *, failures = 0 AS passed FROM results"""

CHECK_RELATIONSHIPS = " UNION ALL ".join(
    f"""SELECT '{key.table}' AS child_table, '{key.column}' AS child_column, count(*) AS child_rows,
        count(*) - count(v) AS null_rows, count(v) FILTER (orphan) AS orphan_rows,
        count(DISTINCT v) FILTER (orphan) AS orphan_values, orphan_rows = 0 AS passed
    FROM (
        SELECT {key.column} AS v, NOT EXISTS (FROM {key.parent} p WHERE p.id = c.{key.column}) AS orphan
        FROM {key.table} c)"""
    for key in FOREIGN_KEYS
)

CHECK_ACCEPTED_VALUES = f"WITH fhir_patients AS {STAGED_PATIENTS} " + " UNION ALL ".join(
    f"""SELECT '{source}' AS source, '{column}' AS column_name, {column} AS value, count(*) AS n,
        count(*) / (SELECT count(*) FROM {source}) AS share
    FROM {source} WHERE {column} NOT IN {accepted} GROUP BY {column}"""
    for (source, column), accepted in ACCEPTED_VALUES.items()
)

ENCOUNTER_RULE_VIOLATIONS = f"""
    SELECT * FROM (
        SELECT id AS encounter_id, unnest([
            CASE WHEN stop_time < start_time THEN 'stop_before_start' END,
            CASE WHEN {to_utc("start_time")}::DATE < born THEN 'before_birth' END,
            CASE WHEN {to_utc("start_time")}::DATE > died THEN 'after_death' END,
            CASE WHEN total_claim_cost < 0 THEN 'negative_cost' END,
            CASE WHEN payer_coverage > total_claim_cost THEN 'over_covered' END]) AS rule, patient
        FROM {DISTINCT_ENCOUNTERS} LEFT JOIN {DEDUPLICATED_PATIENTS} USING (patient))
    WHERE rule IS NOT NULL"""

CSV_FHIR_RECONCILIATION = f"""
    WITH both_sides AS (
        SELECT id AS patient_id, true AS is_csv, birthdate, last_name,
            CASE gender WHEN 'F' THEN 'female' WHEN 'M' THEN 'male' WHEN 'U' THEN 'unknown' ELSE gender END AS gender
        FROM patients
        UNION ALL SELECT patient_id, false, birth_date, last_name, gender FROM {STAGED_PATIENTS})
    SELECT patient_id, count(*) FILTER (is_csv) AS csv_rows, count(*) FILTER (NOT is_csv) AS fhir_rows,
        count(DISTINCT nullif(birthdate, '')) > 1 AS birth_conflict,
        count(DISTINCT nullif(last_name, '')) > 1 AS name_conflict,
        count(DISTINCT nullif(gender, '')) > 1 AS gender_conflict,
        CASE WHEN fhir_rows = 0 THEN 'csv_only' WHEN csv_rows = 0 THEN 'fhir_only'
            WHEN birth_conflict OR name_conflict OR gender_conflict THEN 'conflict' ELSE 'agree' END AS status
    FROM both_sides WHERE patient_id <> '' GROUP BY 1"""

BIRTH_DATE_AUDIT = rf"""
    WITH texts AS (
        SELECT 'patients' AS source, birthdate FROM patients
        UNION ALL SELECT 'patient_updates', birthdate FROM patient_updates WHERE change_kind = 'upsert'
        UNION ALL SELECT 'fhir_bundles', birth_date FROM {STAGED_PATIENTS})
    SELECT source,
        CASE WHEN coalesce(birthdate, '') = '' THEN 'missing'
            WHEN {day("birthdate")} <= DATE '2024-12-31' THEN 'valid'
            WHEN {day("birthdate")} IS NOT NULL THEN 'future'
            WHEN regexp_full_match(birthdate, {PARTIAL_DATE_PATTERN}) THEN 'partial'
            WHEN regexp_full_match(birthdate, '\d\d\d\d-\d\d-\d\d') THEN 'impossible' ELSE 'malformed' END AS form,
        count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM texts GROUP BY 1, 2"""

PATIENT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
        count(v) - count(filled) AS empty_count, count(DISTINCT filled) AS distinct_count,
        count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_count, min(length(filled))::INT AS min_length,
        max(length(filled))::INT AS max_length, first(filled ORDER BY n DESC, filled) AS top_value,
        coalesce(max(n), 0) AS top_count
    FROM (
        SELECT *, count(filled) OVER (PARTITION BY v) AS n
        FROM (SELECT {name} AS v, nullif({name}, '') AS filled FROM patients))"""
    for name in EXPORT_HEADERS
)

OBSERVATION_OUTLIERS = f"""
    WITH readings AS (
        SELECT patient, observed_at, code, units, try_cast(value_text AS DECIMAL(20,6)) AS value
        FROM observations WHERE {IS_NUMERIC_READING}
    ), quartiles AS (
        SELECT code, units, list(value ORDER BY value)[ceil(count(*) / 4)::BIGINT] AS q1,
            list(value ORDER BY value)[ceil(3 * count(*) / 4)::BIGINT] AS q3
        FROM readings GROUP BY 1, 2)
    SELECT readings.*, (q1 - 3 * (q3 - q1))::DECIMAL(20,6) AS low_fence,
        (q3 + 3 * (q3 - q1))::DECIMAL(20,6) AS high_fence
    FROM readings JOIN quartiles USING (code, units) WHERE value NOT BETWEEN low_fence AND high_fence"""

SOURCE_FRESHNESS = f"""
    WITH feeds AS (
        SELECT 'encounters' AS source, received_at, stop_time AS happened FROM encounters
        UNION ALL SELECT 'observations', received_at, observed_at FROM observations
        UNION ALL SELECT 'patient_updates', received_at, changed_at FROM patient_updates
    ), lags AS (
        SELECT *, micros // 1000000 - (micros % 1000000 < 0)::INT AS lag
        FROM (SELECT *, epoch_us(received_at) - epoch_us(happened) AS micros FROM feeds))
    SELECT source, date_trunc('month', {to_utc("received_at")})::DATE AS received_month, count(*) AS row_count,
        count(*) - count(lag) AS undated, count(*) FILTER (lag > 86400) AS late,
        list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
        list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag, max(lag) AS max_lag
    FROM lags GROUP BY 1, 2"""

ENCOUNTER_RECONCILIATION = f"""
    WITH sides AS (
        SELECT id, patient, organization, start_time, true AS is_csv FROM encounters
        UNION ALL SELECT encounter_id, patient_id, organization_id, start_time, false FROM ({FHIR_ENCOUNTERS}))
    SELECT id AS encounter_id, count(*) FILTER (is_csv) AS csv_rows, count(*) FILTER (NOT is_csv) AS fhir_rows,
        count(DISTINCT nullif(patient, '')) > 1 AS patient_conflict,
        count(DISTINCT nullif(organization, '')) > 1 AS organization_conflict,
        count(DISTINCT floor(epoch_us(start_time) / 1000000)) > 1 AS start_conflict,
        CASE WHEN fhir_rows = 0 THEN 'csv_only' WHEN csv_rows = 0 THEN 'fhir_only'
            WHEN patient_conflict OR organization_conflict OR start_conflict THEN 'conflict' ELSE 'agree' END AS status
    FROM sides WHERE id <> '' GROUP BY id"""

_ARRIVALS = " UNION ALL ".join(
    f"SELECT '{name}' AS source, received_at FROM {name}" for name in FEEDS
)

FEED_VOLUME_ANOMALIES = f"""
    WITH arrivals AS (
        SELECT source, {to_utc("received_at")}::DATE AS received_date, 1 AS arrived FROM ({_ARRIVALS})
    ), calendar AS (
        SELECT source, since + unnest(range(until - since + 1))::INT AS received_date
        FROM (SELECT source, min(received_date) AS since, max(received_date) AS until FROM arrivals GROUP BY 1)
    ), days AS (
        SELECT source, received_date, count(arrived) AS n
        FROM calendar LEFT JOIN arrivals USING (source, received_date) GROUP BY 1, 2
    ), baselines AS (
        SELECT *, count(*) OVER earlier AS seen, sum(n) OVER earlier AS total, sum(n * n) OVER earlier AS squares
        FROM days
        WINDOW earlier AS (PARTITION BY source ORDER BY received_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
    SELECT source, received_date, n AS row_count, total / seen AS usual,
        CASE WHEN seen < 28 THEN 'unknown'
            WHEN pow(28 * n - total, 2) <= 16 * greatest(28 * squares - total * total, 28 * total, 784) THEN 'normal'
            WHEN 28 * n < total THEN 'low' ELSE 'high' END AS status
    FROM baselines"""

REPEATED_ROW_AUDIT = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count, row_count - count(*) AS surplus_rows,
        coalesce(max(n), 0) AS most_copies
    FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL)"""
    for name in EXPORTS
)
