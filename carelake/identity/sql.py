"""Reference SQL queries (DuckDB dialect) that define the expected output of the identity jobs in tests."""

from carelake.fhir.sql import STAGED_PATIENTS
from carelake.functions.sql import day

PATIENT_IDENTITY_CLUSTERS = """
    WITH RECURSIVE held AS (
        SELECT DISTINCT id, unnest([
            'ssn ' || nullif(nullif(ssn, ''), '999-000-000000'),
            'drivers ' || nullif(drivers, ''),
            'passport ' || nullif(passport, '')]) AS document
        FROM patients WHERE id <> ''
    ), reached AS (
        SELECT DISTINCT id, id AS other FROM held
        UNION
        SELECT reached.id, b.id FROM reached JOIN held a ON a.id = other JOIN held b ON b.document = a.document)
    SELECT id AS patient_id, min(other) AS master_id, count(*) AS registrations FROM reached GROUP BY id"""

PATIENT_LINK_RESOLUTION = f"""
    WITH RECURSIVE records AS (
        SELECT patient_id AS id, min(list_min([
            nullif(regexp_extract(link ->> '$.other.reference', '[^:/]*$'), '')
            FOR link IN json_extract(r, '$.link[*]') IF (link ->> '$.type') = 'replaced-by'])) AS successor
        FROM {STAGED_PATIENTS} WHERE patient_id <> '' GROUP BY 1
    ), walks AS (
        SELECT id, id AS reached, [id] AS seen FROM records
        UNION ALL
        SELECT walks.id, successor, list_append(seen, successor)
        FROM walks JOIN records ON records.id = reached WHERE NOT list_contains(seen, successor)
    ), ends AS (
        SELECT walks.id, reached, len(seen) - 1 AS hops, records.id IS NOT NULL AS on_record
        FROM walks LEFT JOIN records ON records.id = reached WHERE successor IS NULL)
    SELECT id AS patient_id,
        CASE WHEN hops IS NULL THEN 'loop' WHEN hops = 0 THEN 'current' WHEN on_record THEN 'replaced'
            ELSE 'dangling' END AS status,
        reached AS final_id, hops::INT AS hops
    FROM records LEFT JOIN ends USING (id)"""

# DuckDB computes edit distance over bytes, so each pair's characters are first mapped to single bytes.
FUZZY_DUPLICATE_PATIENTS = f"""
    WITH names AS (
        SELECT id, birthdate, zip,
            regexp_extract_all(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '(?s).') AS letters
        FROM patients
        WHERE id <> '' AND first_name <> '' AND last_name <> '' AND zip <> '' AND {day("birthdate")} <> '1900-01-01'
    ), pairs AS (
        SELECT a.id AS id_a, b.id AS id_b, a.letters AS one, b.letters AS other,
            list_distinct(a.letters || b.letters) AS alphabet
        FROM names a JOIN names b ON a.birthdate = b.birthdate AND a.zip = b.zip AND a.id < b.id)
    SELECT id_a, id_b, min(levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN other], '')))::INT AS distance
    FROM pairs GROUP BY 1, 2 HAVING distance <= 2"""


def _most_frequent_value(trait: str, counts: str = "true") -> str:
    return f"""(
        SELECT {trait} FROM registered r WHERE r.master_id = m.master_id AND {trait} <> '' AND {counts}
        GROUP BY {trait} ORDER BY count(DISTINCT id) DESC, {trait} LIMIT 1) AS {trait}"""


PATIENT_RECORD_MERGE = f"""
    WITH masters AS MATERIALIZED ({PATIENT_IDENTITY_CLUSTERS}), registered AS (
        FROM patients JOIN masters ON id = patient_id
    ), history AS (
        SELECT patient FROM encounters UNION ALL SELECT patient FROM observations
        UNION ALL SELECT patient FROM conditions UNION ALL SELECT patient FROM medications
    ), counted AS (
        SELECT master_id, registrations, count(patient) AS clinical_rows,
            count(*) FILTER (patient <> master_id) AS moved_rows
        FROM masters LEFT JOIN history ON patient = patient_id GROUP BY ALL)
    SELECT master_id, registrations, {_most_frequent_value("birthdate", f"{day('birthdate')} <> '1900-01-01'")},
        {", ".join(map(_most_frequent_value, ["first_name", "last_name", "gender", "race"]))}, clinical_rows, moved_rows
    FROM counted m"""
