"""Reference SQL queries (DuckDB dialect) that give the expected results for the ingestion tests."""

from carelake.functions.sql import LAKE_PATIENTS, LAKE_COLUMNS, day
from carelake.ingest.patients import EXPORT_HEADERS, REQUIRED_HEADERS

_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\n]*)'
_INTEGER_PATTERN = "-?(0|[1-9][0-9]{0,17})"


def _cells(headers: dict[str, str]) -> str:
    exprs = (
        f"nullif(cells[list_position(header, '{header.upper()}')], '') AS {name}"
        for name, header in headers.items()
    )
    return ", ".join(exprs)


# Defines the `files`, `records` and `verdicts` CTEs.
RECORDS_CTE = rf"""
    WITH texts AS (
        SELECT *, ltrim(csv_text, chr(65279)) AS body FROM patient_files
    ), lines AS (
        SELECT *, CASE WHEN regexp_full_match(body, '{_CSV_FIELD_PATTERN}((,|\r?\n){_CSV_FIELD_PATTERN})*') THEN list_filter(
            [regexp_replace(line, '\r?\n$', '') FOR line IN regexp_extract_all(body, '("[^"]*"|[^"\n])*\n?')],
            lambda line: line <> '') END AS lines
        FROM texts
    ), grids AS (
        SELECT *, [
            [CASE WHEN c[1] = '"' THEN replace(c[2:-3], '""', '"') ELSE c[:-2] END
                FOR c IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},')]
            FOR line IN lines] AS grid
        FROM lines
    ), files AS (
        SELECT *, [upper(name) FOR name IN grid[1]] AS header,
            [name FOR name IN {list(REQUIRED_HEADERS.values())} IF NOT list_contains(header, upper(name))] AS lacking
        FROM grids
    ), unnested AS (
        SELECT file_id, file_name, header, lacking, unnest(grid[2:]) AS cells,
            unnest(range(1, len(grid)))::INT AS record_no
        FROM files
    ), records AS (
        SELECT *, CASE WHEN len(lacking) > 0 THEN 'missing_column' WHEN NOT fit THEN 'cell_count'
            WHEN birthdate IS NOT NULL AND {day("birthdate")} IS NULL THEN 'bad_date' ELSE 'loaded' END AS outcome
        FROM (SELECT *, len(cells) = len(header) AS fit, {_cells(EXPORT_HEADERS)} FROM unnested)
    ), verdicts AS (
        SELECT *, CASE WHEN csv_text IS NULL OR len(lines) = 0 THEN 'empty' WHEN lines IS NULL THEN 'broken_quoting'
            WHEN len(lacking) > 0 THEN 'missing_column'
            WHEN file_id IN (SELECT file_id FROM records WHERE outcome = 'cell_count') THEN 'cell_count'
            WHEN file_id IN (SELECT file_id FROM records WHERE outcome = 'bad_date') THEN 'bad_date'
            ELSE 'ok' END AS status
        FROM files)"""

PATIENT_PROJECTION = f"SELECT * FROM {LAKE_PATIENTS}"

LAKE_WRITE = f"""
    SELECT count(*) AS row_count, count(patient_id) AS patient_id_filled, count(birth_date) AS birth_date_filled,
        count(full_name) AS full_name_filled, count(gender) AS gender_filled, count(race) AS race_filled
    FROM {LAKE_PATIENTS}"""

BIRTH_DATES = f"SELECT nullif(id, '') AS patient_id, birthdate, {day('birthdate')} AS birth_date FROM patients"

FULL_NAMES = """
    SELECT nullif(id, '') AS patient_id, first_name, last_name,
        nullif(first_name, '') || ' ' || nullif(last_name, '') AS full_name
    FROM patients"""

CSV_SCAN = f"{RECORDS_CTE} SELECT file_id, record_no, {', '.join(EXPORT_HEADERS)} FROM records WHERE fit"

CSV_SCHEMA_INFERENCE = rf"""{RECORDS_CTE}, named AS (
        SELECT file_id, arrived_at, unnest(list_distinct(header)) AS column_name FROM files
    ), filled AS (
        SELECT named.*, nullif(cells[list_position(header, column_name)], '') AS cell
        FROM named LEFT JOIN records ON records.file_id = named.file_id AND fit
    ), typed AS (
        SELECT file_id, arrived_at, column_name,
            CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(regexp_full_match(cell, '{_INTEGER_PATTERN}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '{_INTEGER_PATTERN}(\.[0-9]+)?')) THEN 'double'
                WHEN count({day("cell")}) = count(cell) THEN 'date' ELSE 'string' END AS inferred_type
        FROM filled GROUP BY 1, 2, 3)
    SELECT column_name, inferred_type, count(*) AS files, min(arrived_at) AS first_arrival,
        max(arrived_at) AS last_arrival
    FROM typed GROUP BY ALL"""

LANDING_FILE_AUDIT = f"""{RECORDS_CTE}
    SELECT file_id, status, CASE WHEN len(grid) > 0 THEN len(grid) - 1 END AS records,
        CASE WHEN status = 'missing_column' THEN array_to_string(lacking, ',') END AS missing_columns,
        CASE WHEN csv_text <> '' THEN nullif(min(file_id) OVER (PARTITION BY csv_text), file_id) END AS copy_of
    FROM verdicts"""

INGEST_WITH_QUARANTINE = f"""{RECORDS_CTE}
    SELECT file_id, record_no, outcome, {LAKE_COLUMNS} FROM records WHERE outcome = 'loaded'
    UNION ALL BY NAME SELECT file_id, record_no, outcome FROM records WHERE outcome <> 'loaded'"""
