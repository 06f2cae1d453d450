"""Reference SQL (DuckDB dialect) that the tests compare the maintenance jobs' output against."""

from carelake.functions.sql import (
    IS_LATEST_UPDATE,
    LATEST_UPDATES,
    DEDUPLICATED_PATIENTS,
    VALID_UPDATES,
    DISTINCT_ENCOUNTERS,
    bin_start,
    to_utc,
)
from carelake.maintenance.changes import STATE_COLUMNS

_STATE_COLUMNS_SQL = ", ".join(STATE_COLUMNS)
_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in STATE_COLUMNS
)

PATIENT_HISTORY = f"""
    WITH changes AS (
        SELECT *, to_json([change_kind, {_STATE_COLUMNS_SQL}])::VARCHAR AS state FROM {VALID_UPDATES}
        QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
    ), turns AS (
        SELECT * FROM changes QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at)
    ), periods AS (
        SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to FROM turns)
    SELECT id AS patient_id, (row_number() OVER (PARTITION BY id ORDER BY changed_at))::INT AS version, {_STATE_COLUMNS_SQL},
        changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
    FROM periods WHERE change_kind = 'upsert'"""

PATIENT_SNAPSHOT_DIFF = f"""
    WITH early AS (
        SELECT * FROM {VALID_UPDATES} WHERE {to_utc("received_at")} < DATE '2024-07-01' QUALIFY {IS_LATEST_UPDATE}
    ), compared AS (
        SELECT id, o.update_id AS old_update_id, n.update_id AS new_update_id, concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS differing
        FROM (FROM early WHERE change_kind = 'upsert') o
        FULL JOIN (FROM {LATEST_UPDATES} WHERE change_kind = 'upsert') n USING (id))
    SELECT id AS patient_id,
        CASE WHEN old_update_id IS NULL THEN 'added' WHEN new_update_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
        CASE WHEN change_type = 'changed' THEN differing END AS changed_columns, old_update_id, new_update_id
    FROM compared WHERE change_type <> 'changed' OR differing <> ''"""

ENCOUNTER_PATIENT_AS_OF = f"""
    SELECT e.id AS encounter_id, patient,
        CASE change_kind WHEN 'upsert' THEN 'known' WHEN 'delete' THEN 'deleted' ELSE 'none' END AS status, update_id,
        CASE WHEN change_kind = 'upsert' THEN last_name END AS last_name,
        CASE WHEN change_kind = 'upsert' THEN gender END AS gender,
        CASE WHEN change_kind = 'upsert' THEN race END AS race
    FROM {DISTINCT_ENCOUNTERS} e LEFT JOIN {VALID_UPDATES} u ON u.id = patient AND changed_at <= start_time
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY changed_at DESC, update_id DESC) = 1"""

DEIDENTIFIED_PATIENTS = f"""
    WITH coarse AS (
        SELECT patient, gender, left(zip, 1) AS zip_area,
            CASE WHEN born IS NOT NULL THEN least({bin_start("2024 - year(born)", 10)}, 90) END AS age_band
        FROM {DEDUPLICATED_PATIENTS}
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY age_band, gender, zip_area) < 5 AS suppressed FROM coarse)
    SELECT sha256('example:' || patient) AS patient_token, CASE WHEN NOT suppressed THEN age_band END AS age_band,
        CASE WHEN NOT suppressed THEN gender END AS gender, CASE WHEN NOT suppressed THEN zip_area END AS zip_area,
        suppressed
    FROM sized"""
