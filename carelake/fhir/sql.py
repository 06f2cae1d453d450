"""Reference SQL queries (DuckDB dialect) that define the expected output of the FHIR jobs in tests."""

from carelake.functions.sql import DISTINCT_ENCOUNTERS, day, parse_timestamp, to_utc

DOCUMENTS = "(SELECT *, CASE WHEN json_valid(raw_json_data) THEN raw_json_data::JSON END AS document FROM fhir_bundles)"

ENTRIES = f"""(
    SELECT *, entry -> '$.resource' AS r, entry ->> '$.resource.resourceType' AS resource_type
    FROM (
        SELECT bundle_id, sender, received_at, unnest(entries) AS entry, unnest(range(len(entries)))::INT AS entry_index
        FROM (SELECT *, json_extract(document, '$.entry[*]') AS entries FROM {DOCUMENTS})))"""

STAGED_PATIENTS = f"""(
    SELECT bundle_id, entry_index, sender, received_at, r, r ->> '$.id' AS patient_id,
        r ->> '$.birthDate' AS birth_date, r ->> '$.name[0].family' AS last_name,
        r ->> '$.name[0].given[0]' AS first_name, r ->> '$.gender' AS gender
    FROM {ENTRIES} WHERE resource_type = 'Patient')"""


def _extract_reference_id(field: str) -> str:
    return f"regexp_extract(r ->> '$.{field}.reference', '[^:/]*$')"


def _extract_number(value: str, path: str, as_type: str) -> str:
    is_number = f"json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast({value} ->> '{path}' AS {as_type}) END"


def _unnest_with_position(resource_type: str, path: str) -> str:
    return f"""(
        SELECT *, elements[n] AS element FROM (
            SELECT *, unnest(CASE WHEN len(elements) = 0 THEN [0] ELSE range(1, len(elements) + 1) END)::INT AS n
            FROM (SELECT *, json_extract(r, '{path}[*]') AS elements FROM {ENTRIES})
            WHERE resource_type = '{resource_type}'))"""


def _extract_by_label(path: str, key: str, label: str, value: str) -> str:
    matching_elements = f"[x FOR x IN json_extract(r, '$.{path}[*]') IF suffix(x ->> '$.{key}', '/{label}')]"
    return f"{matching_elements}[1] ->> '{value}' AS {label}"


FHIR_PATIENTS = f"SELECT patient_id, birth_date, last_name, first_name, gender FROM {STAGED_PATIENTS}"

STAGING_VIEW = f"SELECT patient_id, {day('birth_date')} AS birth_date, last_name, first_name, gender FROM {STAGED_PATIENTS}"

PRIMARY_NAMES = f"SELECT bundle_id, entry_index, last_name, first_name, r ->> '$.name[0].use' AS name_use FROM {STAGED_PATIENTS}"

PATIENT_ADDRESSES = f"""
    SELECT bundle_id, entry_index, patient_id, r ->> '$.address[0].line[0]' AS line, r ->> '$.address[0].city' AS city,
        r ->> '$.address[0].state' AS state_code, r ->> '$.address[0].postalCode' AS zip
    FROM {STAGED_PATIENTS}"""

PATIENT_VERSIONS = f"""
    SELECT bundle_id, entry_index, patient_id, r ->> '$.meta.versionId' AS version_id,
        r ->> '$.meta.lastUpdated' AS last_updated, r ->> '$.active' AS active
    FROM {STAGED_PATIENTS}"""

ENTRY_UNNEST = f"SELECT bundle_id, entry_index, entry ->> '$.fullUrl' AS full_url, resource_type FROM {ENTRIES}"

RESOURCE_TYPE_FILTER = f"SELECT * EXCLUDE (resource_type) FROM ({ENTRY_UNNEST}) WHERE resource_type = 'Patient'"

RESOURCE_PROJECTION = f"""
    SELECT bundle_id, entry_index, r ->> '$.id' AS resource_id, r ->> '$.status' AS status,
        len(json_keys(r))::INT AS fields
    FROM {ENTRIES} WHERE resource_type = 'Observation'"""

FHIR_RESOURCES = f"""
    SELECT bundle_id, entry_index, resource_type, r ->> '$.id' AS resource_id, r::VARCHAR AS resource_content
    FROM {ENTRIES} WHERE resource_type IN ('Encounter', 'Organization', 'Pat''ient')"""

BUNDLE_QUARANTINE = rf"""
    SELECT bundle_id, sender, received_at,
        CASE WHEN regexp_full_match(coalesce(raw_json_data, ''), '[ \t\r\n]*') THEN 'blank'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(document, '$.entry'), 'NULL') IN ('NULL', 'ARRAY') THEN 'no_entries'
            ELSE 'entry_not_array' END AS reason,
        coalesce(strlen(raw_json_data), 0) AS size_bytes
    FROM {DOCUMENTS} WHERE coalesce(json_array_length(document, '$.entry'), 0) = 0"""

FHIR_SPLIT_BY_TYPE = f"""
    SELECT nullif(resource_type, '') AS resource_type, count(*) AS entries, count(DISTINCT bundle_id) AS bundles,
        count(DISTINCT r ->> '$.id') AS distinct_ids, count(*) - count(r ->> '$.id') AS null_ids
    FROM {ENTRIES} GROUP BY 1"""

FHIR_CURRENT_PATIENTS = f"""
    SELECT patient_id, {day("birth_date")} AS birth_date, last_name, first_name, gender, bundle_id,
        count(*) OVER (PARTITION BY patient_id) AS copies
    FROM (SELECT *, r ->> '$.meta.lastUpdated' AS updated FROM {STAGED_PATIENTS}) WHERE patient_id <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id
        ORDER BY {parse_timestamp("updated")} DESC NULLS LAST, received_at DESC, bundle_id DESC, entry_index)"""

FHIR_PATIENT_DETAILS = f"""
    WITH named AS (
        SELECT *, coalesce(
            [x FOR x IN json_extract(r, '$.name[*]') IF (x ->> '$.use') = 'official'][1], r -> '$.name[0]') AS name
        FROM {STAGED_PATIENTS})
    SELECT bundle_id, entry_index, patient_id, name ->> '$.family' AS last_name,
        list_aggregate(json_extract_string(name, '$.given[*]'), 'string_agg', ' ') AS given_names,
        {_extract_by_label("extension", "url", "race", "$.extension[0].valueString")},
        {_extract_by_label("extension", "url", "ethnicity", "$.extension[0].valueString")},
        {_extract_by_label("identifier", "system", "ssn", "$.value")},
        {_extract_by_label("identifier", "system", "drivers", "$.value")},
        {_extract_by_label("identifier", "system", "passport", "$.value")},
        r ->> '$.address[0].city' AS city, r ->> '$.address[0].postalCode' AS zip,
        (r ->> '$.deceasedDateTime') IS NOT NULL AS deceased
    FROM named"""

FHIR_ENCOUNTERS = f"""
    SELECT bundle_id, entry_index, r ->> '$.id' AS encounter_id, {_extract_reference_id("subject")} AS patient_id,
        {_extract_reference_id("serviceProvider")} AS organization_id, r ->> '$.status' AS status, r ->> '$.class.code' AS class_code,
        r ->> '$.type[0].coding[0].code' AS type_code, {parse_timestamp("(r ->> '$.period.start')")} AS start_time,
        {parse_timestamp("(r ->> '$.period.end')")} AS stop_time
    FROM {ENTRIES} WHERE resource_type = 'Encounter'"""

FHIR_CONDITIONS = f"""
    SELECT bundle_id, entry_index, n AS coding_no, r ->> '$.id' AS condition_id, {_extract_reference_id("subject")} AS patient_id,
        {_extract_reference_id("encounter")} AS encounter_id, r ->> '$.clinicalStatus.coding[0].code' AS clinical_status,
        element ->> '$.system' AS code_system, element ->> '$.code' AS code,
        CASE WHEN n = 0 THEN r ->> '$.code.text' ELSE element ->> '$.display' END AS display,
        {day("left(r ->> '$.onsetDateTime', 10)")} AS onset_date,
        {day("left(r ->> '$.abatementDateTime', 10)")} AS abatement_date
    FROM {_unnest_with_position("Condition", "$.code.coding")}"""

FHIR_OBSERVATIONS = f"""
    SELECT bundle_id, entry_index, n AS component_no, r ->> '$.id' AS observation_id, {_extract_reference_id("subject")} AS patient_id,
        {_extract_reference_id("encounter")} AS encounter_id, {parse_timestamp("(r ->> '$.effectiveDateTime')")} AS observed_at,
        m ->> '$.code.coding[0].code' AS code, {_extract_number("m", "$.valueQuantity.value", "DOUBLE")} AS value_number,
        m ->> '$.valueQuantity.unit' AS unit,
        coalesce(m ->> '$.valueString', m ->> '$.valueCodeableConcept.text') AS value_text
    FROM (SELECT *, CASE WHEN n = 0 THEN r ELSE element END AS m FROM {_unnest_with_position("Observation", "$.component")})"""

FHIR_MEDICATION_REQUESTS = f"""
    WITH drugs AS (
        SELECT bundle_id, entry ->> '$.fullUrl' AS url, arg_min(r, entry_index) AS drug
        FROM {ENTRIES} WHERE resource_type = 'Medication' GROUP BY ALL
    ), requests AS (
        SELECT *, (r ->> '$.medicationCodeableConcept') IS NOT NULL AS is_inline,
            r ->> '$.medicationReference.reference' AS url
        FROM {ENTRIES} WHERE resource_type = 'MedicationRequest'
    ), resolved AS (
        SELECT *, CASE WHEN is_inline THEN r -> '$.medicationCodeableConcept' ELSE drug -> '$.code' END AS concept
        FROM requests LEFT JOIN drugs USING (bundle_id, url))
    SELECT bundle_id, entry_index, r ->> '$.id' AS request_id, {_extract_reference_id("subject")} AS patient_id,
        r ->> '$.status' AS status, concept ->> '$.coding[0].code' AS drug_code,
        concept ->> '$.coding[0].display' AS drug_name,
        CASE WHEN is_inline THEN 'inline' WHEN drug IS NOT NULL THEN 'reference' ELSE 'unresolved' END AS drug_source
    FROM resolved"""

FHIR_CLAIM_LINES = f"""
    WITH lines AS (
        SELECT bundle_id, entry_index, n AS line_no, r ->> '$.id' AS claim_id, {_extract_reference_id("patient")} AS patient_id,
            element ->> '$.productOrService.coding[0].code' AS service_code,
            {_extract_number("element", "$.net.value", "DECIMAL(18,2)")} AS net_amount,
            {_extract_number("r", "$.total.value", "DECIMAL(18,2)")} AS claim_total
        FROM {_unnest_with_position("Claim", "$.item")})
    SELECT *, (claim_total - coalesce(sum(net_amount) OVER claim, 0))::DECIMAL(28,2) AS unexplained
    FROM lines WINDOW claim AS (PARTITION BY bundle_id, entry_index)"""

FHIR_PATH_PROFILE = f"""
    WITH RECURSIVE nodes AS (
        SELECT bundle_id, entry_index, received_at, resource_type, NULL::VARCHAR AS path, r AS node
        FROM {ENTRIES} WHERE json_type(r, '$.resourceType') = 'VARCHAR'
        UNION ALL
        SELECT bundle_id, entry_index, received_at, resource_type,
            unnest(CASE WHEN json_type(node) = 'OBJECT' THEN [concat(path || '.', k) FOR k IN json_keys(node)]
                ELSE [path || '[]' FOR x IN json_extract(node, '$[*]')] END),
            unnest(CASE WHEN json_type(node) = 'OBJECT' THEN json_extract(node, '$.*')
                ELSE json_extract(node, '$[*]') END)
        FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
    SELECT resource_type, path,
        CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
        count(*) AS leaves, count(DISTINCT (bundle_id, entry_index)) AS resources, min(received_at) AS first_seen
    FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY') OR node::VARCHAR IN ('{{}}', '[]')
    GROUP BY 1, 2, 3"""

FHIR_REFERENCE_INTEGRITY = f"""
    WITH typed AS (
        SELECT *, r ->> '$.id' AS id FROM {ENTRIES} WHERE json_type(r, '$.resourceType') = 'VARCHAR'
    ), answers AS (
        SELECT bundle_id, unnest(['urn:uuid:' || id, resource_type || '/' || id]) AS target FROM typed WHERE id <> ''
    ), mentions AS (
        SELECT bundle_id, resource_type, field, r ->> ('$.' || field || '.reference') AS target
        FROM (
            SELECT *, unnest(['subject', 'patient', 'encounter', 'serviceProvider', 'medicationReference']) AS field
            FROM typed)
    ), judged AS (
        SELECT *, EXISTS (FROM answers a WHERE a.target = m.target AND a.bundle_id = m.bundle_id) AS here,
            EXISTS (FROM answers a WHERE a.target = m.target) AS anywhere
        FROM mentions m WHERE target IS NOT NULL)
    SELECT resource_type, field, count(*) AS total, count(*) FILTER (here) AS same_bundle,
        count(*) FILTER (anywhere AND NOT here) AS other_bundle, count(*) FILTER (NOT anywhere) AS dangling,
        count(DISTINCT target) FILTER (NOT anywhere) AS missing_targets
    FROM judged GROUP BY ALL"""

FHIR_BUNDLE_EXPORT = f"""
    WITH people AS (
        SELECT id AS patient, min(nullif(birthdate, '')) AS born, min(nullif(last_name, '')) AS surname,
            min(nullif(first_name, '')) AS given
        FROM patients WHERE id <> '' GROUP BY id
    ), numbered AS (
        SELECT patient, id, (row_number() OVER (PARTITION BY patient ORDER BY id) - 1) // 1000 + 1 AS page_no,
            json_object('resource', json_merge_patch('{{}}', json_object(
                'resourceType', 'Encounter', 'id', id, 'subject', json_object('reference', 'Patient/' || patient),
                'period', CASE WHEN start_time IS NOT NULL
                    THEN json_object('start', strftime({to_utc("start_time")}, '%Y-%m-%dT%H:%M:%SZ')) END))) AS entry
        FROM {DISTINCT_ENCOUNTERS}
    ), pages AS (
        SELECT patient, page_no, list(entry ORDER BY id) AS visits FROM numbered GROUP BY ALL
    ), whole AS (
        SELECT patient, page_no, list_prepend(json_object('resource', json_merge_patch('{{}}', json_object(
            'resourceType', 'Patient', 'id', patient, 'birthDate', born,
            'name', CASE WHEN coalesce(surname, given) IS NOT NULL THEN [json_merge_patch('{{}}', json_object(
                'family', surname, 'given', CASE WHEN given IS NOT NULL THEN [given] END))] END))), visits) AS entries
        FROM people LEFT JOIN pages USING (patient))
    SELECT patient AS patient_id, coalesce(page_no, 1)::INT AS page_no, len(whole.entries)::INT AS entries,
        json_object('resourceType', 'Bundle', 'type', 'collection', 'entry', whole.entries)::VARCHAR AS raw_json_data
    FROM whole"""

FHIR_DOCUMENTS = f"""
    SELECT bundle_id, entry_index, r ->> '$.id' AS document_id, {_extract_reference_id("subject")} AS patient_id,
        {_extract_reference_id("encounter")} AS encounter_id, r ->> '$.status' AS status, r ->> '$.description' AS description
    FROM {ENTRIES} WHERE resource_type = 'DocumentReference'"""

FHIR_BULK_EXPORT = f"""
    SELECT resource_type, resource_id, last_updated
    FROM (SELECT *, r ->> '$.id' AS resource_id, r ->> '$.meta.lastUpdated' AS last_updated FROM {ENTRIES})
    WHERE regexp_full_match(resource_type, '[A-Z][A-Za-z]{{0,63}}') AND resource_id <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY resource_type, resource_id
        ORDER BY {parse_timestamp("last_updated")} DESC NULLS LAST, received_at DESC, bundle_id DESC, entry_index)"""

_STAGING_TABLES = {
    "stg_fhir_patients": STAGING_VIEW,
    "stg_fhir_patient_details": FHIR_PATIENT_DETAILS,
    "stg_fhir_encounters": FHIR_ENCOUNTERS,
    "stg_fhir_conditions": FHIR_CONDITIONS,
    "stg_fhir_observations": FHIR_OBSERVATIONS,
    "stg_fhir_claim_lines": FHIR_CLAIM_LINES,
    "stg_fhir_documents": FHIR_DOCUMENTS,
    "stg_fhir_medication_requests": FHIR_MEDICATION_REQUESTS,
}

FHIR_STAGING_LAYER = " UNION ALL ".join(
    f"SELECT '{table_name}' AS table_name, count(*) AS row_count, count(DISTINCT patient_id) AS patients FROM ({query})"
    for table_name, query in _STAGING_TABLES.items()
)
