"""Shared fragments of the reference SQL queries (DuckDB dialect) used to verify job output in tests."""

IS_NUMERIC_READING = r"regexp_full_match(value_text, '-?[0-9]{1,12}(\.[0-9]{1,6})?')"
PARTIAL_DATE_PATTERN = "'[0-9]{4}(-(0[1-9]|1[0-2]))?'"


def day(text: str) -> str:
    has_date_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {has_date_format} THEN try_cast({text} AS DATE) END"


def parse_timestamp(text: str) -> str:
    pattern = r"'.{10}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'"
    is_valid = f"regexp_full_match({text}, {pattern}) AND {day(f'left({text}, 10)')} IS NOT NULL"
    return f"CASE WHEN {is_valid} THEN try_cast({text} AS TIMESTAMPTZ) END"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def sum_money(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(22,2)"


def bin_start(value: str, width: int) -> str:
    return f"({width} * floor(({value}) / {width}))::INT"


# Projection of a patients or updates row onto the five columns of the lake schema.
LAKE_COLUMNS = f"""nullif(id, '') AS patient_id, {day("birthdate")} AS birth_date,
    nullif(first_name, '') || ' ' || nullif(last_name, '') AS full_name,
    nullif(gender, '') AS GENDER, nullif(race, '') AS RACE"""

LAKE_PATIENTS = f"(SELECT {LAKE_COLUMNS} FROM patients)"

DEDUPLICATED_PATIENTS = f"""(
    SELECT id AS patient, min({day("birthdate")}) AS born, max({day("deathdate")}) AS died,
        min(nullif(gender, '')) AS gender, min(nullif(race, '')) AS race, min(nullif(zip, '')) AS zip
    FROM patients WHERE id <> '' GROUP BY id)"""

DISTINCT_ENCOUNTERS = "(SELECT DISTINCT * FROM encounters)"

VALID_UPDATES = "(SELECT DISTINCT * FROM patient_updates WHERE id <> '' AND change_kind IN ('upsert', 'delete'))"

IS_LATEST_UPDATE = (
    "row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1"
)

LATEST_UPDATES = f"(SELECT * FROM {VALID_UPDATES} QUALIFY {IS_LATEST_UPDATE})"

MERGED_PATIENTS = f"""(
    SELECT {LAKE_COLUMNS}, NULL::BIGINT AS update_id FROM patients ANTI JOIN {LATEST_UPDATES} USING (id)
    UNION ALL SELECT {LAKE_COLUMNS}, update_id FROM {LATEST_UPDATES} WHERE change_kind = 'upsert')"""
