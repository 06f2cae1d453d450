"""Reference SQL (DuckDB dialect) for the analytical models, used to compute expected results in tests.

These queries use naive approaches, such as enumerating every day or every pair, and only suit small datasets.
"""

from carelake.functions.sql import (
    DEDUPLICATED_PATIENTS,
    IS_NUMERIC_READING,
    DISTINCT_ENCOUNTERS,
    bin_start,
    sum_money,
    to_utc,
)

_STAYS = f"(FROM {DISTINCT_ENCOUNTERS} WHERE encounter_class = 'inpatient' AND stop_time >= start_time)"
_ACTIVE_PREDICATE = (
    "start_date <= DATE '2024-12-31' AND coalesce(stop_date >= DATE '2024-12-31', true)"
)
_DIAGNOSES = "(SELECT DISTINCT patient, code FROM conditions WHERE patient IS NOT NULL AND code IS NOT NULL)"
_DIAGNOSED_PATIENT_COUNT = f"(SELECT count(DISTINCT patient) FROM {_DIAGNOSES})"
_READINGS = f"(SELECT *, try_cast(value_text AS DOUBLE) AS value FROM observations WHERE {IS_NUMERIC_READING})"
_COVERED_DAYS = """(
    SELECT DISTINCT patient, code, start_date + unnest(range(stop_date - start_date + 1))::INT AS day
    FROM medications WHERE patient IS NOT NULL AND code IS NOT NULL)"""

PATIENT_SUMMARY = f"""
    SELECT p.patient AS patient_id, (2024 - year(born))::INT AS age, count(e.id) AS encounters,
        count(*) FILTER (encounter_class = 'inpatient') AS inpatient_stays, {sum_money("total_claim_cost")} AS total_cost,
        min(start_time) AS first_visit, max(start_time) AS last_visit,
        (SELECT count(DISTINCT code) FROM conditions c WHERE c.patient = p.patient) AS condition_codes,
        (SELECT count(DISTINCT code) FROM medications m WHERE m.patient = p.patient) AS drug_codes,
        (SELECT count(DISTINCT (code, observed_at)) FROM observations o
            WHERE o.patient = p.patient AND code IS NOT NULL AND observed_at IS NOT NULL) AS readings
    FROM {DEDUPLICATED_PATIENTS} p LEFT JOIN {DISTINCT_ENCOUNTERS} e USING (patient) GROUP BY p.patient, born"""

CONDITION_PREVALENCE = f"""
    WITH living AS (
        SELECT patient, {bin_start("2024 - year(born)", 10)} AS age_band, count(*) OVER (PARTITION BY age_band) AS population
        FROM {DEDUPLICATED_PATIENTS} WHERE year(born) <= 2024 AND coalesce(year(died) > 2024, true))
    SELECT code, age_band, count(DISTINCT patient) AS cases, population, cases / population AS prevalence
    FROM living JOIN conditions USING (patient) WHERE code IS NOT NULL AND {_ACTIVE_PREDICATE}
    GROUP BY code, age_band, population"""

MORTALITY_RATES = f"""
    WITH years AS (
        SELECT *, unnest([2021, 2022, 2023, 2024]) AS calendar_year FROM {DEDUPLICATED_PATIENTS} WHERE coalesce(died, born) >= born)
    SELECT calendar_year, {bin_start("calendar_year - year(born)", 10)} AS age_band, gender,
        sum(least(died, make_date(calendar_year, 12, 31)) - greatest(born, make_date(calendar_year, 1, 1)) + 1)::BIGINT
            AS person_days,
        count(*) FILTER (year(died) = calendar_year) AS deaths, 1000 * deaths * 365.25::DOUBLE / person_days AS rate
    FROM years WHERE calendar_year BETWEEN year(born) AND coalesce(year(died), 9999) GROUP BY 1, 2, 3"""

SURVIVAL_AFTER_DIAGNOSIS = f"""
    WITH followed AS (
        SELECT code, (least(died, DATE '2024-12-31') - min(start_date))::INT AS days, year(died) <= 2024 AS dies
        FROM conditions JOIN {DEDUPLICATED_PATIENTS} USING (patient) WHERE code IS NOT NULL GROUP BY patient, code, died
    ), steps AS (
        SELECT code, days, (SELECT count(*) FROM followed f WHERE f.code = d.code AND f.days >= d.days) AS at_risk,
            count(*) AS deaths
        FROM followed d WHERE dies AND days >= 0 GROUP BY code, days)
    SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY code ORDER BY days) AS survival FROM steps"""

BLOOD_SUGAR_CARE_GAPS = f"""
    WITH cohort AS (
        SELECT patient, min(start_date) AS diagnosed_on FROM conditions
        WHERE code = 'CX001' AND {_ACTIVE_PREDICATE} AND patient IN (
            SELECT id FROM patients WHERE id <> '' EXCEPT SELECT id FROM patients WHERE deathdate <> '')
        GROUP BY 1
    ), tests AS (
        FROM {_READINGS} WHERE code = 'OB201' AND units = '%' AND year({to_utc("observed_at")}) = 2024
        QUALIFY row_number() OVER (PARTITION BY patient ORDER BY observed_at DESC, received_at DESC, value DESC) = 1)
    SELECT patient AS patient_id, diagnosed_on, observed_at AS tested_at, value,
        CASE WHEN value IS NULL THEN 'untested' WHEN value > 7 THEN 'poor' ELSE 'controlled' END AS status
    FROM cohort LEFT JOIN tests USING (patient)"""

STRATIFIED_PATIENT_SAMPLE = f"""
    SELECT patient AS patient_id, gender, race, count(*) OVER (PARTITION BY gender, race) AS stratum_size,
        stratum_size / ceil(stratum_size / 10) AS weight
    FROM {DEDUPLICATED_PATIENTS}
    QUALIFY row_number() OVER (PARTITION BY gender, race ORDER BY sha256('42:' || patient))
        <= ceil(stratum_size / 10)"""

COMORBIDITY_PAIRS = f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS n FROM {_DIAGNOSES})
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both, a.n AS patients_a, b.n AS patients_b,
        count(*) * {_DIAGNOSED_PATIENT_COUNT} / (a.n * b.n) AS lift, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM counted a JOIN counted b ON a.patient = b.patient AND a.code < b.code
    GROUP BY a.code, b.code, a.n, b.n HAVING count(*) >= 2"""

FREQUENT_CONDITION_SETS = f"""
    WITH RECURSIVE holders AS (
        SELECT patient, [code] AS items FROM {_DIAGNOSES}
        UNION ALL
        SELECT patient, items FROM (
            SELECT patient, list_append(items, code) AS items, count(*) OVER (PARTITION BY items, code) AS n
            FROM holders JOIN {_DIAGNOSES} USING (patient) WHERE code > items[-1])
        WHERE n >= 2 + {_DIAGNOSED_PATIENT_COUNT} // 500)
    SELECT array_to_string(items, ',') AS codes, len(items)::INT AS size, count(*) AS patients,
        count(*) / {_DIAGNOSED_PATIENT_COUNT} AS support
    FROM holders WHERE len(items) >= 2 GROUP BY items"""

READMISSIONS_30_DAY = f"""
    SELECT s.id AS encounter_id, s.patient, s.organization, n.id AS next_encounter_id,
        (epoch_us(n.start_time) - epoch_us(s.stop_time)) // 1000000 AS gap_seconds,
        coalesce(gap_seconds <= 2592000, false) AS readmitted
    FROM {_STAYS} s LEFT JOIN {_STAYS} n ON n.patient = s.patient AND n.start_time > s.stop_time
    WHERE s.patient IS NOT NULL QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY n.start_time, n.id) = 1"""

CARE_EPISODES = f"""
    WITH visits AS (
        SELECT *, greatest(start_time, stop_time) AS ends FROM {DISTINCT_ENCOUNTERS}
        WHERE patient IS NOT NULL AND start_time IS NOT NULL
    ), openings AS (
        SELECT DISTINCT patient, start_time FROM visits v
        WHERE NOT EXISTS (
            FROM visits e WHERE e.patient = v.patient AND e.start_time < v.start_time
                AND epoch_us(v.start_time) - epoch_us(e.ends) <= 86400000000)
    ), numbered AS (
        SELECT *, (SELECT count(*) FROM openings o WHERE o.patient = v.patient AND o.start_time <= v.start_time) AS n
        FROM visits v)
    SELECT patient, n::INT AS episode_no, min(start_time) AS episode_start, max(ends) AS episode_end,
        count(*) AS encounters, count(DISTINCT organization) AS organizations, {sum_money("total_claim_cost")} AS total_cost
    FROM numbered GROUP BY 1, 2"""

INPATIENT_CENSUS = f"""
    WITH stays AS (
        SELECT organization, {to_utc("start_time")}::DATE AS admitted, {to_utc("stop_time")}::DATE AS discharged
        FROM {_STAYS} WHERE organization IS NOT NULL)
    SELECT organization, census_date, count(*) FILTER (census_date = admitted) AS admissions,
        count(*) FILTER (census_date = discharged) AS discharges, count(*) FILTER (census_date < discharged) AS occupied
    FROM (SELECT *, admitted + unnest(range(discharged - admitted + 1))::INT AS census_date FROM stays)
    WHERE year(census_date) BETWEEN 2021 AND 2024 GROUP BY 1, 2"""

ENCOUNTER_COST_MART = f"""
    SELECT date_trunc('month', {to_utc("start_time")})::DATE AS start_month, state_code, payer, payer_name,
        count(*) AS encounters, count(DISTINCT patient) AS patients, {sum_money("total_claim_cost")} AS billed,
        {sum_money("payer_coverage")} AS covered, {sum_money("total_claim_cost - payer_coverage")} AS patient_share
    FROM {DISTINCT_ENCOUNTERS} LEFT JOIN organizations o ON o.id = organization LEFT JOIN payers p ON p.id = payer
    GROUP BY 1, 2, 3, 4"""

TOP_COST_PATIENTS = f"""
    WITH spending AS (
        SELECT payer, year({to_utc("start_time")})::INT AS calendar_year, patient, {sum_money("payer_coverage")} AS paid,
            count(payer_coverage) AS encounters
        FROM {DISTINCT_ENCOUNTERS} WHERE patient IS NOT NULL AND payer IS NOT NULL AND start_time IS NOT NULL
        GROUP BY 1, 2, 3 HAVING paid > 0)
    SELECT payer, calendar_year, (row_number() OVER ranking)::INT AS place, patient, paid, encounters,
        paid::DOUBLE / sum(paid) OVER everyone AS share,
        (sum(paid) OVER ranking)::DOUBLE / sum(paid) OVER everyone AS cumulative_share
    FROM spending
    WINDOW everyone AS (PARTITION BY payer, calendar_year),
        ranking AS (PARTITION BY payer, calendar_year ORDER BY paid DESC, patient)
    QUALIFY place <= 20"""

MEDICATION_ADHERENCE = f"""
    SELECT patient, code, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days_covered,
        count(*) / (max(day) - min(day) + 1) AS coverage, (count(*) FILTER (gap > 0))::INT AS gaps,
        coalesce(max(gap), 0)::INT AS longest_gap
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY patient, code ORDER BY day) - 1 AS gap FROM {_COVERED_DAYS})
    GROUP BY 1, 2"""

CONCURRENT_MEDICATIONS = f"""
    WITH shared AS (
        SELECT a.code AS code_a, b.code AS code_b, count(*) AS days
        FROM {_COVERED_DAYS} a JOIN {_COVERED_DAYS} b ON a.patient = b.patient AND a.day = b.day AND a.code < b.code
        GROUP BY a.patient, a.code, b.code)
    SELECT code_a, code_b, count(*) AS patients, sum(days)::BIGINT AS shared_days, max(days)::INT AS max_shared_days
    FROM shared GROUP BY 1, 2"""

OBSERVATIONS_CURRENT = f"""
    SELECT patient, code, observed_at, encounter, value_text,
        CASE WHEN {IS_NUMERIC_READING} THEN try_cast(value_text AS DOUBLE) END AS value_number, units, received_at,
        count(*) OVER alike AS deliveries, count(DISTINCT value_text) OVER alike > 1 AS corrected
    FROM observations WHERE patient IS NOT NULL AND code IS NOT NULL AND observed_at IS NOT NULL
    WINDOW alike AS (PARTITION BY patient, code, observed_at)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient, code, observed_at
        ORDER BY received_at DESC, value_text DESC NULLS LAST, units DESC NULLS LAST, encounter DESC NULLS LAST)"""

LATEST_VITALS = f"""
    WITH counted AS (
        SELECT * REPLACE (CASE WHEN units = 'lb' THEN value * 0.45359237 ELSE value END AS value) FROM {_READINGS}
        WHERE patient IS NOT NULL AND observed_at IS NOT NULL AND value > 0
            AND code || ' ' || units IN ('OB101 cm', 'OB102 kg', 'OB102 lb', 'OB103 mmHg', 'OB104 mmHg', 'OB105 /min')
    ), latest AS (
        FROM counted QUALIFY 1 = row_number() OVER (
            PARTITION BY patient, code ORDER BY observed_at DESC, received_at DESC, value DESC))
    SELECT patient, max(value) FILTER (code = 'OB101') AS height_cm, max(value) FILTER (code = 'OB102') AS weight_kg,
        max(value) FILTER (code = 'OB103') AS upper_pressure, max(value) FILTER (code = 'OB104') AS lower_pressure,
        max(value) FILTER (code = 'OB105') AS pulse, weight_kg / (height_cm / 100) ^ 2 AS bmi,
        max(observed_at) AS last_observed
    FROM latest GROUP BY 1"""

VITAL_ROLLING_BASELINE = f"""
    WITH vitals AS (
        FROM {_READINGS}
        WHERE category = 'vital-signs' AND patient IS NOT NULL AND code IS NOT NULL AND units IS NOT NULL
            AND observed_at IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY patient, code, units, observed_at ORDER BY received_at DESC, value DESC))
    SELECT patient, code, units, observed_at, value, count(*) OVER baseline AS baseline_count,
        avg(value) OVER baseline AS baseline_mean, last_value(value) OVER baseline AS previous_value
    FROM vitals WINDOW baseline AS (
        PARTITION BY patient, code, units ORDER BY epoch_us(observed_at)
        RANGE BETWEEN 7776000000000 PRECEDING AND 1 PRECEDING)"""

OBSERVATION_ENCOUNTER_MATCHING = f"""
    WITH points AS (
        SELECT patient, observed_at, count(*) AS readings FROM observations
        WHERE encounter IS NULL AND patient IS NOT NULL AND observed_at IS NOT NULL GROUP BY 1, 2)
    SELECT p.patient, observed_at, readings, count(id) AS candidates,
        first(id ORDER BY start_time DESC, id) AS encounter_id
    FROM points p LEFT JOIN {DISTINCT_ENCOUNTERS} e ON e.patient = p.patient AND observed_at BETWEEN start_time AND stop_time
    GROUP BY 1, 2, 3"""

CONDITION_INCIDENCE = f"""
    WITH living AS (FROM {DEDUPLICATED_PATIENTS} WHERE born < DATE '2024-01-01' AND (died IS NULL OR died >= DATE '2024-01-01'))
    SELECT code, count(*) FILTER (year(onset) = 2024) AS new_cases,
        (SELECT count(*) FROM living) - count(*) FILTER (year(onset) < 2024) AS at_risk,
        count(*) FILTER (year(onset) = 2024)
            / ((SELECT count(*) FROM living) - count(*) FILTER (year(onset) < 2024)) AS incidence
    FROM (SELECT code, min(start_date) AS onset FROM conditions SEMI JOIN living USING (patient) GROUP BY patient, code)
    WHERE code IS NOT NULL GROUP BY code HAVING new_cases > 0"""

_ROUTINE_VISITS = f"(FROM {DISTINCT_ENCOUNTERS} WHERE encounter_class IN ('wellness', 'ambulatory', 'outpatient', 'virtual', 'home'))"

DISCHARGE_FOLLOW_UP = f"""
    SELECT s.id AS encounter_id, s.patient, s.organization, v.id AS follow_up_id,
        (epoch_us(v.start_time) - epoch_us(s.stop_time)) // 1000000 AS gap_seconds,
        coalesce(gap_seconds <= 14 * 86400, false) AS timely
    FROM {_STAYS} s LEFT JOIN {_ROUTINE_VISITS} v ON v.patient = s.patient AND v.start_time > s.stop_time
    WHERE s.patient IS NOT NULL QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY v.start_time, v.id) = 1"""

FREQUENT_EMERGENCY_VISITORS = """
    SELECT patient, count(*) AS visits, max(in_year) AS peak_visits,
        min(start_time) FILTER (in_year >= 3) AS frequent_since
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY patient ORDER BY epoch_us(start_time) RANGE 365 * 86400000000 PRECEDING) AS in_year
        FROM (SELECT DISTINCT patient, start_time FROM encounters WHERE encounter_class = 'emergency')
        WHERE patient IS NOT NULL AND start_time IS NOT NULL)
    GROUP BY patient HAVING peak_visits >= 3"""

CONTINUITY_OF_CARE = f"""
    SELECT patient, sum(n)::BIGINT AS visits, count(*) AS providers,
        first(organization ORDER BY n DESC, organization) AS usual_provider, max(n) / visits AS usual_share,
        (sum(n * n) - visits) / (visits * (visits - 1)) AS continuity
    FROM (SELECT patient, organization, count(*) AS n FROM {_ROUTINE_VISITS} GROUP BY ALL)
    WHERE patient IS NOT NULL AND organization IS NOT NULL GROUP BY patient HAVING visits >= 2"""

PAYER_PERIODS = f"""
    WITH runs AS (
        SELECT *, row_number() OVER (PARTITION BY patient ORDER BY start_time, id) AS place,
            place - row_number() OVER (PARTITION BY patient, payer ORDER BY start_time, id) AS run
        FROM {DISTINCT_ENCOUNTERS} WHERE patient IS NOT NULL AND payer IS NOT NULL AND start_time IS NOT NULL)
    SELECT patient, (row_number() OVER (PARTITION BY patient ORDER BY min(place)))::INT AS period_no, payer,
        min(start_time) AS first_visit, max(start_time) AS last_visit, count(*) AS encounters,
        {sum_money("payer_coverage")} AS covered
    FROM runs GROUP BY patient, payer, run"""

POLYPHARMACY = f"""
    SELECT patient, min(day) AS first_day, count(*) AS days, max(drugs) AS peak_drugs
    FROM (SELECT patient, day, count(*) AS drugs FROM {_COVERED_DAYS} GROUP BY ALL) WHERE drugs >= 3 GROUP BY patient"""

TREATMENT_PATHWAYS = """
    WITH cohort AS (
        SELECT patient, min(start_date) AS diagnosed_on FROM conditions
        WHERE code = 'CX001' AND patient IS NOT NULL AND start_date IS NOT NULL GROUP BY patient
    ), started AS (
        SELECT patient, code, min(start_date) AS started_on FROM medications JOIN cohort USING (patient)
        WHERE start_date >= diagnosed_on AND code IS NOT NULL GROUP BY ALL
    ), sequences AS (
        SELECT patient, array_to_string(list(code ORDER BY started_on, code)[:3], ' > ') AS drugs
        FROM started GROUP BY patient)
    SELECT coalesce(drugs, '') AS pathway, count(*) AS patients, count(*) / sum(count(*)) OVER () AS share
    FROM cohort LEFT JOIN sequences USING (patient) GROUP BY 1"""

HOSPITAL_SCORECARD = f"""
    WITH stays AS (
        SELECT *, {to_utc("start_time")}::DATE AS admitted FROM {_STAYS} JOIN {DEDUPLICATED_PATIENTS} USING (patient)
        WHERE organization IS NOT NULL AND admitted BETWEEN born AND '2024-12-01' AND coalesce(admitted <= died, true)
    ), measured AS (
        SELECT organization, code, {bin_start("year(admitted) - year(born)", 10)} AS age_band,
            unnest(['death', 'stay_days', 'cost']) AS measure,
            unnest([
                coalesce(died - admitted <= 30, false)::DOUBLE,
                (epoch_us(stop_time) - epoch_us(start_time)) / 86400e6,
                CASE WHEN total_claim_cost > 0 THEN total_claim_cost::DOUBLE END]) AS value
        FROM stays
    ), compared AS (
        SELECT *, avg(value) OVER (PARTITION BY measure, code, age_band) AS mean FROM measured WHERE value IS NOT NULL)
    SELECT organization, measure, count(*) AS stays, sum(value) AS observed, sum(mean) AS expected,
        observed / nullif(expected, 0) AS ratio
    FROM compared GROUP BY organization, measure"""

_FIRST_DAYS = """(
    SELECT patient, code, min(start_date) AS day FROM {} WHERE patient IS NOT NULL AND code IS NOT NULL GROUP BY ALL)"""

DRUG_SAFETY_SIGNALS = f"""
    WITH starts AS (
        SELECT *, count(*) OVER (PARTITION BY code) AS new_users FROM {_FIRST_DAYS.format("medications")}
        WHERE day BETWEEN '2021-07-01' AND '2024-06-30'
    ), cases AS (
        SELECT s.code AS drug_code, c.code AS condition_code, new_users,
            count(*) FILTER (s.day - c.day BETWEEN 1 AND 180) AS cases_before,
            count(*) FILTER (c.day - s.day BETWEEN 1 AND 180) AS cases_after
        FROM starts s JOIN {_FIRST_DAYS.format("conditions")} c USING (patient) GROUP BY ALL)
    SELECT *, (cases_after + 0.5::DOUBLE) / (cases_before + 0.5) AS ratio,
        ratio * exp(-1.96 * sqrt(1e0 / (cases_after + 0.5) + 1e0 / (cases_before + 0.5))) AS lower_bound,
        lower_bound > 1 AS signal
    FROM cases WHERE cases_before + cases_after > 0"""
