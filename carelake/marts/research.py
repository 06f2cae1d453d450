"""Export the raw tables to the OMOP Common Data Model (CDM) for observational research.

Surrogate keys are 64-bit hashes of the source values, so they need no global sequence and are stable
across exports. The feeds use local codes, which are preserved as source values and mapped to concept 0
unless the concept map has a standard concept valid on the event date.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import utc_day
from carelake.marts.entities import people
from carelake.marts.observations import deduplicate_observations
from carelake.operators.frames import create_literal_df, known, union_by_name
from carelake.operators.skew import Dimension, lookup_join
from carelake.quality.checks import Unique, enforce_checks
from carelake.sources.lake import write_lake
from carelake.sources.tables import read_table
from carelake.workspace import new_scratch_path, run_concurrently, stored

# Standard OMOP concept ids.
UNMAPPED_CONCEPT_ID = 0
EHR_TYPE_CONCEPT_ID = 32817
GENDER_CONCEPTS = {"f": 8532, "m": 8507}
RACE_CONCEPTS = {
    "white": 8527,
    "black": 8516,
    "asian": 8515,
    "native": 8657,
    "hawaiian": 8557,
}
ETHNICITY_CONCEPTS = {"hispanic": 38003563, "nonhispanic": 38003564}
VISIT_CONCEPTS = {
    "inpatient": 9201,
    "wellness": 9202,
    "ambulatory": 9202,
    "outpatient": 9202,
    "urgentcare": 9202,
    "emergency": 9203,
    "home": 581476,
    "virtual": 722455,
}

# The raw source table for each OMOP table.
SOURCE_TABLES = {
    "person": "patients",
    "death": "patients",
    "care_site": "organizations",
    "visit_occurrence": "encounters",
    "observation_period": "encounters",
    "payer_plan_period": "encounters",
    "cost": "encounters",
    "condition_occurrence": "conditions",
    "drug_exposure": "medications",
    "measurement": "observations",
    "observation": "observations",
}

# The primary concept column of each table that has one.
_MAIN_CONCEPT_COLUMNS = {
    "visit_occurrence": "visit_concept_id",
    "condition_occurrence": "condition_concept_id",
    "drug_exposure": "drug_concept_id",
    "measurement": "measurement_concept_id",
    "observation": "observation_concept_id",
}


def build_research_tables(
    raw_tables: Mapping[str, DataFrame], concept_map: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the OMOP tables, keyed by name. Without a ``concept_map``, all events are unmapped.

    The CDM requires a birth date for each person, and a person and date for each event. Redelivered
    rows are deduplicated, and an event's visit id is null unless that visit is also exported.
    """
    persons = stored(
        known(people(raw_tables["patients"]), "born").withColumn(
            "person_id", F.xxhash64("patient")
        )
    )
    # A hash collision would merge two patients into one person.
    enforce_checks(persons, [Unique("person_id")])
    person_dim = Dimension.of(persons.select("patient", "person_id"))

    care_sites = raw_tables["organizations"].selectExpr(
        "xxhash64(id) AS care_site_id", "org_name", "id AS organization"
    )
    valid_encounters = known(raw_tables["encounters"], "start_time").drop(
        "code", "description", "base_cost", "received_at"
    )
    encounters_with_sites = lookup_join(
        valid_encounters, Dimension.of(care_sites.drop("org_name")), ["organization"]
    )
    visits = stored(
        lookup_join(
            encounters_with_sites,
            person_dim,
            ["patient"],
            "inner",
            like=valid_encounters,
        )
        .distinct()
        .withColumns(
            {
                "visit_occurrence_id": F.xxhash64("id"),
                "stop_time": F.greatest("start_time", "stop_time"),
            }
        )
    )
    visit_dim = Dimension.of(
        visits.selectExpr("id AS encounter", "patient", "visit_occurrence_id")
    )
    concept_dim = (
        None
        if concept_map is None
        else Dimension.of(_group_mappings_by_code(concept_map))
    )

    def enrich_events(
        events: DataFrame, source_table: str, domain: str, event_date: Column
    ) -> DataFrame:
        joined = lookup_join(
            events, person_dim, ["patient"], "inner", like=raw_tables[source_table]
        )
        joined = lookup_join(
            joined, visit_dim, ["encounter", "patient"], like=raw_tables[source_table]
        )
        if concept_dim is None:
            return joined.withColumn("concept_id", F.lit(UNMAPPED_CONCEPT_ID))
        mapped = lookup_join(
            joined, concept_dim, ["code"], like=raw_tables[source_table]
        )
        return mapped.withColumn(
            "concept_id", _concept_id_as_of(domain, event_date)
        ).drop("mappings")

    def build_distinct_events(source_table: str, domain: str) -> DataFrame:
        deduplicated = (
            known(raw_tables[source_table], "start_date").drop("description").distinct()
        )
        events = deduplicated.withColumn(
            "event_id", F.xxhash64(F.to_json(F.struct("*")))
        )
        return enrich_events(events, source_table, domain, F.col("start_date"))

    def build_observation_events(predicate: Column) -> DataFrame:
        deduplicated = deduplicate_observations(
            raw_tables["observations"].where(predicate)
        )
        events = deduplicated.withColumn(
            "event_id", F.xxhash64("patient", "code", "observed_at")
        )
        return enrich_events(
            events, "observations", "measurement", utc_day("observed_at")
        )

    is_survey = F.col("category").eqNullSafe("survey")
    ehr_type_concept = F.lit(EHR_TYPE_CONCEPT_ID)
    return {
        "person": _build_person(persons),
        "death": known(persons, "died").select(
            "person_id",
            F.col("died").alias("death_date"),
            ehr_type_concept.alias("death_type_concept_id"),
        ),
        "care_site": care_sites.toDF(
            "care_site_id", "care_site_name", "care_site_source_value"
        ),
        "visit_occurrence": _build_visit_occurrence(visits),
        "observation_period": _build_period_table(
            visits, "observation_period"
        ).withColumn("period_type_concept_id", ehr_type_concept),
        "payer_plan_period": _build_payer_plan_period(visits, raw_tables["payers"]),
        "cost": _build_cost(visits),
        "condition_occurrence": _build_condition_occurrence(
            build_distinct_events("conditions", "condition")
        ),
        "drug_exposure": _build_drug_exposure(
            build_distinct_events("medications", "drug")
        ),
        "measurement": _build_result_table(
            build_observation_events(~is_survey), "measurement"
        ),
        "observation": _build_result_table(
            build_observation_events(is_survey), "observation"
        ),
    }


def research_model_export(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Overwrite the OMOP tables under ``lake`` and return exported, unmapped and source row counts per table."""
    raw_tables = {
        name: read_table(spark, data_dir, name)
        for name in {*SOURCE_TABLES.values(), "payers"}
    }
    omop_tables = build_research_tables(raw_tables, _read_concept_map(spark, data_dir))
    lake = lake or new_scratch_path(spark, "research_model")

    def export_table(name: str) -> tuple:
        """Write one table, collecting row counts during the write to avoid reading it back."""
        metrics = Observation()
        concept_col = _MAIN_CONCEPT_COLUMNS.get(name)
        unmapped_count = F.count_if(
            F.col(concept_col) == UNMAPPED_CONCEPT_ID if concept_col else F.lit(False)
        )
        write_lake(
            omop_tables[name].observe(
                metrics, F.count("*").alias("rows"), unmapped_count.alias("none")
            ),
            f"{lake}/{name}",
        )
        return name, metrics.get["rows"], metrics.get["none"], SOURCE_TABLES[name]

    schema = (
        "table_name string, row_count bigint, unmapped_rows bigint, source_table string"
    )
    export_stats = create_literal_df(
        spark, run_concurrently(spark, export_table, omop_tables), schema
    )
    source_rows = union_by_name(
        df.select(F.lit(name).alias("source_table")) for name, df in raw_tables.items()
    )
    summary = export_stats.join(
        source_rows.groupBy("source_table").count(), "source_table", "left"
    )
    return summary.selectExpr(
        *export_stats.columns, "coalesce(count, 0) AS source_rows"
    )


def _read_concept_map(spark: SparkSession, data_dir: str) -> DataFrame | None:
    try:
        return read_table(spark, data_dir, "concept_map")
    except FileNotFoundError:
        return None


def _group_mappings_by_code(concept_map: DataFrame) -> DataFrame:
    """Collect each code's mappings in order of precedence: latest ``valid_from``, then lowest concept id."""
    sort_key = F.coalesce(-F.unix_date("valid_from"), F.lit(2**31 - 1)).alias("age")
    mapping = F.struct(sort_key, "concept_id", "domain", "valid_from", "valid_to")
    by_code = concept_map.groupBy(F.col("source_code").alias("code"))
    return by_code.agg(F.sort_array(F.collect_set(mapping)).alias("mappings"))


def _concept_id_as_of(domain: str, event_date: Column) -> Column:
    def is_applicable(mapping: Column) -> Column:
        valid_from, valid_to = (
            F.coalesce(mapping[bound], event_date)
            for bound in ("valid_from", "valid_to")
        )
        return (mapping["domain"] == domain) & event_date.between(valid_from, valid_to)

    return F.coalesce(
        F.get(F.filter("mappings", is_applicable), 0)["concept_id"],
        F.lit(UNMAPPED_CONCEPT_ID),
    )


def _map_to_concept_id(column: str, concepts: Mapping[str, int]) -> Column:
    normalized = F.lower(F.trim(column))
    return F.coalesce(
        *(
            F.when(normalized == value, concept_id)
            for value, concept_id in concepts.items()
        ),
        F.lit(UNMAPPED_CONCEPT_ID),
    )


def _build_person(persons: DataFrame) -> DataFrame:
    demographic_concepts = {
        "gender": GENDER_CONCEPTS,
        "race": RACE_CONCEPTS,
        "ethnicity": ETHNICITY_CONCEPTS,
    }
    return persons.select(
        "person_id",
        F.year("born").alias("year_of_birth"),
        F.month("born").alias("month_of_birth"),
        F.day("born").alias("day_of_birth"),
        *(
            _map_to_concept_id(column, concepts).alias(f"{column}_concept_id")
            for column, concepts in demographic_concepts.items()
        ),
        F.col("patient").alias("person_source_value"),
        *(
            F.col(column).alias(f"{column}_source_value")
            for column in demographic_concepts
        ),
    )


def _build_visit_occurrence(visits: DataFrame) -> DataFrame:
    return visits.select(
        "visit_occurrence_id",
        "person_id",
        _map_to_concept_id("encounter_class", VISIT_CONCEPTS).alias("visit_concept_id"),
        utc_day("start_time").alias("visit_start_date"),
        F.col("start_time").alias("visit_start_datetime"),
        utc_day("stop_time").alias("visit_end_date"),
        F.col("stop_time").alias("visit_end_datetime"),
        F.lit(EHR_TYPE_CONCEPT_ID).alias("visit_type_concept_id"),
        "care_site_id",
        F.col("id").alias("visit_source_value"),
    )


def _build_period_table(
    visits: DataFrame, table_name: str, *extra_keys: str
) -> DataFrame:
    """Build one period per person and ``extra_keys``, from the earliest visit start to the latest visit end."""
    return visits.groupBy(
        F.xxhash64("person_id", *extra_keys).alias(f"{table_name}_id"),
        "person_id",
        *extra_keys,
    ).agg(
        utc_day(F.min("start_time")).alias(f"{table_name}_start_date"),
        utc_day(F.max("stop_time")).alias(f"{table_name}_end_date"),
    )


def _build_payer_plan_period(visits: DataFrame, payers: DataFrame) -> DataFrame:
    periods = _build_period_table(known(visits, "payer"), "payer_plan_period", "payer")
    periods_with_plans = lookup_join(
        periods,
        payers.selectExpr("id AS payer", "payer_name AS plan_source_value"),
        ["payer"],
        like=visits,
    )
    return periods_with_plans.withColumnRenamed("payer", "payer_source_value")


def _build_cost(visits: DataFrame) -> DataFrame:
    return known(visits, "total_claim_cost").selectExpr(
        "visit_occurrence_id AS cost_id",
        "visit_occurrence_id AS cost_event_id",
        "'Visit' AS cost_domain_id",
        f"{EHR_TYPE_CONCEPT_ID} AS cost_type_concept_id",
        "total_claim_cost AS total_charge",
        "payer_coverage AS paid_by_payer",
        "total_claim_cost - payer_coverage AS paid_by_patient",
    )


def _build_condition_occurrence(conditions: DataFrame) -> DataFrame:
    return conditions.selectExpr(
        "event_id AS condition_occurrence_id",
        "person_id",
        "concept_id AS condition_concept_id",
        "start_date AS condition_start_date",
        "if(stop_date >= start_date, stop_date, NULL) AS condition_end_date",
        f"{EHR_TYPE_CONCEPT_ID} AS condition_type_concept_id",
        "visit_occurrence_id",
        "code AS condition_source_value",
    )


def _build_drug_exposure(medications: DataFrame) -> DataFrame:
    return medications.selectExpr(
        "event_id AS drug_exposure_id",
        "person_id",
        "concept_id AS drug_concept_id",
        "start_date AS drug_exposure_start_date",
        "greatest(start_date, stop_date) AS drug_exposure_end_date",
        "stop_date AS verbatim_end_date",
        f"{EHR_TYPE_CONCEPT_ID} AS drug_type_concept_id",
        "dispenses AS quantity",
        "if(stop_date >= start_date, datediff(stop_date, start_date) + 1, NULL) AS days_supply",
        "visit_occurrence_id",
        "code AS drug_source_value",
    )


def _build_result_table(results: DataFrame, table_name: str) -> DataFrame:
    return results.select(
        F.col("event_id").alias(f"{table_name}_id"),
        "person_id",
        F.col("concept_id").alias(f"{table_name}_concept_id"),
        utc_day("observed_at").alias(f"{table_name}_date"),
        F.col("observed_at").alias(f"{table_name}_datetime"),
        F.lit(EHR_TYPE_CONCEPT_ID).alias(f"{table_name}_type_concept_id"),
        F.col("value_number").alias("value_as_number"),
        "visit_occurrence_id",
        F.col("code").alias(f"{table_name}_source_value"),
        F.col("units").alias("unit_source_value"),
        F.col("value_text").alias("value_source_value"),
    )
