"""Tests for the ML models: baseline comparisons on held-out data and recovery of simulated effects."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.functions.dates import utc_midnight
from carelake.functions.sql import DEDUPLICATED_PATIENTS, DISTINCT_ENCOUNTERS, to_utc
from carelake.identity.match_model import patient_match_model
from carelake.learning.cost import encounter_cost_model, score_costs
from carelake.learning.forecast import encounter_volume_forecast, forecast_volume
from carelake.learning.propensity import (
    match_on_propensity,
    propensity_matched_cohort,
    propensity_matched_pairs,
)
from carelake.learning.readmission import readmission_risk_model, score_readmission_risk
from carelake.learning.segments import patient_segments, segment
from carelake.sources.lake import read_lake
from carelake.sources.tables import read_table, read_tables
from tests.awkward import generate_edge_case_tables
from tests.compare import rows, fetch_sql_rows
from tests.examples import patient
from tests.tables import at, bundle, make_bundle_records, make_df, table, write_tables

LABELLED_STAYS_SQL = f"""
    WITH stays AS (
        FROM {DISTINCT_ENCOUNTERS} WHERE encounter_class = 'inpatient' AND patient IS NOT NULL AND stop_time >= start_time)
    SELECT id, if(year({to_utc("stop_time")}) < 2024, 'train', 'test') AS split,
        EXISTS (FROM stays n WHERE n.patient = s.patient
            AND epoch_us(n.start_time) - epoch_us(s.stop_time) BETWEEN 1 AND 2592000000000) AS readmitted,
        ln(1 + (epoch_us(stop_time) - epoch_us(start_time)) / 3.6e9) AS length,
        coalesce(year({to_utc("stop_time")}) - year(born), 50) AS age
    FROM stays s LEFT JOIN {DEDUPLICATED_PATIENTS} USING (patient) WHERE {to_utc("stop_time")} < DATE '2024-12-01'"""


def log_loss(labels: np.ndarray, probabilities: np.ndarray) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def logistic_baseline(
    features: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    design_matrix = np.column_stack([np.ones(len(features)), features])
    x_train = design_matrix[train_mask]
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        risks = 1 / (1 + np.exp(-x_train @ weights))
        weights += np.linalg.solve(
            x_train.T * (risks * (1 - risks)) @ x_train,
            x_train.T @ (labels[train_mask] - risks),
        )
    return 1 / (1 + np.exp(-design_matrix @ weights))


def best_k_means_cost(points: np.ndarray) -> float:
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 5, replace=False
        )
        for _ in range(100):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[distances.argmin(axis=1) == cluster].mean(axis=0)
                    for cluster in range(5)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_readmission_log_loss_is_comparable_to_logistic_baseline(
    spark, large_sample_dir, tmp_path
):
    expected = fetch_sql_rows(LABELLED_STAYS_SQL, large_sample_dir)
    results = rows(readmission_risk_model(spark, large_sample_dir, str(tmp_path)))
    assert [row[:3] for row in results] == [row[:3] for row in expected]

    _, splits, labels, risks = map(np.array, zip(*results, strict=True))
    train_mask = splits == "train"
    baseline = logistic_baseline(
        np.array([row[3:] for row in expected]), labels, train_mask
    )
    loss = log_loss(labels[~train_mask], risks[~train_mask])
    assert loss <= 1.02 * log_loss(labels[~train_mask], baseline[~train_mask])
    assert risks[train_mask].mean() == pytest.approx(
        labels[train_mask].mean(), abs=0.01
    )
    assert read_lake(spark, f"{tmp_path}/metrics").first().log_loss == pytest.approx(
        loss
    )


def test_readmission_model_recovers_simulated_effect_despite_edge_case_rows(
    spark, tmp_path
):
    """Simulate readmission rates of 60% for long stays and 10% for short stays."""
    rng = Random(3)
    tables = generate_edge_case_tables(seed=2)
    for i in range(4000):
        stay_type, hours, probability = rng.choice(
            [("long", 300, 0.6), ("short", 10, 0.1)]
        )
        stop = at(rng.choice(["2023-05-01", "2024-05-01"]))
        stay = {"patient": f"n{i}", "encounter_class": "inpatient", "stop_time": stop}
        tables["encounters"].append(
            stay
            | {"id": f"{stay_type} {i}", "start_time": stop - timedelta(hours=hours)}
        )
        if rng.random() < probability:
            times = {
                "start_time": stop + timedelta(days=30),
                "stop_time": stop + timedelta(days=30, hours=10),
            }
            tables["encounters"].append(stay | times | {"id": f"again {i}"})

    data_dir = write_tables(tmp_path, **tables)
    results = rows(readmission_risk_model(spark, data_dir))
    assert [row[:3] for row in results] == [
        row[:3] for row in fetch_sql_rows(LABELLED_STAYS_SQL, data_dir)
    ]
    for stay_type, probability in (("long", 0.6), ("short", 0.1)):
        test_risks = [
            risk
            for stay_id, split, _, risk in results
            if split == "test" and stay_id.startswith(stay_type)
        ]
        assert np.mean(test_risks) == pytest.approx(probability, abs=0.05)


@pytest.mark.parametrize(("day", "risk"), [("2024-03-01", 0.5), ("2023-03-01", 0.0)])
def test_readmission_model_handles_empty_or_single_class_training_set(
    spark, tmp_path, day, risk
):
    stay = {
        "id": "e",
        "patient": "p",
        "encounter_class": "inpatient",
        "start_time": day,
        "stop_time": day,
    }
    scored_df = score_readmission_risk(
        table(spark, "encounters", [stay]), table(spark, "patients", []), str(tmp_path)
    )
    assert scored_df.first().risk == pytest.approx(risk, abs=1e-6)


def test_cost_model_beats_code_and_organization_mean_baseline(
    spark, sample_dir, tmp_path
):
    baseline_sql = f"""
        WITH bills AS (
            SELECT code, organization, ln(total_claim_cost) AS cost, year({to_utc("start_time")}) < 2024 AS train
            FROM {DISTINCT_ENCOUNTERS} WHERE total_claim_cost > 0 AND stop_time >= start_time
        ), by_kind AS (
            SELECT *, cost - coalesce(
                avg(cost) FILTER (train) OVER (PARTITION BY code), avg(cost) FILTER (train) OVER ()) AS rest
            FROM bills
        ), by_provider AS (
            SELECT train, rest - coalesce(avg(rest) FILTER (train) OVER (PARTITION BY organization), 0) AS miss
            FROM by_kind)
        SELECT count(*) AS bills, sqrt(avg(miss * miss) FILTER (NOT train)) AS miss FROM by_provider"""
    ((num_claims, baseline_rmse),) = fetch_sql_rows(baseline_sql, sample_dir)
    results = rows(encounter_cost_model(spark, sample_dir, str(tmp_path)))
    residuals = [
        math.log(predicted / float(actual))
        for _, split, actual, predicted in results
        if split == "test"
    ]
    rmse = math.sqrt(np.square(residuals).mean())
    assert len(results) == num_claims
    assert rmse <= baseline_rmse
    assert read_lake(spark, f"{tmp_path}/metrics").first().log_error == pytest.approx(
        rmse
    )


def test_cost_model_recovers_simulated_prices_and_handles_unseen_codes(spark, tmp_path):
    rng, claims = Random(4), []
    for i in range(3000):
        code, price = rng.choice([("EN101", 100), ("EN102", 900), (None, 40)])
        org_id, multiplier = rng.choice([("o1", 1.0), ("o2", 1.5), (None, 0.5)])
        start = at(rng.choice(["2023-05-01", "2024-05-01"]))
        hours = rng.randrange(50)
        visit = {
            "id": str(i),
            "code": code,
            "organization": org_id,
            "start_time": start,
        }
        cost = f"{price * multiplier * math.sqrt(1 + hours):.2f}"
        claims.append(
            visit
            | {"stop_time": start + timedelta(hours=hours), "total_claim_cost": cost}
        )
    unseen = {
        "id": "novel",
        "code": "EN999",
        "start_time": "2024-05-01",
        "stop_time": "2024-05-01",
    }
    edge_cases = [
        claims[0],
        claims[0] | {"id": "free", "total_claim_cost": "0"},
        unseen | {"total_claim_cost": "1"},
    ]

    *results, unseen_result = rows(
        score_costs(table(spark, "encounters", claims + edge_cases), str(tmp_path))
    )
    assert [row[3] for row in results] == pytest.approx(
        [float(row[2]) for row in results], rel=0.1
    )
    assert len(results) == len(claims)
    assert 100 < unseen_result[3] < 2000


def test_test_set_costs_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    encounters = read_table(spark, awkward_dir, "encounters")
    is_test = F.col("start_time") >= utc_midnight(date(2024, 1, 1))
    halved_df = encounters.withColumn(
        "total_claim_cost", F.col("total_claim_cost") / F.when(is_test, 2).otherwise(1)
    )
    original_scores, halved_scores = (
        rows(score_costs(df, str(tmp_path))) for df in (encounters, halved_df)
    )
    assert [row[3] for row in original_scores] == pytest.approx(
        [row[3] for row in halved_scores]
    )
    assert all(0 < row[3] < math.inf for row in original_scores)


def test_forecast_error_is_comparable_to_trailing_year_mean_baseline(
    spark, large_sample_dir
):
    monthly_counts_sql = f"""
        SELECT organization, date_trunc('month', {to_utc("start_time")})::DATE AS month, count(*) AS n
        FROM {DISTINCT_ENCOUNTERS} GROUP BY ALL"""
    counts = {
        (org_id, month): n
        for org_id, month, n in fetch_sql_rows(monthly_counts_sql, large_sample_dir)
    }
    trailing_months = [date(2023 + (month < 7), month, 1) for month in range(1, 13)]
    results = rows(encounter_volume_forecast(spark, large_sample_dir))
    assert (
        len(results) == 6 * read_table(spark, large_sample_dir, "organizations").count()
    )
    assert all(
        actual == counts.get((org_id, month), 0) and forecast >= 0
        for org_id, month, actual, forecast in results
    )

    baseline = [
        sum(counts.get((row[0], month), 0) for month in trailing_months) / 12
        for row in results
    ]
    _, _, actual, forecast = zip(*results, strict=True)
    assert math.dist(actual, forecast) <= 1.05 * math.dist(actual, baseline)


def test_constant_volume_produces_flat_forecast(spark):
    months = [
        f"{year}-{month:02}-01" for year in (2022, 2023, 2024) for month in range(1, 13)
    ]
    visits = [
        {"id": f"{day}/{n}", "organization": "steady", "start_time": day}
        for day in months
        for n in range(30)
    ]
    edge_cases = [
        *visits[-5:],
        {"id": "undated", "organization": "steady"},
        {"id": "nowhere", "start_time": months[-1]},
    ]
    organizations = table(spark, "organizations", [{"id": "steady"}, {"id": "idle"}])
    results = rows(
        forecast_volume(table(spark, "encounters", visits + edge_cases), organizations)
    )
    assert [row[2] for row in results] == [0] * 6 + [30] * 6
    assert [row[3] for row in results] == pytest.approx([0] * 6 + [30] * 6, rel=0.02)


def test_future_months_do_not_leak_into_forecast(spark, sample_dir):
    encounters, organizations = read_tables(
        spark, sample_dir, "encounters", "organizations"
    )
    train_df = encounters.where(F.col("start_time") < utc_midnight(date(2024, 7, 1)))
    full_results, train_only_results = (
        rows(forecast_volume(df, organizations)) for df in (encounters, train_df)
    )
    assert [row[3] for row in full_results] == pytest.approx(
        [row[3] for row in train_only_results]
    )


def test_segmentation_cost_is_comparable_to_best_k_means_restart(
    spark, sample_dir, tmp_path
):
    results = np.array(
        [row[1:] for row in rows(patient_segments(spark, sample_dir, str(tmp_path)))]
    )
    features = np.column_stack([results[:, 0], np.log1p(results[:, 1:4])])
    labels = results[:, 4]
    distances = results[:, 5]
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels.astype(int)], axis=1)
    )
    assert np.square(distances).sum() <= 1.08 * best_k_means_cost(points)
    assert np.array(
        [row[2] for row in rows(read_lake(spark, f"{tmp_path}/centres"))]
    ) == pytest.approx(centroids)


def test_segmentation_recovers_simulated_clusters(spark, tmp_path):
    rng = Random(5)
    centroids = [
        (5, 0, 0, 0),
        (85, 0, 0, 0),
        (45, 200, 0, 0),
        (45, 0, 40, 0),
        (45, 0, 0, 40),
    ]
    profiles = [
        (label, age + rng.randint(-3, 3), *rest)
        for label, (age, *rest) in enumerate(centroids)
        for _ in range(30)
    ]
    schema = "kind int, age int, encounters int, condition_codes int, drug_codes int"
    results = rows(
        segment(make_df(spark, schema, profiles), str(tmp_path))
        .select("segment", "kind")
        .distinct()
    )
    assert [segment_id for segment_id, _ in results] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("distinct_points", [1, 5])
def test_assigns_one_segment_per_distinct_point_up_to_k(
    spark, tmp_path, distinct_points
):
    ages = [0] * 500 + list(range(distinct_points))
    schema = "age int, encounters int, condition_codes int, drug_codes int"
    segmented_df = segment(
        make_df(spark, schema, [(age, 1, 0, 0) for age in ages]), str(tmp_path)
    )
    assert rows(segmented_df.select("segment").distinct()) == list(
        zip(range(distinct_points))
    )


def test_match_model_distinguishes_fuzzy_duplicates_from_non_matches(spark, tmp_path):
    rng, patients, bundles = Random(1), [], []

    def generate_word() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))

    # All patients are synthetic. Every tenth shares an SSN with an unrelated patient to simulate a data entry error.
    for i in range(300):
        first = generate_word()
        last = generate_word()
        dob = f"19{rng.randint(10, 99)}-03-0{rng.randint(1, 9)}"
        zip_code = generate_word()
        person = {
            "first_name": first,
            "last_name": last,
            "birthdate": dob,
            "zip": zip_code,
            "gender": "F",
        }
        patients.append(person | {"id": str(i), "ssn": f"s{i}"})
        if i % 10 == 0:
            non_match = {
                "first_name": generate_word(),
                "last_name": generate_word(),
                "birthdate": "2001-11-11",
                "zip": generate_word(),
            }
            patients.append(
                non_match | {"id": f"stranger {i}", "ssn": f"s{i}", "gender": "M"}
            )
        name = {"family": last[1:] if i % 4 == 0 else last.upper(), "given": [first]}
        resource = patient(
            id=str(i), name=[name], birthDate=dob, address=[{"postalCode": zip_code}]
        )
        bundles.append(bundle(resource | {"gender": "female"}))

    data_dir = write_tables(
        tmp_path, patients=patients, fhir_bundles=make_bundle_records(*bundles)
    )
    scored_pairs = rows(
        patient_match_model(spark, data_dir).select("id_a", "id_b", "match_probability")
    )
    assert len(scored_pairs) == 330
    assert all(
        (probability > 0.5) == (id_a == id_b)
        for id_a, id_b, probability in scored_pairs
    )


def test_pair_count_is_linear_in_duplicate_registrations(spark, tmp_path):
    person = {
        "first_name": "Ana",
        "last_name": "Wu",
        "birthdate": "1980-03-15",
        "ssn": "s1",
    }
    data_dir = write_tables(
        tmp_path, patients=[person | {"id": f"p{i}"} for i in range(200)]
    )
    assert patient_match_model(spark, data_dir).count() == 199


def test_matches_treated_patients_to_nearest_control_within_caliper(spark, any_slices):
    rng = Random(6)
    patients = [
        (f"p{i:03}", i % 3 == 0, float(i % 2), rng.gauss(0, 1)) for i in range(200)
    ]
    patients.append(("unlike anyone", True, 0.0, 9.0))
    population_df = make_df(
        spark, "patient string, treated boolean, indicated double, age double", patients
    )
    coefficients_df = make_df(
        spark, "term string, coefficient double", [("intercept", 0.0), ("age", 1.0)]
    )

    def find_nearest_control(indicated: float, age: float) -> str | None:
        distance, control_id = min(
            (abs(row[3] - age), row[0])
            for row in patients
            if row[1:3] == (False, indicated)
        )
        return (
            control_id
            if distance <= 0.2 * np.std([row[3] for row in patients])
            else None
        )

    matched_df = match_on_propensity(population_df, coefficients_df).selectExpr(
        "subject.patient", "control.patient AS control"
    )
    assert rows(matched_df) == [
        (patient_id, find_nearest_control(*covariates))
        for patient_id, treated, *covariates in patients
        if treated
    ]


def test_matching_removes_confounding_and_recovers_treatment_effect(spark, tmp_path):
    """Age increases both treatment probability and visit count. The true treatment effect is one extra visit."""
    rng, patients, visits, medications = Random(2), [], [], []
    for i in range(1500):
        age, patient_id = rng.randint(20, 89), f"p{i}"
        treated = rng.random() < (age - 15) / 150
        patients.append({"id": patient_id, "birthdate": f"{2023 - age}-01-01"})
        medications += [
            {"patient": patient_id, "code": "RX001", "start_date": "2023-05-01"}
        ] * treated
        visits += [
            {
                "id": f"{patient_id}/{n}",
                "patient": patient_id,
                "start_time": "2024-05-01",
            }
            for n in range(age // 10 + treated)
        ]

    data_dir = write_tables(
        tmp_path, patients=patients, encounters=visits, medications=medications
    )
    results = {
        row.measure: row for row in propensity_matched_cohort(spark, data_dir).collect()
    }
    assert results["visits"].pairs == len(medications)
    assert results["visits"].unmatched_difference > 2
    assert results["visits"].difference == pytest.approx(1, abs=0.05)
    assert abs(results["age"].standardised_difference) < 0.05

    pairs = propensity_matched_pairs(spark, data_dir).collect()
    assert {pair.patient for pair in pairs} == {
        medication["patient"] for medication in medications
    }
    assert np.mean(
        [pair.visits - pair.control_visits for pair in pairs]
    ) == pytest.approx(results["visits"].difference)
