"""Tests for each FHIR validation rule, using synthetic resources that violate it."""

import pytest

from carelake.fhir.conformance import summarize_sender_conformance, find_violations
from carelake.sources.tables import read_table
from tests.compare import rows
from tests.examples import patient
from tests.tables import bundle, make_bundle_records, table

SUBJECT = {"subject": {"reference": "Patient/p1"}}
ENCOUNTER = {
    "resourceType": "Encounter",
    "status": "finished",
    "class": {"code": "AMB"},
}
OBSERVATION = {
    "resourceType": "Observation",
    "status": "final",
    "code": {"coding": [{"code": "OB105"}]},
}
MEDICATION_REQUEST = {
    "resourceType": "MedicationRequest",
    "status": "active",
    "intent": "order",
    **SUBJECT,
}
CONDITION = {"resourceType": "Condition", **SUBJECT}
INVALID_CONCEPT = {"coding": [{"code": "banana"}]}


def make_nested_extensions(depth: int) -> list[dict]:
    """Build extensions nested `depth` levels deep, omitting the required `url` from the innermost one."""
    return [
        (
            {"url": "x", "extension": make_nested_extensions(depth - 1)}
            if depth > 1
            else {"valueString": "y"}
        )
    ]


VALID_RESOURCES = [
    patient(id="p-1.a", active=True, birthDate="1990-05", name=[{"given": ["Ana"]}]),
    patient(
        extension=[
            {"url": "x/race", "extension": [{"url": "text", "valueString": "asian"}]}
        ]
    ),
    ENCOUNTER
    | {"period": {"start": "2024-03-01T11:00:00+02:00", "end": "2024-03-01T10:00:00Z"}},
    OBSERVATION | {"valueQuantity": {"value": -1.5, "unit": "kg"}},
    MEDICATION_REQUEST | {"medicationReference": {"reference": "urn:uuid:m"}},
]

VIOLATION_CASES = [
    (None, "resource", "required"),
    ({"id": "x"}, "resourceType", "required"),
    ({"resourceType": "patient"}, "resourceType", "unsupported_type"),
    (patient(id="has space"), "Patient.id", "format"),
    (patient(id=7), "Patient.id", "type"),
    (patient(active="true"), "Patient.active", "type"),
    (patient(gender={"code": "f"}), "Patient.gender", "type"),
    (patient(gender="Female"), "Patient.gender", "value_list"),
    (patient(gender=["male"]), "Patient.gender", "cardinality"),
    (patient(gender=None), "Patient.gender", "empty"),
    (patient(birthDate="1990-02-30"), "Patient.birthDate", "format"),
    (patient(name={"family": "Wu"}), "Patient.name", "cardinality"),
    (patient(name=[]), "Patient.name", "empty"),
    (patient(name=["Wu"]), "Patient.name[0]", "type"),
    (
        patient(name=[{"family": "Wu"}, {"given": ["A", ""]}]),
        "Patient.name[1].given[1]",
        "empty",
    ),
    (patient(birthdate="1990"), "Patient.birthdate", "unknown_element"),
    (patient(telecom=5), "Patient.telecom", "cardinality"),
    (patient(multipleBirthInteger="two"), "Patient.multipleBirthInteger", "type"),
    ({"resourceType": "Procedure", **SUBJECT}, "Procedure.status", "required"),
    (
        CONDITION | {"clinicalStatus": INVALID_CONCEPT},
        "Condition.clinicalStatus.coding[0].code",
        "value_list",
    ),
    (
        patient(extension=make_nested_extensions(10)),
        "Patient" + ".extension[0]" * 10 + ".url",
        "required",
    ),
    (
        patient(extension=make_nested_extensions(200)),
        "Patient" + ".extension[0]" * 200 + ".url",
        "required",
    ),
    (patient(extension=[{"url": "x"}]), "Patient.extension[0]", "ext-1"),
    (patient(link=[{"type": "refer"}]), "Patient.link[0].other", "required"),
    (
        {"resourceType": "Encounter", "status": "finished"},
        "Encounter.class",
        "required",
    ),
    (
        ENCOUNTER | {"period": {"start": "2024-03-02", "end": "2024-03-01"}},
        "Encounter.period",
        "per-1",
    ),
    (
        ENCOUNTER | {"type": [{"coding": [{"code": " x"}]}]},
        "Encounter.type[0].coding[0].code",
        "format",
    ),
    (
        OBSERVATION | {"valueQuantity": {"value": "12"}},
        "Observation.valueQuantity.value",
        "type",
    ),
    (
        OBSERVATION | {"valueQuantity": {"code": "kg"}},
        "Observation.valueQuantity.code",
        "needs",
    ),
    (CONDITION | {"abatementDateTime": "2020"}, "Condition", "con-4"),
    (MEDICATION_REQUEST, "MedicationRequest.medicationCodeableConcept", "required"),
    ({"resourceType": "Organization"}, "Organization", "org-1"),
]


@pytest.fixture
def elements(spark, sample_dir):
    return read_table(spark, sample_dir, "fhir_elements")


def collect_violations(elements, resources) -> list[tuple]:
    bundles_df = table(
        elements.sparkSession,
        "fhir_bundles",
        make_bundle_records(bundle(*resources), "{not JSON"),
    )
    return rows(
        find_violations(bundles_df, elements).select("entry_index", "path", "rule")
    )


def test_valid_resources_have_no_violations(elements):
    assert collect_violations(elements, VALID_RESOURCES) == []


def test_each_violation_is_reported_once_with_its_path(elements):
    expected = [
        (index, path, rule) for index, (_, path, rule) in enumerate(VIOLATION_CASES)
    ]
    assert (
        collect_violations(elements, [resource for resource, _, _ in VIOLATION_CASES])
        == expected
    )


def test_mutually_exclusive_elements_are_reported(elements):
    invalid_patient = patient(deceasedBoolean=True, deceasedDateTime="2020")
    assert collect_violations(
        elements,
        [
            invalid_patient,
            OBSERVATION | {"valueString": "x", "dataAbsentReason": {"text": "y"}},
        ],
    ) == [
        (0, "Patient.deceasedBoolean", "excludes"),
        (0, "Patient.deceasedDateTime", "excludes"),
        (1, "Observation.dataAbsentReason", "excludes"),
    ]


def test_violations_do_not_depend_on_definition_table_size(spark, elements):
    unused_df = spark.range(100_001).selectExpr(
        "concat('Unused', id, '.key') AS element", "'string' AS data_type"
    )
    shallow = [
        resource for resource, path, _ in VIOLATION_CASES if path.count(".") < 20
    ]
    resources = [
        *VALID_RESOURCES,
        *shallow,
        patient(deceasedBoolean=True, deceasedDateTime="x"),
        {"resourceType": 7},
    ]
    bundles_df = table(
        spark, "fhir_bundles", make_bundle_records(bundle(*resources), "{not JSON")
    )
    expected = rows(find_violations(bundles_df, elements))
    assert len(expected) > len(shallow)
    assert (
        rows(
            find_violations(
                bundles_df, elements.unionByName(unused_df, allowMissingColumns=True)
            )
        )
        == expected
    )


def test_sender_conformance_is_fraction_of_valid_resources(spark, elements):
    records = make_bundle_records(
        bundle(*VALID_RESOURCES[:3], patient(id=7, gender="x")), None, "{not JSON"
    )
    partner_records = [
        record | {"sender": sender}
        for record, sender in zip(records, ["a", "a", None], strict=True)
    ]
    assert rows(
        summarize_sender_conformance(
            table(spark, "partner_bundles", partner_records), elements
        )
    ) == [
        (None, 1, 1, 0, 0, 0, None),
        ("a", 2, 1, 4, 1, 2, 0.75),
    ]
