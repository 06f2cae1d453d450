"""Raw tables sampled from small sets of edge-case values, so ties, duplicates, gaps and boundary values are common.

All people, documents and malformed text are synthetic. One patient is a hot key with a third of the rows.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from tests.tables import at

PATIENT_IDS = [
    *["hot"] * 12,
    *(f"p{i}" for i in range(16)),
    "P1",
    " p1",
    "007",
    "￮",
    "😀",
    "",
    None,
]
GENDERS = ["F", "F", "M", "M", "U", "f", " F", "", None]
RACES = ["white", "asian", "White", "", None]
NAMES = [
    "Ana",
    "Anna",
    " ana ",
    "ÁNA",
    "Bo",
    "O'Neil",
    'D "Jr", x',
    "two\nlines",
    "😀o",
    "",
    None,
]
VALID_DATES = [
    "1980-03-15",
    "1980-03-15",
    "2000-02-29",
    "1900-01-01",
    "1931-12-31",
    "2022-06-30",
    "2024-12-31",
    "2025-01-01",
]
INVALID_DATES = [
    "1990",
    "1990-05",
    "1990-13",
    "1990-02-30",
    "1990-5-6",
    " 1980-03-15",
    "1980-03-15\n",
    "١٩٨٠",
    "",
    None,
]
ENCOUNTER_CLASSES = [
    "inpatient",
    "inpatient",
    "inpatient",
    "emergency",
    "emergency",
    "ambulatory",
    "Inpatient",
    "",
    None,
]
AMOUNTS = ["0.00", "-5.25", "10.10", "99.99", "250.00", "9999999999.99", None]
OBSERVATION_VALUES = [
    "101",
    "120.5",
    "130",
    "140",
    "100",
    "7",
    "7.000001",
    "0",
    "-3",
    "900",
    "<0.5",
    "NaN",
    " 5",
    "5\n",
    "",
    None,
]
CODE_UNIT_PAIRS = [
    *[("OB105", "/min")] * 6,
    ("OB101", "cm"),
    ("OB102", "kg"),
    ("OB102", "lb"),
    ("OB201", "%"),
    (None, None),
]
INSTANTS = [
    "2024-03-01T09:30:00Z",
    "2024-03-01T11:30:00+02:00",
    "2024-03-02T00:00:00.5Z",
]
INSTANTS += ["2024-02-30T00:00:00Z", "2024-03-01T09:30:00", "2024"]
MALFORMED_BUNDLES = [
    None,
    "",
    " \n",
    "{",
    "[]",
    "7",
    "null",
    "{}",
    '{"entry":[]}',
    '{"entry":null}',
    '{"entry":{"a":1}}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = RecordGenerator(seed)
    return {
        "patients": generator.rows(generator.patient, 70),
        "patient_files": [generator.patient_file(i) for i in range(60)],
        "patient_updates": generator.rows(generator.update, 90),
        "fhir_bundles": [generator.bundle(i) for i in range(90)],
        "encounters": generator.rows(generator.encounter, 200),
        "observations": generator.rows(generator.observation, 400),
        "conditions": generator.rows(generator.condition, 120),
        "medications": generator.rows(generator.medication, 120),
        "organizations": [
            {"id": f"o{i}", "state_code": "AA" if i < 3 else None} for i in range(1, 5)
        ],
        "payers": [{"id": "y1", "payer_name": "One, Inc."}, {"id": "y2"}],
    }


class RecordGenerator(Random):
    def rows(self, factory, count: int) -> list[dict]:
        records = [factory(i) for i in range(count)]
        return records + self.choices(records, k=count // 8)

    def one(self, *values):
        return self.choice(values)

    def some(self, factory) -> list:
        return [factory() for _ in range(self.randint(0, 3))]

    def partial(self, **fields) -> dict:
        """Return ``fields`` with entries randomly omitted or set to null."""
        return {
            name: None if self.random() < 0.06 else value
            for name, value in fields.items()
            if self.random() > 0.1
        }

    def time(self) -> datetime:
        base_date = self.one(
            "2023-12-30",
            "2023-12-30",
            "2024-03-29",
            "2024-06-29",
            "2024-12-30",
            "1969-12-30",
        )
        hours = self.one(0, 1, 23, 24, 25, 47, 48, 49, 72, 96, 168, 720)
        return at(base_date) + timedelta(
            hours=hours, microseconds=self.one(0, 0, 0, 1, -1)
        )

    def maybe_time(self) -> datetime | None:
        return self.time() if self.random() > 0.06 else None

    def day(self) -> date | None:
        day = self.one(
            date(2022, 6, 28), date(2024, 12, 25), date(2024, 12, 25)
        ) + timedelta(self.randint(0, 8))
        return day if self.random() > 0.1 else None

    def person(self) -> dict:
        return {
            "id": self.choice(PATIENT_IDS),
            "birthdate": self.choice(VALID_DATES * 3 + INVALID_DATES),
            "first_name": self.choice(NAMES),
            "last_name": self.choice(NAMES[:4] * 3 + NAMES),
            "gender": self.choice(GENDERS),
            "race": self.choice(RACES),
        }

    def patient(self, index: int) -> dict:
        return self.person() | {
            "deathdate": self.choice(
                [None] * 40 + VALID_DATES[-3:] * 2 + INVALID_DATES[-4:]
            ),
            "ssn": self.one("999-000-000000", "", None, f"s{index // 2}"),
            "drivers": self.one(None, None, None, "", f"s{index // 2}"),
            "zip": self.one("01234", "01234", "01234", "9", "", None),
        }

    def update(self, index: int) -> dict:
        fields = (
            self.person()
            if self.random() < 0.5
            else {"id": self.choice(PATIENT_IDS), "gender": "F"}
        )
        change_kind = self.one(
            "upsert", "upsert", "upsert", "upsert", "delete", "UPSERT"
        )
        return fields | {
            "update_id": index,
            "changed_at": self.time(),
            "received_at": self.time(),
            "change_kind": change_kind,
        }

    def patient_file(self, index: int) -> dict:
        header = self.sample(
            ["Id", "BIRTHDATE", "FIRST", "last", "GENDER", "RACE"],
            self.one(6, 6, 6, 6, 6, 5),
        )
        header += self.sample(["ZIP", "ID", "LAT", "CONSENT"], self.randint(0, 2))
        values_by_column = {
            "Id": PATIENT_IDS,
            "BIRTHDATE": VALID_DATES * 9 + INVALID_DATES,
        }
        values_by_column |= {"LAT": ["1", "-0.5", ""], "CONSENT": ["TRUE", "false"]}
        records = self.some(
            lambda: [
                self.choice(values_by_column.get(column, NAMES)) for column in header
            ]
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.one("\n", "\r\n"),
            quoting=self.one(csv.QUOTE_ALL, 0),
        )
        writer.writerows(
            [header, *records, *self.one([], [], [], [], [[]], [["short"]])]
        )
        text = buffer.getvalue()
        text = self.one(
            *[text] * 9, text.rstrip(), f'{text}"cut', "Id,RACE\n1,x", "", "\n", None
        )
        file_name = self.one("a.csv", "_b c+%20.csv", "d/é~*.csv", f"{index}.csv")
        return {
            "file_id": index,
            "file_name": file_name,
            "arrived_at": self.time(),
            "csv_text": text,
        }

    def encounter(self, index: int) -> dict:
        start = self.time()
        return {
            "id": f"e{index}",
            "start_time": self.one(*[start] * 15, None),
            "stop_time": self.one(
                *(
                    start + timedelta(hours=hours)
                    for hours in (-1, 0, 1, 1, 24, 24, 48, 900)
                ),
                None,
            ),
            "patient": self.choice([*PATIENT_IDS, "unregistered"]),
            "organization": self.one("o1", "o1", "o2", "o3", "unlisted", None),
            "payer": self.one("y1", "y1", "y2", "", None),
            "encounter_class": self.choice(ENCOUNTER_CLASSES),
            "code": self.one("EN101", "EN102", None),
            "description": self.choice(NAMES),
            "total_claim_cost": self.choice(AMOUNTS),
            "payer_coverage": self.choice(AMOUNTS),
            "received_at": self.time(),
        }

    def event(self) -> dict:
        return {
            "patient": self.choice(PATIENT_IDS),
            "encounter": self.one("e1", f"e{self.randrange(220)}", None),
        }

    def observation(self, index: int) -> dict:
        code, units = self.choice(CODE_UNIT_PAIRS)
        return self.event() | {
            "observed_at": self.maybe_time(),
            "category": self.one(
                "vital-signs", "vital-signs", "vital-signs", "survey", None
            ),
            "code": code,
            "value_text": self.choice(OBSERVATION_VALUES[:4] * 3 + OBSERVATION_VALUES),
            "units": units,
            "received_at": self.time(),
        }

    def condition(self, index: int) -> dict:
        code = self.one("CX001", "CX001", "CX002", "CX003", "CX004", "cx001", "", None)
        return self.event() | {
            "start_date": self.day(),
            "stop_date": self.one(self.day(), None),
            "code": code,
        }

    def medication(self, index: int) -> dict:
        code = self.one("RX001", "RX001", "RX002", "RX003", "", None)
        return self.event() | {
            "start_date": self.day(),
            "stop_date": self.day(),
            "code": code,
            "payer": "y1",
        }

    def bundle(self, index: int) -> dict:
        entries = [self.entry() for _ in range(self.randint(1, 8))]
        text = json.dumps(
            {"entry": entries},
            indent=self.one(None, 1),
            ensure_ascii=self.one(True, False),
        )
        if index < len(MALFORMED_BUNDLES) + 3:
            text = [*MALFORMED_BUNDLES, text[:-1], f"{text} x", f"{text},{text}"][index]
        sender = self.one("o1", "o1", "o2", "", None)
        return {
            "bundle_id": index,
            "sender": sender,
            "received_at": self.time(),
            "raw_json_data": text,
        }

    def entry(self):
        fields_by_type = self.resource_fields()
        resource_type = self.choice(["Patient", "Patient", *fields_by_type])
        resource_id = (
            self.choice([*PATIENT_IDS, 7, True])
            if resource_type == "Patient"
            else f"e{self.randrange(6)}"
        )
        resource = self.partial(
            resourceType=resource_type, id=resource_id, **fields_by_type[resource_type]
        )
        entry = {"fullUrl": f"urn:uuid:e{self.randrange(2)}", "resource": resource}
        return (
            entry
            if self.random() > 0.08
            else self.one(None, 3, [], {}, {"resource": "text"})
        )

    def resource_fields(self) -> dict[str, dict]:
        def make_reference() -> dict:
            prefix = self.one("urn:uuid:", "urn:uuid:", "Patient/", "")
            return self.partial(
                reference=prefix
                + (self.choice([*PATIENT_IDS, "e0", "e1", "nowhere"]) or "")
            )

        def make_concept() -> dict:
            return self.partial(
                coding=self.some(
                    lambda: self.partial(system="s", code="c", display="d")
                ),
                text="t",
            )

        def make_quantity() -> dict:
            return self.partial(
                value=self.one(1, -2.5, 0.125, 1.005, 1e30, "12", True), unit="kg"
            )

        def make_measurement() -> dict:
            value = self.one(
                {"valueQuantity": make_quantity()},
                {"valueString": "x"},
                {"valueCodeableConcept": make_concept()},
            )
            return {"code": make_concept(), **value}

        def make_name() -> dict:
            given = self.some(lambda: self.choice(NAMES))
            return self.partial(
                use=self.one("official", "nickname"),
                family=self.choice(NAMES),
                given=given,
            )

        def make_extension_or_identifier() -> dict:
            uri = self.one("x/race", "x/ethnicity", "x/ssn", "x/passport", "ssn")
            value = self.choice(RACES)
            return self.partial(
                url=uri, system=uri, value=value, extension=[{"valueString": value}]
            )

        event = {
            "subject": make_reference(),
            "encounter": make_reference(),
            "status": "final",
        }
        return {
            "Patient": {
                "birthDate": self.choice(VALID_DATES + INVALID_DATES),
                "gender": self.one("female", "male", "Male", ""),
                "name": self.one(
                    self.some(make_name),
                    self.some(make_name),
                    self.some(make_name),
                    "plain text",
                ),
                "meta": {"lastUpdated": self.choice(INSTANTS)},
                "extension": self.some(make_extension_or_identifier),
                "identifier": self.some(make_extension_or_identifier),
                "link": self.one(
                    [],
                    [],
                    [],
                    [
                        {
                            "type": self.one("replaced-by", "seealso"),
                            "other": make_reference(),
                        }
                    ],
                ),
            },
            "Encounter": event
            | {
                "type": self.some(make_concept),
                "period": {"start": self.choice(INSTANTS)},
            },
            "Condition": event
            | {"code": make_concept(), "onsetDateTime": self.choice(INSTANTS)},
            "Observation": event
            | make_measurement()
            | {"component": self.some(make_measurement)},
            "MedicationRequest": event
            | self.one(
                {"medicationCodeableConcept": make_concept()},
                {"medicationReference": {"reference": "urn:uuid:e0"}},
            ),
            "Medication": {"code": make_concept()},
            "Claim": {
                "patient": make_reference(),
                "total": make_quantity(),
                "item": self.some(lambda: self.partial(net=make_quantity())),
            },
            "DocumentReference": event | {"description": self.choice(NAMES)},
            "Organization": {"name": "Clinic"},
            self.one("patient", "Pat'ient", "a/b", ""): {},
        }
