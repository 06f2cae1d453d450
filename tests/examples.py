"""A small patient CSV export and FHIR bundles with one example per scenario. All patient data is synthetic."""

from datetime import date

from tests.tables import bundle

HEADER = "Id,BIRTHDATE,FIRST,LAST,RACE,GENDER,ZIP\n"

EXPORT = f"""{HEADER}007,1980-03-15,Ana,Rivera,white,F,01234
008,2000-12-31,Bo,,asian,M,02134
009,,Cy,O'Neil,black,M,02134
010,2024-02-29,"Dee ""D"", Jr",Núñez,other,F,
010,1950-01-01,Eli,Stone,white,,01234
,2025-06-01,Fay,Wu,asian,F,01234
"""

EXPECTED_LAKE_ROWS = [
    (None, date(2025, 6, 1), "Fay Wu", "F", "asian"),
    ("007", date(1980, 3, 15), "Ana Rivera", "F", "white"),
    ("008", date(2000, 12, 31), None, "M", "asian"),
    ("009", None, "Cy O'Neil", "M", "black"),
    ("010", date(1950, 1, 1), "Eli Stone", None, "white"),
    ("010", date(2024, 2, 29), 'Dee "D", Jr Núñez', "F", "other"),
]


def patient(**fields) -> dict:
    return {"resourceType": "Patient", **fields}


_TWO_NAMES = [
    {"family": "Rivera", "given": ["Ana", "Luz"]},
    {"use": "official", "family": "Soto"},
]

BUNDLES = [
    bundle(
        patient(id="p1", birthDate="1980-03-15", gender="female", name=_TWO_NAMES),
        {"resourceType": "Encounter", "id": "e1", "unlisted": {"kept": [1, 2.5]}},
    ),
    bundle(
        {"resourceType": "Organization", "id": "g1", "name": "Clinic"},
        patient(id="p2", birthDate="1990", gender="male", name=[]),
    ),
    bundle(
        patient(
            id="p1",
            birthDate="1980-02-30",
            name=[{"family": "Rivera", "given": [None]}],
        )
    ),
    bundle(patient(gender=None), {"resourceType": "patient", "id": "x"}, None),
    bundle(),
    "{}",
    None,
]
