"""Fuzz tests for the FHIR JSON and CSV parsers, using synthetic malformed input."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from carelake.fhir.layer import publish_staging_layer
from carelake.sources.csv_documents import cells_of, split_files
from carelake.sources.tables import read_table
from tests.awkward import RecordGenerator
from tests.compare import assert_matches_sql, rows
from tests.tables import make_bundle_records, table, write_tables
from tests.test_sql_agreement import MODELS, STATEMENTS

BUNDLE_MODELS = [
    name for name in STATEMENTS if MODELS[name].__module__.startswith("carelake.fhir")
]


def mutated(value, rng: Random):
    """Return the JSON value with random nodes, at any depth, replaced by values of arbitrary types."""
    if rng.random() < 0.05:
        return rng.choice(
            [None, 0, -1.5, False, "", "null", [], {}, [None], [[]], {"x": 1}]
        )
    if isinstance(value, dict):
        return {key: mutated(child, rng) for key, child in value.items()}
    return (
        [mutated(child, rng) for child in value] if isinstance(value, list) else value
    )


def parse_csv(text: str) -> list[list[str]] | None:
    """Parse RFC 4180 CSV one character at a time. Return ``None`` if the quoting is malformed."""
    records, fields, state = [], [""], "start"
    for char, next_char in zip(f"{text}\n", f"{text[1:]}  ", strict=False):
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == '"':
            if state == "plain":
                return None
            state, fields[-1] = "quoted", fields[-1] + '"' * (state == "closed")
        elif char == ",":
            state, fields = "start", [*fields, ""]
        elif char == "\n":
            records += [fields] * (state != "start" or len(fields) > 1)
            state, fields = "start", [""]
        elif char + next_char != "\r\n":
            if state == "closed":
                return None
            state, fields[-1] = "plain", fields[-1] + char
    return None if state == "quoted" else records


@pytest.fixture(scope="module")
def mutated_dir(spark, tmp_path_factory):
    generator = RecordGenerator(7)
    documents = [
        json.dumps(mutated({"entry": [generator.entry() for _ in range(5)]}, generator))
        for _ in range(1500)
    ]
    return write_tables(
        tmp_path_factory.mktemp("mutated"), fhir_bundles=make_bundle_records(*documents)
    )


@pytest.mark.parametrize(
    "name",
    [*BUNDLE_MODELS, "patient_link_resolution", "check_unique", "fhir_age_pyramid"],
)
def test_models_match_sql_on_json_type_mismatches(spark, mutated_dir, name):
    assert_matches_sql(MODELS[name](spark, mutated_dir), STATEMENTS[name], mutated_dir)


def test_staging_layer_matches_models_built_from_raw_bundles(
    spark, mutated_dir, tmp_path
):
    for name, staged_df in publish_staging_layer(
        read_table(spark, mutated_dir, "fhir_bundles"), str(tmp_path)
    ).items():
        model = (
            "staging_view" if name == "stg_fhir_patients" else name.removeprefix("stg_")
        )
        assert_matches_sql(staged_df, STATEMENTS[model], mutated_dir)


def test_csv_parser_matches_rfc_4180_reference_on_random_input(spark):
    rng = Random(1)
    tokens = [
        "A",
        "A",
        " ",
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        ',"A\n,",',
        '\n"""A"\n',
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(5000)]
    files_df = table(
        spark,
        "patient_files",
        [{"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)],
    )
    parsed_df = split_files(files_df).select(
        "file_id", "broken_quoting", "header", F.transform("records", cells_of)
    )
    for file_id, is_malformed, header, records in rows(parsed_df):
        assert (
            None if is_malformed else [header, *records] if header else []
        ) == parse_csv(texts[file_id]), texts[file_id]
