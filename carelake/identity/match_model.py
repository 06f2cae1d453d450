"""Unsupervised probabilistic record linkage (Fellegi and Sunter, 1969; fitted by EM as in Winkler, 1988).

Each field of a record pair gets an agreement level: equal, close, different or missing. The model estimates the
level probabilities for matches (m) and non-matches (u). IDs are never used as features, so records that share
an ID across the CSV export and the FHIR bundles can serve as ground truth for evaluation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.fhir.bundles import read_bundle_table
from carelake.fhir.patients import labelled_details
from carelake.functions.dates import real_day
from carelake.functions.text import empty_to_null, full_name, is_non_empty
from carelake.identity.registrations import (
    ID_DOCUMENT_COLUMNS,
    UNKNOWN_BIRTHDATE,
    UNKNOWN_SSN,
    build_document_edges,
)
from carelake.operators.frames import create_literal_df, known, union_by_name
from carelake.operators.similarity import find_similar_texts
from carelake.operators.skew import lookup_join
from carelake.sources.lake import publish
from carelake.sources.tables import read_table
from carelake.workspace import checkpoint, checkpoint_with_count

FIELDS = ("first_name", "last_name", "birthdate", "gender", "zip", "documents")
AGREEMENT_LEVELS = ("different", "close", "equal", "missing")
_DIFFERENT, _CLOSE, _EQUAL, _MISSING = range(len(AGREEMENT_LEVELS))

# Maximum Levenshtein distance at which two values of a field count as close.
_MAX_EDIT_DISTANCES = {"first_name": 2, "last_name": 2, "birthdate": 1}

_RECORDS_PER_POOL = 1_000
_PRIOR_COUNT = 0.5
_EM_STEPS = 200
_MODEL_SCHEMA = "field string, level string, chance_if_same double, chance_if_different double, weight double"


def normalize_records(patients: DataFrame, bundles: DataFrame) -> DataFrame:
    """Return one row per ``record`` key (source and ID), with fields normalized and placeholders set to null."""
    columns = [
        "id",
        "first_name",
        "last_name",
        "birthdate",
        "gender",
        "zip",
        *ID_DOCUMENT_COLUMNS,
    ]
    first_name = F.substring_index(F.trim("given_names"), " ", 1)
    fhir_patients = labelled_details(bundles).select(
        "patient_id",
        first_name,
        "last_name",
        "resource.birthDate",
        "resource.gender",
        "zip",
        *ID_DOCUMENT_COLUMNS,
    )
    normalized_cols = {
        name: empty_to_null(F.lower(F.trim(name))) for name in columns[1:]
    }
    gender = normalized_cols["gender"]
    normalized_cols |= {
        "birthdate": F.nullif(
            real_day("birthdate").cast("string"), F.lit(UNKNOWN_BIRTHDATE)
        ),
        "gender": F.when(
            gender.isin("f", "m", "female", "male"), F.substring(gender, 1, 1)
        ),
        "ssn": F.nullif(normalized_cols["ssn"], F.lit(UNKNOWN_SSN)),
    }
    sources = {"csv": patients.select(*columns), "fhir": fhir_patients.toDF(*columns)}
    return (
        union_by_name(
            df.withColumn("source", F.lit(source)) for source, df in sources.items()
        )
        .where(is_non_empty("id"))
        .groupBy("source", "id")
        .agg(*(F.min(expr).alias(name) for name, expr in normalized_cols.items()))
        .select(F.struct("source", "id").alias("record"), *normalized_cols)
    )


def generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Return pairs (``one``, ``other``) that share an identity document, or a birth date and a similar name.

    Records that are identical apart from their documents are each paired with the group's smallest record key,
    which represents them in the similarity search. So n duplicate registrations yield O(n) pairs instead of O(n^2).
    """
    eligible_records = known(
        records.withColumn("name", full_name("first_name", "last_name")),
        "birthdate",
        "name",
    )
    demographics = eligible_records.select(
        F.struct("birthdate", "name", "gender", "zip").alias("traits"),
        F.col("record").alias("b"),
    )
    representatives = checkpoint(
        demographics.groupBy("traits").agg(
            F.min("b").alias("a"), F.count("*").alias("copies")
        )
    )
    exact_pairs = lookup_join(
        demographics, representatives.where("copies > 1"), ["traits"], "inner"
    ).where("a <> b")
    fuzzy_pairs = find_similar_texts(
        representatives.select("traits.*", "a"), ["birthdate"], "name", "a"
    )
    pair_dfs = (
        df.select("a", "b")
        for df in (exact_pairs, fuzzy_pairs, build_document_edges(records, "record"))
    )
    pairs, pair_count = checkpoint_with_count(union_by_name(pair_dfs).distinct())
    record_lookup = records.select("record", F.struct("*"))
    pairs_with_left = lookup_join(
        pairs, record_lookup.toDF("a", "one"), ["a"], size=pair_count
    )
    return lookup_join(
        pairs_with_left,
        record_lookup.toDF("b", "other"),
        ["b"],
        like=pairs,
        size=pair_count,
    )


def sample_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Pair each record with its predecessor in a hash bucket, which is almost certainly a non-match."""
    record_hash = F.xxhash64("one.record")
    bucket_window = Window.partitionBy(
        F.pmod(record_hash, F.lit(record_count // _RECORDS_PER_POOL + 1))
    ).orderBy(record_hash)
    return known(
        records.select(F.struct("*").alias("one")).withColumn(
            "other", F.lag("one").over(bucket_window)
        ),
        "other",
    )


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Add a column per field with the agreement of ``one`` and ``other`` as an index into ``AGREEMENT_LEVELS``."""

    def compare_field(field: str) -> Column:
        columns = ID_DOCUMENT_COLUMNS if field == "documents" else [field]
        any_equal = F.array_max(
            F.array(*(F.expr(f"one.{name} = other.{name}") for name in columns))
        )
        level = F.when(any_equal.isNull(), _MISSING).when(any_equal, _EQUAL)
        if field in _MAX_EDIT_DISTANCES:
            level = level.when(
                F.levenshtein(
                    f"one.{field}", f"other.{field}", _MAX_EDIT_DISTANCES[field]
                )
                >= 0,
                _CLOSE,
            )
        return level.otherwise(_DIFFERENT)

    return pairs.withColumns({field: compare_field(field) for field in FIELDS})


def fit_match_model(
    candidate_pairs: DataFrame, random_pairs: DataFrame, record_count: int
) -> DataFrame:
    """Estimate the log-odds ``weight`` of each field's agreement levels and of the ``prior`` that two records match.

    Spark aggregates the compared pairs into counts of at most 4^6 agreement patterns, and EM runs on those counts
    on the driver. Pairs outside the candidate set are assumed to be non-matches.
    """

    def count_patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        pattern_counts = np.array(
            pairs.groupBy(*FIELDS).count().collect(), dtype=np.int64
        ).reshape(-1, len(FIELDS) + 1)
        return np.eye(len(AGREEMENT_LEVELS))[
            pattern_counts[:, :-1], :_MISSING
        ], pattern_counts[:, -1].astype(float)

    def estimate_level_probs(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        smoothed_counts = np.einsum("p,pfl->fl", counts, patterns) + _PRIOR_COUNT
        return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)

    patterns, counts = count_patterns(candidate_pairs)
    u_probs = estimate_level_probs(*count_patterns(random_pairs))
    total_pairs = record_count * (record_count - 1) / 2
    expected_matches = counts / 2
    for _ in range(_EM_STEPS):
        m_probs = estimate_level_probs(patterns, expected_matches)
        weights = np.log(m_probs / u_probs)
        prior = np.log(
            (expected_matches.sum() + _PRIOR_COUNT)
            / (total_pairs - expected_matches.sum() + _PRIOR_COUNT)
        )
        expected_matches = counts / (
            1 + np.exp(-prior - np.einsum("pfl,fl->p", patterns, weights))
        )

    rows = [
        (
            FIELDS[field],
            AGREEMENT_LEVELS[level],
            m_probs[field, level],
            u_probs[field, level],
            weight,
        )
        for (field, level), weight in np.ndenumerate(weights)
    ]
    return create_literal_df(
        candidate_pairs.sparkSession,
        [("prior", None, None, None, prior), *rows],
        _MODEL_SCHEMA,
    )


def score_pairs(compared_pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Return each pair with its per-field agreement and ``match_probability``. Missing fields have zero weight."""
    weights = {(row.field, row.level): row.weight for row in model.collect()}
    log_odds = sum(
        (
            F.get(
                F.lit([weights.get((field, level), 0.0) for level in AGREEMENT_LEVELS]),
                F.col(field),
            )
            for field in FIELDS
        ),
        F.lit(weights["prior", None]),
    )
    return compared_pairs.select(
        *(F.col(f"one.record.{name}").alias(f"{name}_a") for name in ("source", "id")),
        *(
            F.col(f"other.record.{name}").alias(f"{name}_b")
            for name in ("source", "id")
        ),
        *(
            F.get(F.lit(list(AGREEMENT_LEVELS)), F.col(field)).alias(field)
            for field in FIELDS
        ),
        log_odds.alias("match_weight"),
        (1 / (1 + F.exp(-log_odds))).alias("match_probability"),
    )


def match_records(
    patients: DataFrame, bundles: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Fit and save the model, then score all candidate pairs with the saved model."""
    records, record_count = checkpoint_with_count(normalize_records(patients, bundles))
    candidate_pairs = checkpoint(compare_pairs(generate_candidate_pairs(records)))
    model = publish(
        fit_match_model(
            candidate_pairs,
            compare_pairs(sample_random_pairs(records, record_count)),
            record_count,
        ),
        model_path,
        "match_model",
    )
    return score_pairs(candidate_pairs, model)


def patient_match_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Estimate match probabilities for pairs of patient records from the CSV export and the FHIR bundles."""
    return match_records(
        read_table(spark, data_dir, "patients"),
        read_bundle_table(spark, data_dir),
        model_path,
    )
