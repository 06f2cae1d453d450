"""K-means patient segmentation on age, healthcare utilisation, diagnoses and medications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import age
from carelake.marts.entities import count_codes_per_patient, people
from carelake.operators.frames import create_literal_df, known
from carelake.sources.lake import publish_all
from carelake.sources.tables import read_tables
from carelake.workspace import (
    checkpoint_with_count,
    checkpoint_with_metric,
    new_scratch_path,
    run_concurrently,
)

# Maps each feature to the SQL transform applied before scaling. Counts are skewed, so they are log-transformed.
FEATURES = {
    "age": "double(age)",
    "encounters": "log1p(encounters)",
    "condition_codes": "log1p(condition_codes)",
    "drug_codes": "log1p(drug_codes)",
}
_SCALED_FEATURE_COLUMNS = [f"scaled_{name}" for name in FEATURES]
_NUM_KMEANS_RUNS = 3

Point = Sequence[float]


def build_patient_features(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
) -> DataFrame:
    """Build the clustering features for each patient with a non-null birth date."""
    return (
        known(people(patients), "born")
        .select("patient", age("born").alias("age"))
        .join(
            encounters.groupBy("patient").agg(
                F.count_distinct("id").alias("encounters")
            ),
            "patient",
            "left",
        )
        .join(count_codes_per_patient(conditions, "condition_codes"), "patient", "left")
        .join(count_codes_per_patient(medications, "drug_codes"), "patient", "left")
        .fillna(0)
        .withColumnRenamed("patient", "patient_id")
    )


def segment(features_df: DataFrame, model_dir: str, num_segments: int = 5) -> DataFrame:
    """Cluster the patients, adding each one's ``segment`` and its ``distance`` from the segment mean.

    Writes the ``scaling`` and ``centres`` tables under ``model_dir``.
    """
    spark = features_df.sparkSession
    stat_exprs = (
        F.expr(f"array(avg({expr}), stddev_pop({expr}))") for expr in FEATURES.values()
    )
    features_df, feature_stats = checkpoint_with_metric(
        features_df, F.array(*stat_exprs)
    )
    scaling = [
        (name, mean or 0.0, stddev or 0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    ]
    scaled_df = features_df.withColumns(
        {
            f"scaled_{name}": (
                (F.expr(FEATURES[name]) - mean) / stddev
                if stddev > 1e-12
                else F.lit(0.0)
            )
            for name, mean, stddev in scaling
        }
    )
    # Many patients have identical features, so fit on the distinct points weighted by count.
    points_df, num_points = checkpoint_with_count(
        scaled_df.groupBy(*_SCALED_FEATURE_COLUMNS).count()
    )
    if num_points > num_segments:
        centres, means = _fit_kmeans(points_df, num_segments)
    else:
        centres = means = sorted(points_df.select(*_SCALED_FEATURE_COLUMNS).collect())
    centre_rows = zip(range(len(centres)), centres, means, strict=True)
    model_tables = {
        "scaling": create_literal_df(
            spark, scaling, "feature string, mean double, deviation double"
        ),
        "centres": create_literal_df(
            spark, centre_rows, "segment int, centre array<double>, mean array<double>"
        ),
    }
    publish_all(model_tables, model_dir)
    distance = F.sqrt(F.get(_squared_distances(means), F.col("segment"))).alias(
        "distance"
    )
    return scaled_df.withColumn("segment", _nearest_centre_index(centres)).select(
        *features_df.columns, "segment", distance
    )


def patient_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster the patients into five segments by age, healthcare utilisation, diagnoses and medications."""
    tables = read_tables(
        spark, data_dir, "patients", "encounters", "conditions", "medications"
    )
    return segment(
        build_patient_features(*tables),
        model_dir or new_scratch_path(spark, "segment_model"),
    )


def _fit_kmeans(
    points_df: DataFrame, num_segments: int
) -> tuple[list[Point], list[Point]]:
    """Fit k-means with several seeds and return the lowest-cost run's centres and weighted cluster means.

    If there are too few non-empty clusters, the point farthest from its nearest centre seeds a new one.
    """
    vectors_df = points_df.select(
        array_to_vector(F.array(*_SCALED_FEATURE_COLUMNS)).alias("features"), "count"
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, weightCol="count", tol=0.01).fit(
            vectors_df
        )

    best_model = min(
        run_concurrently(points_df.sparkSession, fit, range(_NUM_KMEANS_RUNS)),
        key=lambda model: model.summary.trainingCost,
    )
    centres = sorted(centre.tolist() for centre in best_model.clusterCenters())
    weighted_mean = F.array(
        *(
            F.sum(F.col(column) * F.col("count")) / F.sum("count")
            for column in _SCALED_FEATURE_COLUMNS
        )
    )
    while True:
        farthest = F.max(
            F.struct(
                F.array_min(_squared_distances(centres)),
                F.array(*_SCALED_FEATURE_COLUMNS),
            )
        )
        cluster_stats = sorted(
            points_df.groupBy(_nearest_centre_index(centres).alias("segment"))
            .agg(weighted_mean, farthest)
            .collect()
        )
        centres = [centres[cluster_id] for cluster_id, _, _ in cluster_stats]
        squared_distance, farthest_point = max(
            outlier for _, _, outlier in cluster_stats
        )
        if len(centres) == num_segments or squared_distance < 1e-18:
            return centres, [mean for _, mean, _ in cluster_stats]
        centres.append(farthest_point)


def _squared_distances(centres: list[Point]) -> Column:
    def build_distance_sql(centre: Point) -> str:
        return " + ".join(
            f"pow({column} - ({value!r}D), 2)"
            for column, value in zip(_SCALED_FEATURE_COLUMNS, centre, strict=True)
        )

    return F.expr(
        f"cast(array({', '.join(map(build_distance_sql, centres))}) AS array<double>)"
    )


def _nearest_centre_index(centres: list[Point]) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
