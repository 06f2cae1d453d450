"""Pattern mining over patients' diagnosis sets. Dates and duplicate diagnoses are ignored."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.frames import create_literal_df, known
from carelake.operators.similarity import SUBSET_SPAN, find_nearest_sets
from carelake.sources.tables import read_table
from carelake.workspace import checkpoint_with_count, checkpoint_with_metric


def build_diagnosis_sets(conditions: DataFrame) -> DataFrame:
    """Collect each patient's sorted distinct ``codes``. Set size is bounded by the code list, regardless of row count."""
    valid_conditions = known(conditions, "patient", "code")
    return valid_conditions.groupBy("patient").agg(
        F.sort_array(F.collect_set("code")).alias("codes")
    )


def find_comorbidities(conditions: DataFrame) -> DataFrame:
    """Return the pairs of codes that co-occur in at least two patients.

    Pairs are counted from the distinct suffixes of the sorted sets, so patients with the same suffix are
    aggregated first. A placeholder patient may have every code, but one patient alone never qualifies a pair.
    The patient with the largest set is therefore excluded from pair generation, and only adds one to the
    count of each generated pair that its set also contains.
    """
    diagnosis_sets, metrics = checkpoint_with_metric(
        build_diagnosis_sets(conditions),
        F.struct(F.count("*"), F.max_by("patient", F.size("codes"))),
    )
    num_patients, largest_set_patient = metrics
    is_largest_set = F.col("patient") == F.lit(largest_set_patient)
    code_counts = (
        diagnosis_sets.select("patient", F.explode("codes").alias("code"))
        .groupBy("code")
        .agg(F.count("*"), F.bool_or(is_largest_set))
    )
    return (
        diagnosis_sets.where(~is_largest_set)
        .select("codes", F.posexplode("codes").alias("position", "code_a"))
        .groupBy(
            "code_a",
            F.expr("slice(codes, position + 2, size(codes))").alias("later_codes"),
        )
        .count()
        .select("code_a", F.explode("later_codes").alias("code_b"), "count")
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("others"))
        .join(code_counts.toDF("code_a", "patients_a", "widest_a"), "code_a")
        .join(code_counts.toDF("code_b", "patients_b", "widest_b"), "code_b")
        .withColumn("patients_both", F.expr("others + int(widest_a AND widest_b)"))
        .where("patients_both >= 2")
        .select("code_a", "code_b", "patients_both", "patients_a", "patients_b")
        .withColumn(
            "lift", F.expr("patients_both / patients_a / patients_b") * num_patients
        )
        .withColumn(
            "jaccard",
            F.expr("patients_both / (patients_a + patients_b - patients_both)"),
        )
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring diagnosis pairs with their lift and Jaccard index."""
    return find_comorbidities(read_table(spark, data_dir, "conditions"))


def find_frequent_itemsets(
    conditions: DataFrame, support_divisor: int = 500
) -> DataFrame:
    """Return every set of two or more codes shared by at least ``2 + num_patients // support_divisor`` patients."""
    spark = conditions.sparkSession
    diagnosis_sets, num_patients = checkpoint_with_count(
        build_diagnosis_sets(conditions).select("codes")
    )
    min_count = 2 + num_patients // support_divisor
    if num_patients < min_count:
        return create_literal_df(
            spark, [], "codes string, size int, patients bigint, support double"
        )
    # FPGrowth rounds its count threshold up, so subtract 0.5 to guard against floating-point error.
    min_support = (min_count - 0.5) / num_patients
    fp_growth = FPGrowth(
        itemsCol="codes",
        minSupport=min_support,
        numPartitions=spark.sparkContext.defaultParallelism,
    )
    return (
        fp_growth.fit(diagnosis_sets)
        .freqItemsets.where(F.size("items") >= 2)
        .select(
            F.array_join(F.sort_array("items"), ",").alias("codes"),
            F.size("items").alias("size"),
            F.col("freq").alias("patients"),
            (F.col("freq") / num_patients).alias("support"),
        )
    )


def frequent_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent combinations of two or more diagnoses."""
    return find_frequent_itemsets(read_table(spark, data_dir, "conditions"))


def find_nearest_patients(
    conditions: DataFrame, k: int = 5, min_codes: int = 3, span: int = SUBSET_SPAN
) -> DataFrame:
    """Return each patient's ``k`` nearest neighbours by Jaccard similarity of their diagnosis codes.

    The search is exact among patients with up to ``span`` codes; see ``find_nearest_sets`` for larger sets.
    """
    diagnosis_sets = build_diagnosis_sets(conditions).where(
        F.size("codes") >= min_codes
    )
    return find_nearest_sets(
        diagnosis_sets.toDF("owner", "items"), k, span
    ).withColumnRenamed("owner", "patient")


def similar_patients(
    spark: SparkSession, data_dir: str, span: int | str = SUBSET_SPAN
) -> DataFrame:
    """Return the five patients with the most similar diagnoses for each patient with three or more diagnoses."""
    return find_nearest_patients(
        read_table(spark, data_dir, "conditions"), span=int(span)
    )
