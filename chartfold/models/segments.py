"""Patient segmentation by diagnosis profile."""

import string

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, expr

from chartfold.models.training import train_and_publish, with_prediction
from chartfold.plans.links import patient_codes
from chartfold.sinks.store import Store
from chartfold.sources.files import Source, read_tables
from chartfold.workspace import materialize

SEGMENT_MODEL = "patient_segment_model"
SEGMENTS = "patient_segments"

# The first letter of an ICD-10 code identifies its disease group.
_DISEASE_GROUPS = string.ascii_uppercase


def patient_segments(
    spark: SparkSession, source: Source, target: str | None = None, segments: int = 8
) -> DataFrame:
    """Cluster patients with k-means on the share of their diagnosis codes in each disease group.

    Publishes the model along with each segment's size and mean profile.
    """
    admission, diagnoses = read_tables(
        spark, source, ["admission", "diagnosis_icd"]
    ).values()
    icd10_diagnoses = diagnoses.filter("icd_version = 10 AND icd_code RLIKE '^[A-Z]'")
    shares = (
        expr(f"count_if(icd_code LIKE '{g}%') / count(*) AS {g}")
        for g in _DISEASE_GROUPS
    )
    codes_by_patient = patient_codes(admission, icd10_diagnoses).groupBy("patient_id")
    profiles = materialize(codes_by_patient.agg(count("*").alias("codes"), *shares))
    profiles = profiles.withColumn("features", array_to_vector(array(*_DISEASE_GROUPS)))

    store = Store(spark, target)
    kmeans = KMeans(k=segments, maxIter=30, tol=5e-3, seed=1)
    model = train_and_publish(store, SEGMENT_MODEL, [kmeans], profiles)
    assignments = with_prediction(
        profiles, model, "segment", col("prediction"), untrained=0
    )
    segment_summary = assignments.groupBy("segment").agg(
        count("*").alias("patients"),
        *(avg(group).alias(group) for group in _DISEASE_GROUPS),
    )
    store.publish({SEGMENTS: segment_summary})
    return assignments.select("patient_id", "codes", "segment")
