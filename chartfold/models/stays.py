"""Length-of-stay and readmission models.

Both models are trained on earlier stays and scored on later ones. To avoid leakage, features use
only data available at prediction time. ``life_status`` is as of the extract, so it is never read.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    trim,
    upper,
    when,
    year,
)

from chartfold.functions.text import label_or_unknown
from chartfold.functions.times import (
    DAY_MICROS,
    micros_between,
    time_literal,
    in_time_range,
)
from chartfold.models.training import train_and_publish, with_prediction
from chartfold.operators.keys import null_safe_join
from chartfold.operators.ordering import OrderedGroups, preceding
from chartfold.plans.links import IS_COMPLETED, STAY
from chartfold.reports.stays import readmissions
from chartfold.sinks.store import Store
from chartfold.sources.files import Source, Tables, read_tables
from chartfold.workspace import run_concurrently, materialize

READMISSION_MODEL = "readmission_model"
LENGTH_OF_STAY_MODEL = "length_of_stay_model"

_CATEGORICAL_COLUMNS = (
    "visit_type",
    "insurance_plan",
    "marital_status",
    "arrival_source",
)
_ADMISSION_FEATURES = (*_CATEGORICAL_COLUMNS, "gender", "age_band")
_DISCHARGE_FEATURES = (
    "log_days",
    "log_earlier_stays",
    "absence_band",
    "log_codes",
    "disease_group",
)

# Ages that are negative or above this limit come from placeholder or mistyped birth dates.
_MAX_AGE = 110
_NUM_FEATURES = 1024


def readmission_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    train_until: datetime = datetime(2023, 12, 1),
    score_from: datetime = datetime(2024, 1, 1),
    score_until: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Train a model to predict 30-day readmission ``risk`` at discharge, and score later stays.

    The date bounds apply to discharge time. The one-month gap between training and scoring ensures
    that no training label depends on the scoring period.
    """
    tables = read_tables(spark, source, ["patients", "admission", "diagnosis_icd"])
    features, outcomes = run_concurrently(
        spark, lambda: discharge_features(tables), lambda: readmissions(spark, tables)
    )
    stays = materialize(
        null_safe_join(features, outcomes.select(*STAY, "readmitted"), STAY)
    )
    train_df = stays.filter(col("discharge_time") < time_literal(train_until))
    model = train_and_publish(
        Store(spark, target),
        READMISSION_MODEL,
        [
            _build_feature_hasher([*_ADMISSION_FEATURES, *_DISCHARGE_FEATURES]),
            LogisticRegression(family="binomial", regParam=0.01, maxIter=15, tol=1e-4),
        ],
        train_df.withColumn("label", col("readmitted").cast("double")),
    )
    holdout_df = stays.filter(
        in_time_range(col("discharge_time"), score_from, score_until)
    )
    scored = with_prediction(
        holdout_df, model, "risk", vector_to_array("probability")[1], untrained=0.5
    )
    return scored.select(*STAY, "readmitted", "risk")


def length_of_stay_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Train on stays discharged before ``cutoff`` and predict the length of those admitted since.

    Length of stay is long-tailed, so the label is log-transformed. Predictions are then close to
    the conditional median, which keeps the absolute error low.
    """
    features = admission_features(read_tables(spark, source, ["patients", "admission"]))
    stays = materialize(
        features.withColumn(
            "actual_days", _days_between("admit_time", "discharge_time")
        )
    )
    train_df = stays.filter(col("discharge_time") < time_literal(cutoff))
    model = train_and_publish(
        Store(spark, target),
        LENGTH_OF_STAY_MODEL,
        [
            _build_feature_hasher(_ADMISSION_FEATURES),
            LinearRegression(solver="normal", regParam=0.01),
        ],
        train_df.withColumn("label", log1p("actual_days")),
    )
    holdout_df = stays.filter(col("admit_time") >= time_literal(cutoff))
    predicted_days = greatest(expm1("prediction"), lit(0.0))
    scored = with_prediction(
        holdout_df, model, "predicted_days", predicted_days, untrained=0.0
    )
    return scored.select(*STAY, "actual_days", "predicted_days")


def admission_features(tables: Tables) -> DataFrame:
    """Return one row per completed stay, with the features available at admission.

    Conflicts between duplicate source rows are resolved by taking the minimum value.
    """
    stays = tables["admission"].filter(IS_COMPLETED).groupBy(*STAY)
    stays = stays.agg(*(F.min(name).alias(name) for name in _CATEGORICAL_COLUMNS))
    patients = tables["patients"].groupBy("patient_id")
    patients = patients.agg(
        F.min("date_of_birth").alias("born"), F.min("gender").alias("gender")
    )
    age = year("admit_time") - year("born")
    return null_safe_join(stays, patients, ["patient_id"], "left").select(
        *STAY,
        *(
            label_or_unknown(col(name)).alias(name)
            for name in (*_CATEGORICAL_COLUMNS, "gender")
        ),
        _bucketize(when(age.between(0, _MAX_AGE), age / 10)).alias("age_band"),
    )


def discharge_features(tables: Tables) -> DataFrame:
    """Extend ``admission_features`` with length of stay, diagnoses and patient history."""
    # The first character of an ICD code identifies its disease group.
    principal_group = when(col("sequence") == 1, F.ascii(upper(trim("icd_code"))))
    diagnosis_stats = (
        tables["diagnosis_icd"]
        .groupBy("admission_id")
        .agg(
            count_distinct("icd_code").alias("codes"),
            F.min(principal_group).alias("group"),
        )
    )
    stays = null_safe_join(
        admission_features(tables), diagnosis_stats, ["admission_id"], "left"
    )
    order_cols = ["admit_time", "discharge_time", "admission_id"]
    history = OrderedGroups.of(stays, ["patient_id"], order_cols).with_running(
        earlier_stays=preceding(F.sum, lit(1)),
        last_admitted=preceding(F.max, "admit_time"),
    )
    return history.rows.select(
        *STAY,
        *_ADMISSION_FEATURES,
        log1p(_days_between("admit_time", "discharge_time")).alias("log_days"),
        log1p("earlier_stays").alias("log_earlier_stays"),
        _bucketize(log2(_days_between("last_admitted", "admit_time") + 1)).alias(
            "absence_band"
        ),
        log1p(coalesce("codes", lit(0))).alias("log_codes"),
        _bucketize(col("group")).alias("disease_group"),
    )


def _build_feature_hasher(columns: Sequence[str]) -> FeatureHasher:
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=_NUM_FEATURES
    )


def _days_between(start: str, end: str) -> Column:
    return micros_between(col(start), col(end)) / DAY_MICROS


def _bucketize(value: Column) -> Column:
    """Floor a value into a categorical bucket so that a linear model can fit nonlinear effects."""
    return coalesce(floor(value).cast("string"), lit("unknown"))
