"""Infection control reports on patients who shared an ICU ward.

Two patients are in contact while their stays overlap in the same ward. An *interval group* (the
``run`` column) is a set of overlapping stays that keep a ward continuously occupied. All patients
in a group are connected, and an exposure propagates to everyone present from its onset onward.
Contact chains are therefore traversed through interval groups, which needs one edge per stay
instead of one per pair of patients.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, xxhash64

from chartfold.operators.graph import connected_components
from chartfold.operators.intervals import MUST_OVERLAP, assign_interval_groups
from chartfold.operators.keys import select_non_null, semi_join, null_safe_join
from chartfold.operators.overlaps import count_overlaps
from chartfold.plans.links import with_patient_id
from chartfold.reports.intensive_care import IS_VALID_WARD_STAY
from chartfold.sinks.store import Snapshot, Update
from chartfold.sources.files import Source, Tables, read_tables
from chartfold.workspace import run_concurrently, materialize, new_scratch_path

_PATIENT_KEY = ["patient_id"]
_INTERVAL_GROUP_KEY = ["ward", "run"]


def ward_contact_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster patients who are directly or transitively connected by overlapping ward stays.

    The cluster id is its smallest patient id. ``contacts`` counts a patient's direct contacts.
    """
    ward_stays = materialize(
        _get_ward_stays(read_tables(spark, source, ["admission", "icu_stays"]))
    )
    members, contact_counts = run_concurrently(
        spark, lambda: _assign_clusters(ward_stays), lambda: _count_contacts(ward_stays)
    )
    clusters = members.groupBy("component").agg(
        F.min("patient_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = null_safe_join(members, clusters, ["component"]).drop("component")
    return null_safe_join(clustered, contact_counts, _PATIENT_KEY, "left").fillna(
        {"contacts": 0}
    )


def ward_contact_tracing(
    spark: SparkSession, source: Source, code: str = "C201"
) -> DataFrame:
    """Trace possible exposures forward in time from the patients diagnosed with ``code``.

    Index patients count as exposed from the admission with that diagnosis. Each iteration
    propagates only new or earlier exposure times, until convergence. It reads only the buckets
    containing the affected stays and interval groups, and upserts only the changed exposures.
    """
    tables = read_tables(spark, source, ["admission", "icu_stays", "diagnosis_icd"])
    ward_stays = materialize(
        _with_interval_groups(_get_ward_stays(tables)).withColumn(
            "run_hash", xxhash64(*_INTERVAL_GROUP_KEY)
        )
    )
    admissions = select_non_null(
        tables["admission"], "patient_id", "admission_id", "admit_time"
    )
    index_diagnoses = tables["diagnosis_icd"].filter(col("icd_code") == code)
    frontier = materialize(
        semi_join(admissions, index_diagnoses, ["admission_id"])
        .groupBy("patient_id")
        .agg(F.min("admit_time").alias("exposed_at"), lit(True).alias("is_index"))
    )
    state = Update(spark, new_scratch_path(spark, "tracing"))
    run_concurrently(
        spark,
        lambda: state.replace("spells_by_patient", ward_stays, bucket_by="patient_id"),
        lambda: state.replace("spells_by_run", ward_stays, bucket_by="run_hash"),
        lambda: state.replace("exposed", frontier, bucket_by="patient_id"),
    )
    while not (
        frontier := materialize(_propagate_exposures(frontier, state))
    ).isEmpty():
        state.upsert("exposed", frontier, _PATIENT_KEY)
    return state.read("exposed")


def _get_ward_stays(tables: Tables) -> DataFrame:
    stays = with_patient_id(
        tables["icu_stays"].filter(IS_VALID_WARD_STAY), tables["admission"]
    )
    ward_stays = stays.select(
        "patient_id", "first_wardid", "icu_in_time", "icu_out_time"
    )
    return ward_stays.toDF("patient_id", "ward", "entered", "exited").distinct()


def _with_interval_groups(ward_stays: DataFrame) -> DataFrame:
    return assign_interval_groups(
        ward_stays, ["ward"], "entered", "exited", MUST_OVERLAP, "run"
    )


def _assign_clusters(ward_stays: DataFrame) -> DataFrame:
    """Assign each patient a ``component``, linking each stay to its group's smallest patient id."""
    grouped_stays = materialize(
        _with_interval_groups(ward_stays).select(*_PATIENT_KEY, *_INTERVAL_GROUP_KEY)
    )
    anchors = grouped_stays.groupBy(*_INTERVAL_GROUP_KEY).agg(
        F.min("patient_id").alias("anchor")
    )
    edges = (
        null_safe_join(grouped_stays, anchors, _INTERVAL_GROUP_KEY)
        .select("patient_id", "anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("patient_id", "component")
    members = null_safe_join(
        grouped_stays.select(*_PATIENT_KEY).distinct(), components, _PATIENT_KEY, "left"
    )
    return materialize(
        members.withColumn("component", coalesce("component", "patient_id"))
    )


def _count_contacts(ward_stays: DataFrame) -> DataFrame:
    counts = count_overlaps(ward_stays.toDF("owner", "key", "start", "end"))
    return materialize(counts.toDF("patient_id", "contacts"))


def _propagate_exposures(frontier: DataFrame, state: Snapshot) -> DataFrame:
    """Return the new or earlier exposures that ``frontier`` causes within its interval groups."""
    onsets = materialize(
        null_safe_join(
            state.fetch("spells_by_patient", frontier, "patient_id"),
            frontier,
            _PATIENT_KEY,
        )
        .filter("exposed_at < exited")
        .groupBy(*_INTERVAL_GROUP_KEY, "run_hash")
        .agg(F.min(greatest("exposed_at", "entered")).alias("onset"))
    )
    candidates = materialize(
        null_safe_join(
            state.fetch("spells_by_run", onsets, "run_hash"),
            onsets,
            [*_INTERVAL_GROUP_KEY, "run_hash"],
        )
        .filter("onset < exited")
        .groupBy("patient_id")
        .agg(F.min(greatest("onset", "entered")).alias("reached_at"))
    )
    return (
        null_safe_join(
            candidates,
            state.fetch("exposed", candidates, "patient_id"),
            _PATIENT_KEY,
            "left",
        )
        .filter("exposed_at IS NULL OR reached_at < exposed_at")
        .selectExpr(
            "patient_id", "reached_at AS exposed_at", "is_index IS TRUE AS is_index"
        )
    )
