"""Checks the migration does not run: referential integrity, code validity and time consistency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    forall,
    lit,
    struct,
    translate,
    when,
)

from chartfold.functions.text import ascii_upper
from chartfold.operators.intervals import max_covering_value
from chartfold.operators.keys import (
    select_non_null,
    semi_join,
    null_safe_join,
    union_all,
)
from chartfold.operators.tree import Node
from chartfold.plans.links import CODE
from chartfold.plans.records import ADMISSIONS, PATIENTS
from chartfold.sinks.store import Store
from chartfold.sources.files import Source, read_tables

# Table -> problem name -> SQL predicate that detects it. Duplicate parents use the strictest
# bounds: the latest ``born`` and ``admitted``, and the earliest ``discharged``.
_TIME_RULES = {
    "admission": {
        "ends_before_start": "discharge_time < admit_time",
        "before_birth": "to_date(admit_time) < born",
    },
    "icu_stays": {
        "ends_before_start": "icu_out_time < icu_in_time",
        "before_admission": "icu_in_time < admitted",
        "after_discharge": "icu_out_time > discharged",
    },
    "note_events": {
        "before_admission": "note_time < admitted",
        "after_discharge": "note_time > discharged",
    },
    "diagnosis_icd": {"before_admission": "assigned_time < admitted"},
}


def orphan_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine orphaned source rows, keeping all their columns and adding a ``reason``.

    A migration silently drops these rows. The reason is 'orphan_parent' if the parent exists but
    is itself orphaned, 'null_link' if the foreign key is null and no parent has a null key, and
    'unknown_parent' otherwise. Each table's orphans are written to ``orphans_<table>``.
    """
    tables = read_tables(spark, source, PATIENTS.tables)
    flagged_tables = {
        PATIENTS.table: tables[PATIENTS.table].withColumn("reached", lit(True))
    }
    quarantine_tables = {}
    for parent in PATIENTS.walk():
        for node in parent.children:
            # After the join, ``reached`` is null if the parent is missing, false if it is orphaned.
            is_reachable = bool_or(col("reached").eqNullSafe(True))
            parent_keys = (
                flagged_tables[parent.table]
                .groupBy(parent.key)
                .agg(is_reachable)
                .toDF(node.link, "reached")
            )
            flagged_tables[node.table] = null_safe_join(
                tables[node.table], parent_keys, [node.link], "left"
            )
            reason = (
                when(~col("reached"), "orphan_parent")
                .when(col(node.link).isNull(), "null_link")
                .otherwise("unknown_parent")
            )
            orphans = (
                flagged_tables[node.table]
                .filter("reached IS NOT TRUE")
                .withColumn("reason", reason)
            )
            quarantine_tables[f"orphans_{node.table}"] = orphans.drop("reached")

    snapshot = Store(spark, target).publish(quarantine_tables)
    return union_all(
        snapshot.read(f"orphans_{node.table}")
        .select(lit(node.table), node.id_column, node.link, "reason")
        .toDF("source_table", "record_id", "link_id", "reason")
        for node in ADMISSIONS.walk()
    )


def time_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List records whose timestamps are inconsistent with each other or with their parent's.

    Returns one row per record id and ``problem``. Diagnoses may be coded after discharge. Null
    timestamps and missing parents do not count as violations.
    """
    tables = read_tables(spark, source, PATIENTS.tables)
    birth_dates = (
        tables["patients"]
        .groupBy("patient_id")
        .agg(F.max("date_of_birth").alias("born"))
    )
    admission_periods = (
        tables["admission"]
        .groupBy("admission_id")
        .agg(
            F.max("admit_time").alias("admitted"),
            F.min("discharge_time").alias("discharged"),
        )
    )

    def evaluate_rules(node: Node, rules: Mapping[str, str]) -> DataFrame:
        parent_bounds = birth_dates if node is ADMISSIONS else admission_periods
        violations = array(
            *(when(expr(predicate), problem) for problem, predicate in rules.items())
        )
        return null_safe_join(
            tables[node.table], parent_bounds, [node.link], "left"
        ).select(
            lit(node.table).alias("source_table"),
            col(node.id_column).alias("record_id"),
            explode(violations).alias("problem"),
        )

    rule_results = union_all(
        evaluate_rules(node, _TIME_RULES[node.table]) for node in ADMISSIONS.walk()
    )
    return rule_results.filter("problem IS NOT NULL").distinct()


def diagnosis_code_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate diagnosis codes against the ICD dictionary and count rows by code and ``status``.

    Each diagnosis gets the first status that applies:

    * 'incomplete': the code or version is null.
    * 'valid': the code and version are in the dictionary and valid on the assignment date.
    * 'out_of_period': they are in the dictionary but not valid on that date.
    * 'misspelled': the code matches after uppercasing it and removing spaces and dots.
    * 'other_version': the code exists only under a different version.
    * 'unknown': none of the above.

    Diagnoses are pre-aggregated by code and date to keep the lookup joins small.
    """
    diagnoses, icd_dictionary = read_tables(
        spark, source, ["diagnosis_icd", "d_diagnosis_icd"]
    ).values()
    daily_counts = diagnoses.groupBy(
        *CODE, col("assigned_time").cast("date").alias("day")
    ).count()
    validity_periods = icd_dictionary.groupBy(*CODE).agg(
        collect_set(struct("valid_from", "valid_to")).alias("periods")
    )
    spelling_lookup = validity_periods.selectExpr(
        "icd_code AS tidied", "icd_version", "true AS is_misspelled"
    )
    known_codes = icd_dictionary.selectExpr("icd_code", "true AS is_known").distinct()

    day = col("day")
    is_out_of_period = forall(
        "periods",
        lambda p: ((day < p["valid_from"]) | (day > p["valid_to"])).eqNullSafe(True),
    )
    status = (
        when(col("icd_code").isNull() | col("icd_version").isNull(), "incomplete")
        .when(~is_out_of_period, "valid")
        .when(is_out_of_period, "out_of_period")
        .when(col("is_misspelled"), "misspelled")
        .when(col("is_known"), "other_version")
        .otherwise("unknown")
    )
    return (
        daily_counts.withColumn("tidied", ascii_upper(translate("icd_code", " .", "")))
        .join(validity_periods, list(CODE), "left")
        .join(spelling_lookup, ["tidied", "icd_version"], "left")
        .join(known_codes, "icd_code", "left")
        .groupBy(*CODE, status.alias("status"))
        .agg(F.sum("count").alias("n"))
    )


def note_icu_links(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each note's ICU stay id and find the stay that covers the note's timestamp.

    ``link_status`` is 'none' if the ICU stay id is null, 'ok' if the stay belongs to the note's
    admission, 'other_admission' if it does not, and 'unknown' if the stay does not exist. If
    several stays in the admission cover the timestamp, ``stay_by_time`` is the one that started
    last, with ties broken by the smallest id.
    """
    notes, stays = read_tables(spark, source, ["note_events", "icu_stays"]).values()
    link_keys = ["icu_stay_id", "admission_id"]
    time_keys = ["admission_id", "note_time"]

    referenced_stays = (
        notes.filter("icu_stay_id IS NOT NULL").select(*link_keys).distinct()
    )
    valid_links = (
        select_non_null(stays, *link_keys).distinct().withColumn("is_exact", lit(True))
    )
    known_stays = (
        stays.select("icu_stay_id").distinct().withColumn("is_known", lit(True))
    )
    status = when(col("is_exact"), "ok").when(col("is_known"), "other_admission")
    statuses = null_safe_join(
        null_safe_join(referenced_stays, valid_links, link_keys, "left"),
        known_stays,
        ["icu_stay_id"],
        "left",
    )
    statuses = statuses.select(
        *link_keys, status.otherwise("unknown").alias("link_status")
    )

    # Bitwise NOT reverses the id order, so taking the maximum breaks ties by the smallest id.
    precedence = struct("icu_in_time", bitwise_not("icu_stay_id").alias("inverted_id"))
    intervals = stays.filter("icu_stay_id IS NOT NULL AND admission_id IS NOT NULL")
    intervals = intervals.select(
        "admission_id", "icu_in_time", "icu_out_time", precedence
    )
    intervals = intervals.toDF("admission_id", "start", "end", "value")
    note_times = semi_join(
        select_non_null(notes, *time_keys), intervals, ["admission_id"]
    ).distinct()
    stays_by_time = max_covering_value(note_times, intervals, *time_keys)

    linked_notes = null_safe_join(
        null_safe_join(notes, statuses, link_keys, "left"),
        stays_by_time,
        time_keys,
        "left",
    )
    return linked_notes.select(
        "note_id",
        "admission_id",
        "icu_stay_id",
        "note_time",
        coalesce("link_status", lit("none")).alias("link_status"),
        bitwise_not("value.inverted_id").alias("stay_by_time"),
    )
