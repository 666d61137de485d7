"""Independent DuckDB SQL reference queries that the tests use to verify audit results."""

from chartfold.plans.records import PATIENTS, SCHEMAS, SOURCE_TABLES
from chartfold.plans.sql import INDEX_ENTRIES, STORED_ROWS_CTE


def _get_column_types(table: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[table].split(", "))


def _build_profile_query(table: str, column: str, kind: str) -> str:
    blank_count = rf"count(*) FILTER (regexp_full_match({column}, '[ \t\r\n]*'))"
    return f"""
SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS n_rows,
  count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
  {blank_count if kind == "STRING" else "NULL::BIGINT"} AS n_blank,
  {f"max(strlen({column}))" if kind == "STRING" else "NULL::BIGINT"} AS max_bytes
FROM {table}
"""


COLUMN_PROFILE = "UNION ALL".join(
    _build_profile_query(table, *column)
    for table in SOURCE_TABLES
    for column in _get_column_types(table).items()
)


def _build_duplicate_keys_query(table: str) -> str:
    id_column, *value_columns = _get_column_types(table)
    differing_columns = ", ".join(
        f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in value_columns
    )
    return f"""
SELECT '{table}' AS source_table, {id_column} AS record_id, count(*) AS n,
  count(DISTINCT r) AS variants, concat_ws(',', {differing_columns}) AS differing_columns
FROM {table} r GROUP BY {id_column} HAVING n > 1
"""


DUPLICATE_KEYS = "UNION ALL".join(map(_build_duplicate_keys_query, PATIENTS.tables))


def _lengths(
    array_name: str, parent_table: str, child_table: str, join_key: str
) -> str:
    return f"""
  SELECT '{array_name}' AS array_name,
    (SELECT count(*) FROM {child_table} c WHERE c.{join_key} IS NOT DISTINCT FROM p.{join_key}) AS array_length
  FROM {parent_table} p
"""


LINK_FANOUT = f"""
WITH lengths AS (
  {_lengths("admissions", "patients", "admission", "patient_id")}
  UNION ALL {_lengths("icuStays", "admission", "icu_stays", "admission_id")}
  UNION ALL {_lengths("notes", "admission", "note_events", "admission_id")}
  UNION ALL {_lengths("diagnoses", "admission", "diagnosis_icd", "admission_id")}
)
SELECT DISTINCT *, count(*) OVER (PARTITION BY array_name, array_length) AS parents,
  cume_dist() OVER (PARTITION BY array_name ORDER BY array_length) AS cumulative_share
FROM lengths
"""


def _build_reconciliation_query(table: str) -> str:
    return f"""
SELECT '{table}' AS source_table, (SELECT count(*) FROM {table}) AS source_rows,
  (SELECT count(*) FROM stored_{table}) AS stored_rows,
  (SELECT count(*) FROM (FROM {table} EXCEPT ALL FROM stored_{table})) AS missing_rows,
  (SELECT count(*) FROM (FROM stored_{table} EXCEPT ALL FROM {table})) AS surplus_rows
"""


RECONCILIATION = STORED_ROWS_CTE + "UNION ALL".join(
    map(_build_reconciliation_query, PATIENTS.tables)
)


def _build_orphaned_children_query(table: str, id_column: str) -> str:
    same_admission = "a WHERE a.admission_id IS NOT DISTINCT FROM c.admission_id"
    return f"""
UNION ALL SELECT '{table}', {id_column}, admission_id,
  CASE WHEN EXISTS (FROM admission {same_admission}) THEN 'orphan_parent'
    WHEN admission_id IS NULL THEN 'null_link' ELSE 'unknown_parent' END
FROM {table} c WHERE NOT EXISTS (FROM stored_admission {same_admission})
"""


ORPHANS = f"""{STORED_ROWS_CTE}
SELECT 'admission' AS source_table, admission_id AS record_id, patient_id AS link_id,
  if(patient_id IS NULL, 'null_link', 'unknown_parent') AS reason
FROM admission a
WHERE NOT EXISTS (FROM patients p WHERE p.patient_id IS NOT DISTINCT FROM a.patient_id)
{_build_orphaned_children_query("icu_stays", "icu_stay_id")}
{_build_orphaned_children_query("note_events", "note_id")}
{_build_orphaned_children_query("diagnosis_icd", "diagnosis_id")}
"""

_ADMISSION_JOIN = (
    "c JOIN admission a ON a.admission_id IS NOT DISTINCT FROM c.admission_id"
)
TIME_INCONSISTENCIES = f"""
SELECT 'admission' AS source_table, admission_id AS record_id, 'ends_before_start' AS problem
FROM admission WHERE discharge_time < admit_time
UNION SELECT 'admission', admission_id, 'before_birth'
FROM admission a JOIN patients p ON p.patient_id IS NOT DISTINCT FROM a.patient_id
WHERE admit_time < date_of_birth::TIMESTAMP
UNION SELECT 'icu_stays', icu_stay_id, 'ends_before_start'
FROM icu_stays WHERE icu_out_time < icu_in_time
UNION SELECT 'icu_stays', icu_stay_id, 'before_admission'
FROM icu_stays {_ADMISSION_JOIN} WHERE icu_in_time < admit_time
UNION SELECT 'icu_stays', icu_stay_id, 'after_discharge'
FROM icu_stays {_ADMISSION_JOIN} WHERE icu_out_time > discharge_time
UNION SELECT 'note_events', note_id, 'before_admission'
FROM note_events {_ADMISSION_JOIN} WHERE note_time < admit_time
UNION SELECT 'note_events', note_id, 'after_discharge'
FROM note_events {_ADMISSION_JOIN} WHERE note_time > discharge_time
UNION SELECT 'diagnosis_icd', diagnosis_id, 'before_admission'
FROM diagnosis_icd {_ADMISSION_JOIN} WHERE assigned_time < admit_time
"""

CODE_STATUSES = """
WITH judged AS (
  SELECT icd_code, icd_version, CASE
    WHEN icd_code IS NULL OR icd_version IS NULL THEN 'incomplete'
    WHEN EXISTS (FROM d_diagnosis_icd e
      WHERE e.icd_code = d.icd_code AND e.icd_version = d.icd_version
        AND coalesce(assigned_time::DATE >= valid_from, true)
        AND coalesce(assigned_time::DATE <= valid_to, true)) THEN 'valid'
    WHEN EXISTS (FROM d_diagnosis_icd e
      WHERE e.icd_code = d.icd_code AND e.icd_version = d.icd_version) THEN 'out_of_period'
    WHEN EXISTS (FROM d_diagnosis_icd e WHERE e.icd_version = d.icd_version AND e.icd_code =
      translate(d.icd_code, 'abcdefghijklmnopqrstuvwxyz .', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
      THEN 'misspelled'
    WHEN EXISTS (FROM d_diagnosis_icd e WHERE e.icd_code = d.icd_code) THEN 'other_version'
    ELSE 'unknown' END AS status
  FROM diagnosis_icd d
)
SELECT *, count(*) AS n FROM judged GROUP BY ALL
"""

NOTE_ICU_LINKS = """
SELECT note_id, admission_id, icu_stay_id, note_time,
  CASE WHEN icu_stay_id IS NULL THEN 'none'
    WHEN EXISTS (FROM icu_stays s
      WHERE s.icu_stay_id = n.icu_stay_id AND s.admission_id = n.admission_id) THEN 'ok'
    WHEN EXISTS (FROM icu_stays s WHERE s.icu_stay_id = n.icu_stay_id) THEN 'other_admission'
    ELSE 'unknown' END AS link_status,
  (SELECT s.icu_stay_id FROM icu_stays s
    WHERE s.icu_stay_id IS NOT NULL AND s.admission_id = n.admission_id
      AND icu_in_time <= note_time AND (icu_out_time IS NULL OR icu_out_time > note_time)
    ORDER BY icu_in_time DESC, s.icu_stay_id LIMIT 1) AS stay_by_time
FROM note_events n
"""

INDEX_COSTS = f"""
SELECT index_path, count(*) AS entries, count(DISTINCT index_value) AS distinct_values,
  max(with_value) AS most_patients, max(of_patient) AS most_values
FROM (
  SELECT *, count(*) OVER (PARTITION BY index_path, index_value) AS with_value,
    count(*) OVER (PARTITION BY index_path, patientId) AS of_patient
  FROM ({INDEX_ENTRIES}) WHERE index_path != 'patientId'
)
GROUP BY index_path
"""

RELEASE_RISK = """
WITH released AS (
  SELECT DISTINCT patient_id, unnest(['day', 'month', 'year', 'decade']) AS birth_precision,
    if(NOT dob_privacy, date_trunc(birth_precision, date_of_birth), NULL) AS born,
    nullif(lower(trim(gender, ' ')), '') AS sex, nullif(lower(trim(life_status, ' ')), '') AS status
  FROM patients WHERE patient_id IS NOT NULL
)
SELECT birth_precision, count(*) AS patients, count(*) FILTER (alike = 1) AS unique_patients,
  count(*) FILTER (alike < 5) AS at_risk
FROM (
  SELECT *, count(*) OVER (PARTITION BY birth_precision, born, sex, status) AS alike FROM released
)
GROUP BY birth_precision
"""

_UNPIVOTED_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*))"""
    for table in (
        "patients",
        "admission",
        "icu_stays",
        "note_events",
        "diagnosis_icd",
        "d_diagnosis_icd",
    )
)
DISCOVERED_LINKS = f"""
WITH counted AS (
  SELECT source_table, name, data_type = 'VARCHAR' AS is_text, value, count(*) AS n FROM ({_UNPIVOTED_CELLS})
  JOIN information_schema.columns ON table_name = source_table AND column_name = name
  WHERE data_type IN ('VARCHAR', 'BIGINT', 'INTEGER') GROUP BY ALL
), sized AS (
  SELECT *, sum(n) OVER own AS total, count(*) OVER own AS keys FROM counted
  WINDOW own AS (PARTITION BY source_table, name)
)
SELECT c.source_table AS child_table, c.name AS child_column, p.source_table AS parent_table,
  p.name AS parent_column, c.total::BIGINT AS child_rows, sum(c.n)::BIGINT AS matched_rows,
  p.total::BIGINT AS parent_rows, p.keys AS parent_keys
FROM sized c JOIN sized p USING (is_text, value)
WHERE c.source_table != p.source_table AND 10 * p.keys >= 9 * p.total
GROUP BY ALL HAVING 10 * matched_rows >= 9 * child_rows
"""
