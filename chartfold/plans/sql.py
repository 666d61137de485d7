"""Independent DuckDB reference queries that tests use to verify this package's jobs."""

_ISO_TIME = "strftime({}, '%Y-%m-%dT%H:%M:%S.%f')"
_EXTENDED_JSON_TIME = "CASE WHEN {0} IS NOT NULL THEN {{'$date': strftime({0}, '%Y-%m-%dT%H:%M:%S.%gZ')}} END"


def nested_sql(
    patients: str = "patients",
    admission: str = "admission",
    icu_stays: str = "icu_stays",
    note_events: str = "note_events",
    diagnosis_icd: str = "diagnosis_icd",
    time: str = _ISO_TIME,
    more_diagnosis_fields: str = "",
) -> str:
    """Build a WITH clause that nests the tables or subqueries into ``stays`` and ``charts``."""
    fmt = time.format
    return f"""
WITH icu_elements AS (
  SELECT *, {{icuStayId: icu_stay_id, icuInTime: {fmt("icu_in_time")},
    icuOutTime: {fmt("icu_out_time")}, firstCareUnit: first_careunit, lastCareUnit: last_careunit,
    firstWardId: first_wardid, lastWardId: last_wardid}} AS element FROM {icu_stays}
), note_elements AS (
  SELECT *, {{noteId: note_id, icuStayId: icu_stay_id, author: author, noteType: note_type,
    noteTime: {fmt("note_time")}, hasError: has_error, noteText: note_text}} AS element
  FROM {note_events}
), diagnosis_elements AS (
  SELECT *, {{diagnosisId: diagnosis_id, icdCode: icd_code, icdVersion: icd_version,
    assignedTime: {fmt("assigned_time")}, presentOnAdmission: present_on_admission,
    sequence: sequence {more_diagnosis_fields}}} AS element FROM {diagnosis_icd}
), icu_lists AS (
  SELECT admission_id, list(element ORDER BY icu_stay_id NULLS FIRST, icu_in_time NULLS FIRST,
    icu_out_time NULLS FIRST, first_careunit NULLS FIRST, last_careunit NULLS FIRST,
    first_wardid NULLS FIRST, last_wardid NULLS FIRST) AS items FROM icu_elements GROUP BY 1
), note_lists AS (
  SELECT admission_id, list(element ORDER BY note_id NULLS FIRST, icu_stay_id NULLS FIRST,
    author NULLS FIRST, note_type NULLS FIRST, note_time NULLS FIRST, has_error NULLS FIRST,
    note_text NULLS FIRST) AS items FROM note_elements GROUP BY 1
), diagnosis_lists AS (
  SELECT admission_id, list(element ORDER BY diagnosis_id NULLS FIRST, icd_code NULLS FIRST,
    icd_version NULLS FIRST, assigned_time NULLS FIRST, present_on_admission NULLS FIRST,
    sequence NULLS FIRST) AS items FROM diagnosis_elements GROUP BY 1
), stays AS (
  SELECT a.*, {{admissionId: a.admission_id, admitTime: {fmt("admit_time")},
    dischargeTime: {fmt("discharge_time")}, visitType: visit_type, insurancePlan: insurance_plan,
    maritalStatus: marital_status, arrivalSource: arrival_source, icuStays: coalesce(i.items, []),
    notes: coalesce(n.items, []), diagnoses: coalesce(d.items, [])}} AS element
  FROM {admission} a
  LEFT JOIN icu_lists i ON i.admission_id IS NOT DISTINCT FROM a.admission_id
  LEFT JOIN note_lists n ON n.admission_id IS NOT DISTINCT FROM a.admission_id
  LEFT JOIN diagnosis_lists d ON d.admission_id IS NOT DISTINCT FROM a.admission_id
), stay_lists AS (
  SELECT patient_id, list(element ORDER BY admission_id NULLS FIRST, admit_time NULLS FIRST,
    discharge_time NULLS FIRST, visit_type NULLS FIRST, insurance_plan NULLS FIRST,
    marital_status NULLS FIRST, arrival_source NULLS FIRST) AS items FROM stays GROUP BY 1
), charts AS (
  SELECT p.patient_id AS patientId, date_of_birth::VARCHAR AS dateOfBirth,
    dob_privacy AS dobPrivacy, gender, life_status AS lifeStatus, coalesce(items, []) AS admissions
  FROM {patients} p LEFT JOIN stay_lists s ON s.patient_id IS NOT DISTINCT FROM p.patient_id
)
"""


CHARTS_AS_JSON = "SELECT patientId, to_json(charts)::VARCHAR AS document FROM charts"
ELEMENT_COUNTS = """
  len(admissions) AS admissions,
  len(flatten([a.icuStays FOR a IN admissions])) AS icu_stays,
  len(flatten([a.notes FOR a IN admissions])) AS notes,
  len(flatten([a.diagnoses FOR a IN admissions])) AS diagnoses
"""

_NESTED = nested_sql()
_DICTIONARY_FIELDS = """
  icd_code AS icdCode, icd_version AS icdVersion, long_title AS longTitle,
  valid_from::VARCHAR AS validFrom, valid_to::VARCHAR AS validTo
"""
_KEYS_ARE_UNIQUE = """
  NOT EXISTS (SELECT 1 FROM d_diagnosis_icd GROUP BY icd_code, icd_version HAVING count(*) > 1)
"""

# Full loads

WHOLE_DOCUMENTS = _NESTED + CHARTS_AS_JSON
PATIENT_DOCUMENTS = f"""{_NESTED}
SELECT * REPLACE (to_json(admissions)::VARCHAR AS admissions) FROM charts
"""
DICTIONARY_FIELDS = f"SELECT {_DICTIONARY_FIELDS} FROM d_diagnosis_icd"
DICTIONARY_DOCUMENTS = (
    f"SELECT *, {_KEYS_ARE_UNIQUE} AS published FROM ({DICTIONARY_FIELDS})"
)
SOURCE_COUNTS = """
SELECT 'patients' AS source_table, count(*) AS source_rows FROM patients
UNION ALL SELECT 'admission', count(*) FROM admission
UNION ALL SELECT 'icu_stays', count(*) FROM icu_stays
UNION ALL SELECT 'note_events', count(*) FROM note_events
UNION ALL SELECT 'diagnosis_icd', count(*) FROM diagnosis_icd
UNION ALL SELECT 'd_diagnosis_icd', count(*) FROM d_diagnosis_icd
"""
STORED_COUNTS = f"""{_NESTED}, counts AS (SELECT {ELEMENT_COUNTS} FROM charts)
SELECT 'patients' AS source_table, count(*) AS stored_rows FROM counts
UNION ALL SELECT 'admission', coalesce(sum(admissions), 0)::BIGINT FROM counts
UNION ALL SELECT 'icu_stays', coalesce(sum(icu_stays), 0)::BIGINT FROM counts
UNION ALL SELECT 'note_events', coalesce(sum(notes), 0)::BIGINT FROM counts
UNION ALL SELECT 'diagnosis_icd', coalesce(sum(diagnoses), 0)::BIGINT FROM counts
"""
MIGRATION_REPORT = f"""
SELECT source_table, source_rows, if({_KEYS_ARE_UNIQUE}, coalesce(stored_rows, source_rows), 0)
  AS stored_rows, {_KEYS_ARE_UNIQUE} AS published
FROM ({SOURCE_COUNTS}) LEFT JOIN ({STORED_COUNTS}) USING (source_table)
"""

# Individual steps

ALL_NOTES = "SELECT * FROM note_events"
PATIENT_FIELDS = f"{_NESTED} SELECT * EXCLUDE (admissions) FROM charts"
ADMISSION_FIELDS = f"""{nested_sql(time="{}")}
SELECT element.* EXCLUDE (icuStays, notes, diagnoses) FROM stays
"""
ICU_STAY_FIELDS = nested_sql(time="{}") + "SELECT element.* FROM icu_elements"
NOTE_FIELDS = nested_sql(time="{}") + "SELECT element.* FROM note_elements"
DIAGNOSIS_FIELDS = nested_sql(time="{}") + "SELECT element.* FROM diagnosis_elements"
ELEMENTS_AS_JSON = f"""{_NESTED}
SELECT 'patients' AS source_table, to_json(e)::VARCHAR AS element
FROM (SELECT * EXCLUDE (admissions) FROM charts) e
UNION ALL SELECT 'admission', to_json(e)::VARCHAR
FROM (SELECT element.* EXCLUDE (icuStays, notes, diagnoses) FROM stays) e
UNION ALL SELECT 'icu_stays', to_json(element)::VARCHAR FROM icu_elements
UNION ALL SELECT 'note_events', to_json(element)::VARCHAR FROM note_elements
UNION ALL SELECT 'diagnosis_icd', to_json(element)::VARCHAR FROM diagnosis_elements
"""


def _admissions_with_array(array_name: str) -> str:
    return f"""{_NESTED}
SELECT admission_id AS admissionId, admit_time AS admitTime, discharge_time AS dischargeTime,
  element.visitType, element.insurancePlan, element.maritalStatus, element.arrivalSource,
  to_json(element.{array_name})::VARCHAR AS {array_name}
FROM stays
"""


ADMISSIONS_WITH_ICU_STAYS = _admissions_with_array("icuStays")
ADMISSIONS_WITH_NOTES = _admissions_with_array("notes")
ADMISSIONS_WITH_DIAGNOSES = _admissions_with_array("diagnoses")
DIAGNOSES_BY_ADMISSION = f"""
SELECT admission_id, count(*) AS n,
  to_json(list(d ORDER BY diagnosis_id NULLS FIRST, icd_code NULLS FIRST, icd_version NULLS FIRST,
    assigned_time NULLS FIRST, present_on_admission NULLS FIRST, sequence NULLS FIRST))::VARCHAR
  AS members
FROM (SELECT * REPLACE ({_ISO_TIME.format("assigned_time")} AS assigned_time) FROM diagnosis_icd) d
GROUP BY admission_id
"""
CARE_UNITS_BY_ADMISSION = """
SELECT admission_id, to_json(coalesce(
  (SELECT list(DISTINCT first_careunit ORDER BY first_careunit NULLS FIRST) FROM icu_stays
    WHERE admission_id IS NOT DISTINCT FROM a.admission_id), []))::VARCHAR AS care_units
FROM admission a
"""
ISO_DATES = """
SELECT 'dateOfBirth' AS field, strftime(date_of_birth, '%Y-%m-%d') AS iso_date FROM patients
UNION ALL SELECT 'validFrom', strftime(valid_from, '%Y-%m-%d') FROM d_diagnosis_icd
UNION ALL SELECT 'validTo', strftime(valid_to, '%Y-%m-%d') FROM d_diagnosis_icd
"""
TIMES_IN_MILLISECONDS = """
WITH times(field, record_id, moment) AS (
  SELECT 'admitTime', admission_id, admit_time FROM admission
  UNION ALL SELECT 'dischargeTime', admission_id, discharge_time FROM admission
  UNION ALL SELECT 'icuInTime', icu_stay_id, icu_in_time FROM icu_stays
  UNION ALL SELECT 'icuOutTime', icu_stay_id, icu_out_time FROM icu_stays
  UNION ALL SELECT 'noteTime', note_id, note_time FROM note_events
  UNION ALL SELECT 'assignedTime', diagnosis_id, assigned_time FROM diagnosis_icd
)
SELECT field, record_id, moment - to_microseconds(microsecond(moment) % 1000) AS stored_time,
  epoch_us(stored_time) // 1000 AS epoch_millis, (microsecond(moment) % 1000)::INT AS lost_micros
FROM times
"""
CUSTOMER_DOCUMENTS = f"""
WITH line_lists AS (
  SELECT l_orderkey, list({{lineNumber: l_linenumber, partId: l_partkey, supplierId: l_suppkey,
    returnFlag: l_returnflag, shipTime: {_ISO_TIME.format("l_shipdate")}}}
    ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_suppkey NULLS FIRST,
      l_returnflag NULLS FIRST, l_shipdate NULLS FIRST) AS items
  FROM lineitem GROUP BY 1
), order_lists AS (
  SELECT o_custkey, list({{orderId: o_orderkey, status: o_orderstatus,
    orderTime: {_ISO_TIME.format("o_orderdate")}, lines: coalesce(items, [])}}
    ORDER BY o_orderkey) AS items
  FROM orders LEFT JOIN line_lists ON l_orderkey = o_orderkey GROUP BY 1
)
SELECT c_custkey AS customerId, c_name AS name, to_json(coalesce(items, []))::VARCHAR AS orders
FROM customer LEFT JOIN order_lists ON o_custkey = c_custkey
"""

# Exports

JSON_LINES = f"""{_NESTED}
SELECT 'patients' AS collection, to_json(charts)::VARCHAR AS document FROM charts
UNION ALL SELECT 'diagnosis_dictionary', to_json(e)::VARCHAR FROM ({DICTIONARY_FIELDS}) e
"""
EXTENDED_JSON = nested_sql(time=_EXTENDED_JSON_TIME) + CHARTS_AS_JSON

# Each source row appears once per occurrence in the stored documents.
STORED_ROWS_CTE = """
WITH stored_patients AS (FROM patients
), stored_admission AS (
  SELECT a.* FROM admission a JOIN patients p ON p.patient_id IS NOT DISTINCT FROM a.patient_id
), stored_icu_stays AS (
  SELECT c.* FROM icu_stays c
  JOIN stored_admission a ON a.admission_id IS NOT DISTINCT FROM c.admission_id
), stored_note_events AS (
  SELECT c.* FROM note_events c
  JOIN stored_admission a ON a.admission_id IS NOT DISTINCT FROM c.admission_id
), stored_diagnosis_icd AS (
  SELECT c.* FROM diagnosis_icd c
  JOIN stored_admission a ON a.admission_id IS NOT DISTINCT FROM c.admission_id
)
"""


def _rows_as_json(table: str, id_column: str, *time_columns: str) -> str:
    replacements = ", ".join(
        f"{_ISO_TIME.format(column)} AS {column}" for column in time_columns
    )
    return f"""
SELECT '{table}' AS source_table, {id_column} AS record_id, to_json(r)::VARCHAR AS row_json
FROM (SELECT * {f"REPLACE ({replacements})" if time_columns else ""} FROM stored_{table}) r
"""


UNNESTED_ROWS = STORED_ROWS_CTE + "UNION ALL".join(
    [
        _rows_as_json("patients", "patient_id"),
        _rows_as_json("admission", "admission_id", "admit_time", "discharge_time"),
        _rows_as_json("icu_stays", "icu_stay_id", "icu_in_time", "icu_out_time"),
        _rows_as_json("note_events", "note_id", "note_time"),
        _rows_as_json("diagnosis_icd", "diagnosis_id", "assigned_time"),
    ]
)

# Lookups


def _nested_index_entries(admission: str) -> str:
    return f"""
WITH reached AS (
  SELECT a.* FROM {admission} a JOIN patients p ON p.patient_id IS NOT DISTINCT FROM a.patient_id
), entries(index_path, index_value, patientId) AS (
  SELECT 'admissions.admissionId', admission_id::VARCHAR, patient_id FROM reached
  UNION SELECT 'admissions.admitTime', {_ISO_TIME.format("admit_time")}, patient_id FROM reached
  UNION SELECT 'admissions.diagnoses.icdCode', icd_code, patient_id
  FROM reached r JOIN diagnosis_icd c ON c.admission_id IS NOT DISTINCT FROM r.admission_id
  UNION SELECT 'admissions.notes.noteTime', {_ISO_TIME.format("note_time")}, patient_id
  FROM reached r JOIN note_events c ON c.admission_id IS NOT DISTINCT FROM r.admission_id
)
SELECT * FROM entries WHERE index_value IS NOT NULL
"""


INDEX_ENTRIES = f"""
({_nested_index_entries("admission")})
UNION SELECT 'patientId', patient_id::VARCHAR, patient_id FROM patients WHERE patient_id IS NOT NULL
"""


def _documents_with_admission(condition: str) -> str:
    return f"""{WHOLE_DOCUMENTS}
WHERE EXISTS (FROM admission a WHERE a.patient_id IS NOT DISTINCT FROM patientId AND {condition})
"""


DOCUMENTS_BY_PATIENT_ID = f"""{WHOLE_DOCUMENTS}
WHERE patientId IN (SELECT patient_id FROM admission_changes)
"""
DOCUMENTS_BY_ADMISSION_ID = _documents_with_admission(
    "admission_id IN (SELECT admission_id FROM admission_changes WHERE op = 'D')"
)
DOCUMENTS_BY_ADMIT_TIME = _documents_with_admission(
    "admit_time >= '2024-02-01' AND admit_time < '2024-03-01'"
)
DOCUMENTS_BY_ICD_CODE = _documents_with_admission("""
  EXISTS (FROM diagnosis_icd c WHERE c.admission_id IS NOT DISTINCT FROM a.admission_id
    AND icd_code = 'C201')
""")
DOCUMENTS_BY_NOTE_TIME = _documents_with_admission("""
  EXISTS (FROM note_events c WHERE c.admission_id IS NOT DISTINCT FROM a.admission_id
    AND note_time >= '2023-03-01' AND note_time < '2023-04-01')
""")
REVISED_DICTIONARY_ENTRIES = f"""{DICTIONARY_FIELDS}
SEMI JOIN icd_revisions USING (icd_code, icd_version)
"""
COHORT = f"""{_NESTED}
SELECT patientId, to_json(cohort)::VARCHAR AS document
FROM (
  SELECT * REPLACE ([a FOR a IN admissions IF a.admitTime LIKE '2023-%' AND len(a.icuStays) > 0
    AND len([d FOR d IN a.diagnoses IF d.icdCode = 'H100']) > 0
    AND len([d FOR d IN a.diagnoses IF d.icdCode = 'C201']) = 0] AS admissions)
  FROM charts
) cohort
WHERE len(admissions) > 0
"""
ADMISSION_PATIENT_IDS = """(
  SELECT DISTINCT admission_id, a.patient_id
  FROM admission a JOIN patients p ON p.patient_id IS NOT DISTINCT FROM a.patient_id
)"""
NOTE_TEXT_MATCHES = rf"""
WITH counted AS (
  SELECT *, regexp_extract_all(translate(note_text, 'FEVRASH', 'fevrash'), '[\pL\pN]+') AS words,
    len([w FOR w IN words IF w = 'fever']) AS fever, len([w FOR w IN words IF w = 'rash']) AS rash
  FROM (SELECT DISTINCT * FROM note_events WHERE has_error IS NOT TRUE)
)
SELECT patient_id, count(*) AS notes, sum(fever + rash)::BIGINT AS mentions,
  max(note_time) AS last_note_time
FROM counted c JOIN {ADMISSION_PATIENT_IDS} o ON o.admission_id IS NOT DISTINCT FROM c.admission_id
WHERE fever > 0 AND rash > 0 GROUP BY patient_id
"""
CODE_POSTING_BUCKETS = f"""
WITH postings AS (
  SELECT DISTINCT icd_code, patient_id
  FROM diagnosis_icd d
  JOIN {ADMISSION_PATIENT_IDS} o ON o.admission_id IS NOT DISTINCT FROM d.admission_id
  WHERE icd_code IS NOT NULL AND patient_id IS NOT NULL
), numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY icd_code ORDER BY patient_id) + 249) // 250 AS bucket
  FROM postings
)
SELECT icd_code, bucket, count(*) AS n, min(patient_id) AS first_id, max(patient_id) AS last_id,
  string_agg(patient_id, ',' ORDER BY patient_id) AS patient_ids
FROM numbered GROUP BY icd_code, bucket
"""

# Variants

ADMISSION_DOCUMENTS = f"""{_NESTED}
SELECT admission_id AS admissionId, patient_id AS patientId, admit_time AS admitTime,
  discharge_time AS dischargeTime, to_json(element.icuStays)::VARCHAR AS icuStays,
  to_json(element.notes)::VARCHAR AS notes, to_json(element.diagnoses)::VARCHAR AS diagnoses
FROM stays
"""


def _first_per_id(table: str, id_column: str) -> str:
    return f"""(
  SELECT DISTINCT ON ({id_column}) * FROM {table} WHERE {id_column} IS NOT NULL
  ORDER BY ALL NULLS LAST
)"""


DEDUPLICATED_DOCUMENTS = (
    nested_sql(
        _first_per_id("patients", "patient_id"),
        _first_per_id("admission", "admission_id"),
        _first_per_id("icu_stays", "icu_stay_id"),
        _first_per_id("note_events", "note_id"),
        _first_per_id("diagnosis_icd", "diagnosis_id"),
    )
    + CHARTS_AS_JSON
)
TITLED_DOCUMENTS = (
    nested_sql(
        diagnosis_icd="""(
          SELECT *, (SELECT min(long_title) FROM d_diagnosis_icd e
            WHERE e.icd_code = d.icd_code AND e.icd_version = d.icd_version) AS title
          FROM diagnosis_icd d)""",
        more_diagnosis_fields=", longTitle: title",
    )
    + CHARTS_AS_JSON
)
RELEASED_DOCUMENTS = (
    nested_sql(
        patients="""(
          SELECT * REPLACE (if(NOT dob_privacy, date_of_birth, NULL) AS date_of_birth)
          FROM patients)""",
        note_events="(FROM note_events WHERE has_error IS NOT TRUE)",
    )
    + CHARTS_AS_JSON
)
NOTE_OVERFLOW_BUCKETS = """
WITH RECURSIVE notes AS (
  SELECT admission_id, note_id, coalesce(strlen(note_text), 0) AS size,
    row_number() OVER (PARTITION BY admission_id ORDER BY note_id NULLS FIRST, size) AS place
  FROM note_events WHERE admission_id IS NOT NULL
), packed AS (
  SELECT *, 1::BIGINT AS bucket, size AS fill FROM notes WHERE place = 1
  UNION ALL
  SELECT n.*, bucket + (fill + n.size > 32768)::INT, if(fill + n.size > 32768, 0, fill) + n.size
  FROM packed p JOIN notes n ON n.admission_id = p.admission_id AND n.place = p.place + 1
)
SELECT admission_id, bucket, count(*) AS notes, sum(size)::BIGINT AS text_bytes,
  min(note_id) AS first_note_id, max(note_id) AS last_note_id
FROM packed GROUP BY admission_id, bucket
"""

# Change data capture

MERGED_ADMISSIONS = """
SELECT *, NULL::BIGINT AS change_id FROM admission ANTI JOIN admission_changes USING (admission_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, op) FROM admission_changes
QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY change_id DESC) = 1 AND op != 'D'
"""
ADMISSIONS_AS_OF = MERGED_ADMISSIONS.replace(
    "admission_changes", "(FROM admission_changes WHERE changed_at <= '2025-01-16')"
)
DOCUMENTS_AFTER_CHANGES = (
    nested_sql(admission=f"({MERGED_ADMISSIONS})") + CHARTS_AS_JSON
)
INDEX_CHANGES = f"""
WITH earlier AS ({_nested_index_entries("admission")}),
later AS ({_nested_index_entries(f"({MERGED_ADMISSIONS})")})
SELECT *, 'add' AS kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'remove' FROM (FROM earlier EXCEPT FROM later)
"""
ADMISSION_DIFFERENCES = f"""
WITH sides AS (
  SELECT *, a AS element, true AS is_old FROM admission a
  UNION ALL SELECT *, a, false FROM (SELECT * EXCLUDE (change_id) FROM ({MERGED_ADMISSIONS})) a
), compared AS (
  SELECT patient_id, admission_id, count(*) FILTER (is_old) AS old_copies,
    count(*) FILTER (NOT is_old) AS new_copies
  FROM sides s WHERE EXISTS (FROM patients p WHERE p.patient_id IS NOT DISTINCT FROM s.patient_id)
  GROUP BY patient_id, admission_id
  HAVING list_sort(list(element) FILTER (is_old))
    IS DISTINCT FROM list_sort(list(element) FILTER (NOT is_old))
)
SELECT patient_id AS patientId, admission_id AS admissionId,
  CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'changed' END
  AS kind, old_copies, new_copies
FROM compared
"""
ADMISSION_HISTORY = """
SELECT * EXCLUDE (changed_at, op), count(*) FILTER (op != 'D') OVER log AS version_no,
  changed_at AS valid_from, lead(changed_at) OVER log AS valid_to,
  lead(change_id) OVER log IS NULL AS is_current
FROM (SELECT DISTINCT * FROM admission_changes)
WINDOW log AS (PARTITION BY admission_id ORDER BY change_id)
QUALIFY op != 'D'
"""
REVISED_DICTIONARY = f"""
WITH winners AS (
  SELECT * EXCLUDE (revision_id) FROM icd_revisions
  QUALIFY revision_id = max(revision_id) OVER (PARTITION BY icd_code, icd_version)
), merged AS (
  SELECT *, 'kept' AS outcome FROM d_diagnosis_icd e
  WHERE NOT EXISTS (FROM winners w WHERE w.icd_code IS NOT DISTINCT FROM e.icd_code
    AND w.icd_version IS NOT DISTINCT FROM e.icd_version)
  UNION ALL
  SELECT *, (
    SELECT CASE WHEN count(*) = 0 THEN 'inserted'
      WHEN bool_and(e.long_title IS NOT DISTINCT FROM w.long_title
        AND e.valid_from IS NOT DISTINCT FROM w.valid_from
        AND e.valid_to IS NOT DISTINCT FROM w.valid_to) THEN 'unchanged' ELSE 'updated' END
    FROM d_diagnosis_icd e WHERE w.icd_code IS NOT DISTINCT FROM e.icd_code
      AND w.icd_version IS NOT DISTINCT FROM e.icd_version)
  FROM winners w
)
SELECT {_DICTIONARY_FIELDS}, outcome FROM merged
"""

# Maintenance

COMPACTED_DOCUMENTS = f"""
SELECT *, count(*) OVER (PARTITION BY patientId) AS stored_copies FROM ({DOCUMENTS_AFTER_CHANGES})
"""
ERASURE_RECORD_COUNTS = f"""
WITH records(dataset, owner_id) AS (
  SELECT unnest(['patients', 'release']), patient_id FROM patients
  UNION ALL SELECT 'admissions', patient_id FROM admission
  UNION ALL SELECT 'indexes', patientId FROM ({INDEX_ENTRIES})
  UNION ALL SELECT 'overflow', admission_id FROM note_events WHERE admission_id IS NOT NULL
), erased_admissions AS (
  SELECT admission_id FROM admission GROUP BY 1
  HAVING bool_and((patient_id IN (SELECT patient_id FROM erasure_requests)) IS TRUE)
)
SELECT dataset, owner_id, count(*) AS records_before,
  count(*) FILTER (erased IS NOT TRUE) AS records_after
FROM (
  SELECT *, if(dataset = 'overflow', owner_id IN (FROM erased_admissions),
    owner_id IN (SELECT patient_id FROM erasure_requests)) AS erased FROM records
) GROUP BY ALL
"""


def sync_actions_sql(old_cte: str, new_cte: str) -> str:
    """Build a query that diffs two ``nested_sql`` results into one sync action per patient id."""

    def aggregate_by_patient(cte: str) -> str:
        return f"""({cte} SELECT patientId, list(document ORDER BY document) AS contents,
          count(*) AS documents, sum(COLUMNS(* EXCLUDE (patientId, document)))::BIGINT
        FROM (SELECT patientId, to_json(charts)::VARCHAR AS document, {ELEMENT_COUNTS} FROM charts)
        GROUP BY patientId)"""

    count_columns = "documents", "admissions", "icu_stays", "notes", "diagnoses"
    return f"""
SELECT coalesce(a.patientId, b.patientId) AS patientId,
  CASE WHEN a.documents IS NULL THEN 'inserted' WHEN b.documents IS NULL THEN 'deleted'
    WHEN a.contents = b.contents THEN 'unchanged' ELSE 'replaced' END AS action,
  {", ".join(f"coalesce(b.{name}, 0) AS {name}" for name in count_columns)}
FROM {aggregate_by_patient(old_cte)} a FULL JOIN {aggregate_by_patient(new_cte)} b
  ON a.patientId IS NOT DISTINCT FROM b.patientId
"""
