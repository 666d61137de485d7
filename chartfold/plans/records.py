"""Source table schemas and table-to-document mappings for the hospital data."""

from dataclasses import replace

from chartfold.operators.tree import Field, Node

_ADMISSION_COLUMNS = (
    "admission_id BIGINT, patient_id BIGINT, admit_time TIMESTAMP_NTZ, "
    "discharge_time TIMESTAMP_NTZ, visit_type STRING, insurance_plan STRING, "
    "marital_status STRING, arrival_source STRING"
)
_DICTIONARY_COLUMNS = "icd_code STRING, icd_version INT, long_title STRING, valid_from DATE, valid_to DATE"

# Explicit schemas for inputs that are not self-describing: CSV extracts and streams.
SCHEMAS = {
    "patients": (
        "patient_id BIGINT, date_of_birth DATE, dob_privacy BOOLEAN, gender STRING, "
        "life_status STRING"
    ),
    "admission": _ADMISSION_COLUMNS,
    "icu_stays": (
        "icu_stay_id BIGINT, admission_id BIGINT, icu_in_time TIMESTAMP_NTZ, "
        "icu_out_time TIMESTAMP_NTZ, first_careunit STRING, last_careunit STRING, "
        "first_wardid BIGINT, last_wardid BIGINT"
    ),
    "note_events": (
        "note_id BIGINT, admission_id BIGINT, icu_stay_id BIGINT, author STRING, "
        "note_type STRING, note_time TIMESTAMP_NTZ, has_error BOOLEAN, note_text STRING"
    ),
    "diagnosis_icd": (
        "diagnosis_id BIGINT, admission_id BIGINT, icd_code STRING, icd_version INT, "
        "assigned_time TIMESTAMP_NTZ, present_on_admission BOOLEAN, sequence INT"
    ),
    "d_diagnosis_icd": _DICTIONARY_COLUMNS,
    "admission_changes": (
        f"change_id BIGINT, changed_at TIMESTAMP_NTZ, op STRING, {_ADMISSION_COLUMNS}"
    ),
    "icd_revisions": f"revision_id BIGINT, {_DICTIONARY_COLUMNS}",
    "erasure_requests": "patient_id BIGINT, requested_at TIMESTAMP_NTZ",
}

# The stored document schema: collection, array and field names, in the order readers expect.
ICU_STAYS = Node(
    name="icuStays",
    table="icu_stays",
    link="admission_id",
    fields=(
        Field("icuStayId", "icu_stay_id", absent_as="bigint"),
        Field("icuInTime", "icu_in_time", absent_as="timestamp_ntz"),
        Field("icuOutTime", "icu_out_time", absent_as="timestamp_ntz"),
        Field("firstCareUnit", "first_careunit", absent_as="string"),
        Field("lastCareUnit", "last_careunit", absent_as="string"),
        Field("firstWardId", "first_wardid", absent_as="bigint"),
        Field("lastWardId", "last_wardid", absent_as="bigint"),
    ),
)
NOTES = Node(
    name="notes",
    table="note_events",
    link="admission_id",
    fields=(
        Field("noteId", "note_id"),
        Field("icuStayId", "icu_stay_id"),
        Field("author", "author"),
        Field("noteType", "note_type"),
        Field("noteTime", "note_time"),
        Field("hasError", "has_error"),
        Field("noteText", "note_text"),
    ),
)
DIAGNOSES = Node(
    name="diagnoses",
    table="diagnosis_icd",
    link="admission_id",
    fields=(
        Field("diagnosisId", "diagnosis_id"),
        Field("icdCode", "icd_code"),
        Field("icdVersion", "icd_version"),
        Field("assignedTime", "assigned_time"),
        Field("presentOnAdmission", "present_on_admission"),
        Field("sequence", "sequence"),
    ),
)
ADMISSIONS = Node(
    name="admissions",
    table="admission",
    link="patient_id",
    key="admission_id",
    fields=(
        Field("admissionId", "admission_id"),
        Field("admitTime", "admit_time"),
        Field("dischargeTime", "discharge_time"),
        Field("visitType", "visit_type"),
        Field("insurancePlan", "insurance_plan"),
        Field("maritalStatus", "marital_status"),
        Field("arrivalSource", "arrival_source"),
    ),
    children=(ICU_STAYS, NOTES, DIAGNOSES),
)
PATIENTS = Node(
    name="patients",
    table="patients",
    key="patient_id",
    fields=(
        Field("patientId", "patient_id"),
        Field("dateOfBirth", "date_of_birth", absent_as="date", date_as_text=True),
        Field("dobPrivacy", "dob_privacy"),
        Field("gender", "gender"),
        Field("lifeStatus", "life_status"),
    ),
    children=(ADMISSIONS,),
)
DICTIONARY = Node(
    name="diagnosis_dictionary",
    table="d_diagnosis_icd",
    fields=(
        Field("icdCode", "icd_code"),
        Field("icdVersion", "icd_version"),
        Field("longTitle", "long_title"),
        Field("validFrom", "valid_from", date_as_text=True),
        Field("validTo", "valid_to", date_as_text=True),
    ),
)

# Admissions as a top-level collection, with patientId placed right after admissionId.
STANDALONE_ADMISSIONS = replace(
    ADMISSIONS,
    link=None,
    fields=(
        ADMISSIONS.fields[0],
        Field("patientId", "patient_id"),
        *ADMISSIONS.fields[1:],
    ),
)

SOURCE_TABLES = (*PATIENTS.tables, DICTIONARY.table)

# Maps each nested level to its element count column in reports.
COUNT_NAMES = {
    "admissions": "admissions",
    "icuStays": "icu_stays",
    "notes": "notes",
    "diagnoses": "diagnoses",
}

# Maps each timestamp field to its event type.
TIME_FIELDS = {
    "admitTime": "admit",
    "dischargeTime": "discharge",
    "icuInTime": "icu_in",
    "icuOutTime": "icu_out",
    "noteTime": "note",
    "assignedTime": "diagnosis",
}

# Field paths used for document lookups. Only the dictionary key must be unique.
PATIENT_ID = "patientId"
ADMISSION_ID = "admissions.admissionId"
ADMIT_TIME = "admissions.admitTime"
ICD_CODE = "admissions.diagnoses.icdCode"
NOTE_TIME = "admissions.notes.noteTime"
NESTED_PATHS = (ADMISSION_ID, ADMIT_TIME, ICD_CODE, NOTE_TIME)
PATIENT_PATHS = (PATIENT_ID, *NESTED_PATHS)
DICTIONARY_KEY = ("icdCode", "icdVersion")
INDEXED_LEVELS = PATIENTS.without(ICU_STAYS.name)
