"""Independent reference implementations of the reports in DuckDB SQL, used by the tests."""

from chartfold.plans.sql import ADMISSION_PATIENT_IDS, ELEMENT_COUNTS, nested_sql

COMPLETED_STAYS = """(
  SELECT DISTINCT patient_id, admission_id, admit_time, discharge_time FROM admission
  WHERE patient_id IS NOT NULL AND admission_id IS NOT NULL AND discharge_time >= admit_time
)"""
PATIENT_CODES = """(
  SELECT DISTINCT patient_id, icd_code FROM admission JOIN diagnosis_icd USING (admission_id)
  WHERE patient_id IS NOT NULL AND icd_code IS NOT NULL
)"""

# Patients

PATIENT_SUMMARY = f"""{nested_sql(time="{}")}
SELECT patientId, {ELEMENT_COUNTS},
  len(list_distinct([d.icdCode FOR d IN flatten([a.diagnoses FOR a IN admissions])]))
    AS distinct_codes,
  list_min([a.admitTime FOR a IN admissions]) AS first_admit,
  list_max([a.admitTime FOR a IN admissions]) AS last_admit,
  list_max([n.noteTime FOR n IN flatten([a.notes FOR a IN admissions])]) AS last_note_time,
  (SELECT insurance_plan FROM admission
    WHERE patient_id IS NOT DISTINCT FROM patientId AND admit_time IS NOT NULL
    ORDER BY admit_time DESC, admission_id DESC NULLS LAST, insurance_plan DESC NULLS LAST
    LIMIT 1) AS latest_plan
FROM charts
"""
PATIENT_TIMELINE = f"""
WITH child_events(admission_id, kind, record_id, event_time) AS (
  SELECT admission_id, 'icu_in', icu_stay_id, icu_in_time FROM icu_stays
  UNION SELECT admission_id, 'icu_out', icu_stay_id, icu_out_time FROM icu_stays
  UNION SELECT admission_id, 'note', note_id, note_time FROM note_events
  UNION SELECT admission_id, 'diagnosis', diagnosis_id, assigned_time FROM diagnosis_icd
), all_events AS (
  SELECT patient_id, kind, record_id, event_time FROM child_events c
  JOIN {ADMISSION_PATIENT_IDS} o ON o.admission_id IS NOT DISTINCT FROM c.admission_id
  UNION SELECT patient_id, 'admit', admission_id, admit_time FROM admission
  UNION SELECT patient_id, 'discharge', admission_id, discharge_time FROM admission
)
SELECT patient_id, row_number() OVER timeline AS event_no, kind, record_id, event_time,
  epoch_us(event_time) - epoch_us(lag(event_time) OVER timeline) AS gap_micros
FROM all_events e
WHERE event_time IS NOT NULL
  AND EXISTS (FROM patients p WHERE p.patient_id IS NOT DISTINCT FROM e.patient_id)
WINDOW timeline AS (PARTITION BY patient_id ORDER BY event_time, kind, record_id NULLS FIRST)
"""
SIMILAR_PATIENTS = f"""
WITH codes AS (
  SELECT *, count(*) OVER (PARTITION BY patient_id) AS n FROM {PATIENT_CODES} QUALIFY n >= 8
)
SELECT a.patient_id AS patient_a, b.patient_id AS patient_b, count(*) AS shared_codes,
  count(*) / (a.n + b.n - count(*)) AS similarity
FROM codes a JOIN codes b ON a.icd_code = b.icd_code AND a.patient_id < b.patient_id
GROUP BY a.patient_id, b.patient_id, a.n, b.n HAVING similarity >= 0.6
"""

# Stays

READMISSIONS = f"""
SELECT *, coalesce(next_admit_time <= discharge_time + INTERVAL 720 HOUR, false) AS readmitted
FROM (
  SELECT *, (SELECT min(o.admit_time) FROM admission o WHERE o.patient_id = s.patient_id
    AND o.admission_id != s.admission_id AND o.admit_time >= s.discharge_time) AS next_admit_time
  FROM {COMPLETED_STAYS} s
)
"""
CARE_EPISODES = f"""
WITH marked AS (
  SELECT *, NOT EXISTS (FROM {COMPLETED_STAYS} o WHERE o.patient_id = s.patient_id
    AND o.admit_time < s.admit_time AND s.admit_time <= o.discharge_time + INTERVAL 24 HOUR)
    AS opens
  FROM {COMPLETED_STAYS} s
), numbered AS (
  SELECT *, count(DISTINCT admit_time) FILTER (opens)
    OVER (PARTITION BY patient_id ORDER BY admit_time) AS episode_no
  FROM marked
)
SELECT patient_id, episode_no, min(admit_time) AS episode_start,
  max(discharge_time) AS episode_end, count(DISTINCT admission_id) AS admissions
FROM numbered GROUP BY patient_id, episode_no
"""
LENGTH_OF_STAY_ROLLUP = """
WITH lengths AS (
  SELECT year(admit_time)::INT AS admit_year, patient_id,
    coalesce(nullif(lower(trim(visit_type, ' ')), ''), 'unknown') AS visit_type,
    coalesce(nullif(lower(trim(insurance_plan, ' ')), ''), 'unknown') AS insurance_plan,
    (epoch_us(discharge_time) - epoch_us(admit_time)) / 3.6e9 AS hours
  FROM (SELECT DISTINCT * FROM admission) WHERE discharge_time >= admit_time
)
SELECT (3 - bit_count(grouping(admit_year, visit_type, insurance_plan)))::INT AS depth,
  admit_year, visit_type, insurance_plan, count(*) AS stays,
  count(DISTINCT patient_id) AS patients, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM lengths GROUP BY ROLLUP (admit_year, visit_type, insurance_plan) HAVING stays > 0
"""

# Intensive care

ICU_DAILY_CENSUS = """
WITH spells AS (
  SELECT DISTINCT icu_stay_id, first_wardid AS ward_id, icu_in_time, icu_out_time FROM icu_stays
  WHERE first_wardid IS NOT NULL AND icu_in_time < icu_out_time
), instants AS (
  SELECT ward_id, unnest(range(icu_in_time::DATE::TIMESTAMP, icu_out_time, INTERVAL 1 DAY))
    AS instant FROM spells
  UNION SELECT ward_id, icu_in_time FROM spells
), occupancy AS (
  SELECT i.ward_id, instant, count(*) AS present,
    count(*) FILTER (icu_in_time = instant) AS arriving
  FROM instants i JOIN spells s
    ON s.ward_id = i.ward_id AND icu_in_time <= instant AND instant < icu_out_time
  GROUP BY ALL
)
SELECT ward_id, instant::DATE AS census_date, sum(arriving)::BIGINT AS arrivals,
  max(if(instant = instant::DATE, present, 0)) AS at_midnight, max(present) AS peak
FROM occupancy GROUP BY ward_id, census_date
"""
ICU_UNIT_TRANSFERS = """
WITH spells AS (
  SELECT coalesce(nullif(upper(trim(first_careunit, ' ')), ''), 'UNKNOWN') AS first_unit,
    coalesce(nullif(upper(trim(last_careunit, ' ')), ''), 'UNKNOWN') AS last_unit,
    EXISTS (FROM icu_stays o
      WHERE o.admission_id = s.admission_id AND o.icu_stay_id != s.icu_stay_id
        AND o.icu_in_time BETWEEN s.icu_out_time AND s.icu_out_time + INTERVAL 48 HOUR) AS returned
  FROM (SELECT DISTINCT * FROM icu_stays) s
)
SELECT first_unit, last_unit, count(*) AS stays,
  count(*) / sum(count(*)) OVER (PARTITION BY first_unit) AS share,
  count(*) FILTER (returned) AS returns_48h
FROM spells GROUP BY first_unit, last_unit
"""

_CONTACTS = """
WITH RECURSIVE spells AS (
  SELECT DISTINCT patient_id, first_wardid, icu_in_time, icu_out_time
  FROM icu_stays JOIN admission USING (admission_id)
  WHERE patient_id IS NOT NULL AND first_wardid IS NOT NULL AND icu_in_time < icu_out_time
), meetings AS (
  SELECT a.patient_id, b.patient_id AS other, greatest(a.icu_in_time, b.icu_in_time) AS met,
    least(a.icu_out_time, b.icu_out_time) AS parted
  FROM spells a JOIN spells b ON a.first_wardid = b.first_wardid AND a.patient_id != b.patient_id
  WHERE met < parted
)"""
WARD_CONTACT_CLUSTERS = f"""{_CONTACTS}, reachable(patient_id, origin) AS (
  SELECT patient_id, patient_id FROM spells
  UNION SELECT other, origin FROM reachable JOIN meetings USING (patient_id) WHERE origin < other
)
SELECT patient_id, min(origin) AS cluster_id,
  count(*) OVER (PARTITION BY min(origin)) AS cluster_size,
  (SELECT count(DISTINCT other) FROM meetings m WHERE m.patient_id = r.patient_id) AS contacts
FROM reachable r GROUP BY patient_id
"""
WARD_EXPOSURES = f"""{_CONTACTS}, exposures(patient_id, since, is_index) AS (
  SELECT patient_id, admit_time, true FROM admission JOIN diagnosis_icd USING (admission_id)
  WHERE icd_code = 'C201' AND patient_id IS NOT NULL AND admit_time IS NOT NULL
  UNION SELECT other, greatest(since, met), false
  FROM exposures JOIN meetings USING (patient_id) WHERE since < parted
)
SELECT patient_id, min(since) AS exposed_at, bool_or(is_index) AS is_index
FROM exposures GROUP BY patient_id
"""

# Diagnoses

TOP_DIAGNOSES = """
WITH counted AS (
  SELECT date_trunc('quarter', admit_time)::DATE AS quarter_start, icd_code, icd_version,
    count(DISTINCT admission_id) AS admissions
  FROM diagnosis_icd JOIN admission USING (admission_id)
  WHERE sequence = 1 AND icd_code IS NOT NULL AND icd_version IS NOT NULL AND admit_time IS NOT NULL
  GROUP BY ALL
)
SELECT quarter_start, row_number() OVER (PARTITION BY quarter_start
    ORDER BY admissions DESC, icd_code, icd_version)::INT AS place, icd_code, icd_version,
  (SELECT min(long_title) FROM d_diagnosis_icd e
    WHERE e.icd_code = c.icd_code AND e.icd_version = c.icd_version) AS long_title, admissions
FROM counted c QUALIFY place <= 10
"""
DIAGNOSIS_OUTCOMES = """
WITH cases AS (
  SELECT *, year(admit_time) - year(date_of_birth) AS age,
    admission_id IN (SELECT admission_id FROM icu_stays) AS in_icu
  FROM diagnosis_icd JOIN admission USING (admission_id) JOIN patients USING (patient_id)
  WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL
)
SELECT icd_version, icd_code[:3] AS category,
  if(age >= 0, least(age // 10 * 10, 90), NULL)::INT AS age_band,
  count(DISTINCT patient_id) AS patients, count(DISTINCT admission_id) AS admissions,
  count(DISTINCT admission_id) FILTER (in_icu) AS icu_admissions,
  count(DISTINCT patient_id) FILTER (lower(trim(life_status, ' ')) = 'deceased') AS deceased
FROM cases GROUP BY ALL
"""
DIAGNOSIS_PAIRS = f"""
WITH codes AS (SELECT *, count(*) OVER (PARTITION BY icd_code) AS n FROM {PATIENT_CODES})
SELECT a.icd_code AS code_a, b.icd_code AS code_b, count(*) AS patients, a.n AS patients_a,
  b.n AS patients_b, count(*) * (SELECT count(DISTINCT patient_id) FROM codes) / (a.n * b.n) AS lift
FROM codes a JOIN codes b ON a.patient_id = b.patient_id AND a.icd_code < b.icd_code
GROUP BY code_a, code_b, a.n, b.n HAVING count(*) >= 5
"""
FREQUENT_DIAGNOSIS_SETS = """
WITH RECURSIVE items AS (
  SELECT DISTINCT admission_id, icd_code, count(DISTINCT admission_id) OVER () AS baskets
  FROM diagnosis_icd WHERE admission_id IS NOT NULL AND icd_code IS NOT NULL
), held(admission_id, baskets, members) AS (
  SELECT admission_id, baskets, [icd_code] FROM items
  UNION ALL
  SELECT h.admission_id, h.baskets, list_append(members, icd_code)
  FROM held h JOIN items i ON i.admission_id = h.admission_id AND icd_code > members[-1]
  QUALIFY count(*) OVER (PARTITION BY members, icd_code) >= greatest(5, h.baskets / 1000)
)
SELECT array_to_string(members, '|') AS codes, len(members)::INT AS set_size,
  count(*) AS admissions, count(*) / baskets AS support
FROM held WHERE len(members) >= 3 GROUP BY members, baskets
"""
DIAGNOSIS_PROGRESSION_RANK = """
WITH RECURSIVE visits AS (
  SELECT patient_id, admit_time, admission_id, min(icd_code) AS later
  FROM admission JOIN diagnosis_icd USING (admission_id)
  WHERE sequence = 1 AND icd_code IS NOT NULL AND patient_id IS NOT NULL AND admit_time IS NOT NULL
  GROUP BY ALL
), steps AS (
  SELECT lag(later) OVER (PARTITION BY patient_id ORDER BY admit_time, admission_id) AS earlier,
    later
  FROM visits QUALIFY earlier IS NOT NULL
), nodes AS (
  SELECT code, (SELECT count(*) FROM steps WHERE earlier = code) AS out_weight,
    (SELECT count(*) FROM steps WHERE later = code) AS in_weight, count(*) OVER () AS n
  FROM (SELECT earlier AS code FROM steps UNION SELECT later FROM steps)
), flows AS (
  SELECT earlier, later, 0.85::DOUBLE / out_weight AS share FROM steps JOIN nodes ON code = earlier
  UNION ALL SELECT code, unnest((SELECT list(code) FROM nodes)),
    if(out_weight = 0, 1, 0.15)::DOUBLE / n FROM nodes
), scores(iteration, code, score) AS (
  SELECT 0, code, 1 / n FROM nodes
  UNION ALL SELECT iteration + 1, later, sum(score * share)
  FROM scores JOIN flows ON earlier = code WHERE iteration < 20 GROUP BY ALL
)
SELECT code AS icd_code, score, in_weight FROM scores JOIN nodes USING (code) WHERE iteration = 20
"""
