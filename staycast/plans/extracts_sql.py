"""DuckDB reference queries for the jobs in :mod:`staycast.plans.extracts`."""

_WITH_FILES = """
WITH required(file_name, names) AS (VALUES
    ('CHARTEVENTS.csv', ['subject_id', 'hadm_id', 'charttime', 'itemid', 'value']),
    ('LABEVENTS.csv', ['subject_id', 'hadm_id', 'charttime', 'itemid', 'value']),
    ('ADMISSIONS.csv', ['subject_id', 'hadm_id', 'admittime', 'dischtime', 'hospital_expire_flag']),
    ('PATIENTS.csv', ['subject_id', 'gender', 'dob'])
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) - 1 AS record_no,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM extract_lines JOIN required USING (file_name)
    WHERE NOT regexp_full_match(line_text, '[[:space:]]*')
), headers AS (
    SELECT folder, file_name, fields AS header,
           [coalesce(list_position(fields, name), list_position(fields, upper(name))) FOR name IN names] AS places,
           [name FOR name IN names IF NOT list_has_any(fields, [name, upper(name)])] AS missing_columns
    FROM lines WHERE record_no = 0
)
"""

_WITH_RECORDS = rf"""
{_WITH_FILES}, cells AS (
    SELECT folder, file_name, record_no, line_text, len(fields) > len(header) AS surplus,
           unnest(names) AS name, generate_subscripts(names, 1) AS name_no, fields[unnest(places)] AS field
    FROM lines JOIN headers USING (folder, file_name) WHERE record_no > 0 AND missing_columns = []
), typed AS (
    SELECT *, CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN field END AS content,
           TRY_CAST(nullif(regexp_extract(content, '^([+-]?[0-9]+)(\.0)?$', 1), '') AS BIGINT) AS number,
           CASE WHEN regexp_full_match(content, '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND content NOT LIKE '0000%' THEN TRY_CAST(content AS TIMESTAMP) END AS moment,
           content IS NOT NULL AND CASE WHEN name LIKE '%id' THEN number IS NULL
                WHEN name LIKE '%flag' THEN TRY_CAST(number AS INTEGER) IS NULL ELSE false END AS bad_number,
           content IS NOT NULL AND (name LIKE '%time' OR name = 'dob') AND moment IS NULL AS bad_time
    FROM cells
), records AS (
    SELECT folder, file_name, record_no,
           max(number) FILTER (name = 'subject_id') AS subject_id,
           max(number) FILTER (name = 'hadm_id') AS hadm_id,
           max(moment) FILTER (name = 'charttime') AS charttime,
           max(number) FILTER (name = 'itemid') AS itemid,
           max(content) FILTER (name = 'value') AS value,
           max(moment) FILTER (name = 'admittime') AS admittime,
           max(moment) FILTER (name = 'dischtime') AS dischtime,
           TRY_CAST(max(number) FILTER (name = 'hospital_expire_flag') AS INTEGER) AS hospital_expire_flag,
           max(content) FILTER (name = 'gender') AS gender,
           max(moment) FILTER (name = 'dob') AS dob,
           CASE WHEN surplus THEN 'surplus_fields' WHEN bool_or(bad_number) THEN 'bad_number'
                WHEN bool_or(bad_time) THEN 'bad_time' END AS reason,
           first(name ORDER BY bad_time, name_no) FILTER (NOT surplus AND (bad_number OR bad_time)) AS bad_column,
           line_text
    FROM typed GROUP BY folder, file_name, record_no, line_text, surplus
)
"""

CHECK_EXTRACT_HEADERS = f"""
{_WITH_FILES}
SELECT folder, file_name, [header[place] FOR place IN places IF place IS NOT NULL] AS matched_columns,
       missing_columns, missing_columns = [] AS accepted, n_records
FROM headers JOIN (SELECT folder, file_name, max(record_no) AS n_records FROM lines GROUP BY ALL)
USING (folder, file_name)
"""

INGEST_EXTRACTS = f"{_WITH_RECORDS} SELECT * EXCLUDE (reason, bad_column, line_text) FROM records WHERE reason IS NULL"

REJECTED_EXTRACT_RECORDS = f"""
{_WITH_RECORDS} SELECT folder, file_name, record_no, reason, bad_column, line_text FROM records WHERE reason IS NOT NULL
"""

CACHED_EXTRACTS = f"""
SELECT file_name, load_no, load_no = 2 AS from_cache, count(record_no) AS n_rows,
       count(DISTINCT subject_id) AS n_patients,
       min(coalesce(charttime, admittime, dob)) AS min_time, max(coalesce(charttime, admittime, dob)) AS max_time
FROM (
    SELECT file_name, unnest([1, 2]) AS load_no
    FROM (SELECT unnest(['CHARTEVENTS.csv', 'LABEVENTS.csv', 'ADMISSIONS.csv', 'PATIENTS.csv']) AS file_name)
) LEFT JOIN ({INGEST_EXTRACTS}) USING (file_name)
GROUP BY ALL
"""

CAPPED_SOURCES = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY row_id) AS place FROM (
        SELECT 'chartevents' AS source, row_id, subject_id FROM chartevents
        UNION ALL SELECT 'labevents', row_id, subject_id FROM labevents
        UNION ALL SELECT 'admissions', row_id, subject_id FROM admissions
        UNION ALL SELECT 'patients', row_id, subject_id FROM patients)
), caps AS (
    SELECT source, CAST(unnest([1000, 1000000]) AS BIGINT) AS row_cap
    FROM (SELECT unnest(['chartevents', 'labevents', 'admissions', 'patients']) AS source)
)
SELECT source, row_cap, count(*) FILTER (place <= row_cap) AS n_kept, count(*) FILTER (place > row_cap) AS n_cut,
       max(row_id) FILTER (place <= row_cap) AS last_row_id,
       count(DISTINCT subject_id) FILTER (place <= row_cap) AS n_patients_kept,
       count(DISTINCT subject_id) FILTER (place <= row_cap AND last_place > row_cap) AS n_patients_truncated
FROM caps LEFT JOIN (SELECT *, max(place) OVER (PARTITION BY source, subject_id) AS last_place FROM placed)
USING (source) GROUP BY ALL
"""
