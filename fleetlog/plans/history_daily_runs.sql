-- Per arrival day: records, rejects, and identities first and again accepted that day.
WITH src AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
    FROM envelope_log
),
parsed AS (
    SELECT topic, "partition", "offset", "timestamp",
           json_extract_string(obj, '$.type') AS msg_type,
           json_extract_string(obj, '$.data.businessSysId') AS business_sys_id,
           json_extract_string(obj, '$.data.content.msg.instructionType') AS instruction_type,
           json_extract_string(obj, '$.data.content.msg.dataCode') AS data_code,
           json_extract_string(obj, '$.data.content.msg.dataName') AS data_name,
           json_extract_string(obj, '$.data.content.msg.deviceType') AS device_type,
           json_extract_string(obj, '$.data.content.msg.deviceID') AS device_id,
           json_extract_string(obj, '$.data.content.msg.deviceTime') AS device_time,
           json_extract_string(obj, '$.data.content.msg.serviceTime') AS service_time,
           CAST(json_extract(obj, '$.data') AS VARCHAR) AS data_json
    FROM src WHERE obj IS NOT NULL
),
timed AS (
    SELECT *,
           CASE WHEN device_time IS NULL OR device_time = '' OR device_time = 'null'
                THEN service_time ELSE device_time END AS event_text
    FROM parsed WHERE lower(msg_type) = 'ts'
),
ok AS (
    SELECT *,
           CASE WHEN regexp_full_match(substr(event_text, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(event_text, 1, 19), '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM timed
),
accepted AS (
    SELECT * FROM ok
    WHERE business_sys_id IS NOT NULL AND instruction_type IS NOT NULL AND data_code IS NOT NULL
      AND event_time IS NOT NULL
),
days AS (
    SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS run_date, count(DISTINCT (topic, "partition", "offset")) AS records
    FROM envelope_log GROUP BY 1
),
good AS (
    SELECT DISTINCT topic, "partition", "offset" FROM accepted
    UNION SELECT topic, "partition", "offset" FROM parsed WHERE msg_type IS NOT NULL AND lower(msg_type) <> 'ts'
),
bad AS (
    SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS run_date, count(DISTINCT (topic, "partition", "offset")) AS rejected
    FROM envelope_log ANTI JOIN good USING (topic, "partition", "offset") GROUP BY 1
),
seen AS (
    SELECT DISTINCT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS run_date, business_sys_id, instruction_type, event_time, data_code
    FROM accepted
),
placed AS (
    SELECT *, run_date = min(run_date) OVER (PARTITION BY business_sys_id, instruction_type, event_time, data_code) AS is_new
    FROM seen
),
changes AS (
    SELECT run_date, count_if(is_new) AS inserted, count_if(NOT is_new) AS replaced,
           count(DISTINCT CAST(event_time AS DATE)) AS event_dates
    FROM placed GROUP BY 1
)
SELECT run_date, records, coalesce(rejected, 0) AS rejected, coalesce(inserted, 0) AS inserted,
       coalesce(replaced, 0) AS replaced, coalesce(event_dates, 0) AS event_dates,
       sum(coalesce(inserted, 0)) OVER (ORDER BY run_date) AS table_rows
FROM days LEFT JOIN bad USING (run_date) LEFT JOIN changes USING (run_date)
