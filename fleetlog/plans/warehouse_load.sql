-- Each reading once, as text, filed under its service day (else its arrival day).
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
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY business_sys_id, instruction_type, event_time, data_code
        ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM accepted
),
winners AS (
    SELECT *, strftime(CAST(event_time AS DATE), '%Y-%m-%d') AS d FROM ranked WHERE rn = 1
),
filed AS (
    SELECT *, coalesce(CASE WHEN regexp_full_match(substr(service_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(substr(service_time, 1, 19), '%Y-%m-%d %H:%M:%S') END, "timestamp" AT TIME ZONE 'UTC') AS served,
           json_extract_string(data_json, '$.content.msg.value') AS datavalue
    FROM winners
)
SELECT device_id AS devicesysid, device_type AS dtype, data_name AS dataname, datavalue,
       strftime(event_time, '%Y-%m-%d %H:%M:%S') AS devicetime, strftime(served, '%Y-%m-%d %H:%M:%S') AS servicetime,
       strftime(served, '%Y') AS year, strftime(served, '%m') AS month, strftime(served, '%d') AS day
FROM filed
