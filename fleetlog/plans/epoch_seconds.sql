-- Epoch seconds of each parsable ts event time in UTC and at +08:00.
WITH src AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
    FROM envelope_log
),
parsed AS (
    SELECT topic, "partition", "offset", "timestamp", value, obj IS NOT NULL AS parsed,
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
    FROM src
),
ts_env AS (
    SELECT *, (device_time IS NULL OR device_time = '' OR device_time = 'null') AS fallback,
           CASE WHEN device_time IS NULL OR device_time = '' OR device_time = 'null'
                THEN service_time ELSE device_time END AS event_text
    FROM parsed WHERE parsed AND lower(msg_type) = 'ts'
),
timed AS (SELECT *, CASE WHEN regexp_full_match(substr(event_text, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(event_text, 1, 19), '%Y-%m-%d %H:%M:%S') END AS event_time FROM ts_env)
SELECT topic, "partition", "offset", CAST(epoch(event_time) AS BIGINT) AS epoch_utc,
       CAST(epoch(event_time) AS BIGINT) - 28800 AS epoch_plus8,
       lpad(CAST(CAST(epoch(event_time) AS BIGINT) AS VARCHAR), 10, '0') AS epoch_text
FROM timed WHERE event_time IS NOT NULL
