-- Each reading with its device's newest fix not later than the reading; the later arrival wins ties.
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
r AS (
    SELECT topic, "partition", "offset", "timestamp", string_split(value, '|') AS p FROM record_log
),
f AS (
    SELECT *, len(p) AS n, p[14] AS device_id,
           CASE WHEN regexp_full_match(substr(p[8], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(p[8], 1, 19), '%Y-%m-%d %H:%M:%S') END AS device_time,
           CASE WHEN regexp_full_match(substr(p[9], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(p[9], 1, 19), '%Y-%m-%d %H:%M:%S') END AS service_time,
           TRY_CAST(p[12] AS DOUBLE) AS longitude, TRY_CAST(p[13] AS DOUBLE) AS latitude
    FROM r
),
fixed AS (SELECT * FROM f WHERE n >= 14 AND device_id <> '' AND device_time IS NOT NULL),
fixes AS (
    SELECT device_id, device_time, longitude, latitude FROM fixed
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, device_time
        ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT w.business_sys_id, w.instruction_type, w.event_time, w.data_code, w.device_id,
       f.device_time AS fix_time, f.longitude, f.latitude
FROM winners w ASOF LEFT JOIN fixes f ON w.device_id = f.device_id AND w.event_time >= f.device_time
