-- Gaps of over a day between a device's arrivals on both topics, and silences that go on.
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
ok AS (SELECT * FROM f WHERE n >= 14 AND device_id <> '' AND device_time IS NOT NULL),
seen AS (
    SELECT device_id, "timestamp" AS seen FROM parsed WHERE device_id <> ''
    UNION SELECT device_id, "timestamp" FROM ok
),
steps AS (
    SELECT device_id, seen AS silent_from, lead(seen) OVER (PARTITION BY device_id ORDER BY seen) AS silent_to,
           max(seen) OVER () AS newest
    FROM seen
)
SELECT device_id, silent_from, silent_to, (epoch_us(coalesce(silent_to, newest)) - epoch_us(silent_from)) / 3.6e9 AS hours
FROM steps WHERE coalesce(silent_to, newest) - silent_from > INTERVAL 24 HOURS
