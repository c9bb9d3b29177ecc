-- Signed day salt and key label of every event date of the history table.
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
timed AS (SELECT *, CASE WHEN regexp_full_match(substr(event_text, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(event_text, 1, 19), '%Y-%m-%d %H:%M:%S') END AS event_time FROM ts_env),
accepted AS (
    SELECT *, CAST(event_time AS DATE) AS event_date FROM timed
    WHERE business_sys_id IS NOT NULL AND instruction_type IS NOT NULL AND data_code IS NOT NULL
      AND event_time IS NOT NULL
),
dates AS (SELECT DISTINCT event_date FROM accepted),
h AS (
    SELECT event_date, strftime(event_date, '%Y-%m-%d') AS date_text,
           ((list_sum([ascii(strftime(event_date, '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)])
             + 2147483648) % 4294967296 - 2147483648)::INTEGER AS hash
    FROM dates
)
SELECT event_date, date_text, hash, hash % 30 AS salt, ((hash % 30) + 30) % 30 AS unsigned_salt,
       CASE WHEN (hash % 30) BETWEEN 0 AND 9 THEN '00' || (hash % 30)
            WHEN (hash % 30) BETWEEN -9 AND 29 THEN '0' || (hash % 30)
            ELSE '0error' END || '|' AS label
FROM h
