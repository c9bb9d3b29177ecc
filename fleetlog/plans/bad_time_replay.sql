-- Identities won by a record whose unreadable device time is replaced by its service time.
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
recovered AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(substr(service_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(substr(service_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS event_time), true AS recovered FROM ok
    WHERE business_sys_id IS NOT NULL AND instruction_type IS NOT NULL AND data_code IS NOT NULL AND event_time IS NULL
),
merged AS (
    SELECT * FROM recovered WHERE event_time IS NOT NULL
    UNION ALL SELECT *, false FROM accepted
),
ranked AS (
    SELECT *, bool_or(NOT recovered) OVER reading AS replaced,
           row_number() OVER (reading ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM merged WINDOW reading AS (PARTITION BY business_sys_id, instruction_type, event_time, data_code)
),
winners AS (
    SELECT *, strftime(CAST(event_time AS DATE), '%Y-%m-%d') AS d FROM ranked WHERE rn = 1 AND recovered
),
salted AS (
    SELECT *,
           ((list_sum([ascii(d[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)])
             + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30 AS salt
    FROM winners
)
SELECT business_sys_id, instruction_type, event_time, data_code,
       CASE WHEN salt BETWEEN 0 AND 9 THEN '00' || salt
            WHEN salt BETWEEN -9 AND 29 THEN '0' || salt
            ELSE '0error' END || '|'
       || substr(md5(business_sys_id || instruction_type), 1, 8)
       || lpad(CAST(CAST(epoch(event_time) AS BIGINT) AS VARCHAR), 10, '0')
       || substr(md5(data_code), 1, 8) AS row_key,
       data_name, device_type, device_id, replaced
FROM salted
