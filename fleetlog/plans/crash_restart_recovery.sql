-- History of the records the ts-history-writer group had not yet consumed.
WITH src AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
    FROM envelope_log e
    WHERE NOT EXISTS (
        SELECT 1 FROM offset_ledger l
        WHERE l.group_id = 'ts-history-writer' AND l.topic = e.topic AND l."partition" = e."partition"
          AND e."offset" < l.until_offset)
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
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY business_sys_id, instruction_type, event_time, data_code
        ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM accepted
),
history AS (
    SELECT business_sys_id, instruction_type, event_time, data_code,
       CASE WHEN (((list_sum([ascii(strftime(CAST(event_time AS DATE), '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)]) + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30) BETWEEN 0 AND 9 THEN '00' || (((list_sum([ascii(strftime(CAST(event_time AS DATE), '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)]) + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30)
            WHEN (((list_sum([ascii(strftime(CAST(event_time AS DATE), '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)]) + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30) BETWEEN -9 AND 29 THEN '0' || (((list_sum([ascii(strftime(CAST(event_time AS DATE), '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)]) + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30)
            ELSE '0error' END || '|'
       || substr(md5(business_sys_id || instruction_type), 1, 8)
       || lpad(CAST(CAST(epoch(event_time) AS BIGINT) AS VARCHAR), 10, '0')
       || substr(md5(data_code), 1, 8) AS row_key,
       data_json, data_name, device_type, device_id, event_date, "timestamp", "partition", "offset"
    FROM ranked WHERE rn = 1
)
SELECT business_sys_id, instruction_type, event_time, data_code, row_key, data_json, data_name, device_type,
       device_id, event_date
FROM history
