-- Accepted readings and position records per device and UTC arrival day.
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
r AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM record_log
),
f AS (
    SELECT *, string_split(value, '|') AS p FROM r
),
typed AS (
    SELECT topic, "partition", "offset", "timestamp", value, p, len(p) AS n, p[14] AS device_id,
           coalesce(lower(p[6]) = 'devicemsg', false) AS is_msg,
           CASE WHEN regexp_full_match(substr(p[8], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(p[8], 1, 19), '%Y-%m-%d %H:%M:%S') END AS device_time,
           CASE WHEN regexp_full_match(substr(p[9], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(p[9], 1, 19), '%Y-%m-%d %H:%M:%S') END AS service_time,
           TRY_CAST(p[12] AS DOUBLE) AS longitude, TRY_CAST(p[13] AS DOUBLE) AS latitude,
           p[3] AS device_type, p[11] AS router_id, p[10] AS router_type,
           CASE WHEN json_valid(p[7]) AND json_type(p[7]) = 'OBJECT' THEN p[7] END AS payload
    FROM f
),
positions AS (
    SELECT * FROM typed WHERE n >= 14 AND device_id <> '' AND device_time IS NOT NULL
),
profiles AS (
    SELECT *, json_extract_string(payload, '$.softVersion') AS soft_version,
           json_extract_string(payload, '$.hardwareVersion') AS hardware_version,
           json_extract_string(payload, '$.deliveryMethod') AS delivery_method,
           json_extract_string(payload, '$.version') AS protocol_version
    FROM typed WHERE is_msg AND n >= 14 AND payload IS NOT NULL AND device_id <> '' AND device_time IS NOT NULL
),
unioned AS (
    SELECT device_id, "timestamp", 1 AS r, 0 AS p FROM accepted WHERE device_id IS NOT NULL
    UNION ALL
    SELECT device_id, "timestamp", 0, 1 FROM positions
)
SELECT device_id, CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_day,
       sum(r)::BIGINT AS readings, sum(p)::BIGINT AS position_records,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM unioned GROUP BY ALL
