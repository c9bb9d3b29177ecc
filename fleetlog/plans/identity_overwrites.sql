-- Identities of accepted readings carried by two or more different message texts, with the kept record.
WITH src AS (
    SELECT topic, "partition", "offset", "timestamp", value AS raw,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
    FROM envelope_log
),
parsed AS (
    SELECT topic, "partition", "offset", "timestamp", raw,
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
per_identity AS (
    SELECT business_sys_id, instruction_type, event_time, data_code,
           count(DISTINCT raw) AS versions, count(DISTINCT device_id) AS devices,
           arg_max(struct_pack(topic := topic, "partition" := "partition", "offset" := "offset"),
                   struct_pack(ts := "timestamp", p := "partition", o := "offset")) AS kept
    FROM accepted
    GROUP BY business_sys_id, instruction_type, event_time, data_code
)
SELECT business_sys_id, instruction_type, event_time, data_code, versions, devices,
       kept.topic AS topic, kept."partition" AS "partition", kept."offset" AS "offset"
FROM per_identity WHERE versions >= 2
