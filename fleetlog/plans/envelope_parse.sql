-- Every distinct envelope parsed into text columns, with a parse flag.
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
)
SELECT topic, "partition", "offset", parsed, msg_type, business_sys_id, instruction_type, data_code, data_name,
       device_type, device_id, device_time, service_time, data_json
FROM parsed
