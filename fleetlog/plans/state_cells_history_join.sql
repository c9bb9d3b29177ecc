-- Each reading with the profile cells of its device that were written before the reading arrived.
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
known AS (
    SELECT w.business_sys_id, w.instruction_type, w.event_time, w.data_code, w.device_id,
           max(value) FILTER (qualifier = 'dTime') AS d,
           max(value) FILTER (qualifier = 'sTime') AS s,
           max(value) FILTER (qualifier = 'jingdu') AS lon,
           max(value) FILTER (qualifier = 'weidu') AS lat,
           max(value) FILTER (qualifier = 'dType') AS dtype,
           max(value) FILTER (qualifier = 'routeDevSysIdStr') AS router_id,
           max(value) FILTER (qualifier = 'roteType') AS router_type,
           max(value) FILTER (qualifier = 'softVersion') AS soft_version,
           max(value) FILTER (qualifier = 'hardwareVersion') AS hardware_version,
           max(value) FILTER (qualifier = 'deliveryMethod') AS delivery_method,
           max(value) FILTER (qualifier = 'version') AS protocol_version
    FROM winners w LEFT JOIN state_cells c
      ON c.row_key = w.device_id AND c.table_name = 'device_profile' AND c.family = 'info' AND c.cell_time <= w."timestamp"
    GROUP BY ALL
)
SELECT business_sys_id, instruction_type, event_time, data_code, device_id,
       CASE WHEN regexp_full_match(substr(d, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(substr(d, 1, 19), '%Y-%m-%d %H:%M:%S') END AS profile_device_time,
       CASE WHEN regexp_full_match(substr(s, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(substr(s, 1, 19), '%Y-%m-%d %H:%M:%S') END AS profile_service_time,
       TRY_CAST(lon AS DOUBLE) AS longitude, TRY_CAST(lat AS DOUBLE) AS latitude, dtype AS profile_device_type,
       router_id, router_type, soft_version, hardware_version, delivery_method, protocol_version
FROM known
